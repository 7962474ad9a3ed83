"""Export mirror and ledger data for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    expr,
    lit,
    row_number,
    sha2,
    substring,
)

from hourbridge.feeds.specs import PAGE_SIZE, TIME_ENTRIES
from hourbridge.functions.dates import month_start
from hourbridge.operators.numbering import (
    sort_globally,
    number_rows,
    number_stored_rows,
)
from hourbridge.sources.storage import resolve_output_folder
from hourbridge.sources.tables import Tables


def sort_by_key(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the mirror's feed columns to files globally sorted by id, and return the rows with ``row_no``."""
    entries = Tables(spark, data_dir).time_entries.select("id", *TIME_ENTRIES.values)
    exported = resolve_output_folder(spark, out_dir).write(
        "sorted_entries", sort_globally(entries, "id")
    )
    numbered, _ = number_stored_rows(exported)
    return numbered


def page_slice(
    spark: SparkSession, data_dir: str, *, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate all live entries in id order for consumers that read the mirror by offset."""
    numbered, total_count = number_rows(
        Tables(spark, data_dir).live_entries.select("id"), "id"
    )
    index = col("row_no") - 1
    return numbered.select(
        (index - index % page_size).alias("page_offset"),
        (index % page_size).cast("int").alias("position"),
        "id",
        lit(total_count).cast("bigint").alias("total_count"),
    )


def audit_sample(spark: SparkSession, data_dir: str, *, one_in: int = 50) -> DataFrame:
    """Draw a deterministic ledger sample stratified by month, with weights that sum to the ledger's row count.

    Each row is hashed as the SHA-256 of ``audit:<ledger_id>``, and each month's lowest hashes are
    selected, so auditors can reproduce the sample. Rows are counted in 4,096 buckets by hash
    prefix to find the bucket where each month reaches its quota. Only buckets up to that cutoff
    are shuffled, and each is ranked independently.
    """
    sample_hash = sha2(concat(lit("audit:"), col("ledger_id").cast("string")), 256)
    hashed_rows = (
        Tables(spark, data_dir)
        .work_ledger.select(
            "ledger_id",
            month_start("work_date"),
            "work_order_id",
            "hours",
            sample_hash.alias("ticket"),
        )
        .withColumn("band", substring("ticket", 1, 3))
    )
    month_window = Window.partitionBy("month_start")
    monthly_cutoffs = (
        hashed_rows.groupBy("month_start", "band")
        .count()
        .withColumns(
            {
                "through": F.sum("count").over(month_window.orderBy("band")),
                "size": F.sum("count").over(month_window),
            }
        )
        .selectExpr(
            "*",
            "through - count AS before",
            f"(size + {one_in - 1}) DIV {one_in} AS quota",
        )
        .filter("before < quota AND quota <= through")
        .selectExpr(
            "month_start AS month",
            "band AS last_band",
            "quota - before AS left_over",
            "size / quota AS weight",
        )
    )
    bucket_window = Window.partitionBy("month_start", "band").orderBy(
        "ticket", "ledger_id"
    )
    return (
        hashed_rows.join(
            broadcast(monthly_cutoffs),
            expr("month_start <=> month AND band <= last_band"),
        )
        .withColumn("place", row_number().over(bucket_window))
        .filter("band < last_band OR place <= left_over")
        .select("ledger_id", "month_start", "work_order_id", "hours", "weight")
    )
