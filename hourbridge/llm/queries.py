"""Queries that run each operator on a full table in a data directory, replacing large outputs with digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from hourbridge.llm.bpe import encode_documents
from hourbridge.llm.decontamination import find_contamination
from hourbridge.llm.near_dedup import near_duplicate_groups
from hourbridge.llm.phrase_dedup import remove_recurring_words
from hourbridge.llm.quality import (
    classify_documents,
    fit_ranker,
    preferences_from_labels,
)
from hourbridge.llm.quality_rules import BASE_RULES, apply_rules
from hourbridge.llm.secret_scan import PATTERN_KINDS, find_secrets
from hourbridge.llm.suffix_dedup import remove_repeated_bytes
from hourbridge.llm.token_files import read_token_files, write_token_files
from hourbridge.llm.warc import read_warc, write_warc
from hourbridge.sources.storage import resolve_output_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the holdout set: the third of doc_ids whose labels are excluded from training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~held_out())
        .selectExpr("doc_id", "quality AS label")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ranker on the training labels and return each document's quality score and predicted label."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_training_labels(spark, data_dir)
    scored_df = classify_documents(
        docs, fit_ranker(docs, preferences_from_labels(docs, labels)), labels=labels
    )
    predicted = col("accepted").cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, "strength"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as kind:start:end, with counts and a digest of the plain regex matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return encode_documents(
        read_table(spark, data_dir, "documents"), decode=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first occurrence, and return removal stats per document."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def recurring_words_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of repeated 35-word sequences and return removal stats per document."""
    cleaned_df = remove_recurring_words(
        read_table(spark, data_dir, "documents"), min_words=35
    )
    return cleaned_df.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept, 256) AS kept_sha256"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at 85% similarity over five-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), percent=85)


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC, read them back and return the record metadata."""
    path = resolve_output_folder(spark, out_dir).path
    write_warc(read_table(spark, data_dir, "pages"), path)
    return read_warc(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents as token files, read them back and return each one's offset, token count and checksum."""
    path = resolve_output_folder(spark, out_dir).path
    write_token_files(read_table(spark, data_dir, "documents"), path, end_id=0)
    documents = read_token_files(spark, path, as_bytes=True)
    return documents.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-grams from the benchmark, and summarize the matching items."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark, min_words=10).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "longest_match",
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and the default rules it violates."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base_failed = arrays_overlap(
        "failed", lit([rule.name for rule in BASE_RULES])
    ).alias("base_failed")
    results_df = apply_rules(read_table(spark, data_dir, "documents"), counts=counts)
    return results_df.select(
        "doc_id",
        *counts,
        base_failed,
        "kept",
        array_join("failed", ",").alias("failed_rules"),
    )


def summarize_periodic_runs(runs_df: DataFrame) -> DataFrame:
    """Summarize each `hourbridge.llm.periodic_runs` row: first longest run, and digests of runs and collapsed text."""
    longest = "try_element_at(runs, int(nullif(array_position(runs.length, array_max(runs.length)), 0))) AS longest"
    lines = r"transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n'))"
    return runs_df.selectExpr("*", longest).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "longest.*",
        "1000 * longest.length DIV longest.period AS exponent_milli",
        f"sha2(concat_ws('', {lines}), 256) AS runs_sha256",
        r"sha2(trim(regexp_replace(collapsed, '\\s+', ' ')), 256) AS collapsed_sha256",
    )
