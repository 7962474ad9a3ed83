"""Filter landed pages by run, deduplicate their fetches, and explode them into records."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, xxhash64

from hourbridge.feeds.specs import ID_FIELD, FeedSpec
from hourbridge.feeds.xml_reader import ColumnExtractor, parse_page
from hourbridge.functions import expand_struct_once
from hourbridge.operators.keyed import latest_per_key
from hourbridge.operators.sizing import get_broadcast_threshold, repartition_if_small
from hourbridge.session import limit_arrow_batch_size

LISTING_KEY = ["run_date", "feed", "listing_id"]
PAGE_KEY = [*LISTING_KEY, "page_offset"]
BYTES_PER_BITMAP_WORD = 16

Transform = Callable[[DataFrame], DataFrame]


def get_run_dates(pages: DataFrame) -> list[date]:
    """Return all landed run dates, oldest first. There is at most one run per day."""
    return sorted(row.run_date for row in pages.select("run_date").distinct().collect())


def get_latest_run_date(pages: DataFrame) -> date | None:
    """Return the latest run date across all feeds, or None if nothing has landed."""
    return pages.agg(F.max("run_date")).first()[0]


def filter_by_run(pages: DataFrame, run_date: date | None) -> DataFrame:
    return pages.filter(col("run_date") == lit(run_date))


def filter_latest_run(pages: DataFrame, *specs: FeedSpec) -> DataFrame:
    """Return the given feeds' pages from the latest run of any feed. A literal date lets the scan prune other runs."""
    return filter_by_feeds(filter_by_run(pages, get_latest_run_date(pages)), *specs)


def filter_by_feeds(df: DataFrame, *specs: FeedSpec) -> DataFrame:
    return df.filter(col("feed").isin([spec.name for spec in specs]))


def check_fetches(pages: DataFrame) -> DataFrame:
    """Validate each fetch's body, setting total_count if it is parseable and ``problem`` otherwise."""
    return _parse_pages(pages, [])


def parse_fetches(pages: DataFrame, picks: Sequence[ColumnExtractor]) -> DataFrame:
    """Parse each fetch, adding problem, total_count and records. Each record holds the raw id and ``picks`` columns."""
    return _parse_pages(pages, [ColumnExtractor(ID_FIELD.name, ID_FIELD.read), *picks])


def _parse_pages(pages: DataFrame, picks: Sequence[ColumnExtractor]) -> DataFrame:
    limit_arrow_batch_size(pages.sparkSession)
    return repartition_if_small(pages).select(
        "*", expand_struct_once(parse_page(picks))
    )


class DuplicatePageFilter:
    """Detects ``pages`` that landed more than once, using only the key columns.

    Duplicates are tracked in a bitmap of hashed page keys that stays within the broadcast threshold
    regardless of their number. A false positive is shuffled unnecessarily but does not affect the result.
    """

    def __init__(self, pages: DataFrame) -> None:
        self._bits = 64 * (
            max(get_broadcast_threshold(pages.sparkSession), 0) // BYTES_PER_BITMAP_WORD
        )
        self._bitmap = None
        if self._bits:
            duplicates = (
                pages.groupBy(xxhash64(*PAGE_KEY).alias("page"))
                .count()
                .filter("count > 1")
            )
            word_index, mask = self._place("page")
            if len(
                words := duplicates.groupBy(word_index.alias("_word"))
                .agg(bit_or(mask).alias("_bits"))
                .toArrow()
            ):
                self._bitmap = broadcast(
                    pages.sparkSession.createDataFrame(
                        words, "_word bigint, _bits bigint"
                    )
                )

    def choose(
        self, pages: DataFrame, parse: Transform, deduplicate: Transform
    ) -> DataFrame:
        """Compute ``deduplicate(parse(pages))`` for any subset of the pages, avoiding the shuffle for unique pages."""
        if self._bitmap is None:
            return parse(pages) if self._bits else deduplicate(parse(pages))
        word_index, mask = self._place(f"xxhash64({', '.join(PAGE_KEY)})")
        is_bit_set = (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0)
        unique_pages, candidates = (
            pages.join(self._bitmap, is_bit_set, how)
            for how in ("left_anti", "left_semi")
        )
        return parse(unique_pages).unionByName(deduplicate(parse(candidates)))

    def _place(self, page_hash: str) -> tuple[Column, Column]:
        return expr(f"pmod({page_hash}, {self._bits}) >> 6"), expr(
            f"1L << int({page_hash} & 63)"
        )


def counted_fetches(pages: DataFrame, picks: Sequence[ColumnExtractor]) -> DataFrame:
    """Like `parse_fetches`, but drop bodies and keep each page's latest parseable fetch plus one row per failed fetch."""

    def parse(df: DataFrame) -> DataFrame:
        return parse_fetches(df, picks).select(
            *PAGE_KEY, "fetch_id", "problem", "total_count", "records"
        )

    def deduplicate(fetches: DataFrame) -> DataFrame:
        keyed_fetches = fetches.selectExpr(
            "*", "IF(problem IS NULL, NULL, fetch_id) AS _failed_fetch"
        )
        return latest_per_key(
            keyed_fetches, [*PAGE_KEY, "_failed_fetch"], ["fetch_id"]
        ).drop("_failed_fetch")

    return DuplicatePageFilter(pages).choose(pages, parse, deduplicate)


def summarize_page_fetches(fetches: DataFrame) -> DataFrame:
    """Return each page's fetch and failure counts, latest fetched_at, and total_count of its latest parseable fetch."""
    distinct_fetches = fetches.select(
        *PAGE_KEY, "fetch_id", "fetched_at", "total_count"
    ).distinct()
    return distinct_fetches.groupBy(*PAGE_KEY).agg(
        expr("count(*) AS fetches"),
        expr("count_if(total_count IS NULL) AS failed_fetches"),
        expr("max(fetched_at) AS fetched_at"),
        expr(
            "max_by(total_count, fetch_id) FILTER (WHERE total_count IS NOT NULL) AS total_count"
        ),
    )


def explode_records(fetches: DataFrame) -> DataFrame:
    """Return one row per record with its position. A page without records yields one row with both set to null."""
    page_columns = [*PAGE_KEY, "fetch_id", "problem", "total_count"]
    return fetches.selectExpr(
        *page_columns, "posexplode_outer(records) AS (position, record)"
    )
