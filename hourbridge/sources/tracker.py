"""Page sources that call the tracker's HTTP API or replay its recorded responses.

A source takes a DataFrame of requests, with the page key and a ``resource`` such as
``users.xml?limit=100&offset=0``, and returns the page key with ``body``, which is null if the request failed.
"""

from __future__ import annotations

import logging
import sys
import time
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, partial
from http.client import HTTPException
from typing import Protocol
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import StringType, StructField, StructType

from hourbridge.feeds.pages import (
    LISTING_KEY,
    PAGE_KEY,
    DuplicatePageFilter,
    check_fetches,
)
from hourbridge.feeds.specs import PAGE_SIZE
from hourbridge.feeds.xml_reader import get_page_error
from hourbridge.operators.joins import skew_join
from hourbridge.operators.keyed import latest_per_key
from hourbridge.operators.sizing import fits_broadcast
from hourbridge.sources.storage import stage

# Serialize this module with task closures so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGES_PER_BATCH = 100


class PageSource(Protocol):
    def answer(self, requests_df: DataFrame) -> DataFrame: ...


@dataclass(frozen=True)
class HttpSource:
    """Fetches pages from the live tracker using ``max_requests`` tasks, each sending requests sequentially."""

    endpoint: str
    access_key: str = field(default="", repr=False)
    max_requests: int = 8
    attempts: int = 3
    backoff_seconds: float = 1.0
    timeout_seconds: float = 60.0

    def answer(self, requests_df: DataFrame) -> DataFrame:
        response_schema = StructType(
            [*requests_df.schema, StructField("body", StringType())]
        )
        return requests_df.repartition(self.max_requests, *PAGE_KEY).mapInArrow(
            self._answer_batches, response_schema
        )

    def download(self, url: str) -> str:
        """Return the response body. Override to use a different transport or authentication method."""
        with urlopen(url, timeout=self.timeout_seconds) as response:
            return response.read().decode(
                response.headers.get_content_charset() or "utf-8"
            )

    def fetch(self, resource: str) -> str | None:
        """Fetch a page with retries, returning None if all attempts fail. A truncated or error body is a failure."""
        auth_param = urlencode({"key": self.access_key})
        for attempt in range(self.attempts):
            time.sleep(self.backoff_seconds * (2**attempt - 1))
            try:
                body = self.download(
                    f"{self.endpoint.rstrip('/')}/{resource}&{auth_param}"
                )
            except (OSError, HTTPException, ValueError, LookupError) as error:
                # Do not log the exception message: it may contain the URL, including the access key.
                reason = getattr(error, "code", type(error).__name__)
            else:
                if not (reason := get_page_error(body)):
                    # Redact the access key, since the response body may also contain the URL.
                    return (
                        body.replace(auth_param, "key=hidden")
                        if self.access_key
                        else body
                    )
            logging.getLogger(__name__).warning(
                "request for %s failed: %s", resource, reason
            )
        return None

    def _answer_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PAGES_PER_BATCH):
                requests = batch.slice(start, PAGES_PER_BATCH)
                bodies = [
                    self.fetch(resource)
                    for resource in requests["resource"].to_pylist()
                ]
                yield requests.append_column("body", pa.array(bodies, pa.string()))


@dataclass(frozen=True)
class RecordedSource:
    """Replays the latest readable response body recorded in ``pages`` for each request."""

    pages: DataFrame

    def answer(self, requests_df: DataFrame) -> DataFrame:
        requests_df = requests_df.select(*PAGE_KEY)

        def validate_pages(pages_df: DataFrame) -> DataFrame:
            return check_fetches(pages_df).selectExpr(
                *PAGE_KEY,
                "IF(problem IS NULL, body, NULL) AS body",
                "problem IS NULL AS readable",
                "fetch_id",
            )

        get_latest_readable = partial(
            latest_per_key, keys=PAGE_KEY, order=["readable", "fetch_id"]
        )
        responses_df = self._repeats.choose(
            self._requested(requests_df), validate_pages, get_latest_readable
        ).select(*PAGE_KEY, "body")
        unmatched_df = requests_df.join(
            self.pages.select(*PAGE_KEY), PAGE_KEY, "left_anti"
        )
        return responses_df.unionByName(unmatched_df, allowMissingColumns=True)

    @cached_property
    def _repeats(self) -> DuplicatePageFilter:
        return DuplicatePageFilter(self.pages)

    def _requested(self, requests_df: DataFrame) -> DataFrame:
        """Filter the recording to the requested pages, without shuffling response bodies where possible.

        When the requests are too large to broadcast, they usually cover a contiguous offset range, which
        reduces to one row per listing. Only listings requested with gaps need a join on the page key.
        """
        if fits_broadcast(requests_df):
            return self.pages.join(broadcast(requests_df), PAGE_KEY, "left_semi")
        range_aggs = (
            "min(page_offset) AS first",
            "max(page_offset) AS last",
            "count(*) AS wanted",
        )
        offset_ranges_df = stage(
            requests_df.groupBy(*LISTING_KEY).agg(*map(expr, range_aggs))
        )
        in_range_df = skew_join(
            self.pages, offset_ranges_df, LISTING_KEY, spread_by="page_offset"
        ).filter(
            f"page_offset BETWEEN first AND last AND page_offset % {PAGE_SIZE} = 0"
        )
        is_contiguous = f"last - first = (wanted - 1) * {PAGE_SIZE}"
        if offset_ranges_df.filter(f"NOT {is_contiguous}").isEmpty():
            return in_range_df
        return in_range_df.filter(is_contiguous).unionByName(
            in_range_df.filter(f"NOT {is_contiguous}").join(
                requests_df, PAGE_KEY, "left_semi"
            )
        )
