"""Sources for paginated JSON feeds: live HTTP endpoints or a table of recorded responses."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.functions.json_pages import record_count
from platewatch.operators.lookups import join_lookup
from platewatch.sources.remote import RateLimiter, RequestPolicy, http_get
from platewatch.sources.workspace import materialize

PAGE_KEY = ["feed_id", "page_offset"]

_REQUESTS_PER_CHUNK = 100_000
_RESPONSE_SCHEMA = pa.schema(
    {
        "feed_id": pa.int64(),
        "page_offset": pa.int64(),
        "response_id": pa.int64(),
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)
_RESPONSE_DDL = "feed_id bigint, page_offset bigint, response_id bigint, http_status int, body string"


class PageSource(Protocol):
    """Interface for sources that support limit/offset pagination."""

    def feeds(self) -> DataFrame:
        """Return an ``expected_pages`` estimate per ``feed_id``. An inaccurate estimate only affects performance."""

    def fetch(self, page_ranges_df: DataFrame, limit: int) -> DataFrame:
        """Fetch ``pages`` pages per ``feed_id``, starting at ``first_offset``, and return one persisted row per attempt.

        Each row has ``feed_id``, ``page_offset``, ``response_id``, ``http_status`` and ``body``.
        """


def build_page_requests(page_ranges_df: DataFrame, limit: int) -> DataFrame:
    """Expand page ranges into ``feed_id`` and ``page_offset`` rows. Long ranges are chunked across tasks."""
    last_page = F.col("pages") - 1
    chunks_df = page_ranges_df.withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), last_page, F.lit(_REQUESTS_PER_CHUNK)))
    )
    page_index = F.explode(
        F.sequence(
            "chunk", F.least(F.col("chunk") + _REQUESTS_PER_CHUNK - 1, last_page)
        )
    )
    pages_df = chunks_df.repartition(
        page_ranges_df.sparkSession.sparkContext.defaultParallelism
    ).withColumn("page", page_index)
    return pages_df.select(
        "feed_id", (F.col("first_offset") + F.col("page") * limit).alias("page_offset")
    )


class RecordedPageSource:
    """Replays a table of recorded responses, which must have been recorded with the same page limit."""

    def __init__(self, responses: DataFrame):
        self.responses = responses

    def feeds(self) -> DataFrame:
        return self.responses.groupBy("feed_id").agg(
            F.count("*").alias("expected_pages")
        )

    def fetch(self, page_ranges_df: DataFrame, limit: int) -> DataFrame:
        is_requested = (F.col("page_offset") - F.col("first_offset")).between(
            0, (F.col("pages") - 1) * limit
        )
        joined_df = join_lookup(
            self.responses, page_ranges_df, ["feed_id"], "inner", spread=["response_id"]
        )
        return joined_df.where(is_requested).select(*_RESPONSE_SCHEMA.names)


class HttpPages:
    """Fetches pages on the executors from endpoints that accept ``$limit`` and ``$offset``.

    ``endpoints`` has ``feed_id`` and ``url`` columns. Offset pagination requires a stable sort order, so the URL
    should specify one. Pass a custom ``get`` to change how requests are sent, for example to add credentials.
    """

    def __init__(
        self,
        endpoints: DataFrame,
        policy: RequestPolicy = RequestPolicy(),
        get: Callable[[str], tuple[int | None, str | None]] = http_get,
    ):
        self.endpoints = endpoints
        self.policy = policy
        self.get = get

    def feeds(self) -> DataFrame:
        return self.endpoints.select("feed_id", F.lit(0).alias("expected_pages"))

    def fetch(self, page_ranges_df: DataFrame, limit: int) -> DataFrame:
        policy, get = self.policy, self.get

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rate_limiter = RateLimiter(policy)
            stopped_feed_id = None
            for request in (
                request for batch in batches for request in batch.to_pylist()
            ):
                if request["feed_id"] == stopped_feed_id:
                    continue
                for attempt in rate_limiter.attempts():
                    status, body = get(request["url"])
                    response = {
                        **request,
                        "response_id": attempt,
                        "http_status": status,
                        "body": body,
                    }
                    yield pa.RecordBatch.from_pylist([response], _RESPONSE_SCHEMA)
                    num_records = _array_size(body) if status == 200 else None
                    if num_records is not None or not _is_retryable(status):
                        break
                # Each task fetches in offset order, and pages after a short or failed one would not be landed.
                if num_records != limit:
                    stopped_feed_id = request["feed_id"]

        query_separator = F.when(F.col("url").contains("?"), "&").otherwise("?")
        url = F.concat(
            "url", query_separator, F.lit(f"$limit={limit}&$offset="), "page_offset"
        )
        requests_df = join_lookup(
            build_page_requests(page_ranges_df, limit),
            self.endpoints,
            ["feed_id"],
            "inner",
        )
        partitioned_df = (
            requests_df.select(*PAGE_KEY, url.alias("url"))
            .repartition(policy.tasks)
            .sortWithinPartitions(*PAGE_KEY)
        )
        # Repeating a request may return a different response, so materialize before any downstream use.
        return materialize(partitioned_df.mapInArrow(fetch_partition, _RESPONSE_DDL))


def _array_size(body: str | None) -> int | None:
    try:
        page = json.loads(body or "")
    except ValueError:
        return None
    return len(page) if isinstance(page, list) else None


def _is_retryable(status: int | None) -> bool:
    """Return whether a failure may be transient: a timeout, a malformed body, throttling or a server error."""
    return status in (None, 200, 408, 429) or status >= 500


def resolve_page_responses(
    responses_df: DataFrame, page_size: int, *passthrough_columns: str
) -> DataFrame:
    """Return one row per page, with its ``attempts``, ``failed_attempts`` and first valid response.

    A response is valid if it contains a complete array of at most ``page_size`` objects. ``response_id``,
    ``record_count`` and the ``passthrough_columns`` are null for pages with no valid response.
    """
    is_valid = F.col("record_count") <= page_size
    first_valid_response = F.min_by(
        F.struct("response_id", "record_count", *passthrough_columns),
        F.when(is_valid, F.col("response_id")),
    )
    return (
        responses_df.withColumn("record_count", record_count())
        .groupBy(*PAGE_KEY)
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(is_valid).alias("usable"),
            first_valid_response.alias("answer"),
        )
        .select(
            *PAGE_KEY,
            "attempts",
            (F.col("attempts") - F.col("usable")).alias("failed_attempts"),
            "answer.*",
        )
    )
