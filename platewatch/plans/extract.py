"""The extract job: download paginated feeds into a landing zone, resuming where the previous run stopped."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.operators.lookups import join_on_row_key
from platewatch.sources.feeds import (
    PAGE_KEY,
    PageSource,
    RecordedPageSource,
    build_page_requests,
    resolve_page_responses,
)
from platewatch.sources.landing import LandingZone
from platewatch.sources.tables import read_table
from platewatch.sources.workspace import checkpoint, materialize, work_folder

# Page size used when recording the ``feed_pages`` table.
RECORDED_PAGE_SIZE = 10
INCOMPLETE_STATES = ("failed_page", "missing_page")

_MAX_PAGES_AHEAD = 4096
_ATTEMPT_KEY = [*PAGE_KEY, "response_id"]
_log = logging.getLogger(__name__)


def download(
    source: PageSource,
    landing: LandingZone,
    page_size: int,
    *,
    max_records: int | None = None,
    fresh_start: bool = False,
    reopen: bool = False,
) -> DataFrame:
    """Download each feed from its current offset (its landed record count) to its first short, failed or missing page.

    Returns one row per ``feed_id`` with the ``added`` and ``landed`` record counts and the final ``state``:
    ``finished``, ``capped``, ``failed_page`` (no valid response) or ``missing_page`` (no response). This report
    is also stored in the landing zone's ``status`` table.

    Feed lengths are not known in advance, so pages are fetched in parallel, in batches that double in size.
    Each batch is written atomically. ``max_records`` is checked at page boundaries, so it can be exceeded.
    Finished feeds are skipped unless ``reopen`` is set, and ``fresh_start`` archives all previously landed pages.
    """
    if page_size < 1:
        raise ValueError(f"The page size must be at least 1, not {page_size}")
    if fresh_start:
        landing.start_afresh()
    landed_count = F.coalesce("landed", F.lit(0))
    initial_state = F.when(F.col("finished") & F.lit(not reopen), "finished").otherwise(
        "open"
    )
    feeds = checkpoint(
        source.feeds()
        .join(landing.progress(), "feed_id", "left")
        .select(
            "feed_id",
            "expected_pages",
            landed_count.alias("resumed_at"),
            landed_count.alias("landed"),
            initial_state.alias("state"),
        )
    )
    pages_ahead = 1
    while "open" in (state_counts := dict(feeds.groupBy("state").count().collect())):
        page_count = _pages_to_request(page_size, pages_ahead, max_records).alias(
            "pages"
        )
        batch = feeds.where(F.col("state") == "open").select(
            "feed_id", F.col("landed").alias("first_offset"), page_count
        )
        responses = source.fetch(batch, page_size)
        # Resolve pages without their bodies, which are written directly from the responses to the landing zone.
        resolved_pages = resolve_page_responses(responses, page_size).hint("merge")
        pages = checkpoint(
            build_page_requests(batch, page_size).join(resolved_pages, PAGE_KEY, "left")
        )
        feeds = materialize(_advance_offsets(feeds, pages, page_size, max_records))
        pages_with_end_offset = pages.join(feeds.select("feed_id", "landed"), "feed_id")
        pages_to_write = pages_with_end_offset.where(
            F.col("page_offset") + F.col("record_count") <= F.col("landed")
        )
        landing.append(
            join_on_row_key(
                responses,
                pages_to_write.select(*_ATTEMPT_KEY, "record_count"),
                *_ATTEMPT_KEY,
            ),
            page_size,
        )
        pages_ahead = min(2 * pages_ahead, _MAX_PAGES_AHEAD)

    for state in sorted(state_counts.keys() & INCOMPLETE_STATES):
        _log.warning(
            "%d of %d feeds ended on a %s",
            state_counts[state],
            sum(state_counts.values()),
            state.replace("_", " "),
        )
    added_count = F.col("landed") - F.col("resumed_at")
    return landing.status.replace(
        feeds.select("feed_id", added_count.alias("added"), "landed", "state")
    )


def _pages_to_request(
    page_size: int, pages_ahead: int, max_records: int | None
) -> Column:
    """Return a feed's next page count: at least one, and enough to pass its expected end unless capped."""
    page_count = F.greatest(
        F.col("expected_pages") + 1 - F.floor(F.col("landed") / page_size),
        F.lit(pages_ahead),
    )
    if max_records is None:
        return page_count
    return F.least(
        page_count,
        F.greatest(F.ceil((max_records - F.col("landed")) / page_size), F.lit(1)),
    )


def _advance_offsets(
    feeds: DataFrame, pages: DataFrame, page_size: int, max_records: int | None
) -> DataFrame:
    """Advance each feed's offset to the end of its first non-full page, or to the end of the batch if all are full."""
    end_offset = F.col("page_offset") + F.coalesce("record_count", F.lit(0))
    terminal_state = (
        F.when(F.isnull("attempts"), "missing_page")
        .when(F.isnull("record_count"), "failed_page")
        .when(F.col("record_count") < page_size, "finished")
    )
    stop_point = F.when(
        terminal_state.isNotNull(),
        F.struct(end_offset.alias("landed"), terminal_state.alias("state")),
    )
    batch_progress = pages.groupBy("feed_id").agg(
        F.min(stop_point).alias("stop"), F.max(end_offset).alias("wave_end")
    )
    capped_state = F.when(F.col("wave_end") >= F.lit(max_records), "capped")
    updated_columns = {
        "landed": F.coalesce("stop.landed", "wave_end", "landed"),
        "state": F.coalesce("stop.state", capped_state, "state"),
    }
    return (
        feeds.join(batch_progress, "feed_id", "left")
        .withColumns(updated_columns)
        .select(*feeds.columns)
    )


def read_recorded_feeds(spark: SparkSession, data_dir: str) -> RecordedPageSource:
    """Return a page source that replays the feed responses recorded in ``data_dir``."""
    return RecordedPageSource(read_table(spark, data_dir, "feed_pages"))


def extract_paged_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download every feed in full and return the landed records with their position in the feed.

    Pagination stops at the first page that is short or has no valid response. Returns one row per record, including
    duplicates, with the source fields unmodified. Incomplete feeds are logged and recorded in the landing zone's
    status table.
    """
    landing = LandingZone(spark, work_folder(spark, "landing"))
    download(read_recorded_feeds(spark, data_dir), landing, RECORDED_PAGE_SIZE)
    return landing.records()


def feed_download_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download every feed and report its record count and final state.

    Returns one row per feed. A feed in any state other than ``finished`` is incomplete and is retried by the next
    download.
    """
    landing = LandingZone(spark, work_folder(spark, "landing"))
    return download(
        read_recorded_feeds(spark, data_dir), landing, RECORDED_PAGE_SIZE
    ).drop("added")


def extract_resume_after_stop(
    spark: SparkSession, data_dir: str, first_run_cap: int = 15
) -> DataFrame:
    """Run a capped download followed by two uncapped downloads, and report the records each run added per feed.

    Returns one row per feed. Each run resumes from the offsets in the landing zone, so the three runs together land
    the same records as one uninterrupted run, and the third adds nothing.
    """
    source = read_recorded_feeds(spark, data_dir)
    landing = LandingZone(spark, work_folder(spark, "landing"))
    first_run = download(source, landing, RECORDED_PAGE_SIZE, max_records=first_run_cap)
    second_run = download(source, landing, RECORDED_PAGE_SIZE)
    third_run = download(source, landing, RECORDED_PAGE_SIZE)
    record_counts = (
        landing.records()
        .groupBy("feed_id")
        .agg(
            F.count("*").alias("landed"),
            F.count_distinct("inspection_id").alias("distinct_ids"),
        )
    )
    return (
        first_run.select("feed_id", F.col("added").alias("first_run"))
        .join(
            second_run.select("feed_id", F.col("added").alias("second_run")), "feed_id"
        )
        .join(
            third_run.select("feed_id", F.col("added").alias("third_run"), "state"),
            "feed_id",
        )
        .join(record_counts, "feed_id", "left")
        .fillna(0, ["landed", "distinct_ids"])
        .withColumn("finished", F.col("state") == "finished")
        .drop("state")
    )
