"""Full refresh pipeline: download the feeds, clean the records and overwrite the published table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.functions.labels import first_matching_label
from platewatch.operators.constraints import length_rules
from platewatch.plans.cleaning import CleaningRules, clean, read_cleaning_lookups
from platewatch.plans.extract import (
    INCOMPLETE_STATES,
    RECORDED_PAGE_SIZE,
    download,
    read_recorded_feeds,
)
from platewatch.plans.geocoding import GEOCODER_POLICY, geocode_missing_coordinates
from platewatch.sources.feeds import PageSource
from platewatch.sources.geocoder import Geocoder
from platewatch.sources.landing import LandingZone
from platewatch.sources.remote import RequestPolicy
from platewatch.sources.stored import StoredTable
from platewatch.sources.workspace import materialize, work_folder

FEED_ORDER = ("feed_id", "position")


class IncompleteDownloadError(RuntimeError):
    """Raised when a feed ends on a failed or missing page and the caller requires complete feeds."""


def refresh(
    source: PageSource,
    vocabulary: DataFrame,
    geocodes: DataFrame,
    output: str,
    page_size: int,
    rules: CleaningRules = CleaningRules(),
    *,
    fresh_start: bool = False,
    reopen: bool = False,
    require_complete: bool = False,
    geocoder: Geocoder | None = None,
    geocoder_policy: RequestPolicy = GEOCODER_POLICY,
) -> DataFrame:
    """Run extract, clean and load under ``output``, and return the new table.

    Writes the ``landing`` files with each feed's status, a ``quarantine`` of rows that exceed length limits
    and the ``inspections`` table. A failed stage aborts the run before the table changes, and the next run
    resumes from the landed pages. With ``require_complete``, an incomplete feed counts as such a failure.

    If given, ``geocoder`` is queried for addresses that ``geocodes`` cannot resolve. Its results are cached in the
    ``geocodes`` table under ``output``, so that later runs do not repeat the requests.
    """
    spark = vocabulary.sparkSession
    landing = LandingZone(spark, f"{output}/landing")
    feed_status = download(
        source, landing, page_size, fresh_start=fresh_start, reopen=reopen
    )
    if (
        require_complete
        and not feed_status.where(F.col("state").isin(*INCOMPLETE_STATES)).isEmpty()
    ):
        raise IncompleteDownloadError(
            f"Some feeds broke off; see {landing.status.folder.root}"
        )

    # Cleaning scans a few columns several times, so materialize to avoid reparsing all the JSON on each pass.
    cleaned = clean(
        materialize(landing.records()), vocabulary, geocodes, rules, FEED_ORDER
    )
    if geocoder:
        cleaned = geocode_missing_coordinates(
            materialize(cleaned),
            StoredTable(spark, f"{output}/geocodes"),
            geocoder,
            geocoder_policy,
        )
    table, quarantine = (
        StoredTable(spark, f"{output}/{name}") for name in ("inspections", "quarantine")
    )
    return table.replace_checked(
        cleaned.withColumn("reason", first_matching_label(length_rules())), quarantine
    )


def refresh_inspections(
    spark: SparkSession, data_dir: str, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Refresh a published table from the recorded feeds, and return it.

    Runs extract, clean and load end to end. Records are deduplicated across all feeds, ordered by feed and
    position, and rows that exceed length limits are quarantined.
    """
    source = read_recorded_feeds(spark, data_dir)
    output = work_folder(spark, "refresh")
    return refresh(
        source,
        *read_cleaning_lookups(spark, data_dir),
        output,
        RECORDED_PAGE_SIZE,
        rules,
    )
