"""Geocode inspections with missing coordinates, using one geocoder lookup per distinct address."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.functions.places import address_key, has_missing_coordinates
from platewatch.operators.enrichment import fill_coordinates, geocoded_points
from platewatch.schemas import PRIMARY_KEY
from platewatch.sources.geocoder import Geocoder, RecordedGeocoder, fetch_geocodes
from platewatch.sources.remote import RequestPolicy
from platewatch.sources.stored import StoredTable
from platewatch.sources.tables import empty_table, read_published, read_table
from platewatch.sources.workspace import checkpoint, work_folder

UNANSWERED_STATUSES = ("never_asked", "error")
UNRESOLVED_STATUSES = (*UNANSWERED_STATUSES, "no_match")
GEOCODER_POLICY = RequestPolicy(attempts=3)


def _geocode_status() -> Column:
    return (
        F.when(F.isnull("features"), "error")
        .when(F.size("features") == 0, "no_match")
        .otherwise("resolved")
    )


def find_unresolved_addresses(inspections: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Return each unresolved address with its ``status`` and the count and latest date of its pending inspections."""
    pending_addresses = (
        inspections.where(has_missing_coordinates() & F.isnotnull("address"))
        .groupBy(address_key().alias("address_key"))
        .agg(
            F.count("*").alias("inspections"),
            F.max("inspection_date").alias("last_date"),
        )
    )
    cached_statuses = geocodes.select("address_key", _geocode_status().alias("status"))
    with_status = pending_addresses.join(cached_statuses, "address_key", "left").fillna(
        "never_asked", ["status"]
    )
    return with_status.where(F.col("status") != "resolved").select(
        "address_key", "status", "inspections", "last_date"
    )


def geocode_unresolved(
    inspections: DataFrame,
    geocode_cache: StoredTable,
    geocoder: Geocoder,
    policy: RequestPolicy = GEOCODER_POLICY,
    statuses: Sequence[str] = UNRESOLVED_STATUSES,
) -> DataFrame:
    """Geocode each unresolved address whose status is in ``statuses`` and upsert the responses into the cache.

    Returns one row per requested address with its ``previous_status``, pending ``inspections``, ``attempts``, new
    ``status`` and coordinates. A failed request never overwrites a cached response. The first run creates the table.
    """
    cached_geocodes = (
        geocode_cache.read()
        if geocode_cache.exists()
        else geocode_cache.replace(empty_table(geocode_cache.spark, "address_geocodes"))
    )
    worklist = checkpoint(
        find_unresolved_addresses(inspections, cached_geocodes).where(
            F.col("status").isin(list(statuses))
        )
    )
    responses = fetch_geocodes(worklist, geocoder, policy)
    failed = responses.where(F.isnull("features"))
    succeeded = responses.where(F.isnotnull("features"))
    updates = succeeded.unionByName(
        failed.join(cached_geocodes, "address_key", "left_anti")
    )
    geocode_cache.upsert(updates, "address_key")
    return (
        worklist.select(
            "address_key", F.col("status").alias("previous_status"), "inspections"
        )
        .join(
            responses.select(
                "address_key", "attempts", _geocode_status().alias("status")
            ),
            "address_key",
        )
        .join(
            geocoded_points(responses).select("address_key", "geocoded.*"),
            "address_key",
            "left",
        )
    )


def geocode_missing_coordinates(
    inspections: DataFrame,
    geocode_cache: StoredTable,
    geocoder: Geocoder,
    policy: RequestPolicy = GEOCODER_POLICY,
) -> DataFrame:
    """Fill in missing coordinates, calling the geocoder only for addresses without a valid cached response.

    ``inspections`` is read more than once, so callers should materialize it first.
    """
    geocode_unresolved(
        inspections, geocode_cache, geocoder, policy, UNANSWERED_STATUSES
    )
    return fill_coordinates(inspections, geocode_cache.read()).select(
        *inspections.columns
    )


def backfill_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates of every published inspection, backfilled from cached geocodes if either is missing.

    ``coordinate_source`` is ``own``, ``geocoded`` or ``missing``. Latitude and longitude always come from the same
    source.
    """
    backfilled = fill_coordinates(
        read_published(spark, data_dir), read_table(spark, data_dir, "address_geocodes")
    )
    return backfilled.select(PRIMARY_KEY, "latitude", "longitude", "coordinate_source")


def geocode_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct addresses that still need geocoding.

    ``status`` is ``never_asked`` or the outcome of an earlier request (``error`` or ``no_match``). Use the number of
    pending inspections to prioritize paid requests.
    """
    return find_unresolved_addresses(
        read_published(spark, data_dir), read_table(spark, data_dir, "address_geocodes")
    )


def read_recorded_geocoder(spark: SparkSession, data_dir: str) -> RecordedGeocoder:
    """Return a geocoder that replays the responses recorded in ``data_dir``."""
    return RecordedGeocoder(read_table(spark, data_dir, "geocoder_attempts"))


def geocode_with_live_service(
    spark: SparkSession,
    data_dir: str,
    geocoder: Geocoder | None = None,
    policy: RequestPolicy = GEOCODER_POLICY,
) -> DataFrame:
    """Geocode each unresolved address once and upsert the responses into a stored copy of the geocode cache.

    Returns one row per requested address, with its previous and new status, attempt count and coordinates. If
    ``geocoder`` is omitted, the responses recorded in ``data_dir`` are replayed.
    """
    geocode_cache = StoredTable(spark, work_folder(spark, "geocodes"))
    geocode_cache.replace(read_table(spark, data_dir, "address_geocodes"))
    geocoder = geocoder or read_recorded_geocoder(spark, data_dir)
    return geocode_unresolved(
        read_published(spark, data_dir), geocode_cache, geocoder, policy
    )
