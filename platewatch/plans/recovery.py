"""Recover missing licenses in raw records by matching published inspections on address, name and nearest date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.functions.parsing import parse_integer, parse_timestamp_day
from platewatch.functions.text import loose_name_key, null_if_empty
from platewatch.operators.fuzzy import DEFAULT_THRESHOLD, find_all_matches
from platewatch.operators.lookups import join_aggregate
from platewatch.operators.sequences import with_window_columns
from platewatch.plans.licenses import visits
from platewatch.schemas import PRIMARY_KEY
from platewatch.sources.tables import read_published, read_raw
from platewatch.sources.workspace import checkpoint

# Join keys that identify a business in the raw records and in the published table, respectively.
_ASKED = ["address", "text"]
_KNOWN = ["address", "entry"]
_DATE_COLUMN = "inspection_date"


def recover_licenses(
    raw: DataFrame, inspections: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Match each record without a valid license to the nearest-dated inspection with a similar name at its address.

    Avoids a row-level join because of skew: one address may hold a third of both inputs. Distinct names are compared
    once per address, then each lookup date is checked against the previous and next inspection of a matching name.
    """
    unlicensed_records = checkpoint(
        raw.where(F.coalesce(parse_integer("license_"), F.lit(0)) == 0).select(
            "source_seq",
            null_if_empty(loose_name_key("address")).alias("address"),
            null_if_empty(loose_name_key(F.coalesce("aka_name", "dba_name"))).alias(
                "text"
            ),
            parse_timestamp_day(_DATE_COLUMN).alias(_DATE_COLUMN),
        )
    )
    lookup_names = unlicensed_records.select(*_ASKED).dropna().distinct()
    reference = checkpoint(
        _get_first_daily_inspections(
            inspections, lookup_names.select("address").distinct()
        )
    )
    name_matches = checkpoint(
        find_all_matches(
            lookup_names,
            checkpoint(reference.select(*_KNOWN).distinct()),
            ["address"],
            threshold,
        )
    )

    candidates = join_aggregate(
        reference.select(*_KNOWN, "license_").distinct(), name_matches, _KNOWN
    )
    candidate_counts = candidates.groupBy(*_ASKED).agg(
        F.count_distinct("license_").alias("licenses")
    )
    nearest_matches = _match_nearest_date(
        unlicensed_records.select(*_ASKED, _DATE_COLUMN).dropna().distinct(),
        name_matches,
        reference,
    )
    records_with_counts = join_aggregate(
        unlicensed_records, candidate_counts, _ASKED, "left", ["source_seq"]
    )
    return join_aggregate(
        records_with_counts,
        nearest_matches,
        [*_ASKED, _DATE_COLUMN],
        "left",
        ["source_seq"],
    ).select(
        "source_seq",
        F.coalesce("licenses", F.lit(0)).alias("candidate_licenses"),
        *(
            f"match.{name}"
            for name in ("matched_id", "license_", "score", "days_apart")
        ),
    )


def _get_first_daily_inspections(
    inspections: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Return the lowest inspection id per name, license and date at each of the given addresses."""
    key_cols = loose_name_key("address").alias("address"), loose_name_key(
        "dba_name"
    ).alias("entry")
    licensed = visits(inspections.where(F.col("license_") != 0), *key_cols)
    address_matches = join_aggregate(
        licensed, addresses, ["address"], spread=[PRIMARY_KEY]
    )
    return address_matches.groupBy(*_KNOWN, "license_", _DATE_COLUMN).agg(
        F.min(PRIMARY_KEY).alias("matched_id")
    )


def _match_nearest_date(
    lookup_dates: DataFrame, name_matches: DataFrame, reference: DataFrame
) -> DataFrame:
    """Return the nearest-dated ``match`` for each address, name and lookup date, breaking ties by lowest id."""
    lookups = join_aggregate(lookup_dates, name_matches, _ASKED)
    history = reference.groupBy(*_KNOWN, _DATE_COLUMN).agg(
        F.min(F.struct("matched_id", "license_", _DATE_COLUMN)).alias("visit")
    )
    # The empty string sorts each inspection before the lookup rows with the same date.
    timeline = checkpoint(
        lookups.unionByName(
            history.withColumn("text", F.lit("")), allowMissingColumns=True
        )
    )
    visit = F.col("visit")
    windowed = with_window_columns(
        timeline,
        _KNOWN,
        [_DATE_COLUMN, "text"],
        before={"earlier": visit},
        after={"later": visit},
    )
    candidates = windowed.where(visit.isNull()).withColumn(
        "visit", F.explode(F.array_compact(F.array("earlier", "later")))
    )
    days_apart = F.abs(F.datediff(_DATE_COLUMN, visit[_DATE_COLUMN])).alias(
        "days_apart"
    )
    best_match = F.min(
        F.struct(days_apart, "visit.matched_id", "visit.license_", "score")
    )
    return candidates.groupBy(*_ASKED, _DATE_COLUMN).agg(best_match.alias("match"))


def recover_missing_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the likely license of each raw record that cleaning would drop for a missing or zero license.

    Candidates are published inspections at the same address with a name similarity score of at least 80.
    The nearest by date supplies the license, and ``candidate_licenses`` above 1 flags an ambiguous match. A
    record without a candidate or a date is left unmatched.
    """
    return recover_licenses(read_raw(spark, data_dir), read_published(spark, data_dir))
