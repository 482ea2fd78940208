"""Cleaning job that converts raw text records into a typed table and tracks why each record is dropped."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.functions.facilities import facility_label
from platewatch.functions.labels import first_matching_label
from platewatch.functions.parsing import parse_integer
from platewatch.functions.places import address_key, has_missing_coordinates
from platewatch.functions.text import business_name, null_if_empty
from platewatch.operators.dedupe import (
    keep_first,
    deduplicate_with_aggregates,
    flag_duplicates,
)
from platewatch.operators.enrichment import fill_coordinates
from platewatch.operators.evaluation import with_pushdown_barrier
from platewatch.operators.fuzzy import DEFAULT_THRESHOLD
from platewatch.operators.lookups import join_on_row_key, join_lookup_to_wide_rows
from platewatch.operators.profiling import column_profile, value_counts
from platewatch.plans.geocoding import (
    GEOCODER_POLICY,
    geocode_unresolved,
    read_recorded_geocoder,
)
from platewatch.plans.standardize import (
    city_counts,
    match_cities,
    parse_fields,
    with_standard_city,
    with_violation_lists,
)
from platewatch.schemas import PRIMARY_KEY, PUBLISHED_COLUMNS, SOURCE_FIELDS
from platewatch.sources.csv_files import export_csv
from platewatch.sources.geocoder import Geocoder
from platewatch.sources.remote import RequestPolicy
from platewatch.sources.stored import StoredTable, TableSet, repartition_for_write
from platewatch.sources.tables import read_raw, read_table
from platewatch.sources.workspace import materialize, work_folder

SOURCE_ORDER = ("source_seq",)

_COORDINATES = ("latitude", "longitude")


@dataclass(frozen=True)
class CleaningRules:
    """Validation rules that a record must pass to be published."""

    state: str = "IL"
    city_threshold: float = DEFAULT_THRESHOLD
    placeholder_license: int = 0
    closed_results: tuple[str, ...] = ("Out of Business", "Business Not Located")

    def drop_conditions(self) -> dict[str, Column]:
        """Return the drop conditions applied after deduplication, keyed by reason in evaluation order.

        Blank or malformed strings do not count as missing.
        """
        return {
            "no_license": F.isnull("license_"),
            "zero_license": parse_integer("license_") == self.placeholder_license,
            "no_facility": F.isnull("facility_type"),
            "no_risk": F.isnull("risk"),
            "other_state": ~F.col("state").eqNullSafe(self.state),
            "unknown_city": F.isnull("standard_city"),
            "no_zip": F.isnull("zip"),
            "closed": F.col("results").isin(list(self.closed_results)),
        }


def deliveries(raw: DataFrame) -> DataFrame:
    """Parse the inspection id and keep records that have both a valid id and an inspection type."""
    return (
        raw.where(F.isnotnull("inspection_type"))
        .withColumns(parse_fields(PRIMARY_KEY))
        .where(F.isnotnull(PRIMARY_KEY))
    )


def deduplicate_and_validate(
    raw: DataFrame,
    city_matches: DataFrame,
    geocodes: DataFrame,
    rules: CleaningRules,
    order: Sequence[str],
) -> DataFrame:
    """Return each inspection's first record in the published schema, plus its ``order`` columns and drop ``reason``.

    Deduplication runs before validation, so an inspection whose first record is invalid is rejected even if a later
    duplicate is valid.
    """
    parsed = _deduplicate_and_parse(raw, city_matches, rules, order)
    return fill_coordinates(parsed, geocodes).select(
        *PUBLISHED_COLUMNS, "coordinate_source", *order, "reason"
    )


def _deduplicate_and_parse(
    raw: DataFrame, city_matches: DataFrame, rules: CleaningRules, order: Sequence[str]
) -> DataFrame:
    deduplicated = keep_first(
        deliveries(raw.select(*order, *SOURCE_FIELDS)), [PRIMARY_KEY], order
    )
    return with_violation_lists(
        with_standard_city(deduplicated, city_matches, [PRIMARY_KEY])
    ).withColumns(
        {
            "reason": first_matching_label(rules.drop_conditions()),
            "dba_name": business_name(),
            "aka_name": business_name(),
            "city": F.col("standard_city"),
            "violations": null_if_empty("violations"),
            "facility_type_clean": facility_label(),
            **parse_fields(
                "license_", "zip", "inspection_date", "latitude", "longitude"
            ),
        }
    )


def select_valid_records(validated: DataFrame) -> DataFrame:
    """Select the published columns of the records that passed validation."""
    return validated.where(F.isnull("reason")).select(*PUBLISHED_COLUMNS)


def clean(
    raw: DataFrame,
    vocabulary: DataFrame,
    geocodes: DataFrame,
    rules: CleaningRules = CleaningRules(),
    order: Sequence[str] = SOURCE_ORDER,
) -> DataFrame:
    """Clean raw records into the published schema, ignoring columns other than the source fields and ``order``."""
    city_matches = match_cities(raw, vocabulary, rules.city_threshold)
    return select_valid_records(
        deduplicate_and_validate(raw, city_matches, geocodes, rules, order)
    )


def run_cleaning(
    raw: DataFrame,
    vocabulary: DataFrame,
    geocodes: DataFrame,
    output: str,
    rules: CleaningRules = CleaningRules(),
    order: Sequence[str] = SOURCE_ORDER,
    *,
    geocoder: Geocoder | None = None,
    policy: RequestPolicy = GEOCODER_POLICY,
) -> DataFrame:
    """Clean the records and write the ``cleaned`` table, its ``csv`` export and ``reports`` under ``output``.

    The reports profile both the raw input and the cleaned table.

    If a ``geocoder`` is given, each address that a valid record needs and that has no cached candidate is geocoded
    once. Responses are added to a copy of ``geocodes`` in the output directory, and failed requests are listed in
    ``failed_addresses``. The table then also has a ``coordinate_source`` column: ``own``, ``stored``, ``live`` or
    ``missing``.
    """
    spark = raw.sparkSession
    city_matches = match_cities(raw, vocabulary, rules.city_threshold)
    if geocoder:
        candidates = deduplicate_and_validate(
            _mask_located_records(raw), city_matches, geocodes, rules, order
        )
        resolved = _resolve_coordinates(candidates, geocodes, output, geocoder, policy)
        valid = _with_resolved_coordinates(
            select_valid_records(
                _deduplicate_and_parse(raw, city_matches, rules, order)
            ),
            resolved,
        )
    else:
        valid = select_valid_records(
            deduplicate_and_validate(raw, city_matches, geocodes, rules, order)
        )
    cleaned = StoredTable(spark, f"{output}/cleaned").replace(valid)
    export_csv(cleaned.select(*PUBLISHED_COLUMNS), f"{output}/csv")
    TableSet(spark, f"{output}/reports").replace(
        {
            "cities": city_counts(city_matches),
            "columns": column_profile(cleaned),
            "values": value_counts(cleaned, ["results", "inspection_type"]),
        }
    )
    return cleaned


def _mask_located_records(raw: DataFrame) -> DataFrame:
    """Null out the source fields of records that already have both coordinates.

    The id and type are preserved so that deduplication still removes their later duplicates.
    """
    flagged = raw.withColumn(
        "_is_unplaced", has_missing_coordinates(**parse_fields(*_COORDINATES))
    )
    masked_cols = [
        name for name in SOURCE_FIELDS if name not in (PRIMARY_KEY, "inspection_type")
    ]
    return flagged.withColumns(
        {name: F.when(F.col("_is_unplaced"), F.col(name)) for name in masked_cols}
    )


def _resolve_coordinates(
    candidates: DataFrame,
    geocodes: DataFrame,
    output: str,
    geocoder: Geocoder,
    policy: RequestPolicy,
) -> DataFrame:
    """Return a ``found`` struct of coordinates and source for each valid id resolved by the cache or the geocoder."""
    spark = candidates.sparkSession
    cache_table, failures_table = (
        StoredTable(spark, f"{output}/{name}")
        for name in ("geocodes", "failed_addresses")
    )
    if not cache_table.exists():
        cache_table.replace(geocodes)
    required_cols = (
        PRIMARY_KEY,
        "address",
        "city",
        "state",
        "zip",
        "inspection_date",
        *_COORDINATES,
    )
    valid = materialize(select_valid_records(candidates).select(*required_cols))
    responses = materialize(geocode_unresolved(valid, cache_table, geocoder, policy))
    failures_table.replace(
        responses.where(F.col("status") == "error").select(
            "address_key", "inspections", "attempts"
        )
    )

    keyed = valid.withColumn("asked", F.when(has_missing_coordinates(), address_key()))
    live_flags = responses.select(
        F.col("address_key").alias("asked"), F.lit(True).alias("is_live")
    )
    filled = fill_coordinates(
        join_lookup_to_wide_rows(keyed, live_flags, "asked", [PRIMARY_KEY]),
        cache_table.read(),
    )
    source = F.when(F.col("is_live"), "live").otherwise("stored").alias("source")
    return filled.where(~has_missing_coordinates()).select(
        PRIMARY_KEY, F.struct(*_COORDINATES, source).alias("found")
    )


def _with_resolved_coordinates(valid: DataFrame, resolved: DataFrame) -> DataFrame:
    """Fill missing coordinates from ``resolved`` and add ``coordinate_source``.

    Deduplication leaves ``valid`` partitioned and sorted by id, so the sort-merge join only shuffles ``resolved``.
    """
    has_coords = ~has_missing_coordinates()
    fill_exprs = {
        name: F.when(has_coords, F.col(name)).otherwise(F.col("found")[name])
        for name in _COORDINATES
    }
    source = F.when(has_coords, "own").otherwise(
        F.coalesce("found.source", F.lit("missing"))
    )
    joined = valid.join(resolved.hint("merge"), PRIMARY_KEY, "left")
    return joined.withColumns({**fill_exprs, "coordinate_source": source}).drop("found")


def get_drop_reasons(
    raw: DataFrame, vocabulary: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Return the ``source_seq`` of each dropped record, with the first rule it failed as ``reason``."""
    dedup_key = F.when(F.isnotnull("inspection_type"), parse_integer(PRIMARY_KEY))
    flagged = flag_duplicates(
        raw.withColumn("_id", dedup_key), F.col("_id"), "source_seq"
    )
    matched = with_standard_city(
        flagged, match_cities(raw, vocabulary, rules.city_threshold), SOURCE_ORDER
    )
    validated = with_pushdown_barrier(
        matched, "reason", first_matching_label(_all_drop_conditions(rules))
    )
    return validated.where(F.isnotnull("reason")).select("source_seq", "reason")


def _all_drop_conditions(rules: CleaningRules) -> dict[str, Column]:
    return {
        "no_type": F.isnull("inspection_type"),
        "bad_id": F.isnull("_id"),
        "duplicate": F.col("is_later_copy"),
        **rules.drop_conditions(),
    }


def build_rule_funnel(drop_reasons: DataFrame, total_records: int) -> DataFrame:
    """Count the records ``entering``, ``dropped`` by and ``leaving`` each rule, based on each drop ``reason``."""
    rule_names = list(_all_drop_conditions(CleaningRules()))
    counts = drop_reasons.agg(
        F.array(*(F.count_if(F.col("reason") == rule) for rule in rule_names)).alias(
            "counts"
        )
    )
    steps = counts.select("counts", F.posexplode("counts").alias("index", "dropped"))
    prior_drops = F.slice("counts", 1, F.col("index"))
    entering = F.aggregate(
        prior_drops,
        F.lit(total_records).cast("bigint"),
        lambda acc, dropped: acc - dropped,
    )
    return steps.select(
        (F.col("index") + 1).alias("step"),
        F.get(F.lit(rule_names), "index").alias("rule"),
        entering.alias("entering"),
        "dropped",
        (entering - F.col("dropped")).alias("leaving"),
    )


def run_quarantine(
    raw: DataFrame,
    vocabulary: DataFrame,
    output: str,
    rules: CleaningRules = CleaningRules(),
) -> DataFrame:
    """Write the full dropped ``records``, partitioned by reason, and the rule ``funnel`` under ``output``."""
    spark = raw.sparkSession
    dropped = join_on_row_key(
        raw, get_drop_reasons(raw, vocabulary, rules), "source_seq"
    )
    repartitioned = repartition_for_write(dropped, "reason", "source_seq")
    quarantined = StoredTable(spark, f"{output}/records").replace(
        repartitioned, partition_by=["reason"]
    )
    StoredTable(spark, f"{output}/funnel").replace(
        build_rule_funnel(quarantined, raw.count())
    )
    return quarantined


def find_lost_to_deduplication(
    raw: DataFrame, vocabulary: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Find inspections whose first record fails validation although a later duplicate would pass.

    ``first_seq`` and ``reason`` describe the first record, and ``valid_seq`` identifies the earliest valid one.
    """
    matched = with_standard_city(
        deliveries(raw),
        match_cities(raw, vocabulary, rules.city_threshold),
        SOURCE_ORDER,
    )
    return (
        matched.withColumn("reason", first_matching_label(rules.drop_conditions()))
        .groupBy(PRIMARY_KEY)
        .agg(
            F.min("source_seq").alias("first_seq"),
            F.min_by("reason", "source_seq").alias("reason"),
            F.min(F.when(F.isnull("reason"), F.col("source_seq"))).alias("valid_seq"),
        )
        .where(F.col("valid_seq") > F.col("first_seq"))
    )


def read_cleaning_lookups(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the city vocabulary and cached geocodes from a data directory."""
    return read_table(spark, data_dir, "city_vocabulary"), read_table(
        spark, data_dir, "address_geocodes"
    )


def clean_inspections(
    spark: SparkSession, data_dir: str, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Run the cleaning job on the raw records and return the cleaned table.

    Returns one row per inspection that passes the rules, with the published columns. The job also writes a CSV
    export and counts of cities, nulls, results and types.
    """
    output = work_folder(spark, "cleaning")
    return run_cleaning(
        read_raw(spark, data_dir),
        *read_cleaning_lookups(spark, data_dir),
        output,
        rules,
    )


def clean_and_geocode_inspections(
    spark: SparkSession,
    data_dir: str,
    geocoder: Geocoder | None = None,
    policy: RequestPolicy = GEOCODER_POLICY,
) -> DataFrame:
    """Run the cleaning job and geocode the addresses that the cache cannot resolve.

    Returns one row per valid inspection, with the source of its coordinates. Failed requests do not drop rows. If no
    ``geocoder`` is given, the responses recorded in the data directory are replayed.
    """
    raw = read_raw(spark, data_dir)
    output = work_folder(spark, "cleaning")
    geocoder = geocoder or read_recorded_geocoder(spark, data_dir)
    return run_cleaning(
        raw,
        *read_cleaning_lookups(spark, data_dir),
        output,
        geocoder=geocoder,
        policy=policy,
    )


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inspection's first raw record in source order, with its total record count as ``copies``.

    Ids are compared as numbers, so ``07`` and ``7.0`` are the same inspection. Records without a type or a numeric
    id are excluded and not counted.
    """
    records = deliveries(read_raw(spark, data_dir).select("source_seq", *SOURCE_FIELDS))
    return deduplicate_with_aggregates(
        records, [PRIMARY_KEY], "source_seq", {"copies": F.count("*")}
    ).select(
        PRIMARY_KEY,
        "source_seq",
        "copies",
        *(name for name in SOURCE_FIELDS if name != PRIMARY_KEY),
    )


def quarantine_dropped_records(
    spark: SparkSession, data_dir: str, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Quarantine the raw records that cleaning drops and return each with the first rule it failed.

    Returns one row per dropped record, with its unparsed id. Together with the cleaned table, these rows account
    for every input record.
    """
    vocabulary = read_table(spark, data_dir, "city_vocabulary")
    dropped = run_quarantine(
        read_raw(spark, data_dir), vocabulary, work_folder(spark, "quarantine"), rules
    )
    return dropped.select("source_seq", PRIMARY_KEY, "reason")


def cleaning_funnel(
    spark: SparkSession, data_dir: str, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Count the raw records before and after each cleaning rule.

    Returns one row per rule, in evaluation order. A spike in drops for one rule suggests an upstream change.
    """
    raw = read_raw(spark, data_dir)
    return build_rule_funnel(
        get_drop_reasons(raw, read_table(spark, data_dir, "city_vocabulary"), rules),
        raw.count(),
    )


def recoverable_inspections(
    spark: SparkSession, data_dir: str, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """List inspections dropped for an invalid first record, with the valid duplicate that could replace it.

    Returns one row per inspection. This shows the data lost by deduplicating before validation and can be reported
    to the data provider.
    """
    return find_lost_to_deduplication(
        read_raw(spark, data_dir), read_table(spark, data_dir, "city_vocabulary"), rules
    )
