"""Standalone cleaning steps for data types, names, cities, categories, ZIPs and violation lists."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.functions.facilities import (
    FACILITY_RULES,
    facility_category,
    facility_label,
)
from platewatch.functions.labels import all_matching_labels
from platewatch.functions.parsing import (
    parse_double,
    parse_integer,
    parse_timestamp_day,
    parse_zip,
)
from platewatch.functions.text import business_name, match_key
from platewatch.functions.violations import violation_codes, violation_items
from platewatch.operators.enrichment import fill_zips
from platewatch.operators.fuzzy import DEFAULT_THRESHOLD, with_best_match
from platewatch.operators.lookups import join_lookup_to_wide_rows
from platewatch.sources.stored import StoredTable
from platewatch.sources.tables import read_raw, read_table
from platewatch.sources.workspace import checkpoint, work_folder

CANDIDATE_THRESHOLDS = (70, 75, 80, 85, 90, 95, 100)

_FIELD_PARSERS = {
    "inspection_id": parse_integer,
    "license_": parse_integer,
    "zip": parse_zip,
    "inspection_date": parse_timestamp_day,
    "latitude": parse_double,
    "longitude": parse_double,
}


def parse_fields(*names: str) -> dict[str, Column]:
    """Return a typed column for each named source field. Unparseable values become null."""
    return {name: _FIELD_PARSERS[name](name) for name in names}


def with_typed_fields(records: DataFrame) -> DataFrame:
    """Parse all numeric and date fields, listing in ``failed_fields`` those whose non-null value failed to parse."""
    parse_failed = {
        name: F.col("_sent")[name] & F.isnull(name) for name in _FIELD_PARSERS
    }
    non_null_flags = F.struct(
        *(F.isnotnull(name).alias(name) for name in _FIELD_PARSERS)
    )
    typed = records.withColumns(
        {**parse_fields(*_FIELD_PARSERS), "_sent": non_null_flags}
    )
    return typed.withColumn("failed_fields", all_matching_labels(parse_failed)).drop(
        "_sent"
    )


def with_violation_lists(records: DataFrame) -> DataFrame:
    """Add arrays of the items and codes in ``violations``. Some items have no code, so indexes do not align."""
    with_items = records.withColumn("violations_list", violation_items())
    return with_items.withColumn(
        "violation_num_list", violation_codes("violations_list")
    )


def match_cities(
    records: DataFrame, vocabulary: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Fuzzy-match each distinct ``city``, returning its ``records`` count and any ``standard_city`` and ``score``.

    ``vocabulary`` holds the ``canonical`` names and an ``ordinal``; ties go to the lowest ordinal. Each distinct
    value is scored once, regardless of how many records contain it.
    """
    distinct_cities = (
        records.groupBy("city")
        .agg(F.count("*").alias("records"))
        .withColumn("text", match_key("city"))
    )
    candidates = vocabulary.select(
        match_key("canonical").alias("entry"),
        F.col("ordinal").alias("preference"),
        F.col("canonical").alias("standard_city"),
    )
    matched = with_best_match(distinct_cities, candidates, threshold)
    return checkpoint(matched.select("city", "records", "standard_city", "score"))


def with_standard_city(
    records: DataFrame, city_matches: DataFrame, row_key: Sequence[str]
) -> DataFrame:
    """Add ``standard_city`` and ``score`` from the output of ``match_cities``. Both are null for unmatched cities."""
    city_lookup = city_matches.where(F.isnotnull("standard_city")).drop("records")
    return join_lookup_to_wide_rows(records, city_lookup, "city", row_key)


def city_counts(city_matches: DataFrame) -> DataFrame:
    """Count records per upper-cased raw city ``before`` matching and per standard name ``after`` matching."""
    before = city_matches.select(
        F.lit("before").alias("stage"), F.upper("city").alias("city"), "records"
    )
    after = city_matches.select(
        F.lit("after").alias("stage"), F.col("standard_city").alias("city"), "records"
    )
    combined = before.unionByName(after).where(F.isnotnull("city"))
    return combined.groupBy("stage", "city").agg(F.sum("records").alias("records"))


def compute_threshold_effects(
    records: DataFrame,
    vocabulary: DataFrame,
    thresholds: Sequence[int] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Count the records whose city is matched ``exactly``, ``corrected`` or ``dropped`` at each ``threshold``.

    A city's best match does not depend on the threshold, so matching runs only once, at the lowest threshold.
    """
    matches = match_cities(records, vocabulary, min(thresholds))
    score = F.coalesce("score", F.lit(0.0))
    threshold = F.col("threshold")
    conditions = {
        "exactly": score == 100,
        "corrected": (score >= threshold) & (score < 100),
        "dropped": score < threshold,
    }
    return (
        matches.withColumn("threshold", F.explode(F.lit(sorted(set(thresholds)))))
        .groupBy("threshold")
        .agg(
            *(
                F.sum(F.when(condition, F.col("records")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            )
        )
    )


def match_rare_spellings(
    records: DataFrame,
    column: str,
    min_share: Fraction = Fraction(2, 1000),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Fuzzy-match a column's distinct values to its frequent values, returning ``records``, ``entry`` and ``score``.

    A normalised value is frequent if it covers at least ``min_share`` of the non-null rows, so there are at most
    ``1 / min_share`` candidates. Ties go to the more frequent candidate.
    """
    non_null = records.where(F.isnotnull(column))
    counts = non_null.groupBy(column).agg(F.count("*").alias("records"))
    distinct_values = checkpoint(counts.withColumn("text", match_key(column)))
    total = distinct_values.agg(F.sum("records")).scalar()
    candidates = (
        distinct_values.where(F.col("text") != "")
        .groupBy(F.col("text").alias("entry"))
        .agg(F.sum("records").alias("uses"))
        .where(F.col("uses") * min_share.denominator >= total * min_share.numerator)
        .select("entry", F.struct(-F.col("uses"), "entry").alias("preference"))
    )
    return with_best_match(distinct_values, checkpoint(candidates), threshold).select(
        column, "records", "entry", "score"
    )


def type_and_normalize_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fields and normalise the names of every raw record, flagging parse failures.

    No records are dropped. Unparseable values become null, and ``failed_fields`` distinguishes them from values
    that were missing in the source.
    """
    return with_typed_fields(read_raw(spark, data_dir)).select(
        "source_seq",
        *_FIELD_PARSERS,
        business_name().alias("business_name"),
        facility_label().alias("facility_type_clean"),
        "failed_fields",
    )


def standardize_cities(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Fuzzy-match each raw record's city to a canonical name, and store the counts before and after matching.

    Matching ignores case and surrounding whitespace, and the threshold is inclusive. Unmatched records are
    dropped.
    """
    raw = read_raw(spark, data_dir).select("source_seq", "city")
    matches = match_cities(
        raw, read_table(spark, data_dir, "city_vocabulary"), threshold
    )
    StoredTable(spark, work_folder(spark, "city-counts")).replace(city_counts(matches))
    matched = with_standard_city(raw, matches, ["source_seq"]).where(
        F.isnotnull("standard_city")
    )
    return matched.select(
        "source_seq",
        F.col("city").alias("raw_city"),
        F.col("standard_city").alias("city"),
        "score",
    )


def city_counts_before_after(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Count raw records per city before and after matching, to show what a threshold merges and drops."""
    vocabulary = read_table(spark, data_dir, "city_vocabulary")
    return city_counts(match_cities(read_raw(spark, data_dir), vocabulary, threshold))


def city_threshold_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw records that each city matching threshold would correct or drop, to help tune the threshold.

    Returns one row per threshold from 70 to 100 in steps of 5. Records without a city always count as dropped.
    """
    return compute_threshold_effects(
        read_raw(spark, data_dir), read_table(spark, data_dir, "city_vocabulary")
    )


def standardize_inspection_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each distinct inspection type to a frequent type.

    There is no official list of types, so those on at least 0.2% of the records form the vocabulary. Unmatched
    values have a null ``standard_type``.
    """
    return match_rare_spellings(
        read_raw(spark, data_dir), "inspection_type"
    ).withColumnRenamed("entry", "standard_type")


def classify_facility_types(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[tuple[str, str]] = FACILITY_RULES,
) -> DataFrame:
    """Assign a category to every raw record based on its facility type.

    The first rule whose pattern occurs in the lower-cased type applies. Missing types map to ``unknown``, and types
    that match no rule map to ``other``.
    """
    category = facility_category(rules=rules).alias("facility_category")
    return read_raw(spark, data_dir).select("source_seq", "facility_type", category)


def parse_violation_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the violation items and codes from every raw record.

    Item text and order are preserved, so concatenating the items restores the original. Codes are only extracted
    from items that start with a number.
    """
    return with_violation_lists(read_raw(spark, data_dir)).select(
        "source_seq", "violations_list", "violation_num_list"
    )


def backfill_missing_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ZIP of every raw record, backfilling missing values from the address lookup table.

    This can recover records that cleaning would drop for a missing ZIP. ``zip_source`` is ``own``, ``lookup``,
    ``ambiguous`` (conflicting lookup entries) or ``unknown``.
    """
    records = read_raw(spark, data_dir).select("source_seq", "address", "zip")
    return fill_zips(records, read_table(spark, data_dir, "address_zips")).drop(
        "address"
    )
