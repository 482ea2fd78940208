"""Data profiles and quality audits for checking incoming data before downstream use."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.functions.json_pages import record_count
from platewatch.functions.labels import all_matching_labels
from platewatch.functions.parsing import parse_integer
from platewatch.functions.text import is_blank
from platewatch.operators.lookups import join_aggregate
from platewatch.operators.profiling import column_profile, preview_rows, value_counts
from platewatch.operators.ranking import score_ranks
from platewatch.schemas import PRIMARY_KEY, SOURCE_FIELDS
from platewatch.sources.tables import (
    ensure_min_partitions,
    read_published,
    read_raw,
    read_table,
)
from platewatch.sources.workspace import checkpoint

# Non-numeric JSON types, keyed by the value's first character after strings are emptied.
_JSON_TYPES = {
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
    "{": "object",
    "": "string",
}
# Replacing matches with their groups keeps keys, empties other strings and truncates numbers, preserving JSON types.
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_JSON_CONTENT_PATTERN = rf'("{_STRING_BODY_PATTERN}")(?=\s*+:)|("){_STRING_BODY_PATTERN}(")|(?<=[0-9])[0-9.eE+-]++'


def rank_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's values with their ``records`` and ``frequency_rank``. Nulls are counted but not ranked."""
    counts = checkpoint(value_counts(df, columns))
    ranks = score_ranks(counts.where(F.isnotnull("value")), "records", ["column_name"])
    rank = F.when(F.isnotnull("value"), F.col("rank_highest"))
    ranked = join_aggregate(counts, ranks, ["column_name", "records"], "left")
    return ranked.select(*counts.columns, rank.alias("frequency_rank"))


def feed_fields(responses: DataFrame) -> DataFrame:
    """Profile each top-level record key in valid responses: occurrence count, non-null count and JSON types.

    A duplicate key within a record counts once, with its last value.
    """
    stripped_json = F.regexp_replace(
        F.when(F.isnotnull(record_count()), F.col("body")),
        _JSON_CONTENT_PATTERN,
        "$1$2$3",
    )
    records = responses.select(
        F.explode(F.from_json(stripped_json, "array<map<string,string>>")).alias(
            "record"
        )
    )
    reversed_entries = records.select(
        F.reverse(F.map_keys("record")), F.reverse(F.map_values("record"))
    ).toDF("keys", "all")
    fields = reversed_entries.select(
        "*", F.posexplode_outer(F.array_distinct("keys")).alias("index", "field")
    ).withColumn(
        "value",
        F.get("all", (F.array_position("keys", F.col("field")) - 1).cast("int")),
    )
    # Every record, even an empty one, has exactly one row with index 0 or null, so it is counted once.
    field_counts = checkpoint(
        fields.groupBy("field", F.substring("value", 1, 1).alias("initial")).agg(
            F.count("*").alias("values"),
            F.count_if(F.coalesce("index", F.lit(0)) == 0).alias("records"),
        )
    )
    type_map = F.create_map(
        *(
            F.lit(text)
            for prefix_and_type in _JSON_TYPES.items()
            for text in prefix_and_type
        )
    )
    json_type = F.coalesce(
        F.try_element_at(type_map, F.coalesce("initial", F.lit("n"))), F.lit("number")
    )
    return (
        field_counts.where(F.isnotnull("field"))
        .withColumn("kind", json_type)
        .groupBy("field")
        .agg(
            F.sum("values").alias("present"),
            F.sum(F.when(F.col("kind") == "null", 0).otherwise(F.col("values"))).alias(
                "non_null"
            ),
            F.sort_array(F.collect_set("kind")).alias("json_types"),
        )
        .withColumn("total_records", field_counts.agg(F.sum("records")).scalar())
        .withColumn("kept", F.col("field").isin(*SOURCE_FIELDS))
        .select("field", "present", "non_null", "total_records", "json_types", "kept")
    )


def find_duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Return each duplicate id with its number of distinct ``versions`` and the fields that differ."""
    fields = sorted(name for name in SOURCE_FIELDS if name != PRIMARY_KEY)
    records = raw.select(
        parse_integer(PRIMARY_KEY).alias(PRIMARY_KEY), "source_seq", *fields
    )
    # Most ids are unique. Find duplicates on the id column alone to avoid comparing the text of every record.
    duplicate_ids = (
        records.groupBy(PRIMARY_KEY)
        .count()
        .where(F.isnotnull(PRIMARY_KEY) & (F.col("count") > 1))
        .select(PRIMARY_KEY)
    )
    versions = (
        join_aggregate(records, duplicate_ids, [PRIMARY_KEY], spread=["source_seq"])
        .groupBy(PRIMARY_KEY, *fields)
        .agg(
            F.count("*").alias("copies"),
            F.min("source_seq").alias("first"),
            F.max("source_seq").alias("last"),
        )
    )
    conflict_conditions = {
        name: (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)
        for name in fields
    }
    return versions.groupBy(PRIMARY_KEY).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.min("first").alias("first_seq"),
        F.max("last").alias("last_seq"),
        all_matching_labels(conflict_conditions).alias("differing_fields"),
        F.min_by("results", "first").alias("first_results"),
        F.max_by("results", "last").alias("last_results"),
    )


def count_unexplained_failures(inspections: DataFrame) -> DataFrame:
    """Return one row counting ``Fail`` inspections and how many of them lack violation text or codes."""
    return inspections.where(F.col("results") == "Fail").agg(
        F.count("*").alias("failed"),
        F.count_if(is_blank("violations")).alias("without_violations"),
        F.count_if(F.size("violation_num_list") == 0).alias("without_codes"),
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, null count and non-null count of every column in the raw and published tables.

    One row per table and column. Only null counts as missing; empty strings and empty arrays do not.
    """
    profiles = [
        column_profile(read_table(spark, data_dir, table)).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table in ("raw_inspections", "published_inspections")
    ]
    return reduce(DataFrame.unionByName, profiles)


def profile_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the raw categorical fields, with cities uppercased.

    One row per field and value. Spelling variants are counted separately to show what cleaning must handle.
    """
    records = read_raw(spark, data_dir).withColumn("city", F.upper("city"))
    return rank_value_counts(records, ["city", "risk", "results", "inspection_type"])


def profile_feed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields present in the feeds to detect schema drift.

    One row per key in any valid response, with its observed JSON types. ``kept`` is false for the keys
    that cleaning ignores.
    """
    return feed_fields(ensure_min_partitions(read_table(spark, data_dir, "feed_pages")))


def preview_first_records(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the first ``count`` raw records in source order."""
    return preview_rows(
        read_raw(spark, data_dir).select("source_seq", *SOURCE_FIELDS),
        ["source_seq"],
        count,
    )


def audit_duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conflicts between duplicate inspection records, showing what keep-first deduplication discards.

    One row per duplicate id. Fields are compared as exact strings, and the results of both the first and the
    last record are included.
    """
    return find_duplicate_conflicts(read_raw(spark, data_dir))


def audit_fail_without_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed inspections with no recorded violation.

    A single row over the whole table. A failure should cite a violation, so high counts mean that the source lost
    text or changed its format.
    """
    return count_unexplained_failures(read_published(spark, data_dir))
