"""Violation analytics: parsed items, code frequencies, code co-occurrence and comment terms."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.functions.outcomes import is_failure
from platewatch.functions.text import ascii_words, is_blank, null_if_empty, strip
from platewatch.functions.violations import (
    code_set,
    item_code,
    item_comment,
    item_heading,
    item_title,
)
from platewatch.operators.dedupe import keep_first
from platewatch.operators.evaluation import with_pushdown_barrier
from platewatch.operators.itemsets import find_frequent_itemsets, items_after
from platewatch.operators.lookups import join_lookup, join_aggregate
from platewatch.operators.ranking import score_ranks, top_per_group
from platewatch.operators.sequences import with_window_columns
from platewatch.plans.licenses import LICENSE_KEY, VISIT_ORDER, visits
from platewatch.plans.scope import Scope, read_scoped
from platewatch.schemas import PRIMARY_KEY
from platewatch.sources.stored import StoredTable
from platewatch.sources.tables import ensure_min_partitions, read_published
from platewatch.sources.workspace import checkpoint, work_folder


def explode_violation_items(
    inspections: DataFrame, *columns: Column | str
) -> DataFrame:
    """Explode violation lists to one row per ``item``, with a 1-based ``item_no`` and the given ``columns``."""
    items = inspections.select(
        *columns, F.posexplode("violations_list").alias("item_no", "item")
    )
    return items.withColumn("item_no", F.col("item_no") + 1)


def parse_violation_items(inspections: DataFrame) -> DataFrame:
    """Return one row per non-blank violation item, split into its code, title and comment."""
    return (
        explode_violation_items(inspections, PRIMARY_KEY)
        .where(~is_blank("item"))
        .select(
            PRIMARY_KEY,
            "item_no",
            item_code("item").alias("code"),
            item_title("item").alias("title"),
            null_if_empty(strip(item_comment("item"))).alias("comment"),
        )
    )


def build_code_title_history(inspections: DataFrame) -> DataFrame:
    """Return each code's titles with their first and last citation dates, flagging the latest as ``is_current``."""
    # Headings repeat, so aggregate first to parse each distinct heading only once.
    headings = (
        explode_violation_items(inspections, "inspection_date")
        .groupBy(item_heading("item").alias("heading"))
        .agg(
            F.count("*").alias("citations"),
            F.min("inspection_date").alias("first_date"),
            F.max("inspection_date").alias("last_date"),
        )
    )
    code = F.when(F.col("heading").rlike(r"^[0-9]+\."), item_code("heading"))
    titles = checkpoint(
        headings.groupBy(code.alias("code"), item_title("heading").alias("title")).agg(
            F.sum("citations").alias("citations"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    ).dropna(subset=["code", "title"])
    current = keep_first(
        titles, ["code"], [F.desc_nulls_last("last_date"), F.desc("citations"), "title"]
    )
    flags = current.select("code", "title", F.lit(True).alias("is_current"))
    return titles.join(flags, ["code", "title"], "left").fillna(False, ["is_current"])


def rank_violation_codes(inspections: DataFrame) -> DataFrame:
    """Rank codes by the number of inspections that cite them, and compute the fail rate of those inspections."""
    code_lists = inspections.select(
        "license_", is_failure().alias("failed"), "violation_num_list"
    )
    code_stats = checkpoint(
        _explode_with_first_flag(code_lists, "violation_num_list", "code")
        .groupBy("code")
        .agg(
            F.count("*").alias("citations"),
            F.count_if("is_first").alias("inspections"),
            F.count_distinct("license_").alias("licenses"),
            F.count_if(F.col("is_first") & F.col("failed")).alias("failures"),
        )
    )
    return join_aggregate(
        code_stats, score_ranks(code_stats, "inspections"), ["inspections"]
    ).select(
        "code",
        "citations",
        "inspections",
        "licenses",
        (F.col("inspections") / inspections.agg(F.count("*")).scalar()).alias("share"),
        (F.col("failures") / F.col("inspections")).alias("fail_rate"),
        F.col("rank_highest").alias("rank"),
    )


def _explode_with_first_flag(
    df: DataFrame, array_col: str, output_col: str
) -> DataFrame:
    """Explode an array's non-null elements, flagging each value's first occurrence in its array as ``is_first``.

    Counting the flagged rows gives the number of arrays containing a value, without the shuffle of a distinct count.
    """
    other_cols = [column for column in df.columns if column != array_col]
    with_sorted_array = df.withColumn(array_col, F.sort_array(array_col))
    # Use an outer explode: for an inner one Spark adds an empty-array filter that evaluates each array twice more.
    exploded = with_sorted_array.select(
        "*", F.posexplode_outer(array_col).alias("_index", output_col)
    ).where(F.isnotnull(output_col))
    is_first = ~F.col(output_col).eqNullSafe(F.get(array_col, F.col("_index") - 1))
    return exploded.select(*other_cols, output_col, is_first.alias("is_first"))


def get_top_codes_by_facility(inspections: DataFrame, count: int = 5) -> DataFrame:
    """Return the top codes per facility type by inspection count, with their share of that type's inspections."""
    facility_key = ["facility_type_clean"]
    non_null = inspections.where(F.isnotnull("facility_type_clean"))
    exploded = non_null.select(*facility_key, F.explode(code_set()).alias("code"))
    counts = exploded.groupBy(*facility_key, "code").agg(
        F.count("*").alias("inspections")
    )
    top_codes = top_per_group(
        counts, facility_key, [F.desc("inspections"), "code"], count
    )
    return top_codes.join(non_null.groupBy(*facility_key).count(), facility_key).select(
        *facility_key,
        "code",
        "inspections",
        (F.col("inspections") / F.col("count")).alias("share"),
        "position",
    )


def compute_code_cooccurrence(inspections: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and lift for each pair of codes cited in the same inspection.

    Pairs are generated and aggregated map-side, so only the per-pair counts are shuffled.
    """
    with_codes = with_pushdown_barrier(inspections, "codes", code_set())
    exploded = with_codes.select(
        "codes", F.posexplode("codes").alias("index", "code_a")
    )
    # Also pair each code with itself to get single-code counts from the same scan.
    paired_codes = F.array_prepend(items_after("codes", "index"), F.col("code_a"))
    counts = checkpoint(
        exploded.withColumn("code_b", F.explode(paired_codes))
        .groupBy("code_a", "code_b")
        .agg(
            F.count("*").alias("together"),
            F.count_if(F.col("index") == 0).alias("leading"),
        )
    )
    pair_counts = counts.where(F.col("code_a") < F.col("code_b"))
    code_counts = counts.where(F.col("code_a") == F.col("code_b")).withColumnRenamed(
        "together", "with_a"
    )
    # Every inspection with codes has exactly one lowest code, so this sum counts each of them once.
    total = code_counts.agg(F.sum("leading")).scalar()
    with_a_count = join_lookup(
        pair_counts, code_counts.select("code_a", "with_a"), ["code_a"]
    )
    with_both_counts = join_lookup(
        with_a_count,
        code_counts.select("code_a", "with_a").toDF("code_b", "with_b"),
        ["code_b"],
    )
    lift = (
        F.col("together").cast("double")
        * total
        / (F.col("with_a").cast("double") * F.col("with_b"))
    )
    return with_both_counts.select(
        "code_a", "code_b", "together", "with_a", "with_b", lift.alias("lift")
    )


def find_frequent_code_sets(
    inspections: DataFrame,
    min_inspections: int = 10,
    min_support: Fraction = Fraction(5, 1000),
) -> DataFrame:
    """Mine frequent code itemsets of any size. Support is relative to the inspections with at least one code."""
    baskets = checkpoint(inspections.groupBy(code_set().alias("items")).count()).where(
        F.size("items") > 0
    )
    total = baskets.agg(F.sum("count")).first()[0] or 0
    return find_frequent_itemsets(
        baskets, max(min_inspections, math.ceil(min_support * total))
    ).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("codes"),
        F.size("items").alias("set_size"),
        F.col("count").alias("inspections"),
        F.try_divide("count", F.lit(total)).alias("support"),
    )


def repeats(inspections: DataFrame) -> DataFrame:
    """Find inspections that repeat a code from the license's previous visit, and compare the two code sets."""
    visit_codes = visits(inspections, code_set().alias("codes"))
    history = with_window_columns(
        visit_codes,
        LICENSE_KEY,
        VISIT_ORDER,
        before={"previous": F.struct(*VISIT_ORDER, "codes")},
    )
    return history.where(F.arrays_overlap("codes", "previous.codes")).select(
        PRIMARY_KEY,
        "license_",
        F.col("previous")[PRIMARY_KEY].alias("previous_id"),
        F.datediff("inspection_date", "previous.inspection_date").alias("days_between"),
        F.array_intersect("codes", "previous.codes").alias("repeated_codes"),
        F.array_except("codes", "previous.codes").alias("new_codes"),
        F.array_except("previous.codes", "codes").alias("cleared_codes"),
    )


def tokenize_comments() -> Column:
    """Tokenize all comments in an inspection's violation list into one array of words."""
    return ascii_words(F.concat_ws(" ", F.transform("violations_list", item_comment)))


def compute_comment_term_stats(
    inspections: DataFrame, min_inspections: int = 5
) -> DataFrame:
    """Compute the counts and fail rate for each comment term used in at least ``min_inspections`` inspections."""
    tokenized = inspections.select(
        is_failure().alias("failed"), tokenize_comments().alias("words")
    )
    return (
        _explode_with_first_flag(tokenized, "words", "term")
        .groupBy("term")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_if("is_first").alias("inspections"),
            F.count_if(F.col("is_first") & F.col("failed")).alias("failures"),
        )
        .where(F.col("inspections") >= min_inspections)
        .withColumn("fail_rate", F.col("failures") / F.col("inspections"))
    )


def violation_item_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a detail table with one row per cited violation.

    ``item_no`` is the item's 1-based position in the inspection's list. Blank items are dropped, and a missing code,
    title or comment is null.
    """
    table = StoredTable(spark, work_folder(spark, "violation-items"))
    return table.replace(
        parse_violation_items(ensure_min_partitions(read_published(spark, data_dir)))
    )


def violation_code_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a code reference table from the violation text, with the date range in which each title was used.

    Returns one row per code and title. Codes have been redefined over the years, and the date ranges show where
    counts by code stop being comparable.
    """
    return build_code_title_history(read_published(spark, data_dir))


def common_violations(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Rank violation codes by the number of inspections that cite them.

    Returns one row per code. ``citations`` includes duplicates within an inspection, and ``share`` is relative to
    all inspections in scope.
    """
    return rank_violation_codes(read_scoped(spark, data_dir, scope))


def top_violations_by_facility(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return the five most cited violation codes for each facility type.

    Codes are deduplicated within each inspection, and ties go to the lower code.
    """
    return get_top_codes_by_facility(read_scoped(spark, data_dir, scope))


def violation_code_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurrence counts and lift for pairs of violation codes.

    Has one row per pair of codes cited in the same inspection. Independent codes have an expected ``lift`` of 1.
    """
    return compute_code_cooccurrence(read_published(spark, data_dir))


def frequent_violation_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of violation codes that are frequently cited together.

    Returns one row per itemset of any size that occurs in at least ten inspections and in 0.5% of those with codes.
    """
    return find_frequent_code_sets(read_published(spark, data_dir))


def repeat_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find violations left uncorrected between consecutive inspections of a license.

    Returns one row per inspection that repeats a code from the previous visit, with the repeated, new and cleared
    codes.
    """
    return repeats(read_published(spark, data_dir))


def violation_comment_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which terms in inspector comments are associated with failed inspections.

    Returns one row per word of three or more letters used in at least five inspections, with the fail rate of those
    inspections.
    """
    return compute_comment_term_stats(
        ensure_min_partitions(read_published(spark, data_dir))
    )
