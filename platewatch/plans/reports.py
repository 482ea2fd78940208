"""The five dashboard reports and the options for the dashboard's filters.

When a report takes a ``weight``, each row counts as that many inspections. This lets reports run on shared
pre-aggregated counts as well as on individual inspections.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewatch.functions.outcomes import (
    OUTCOMES,
    is_failure,
    rounded_percent,
    rounded_rate,
)
from platewatch.functions.places import pad_zip
from platewatch.functions.text import strip
from platewatch.operators.enrichment import usable_centroids
from platewatch.operators.lookups import join_aggregate
from platewatch.operators.ranking import score_ranks, top_rows, with_position
from platewatch.plans.scope import Scope, read_scoped
from platewatch.sources.tables import read_published, read_table
from platewatch.sources.workspace import checkpoint

MIN_INSPECTIONS = 5
TOP_TYPES = 10
TOP_TYPES_RANGE = range(3, 21)

# Percentage columns of the map report and the exact result value each one counts.
PERCENT_COLUMNS = {
    "pass_pct": "Pass",
    "fail_pct": "Fail",
    "conditions_pct": "Pass w/ Conditions",
    "not_ready_pct": "Not Ready",
    "no_entry_pct": "No Entry",
}


def _count_inspections(weight: Column | int, condition: Column | None = None) -> Column:
    """Return the weighted inspection count of a group, optionally limited to rows matching ``condition``."""
    return F.sum(
        F.lit(weight) if condition is None else F.when(condition, weight).otherwise(0)
    )


def _select_zip_results(inspections: DataFrame) -> DataFrame:
    non_null = inspections.where(F.isnotnull("zip") & F.isnotnull("results"))
    return non_null.withColumns({"zip": pad_zip(), "result": F.col("results")})


def build_zip_result_cells(inspections: DataFrame) -> DataFrame:
    """Build the ZIP-by-result matrix in long format for all observed results, including zero-count cells.

    Results are indexed and each ZIP explodes the index range, so no task has to hold all result values in memory.
    """
    counts = checkpoint(
        _select_zip_results(inspections)
        .groupBy("zip", "result")
        .agg(F.count("*").alias("inspections"))
    )
    results = with_position(counts.select("result").distinct(), ["result"])
    totals = counts.groupBy("zip").agg(F.sum("inspections").alias("total_inspections"))
    grid = totals.withColumn(
        "position",
        F.explode(F.sequence(F.lit(1), F.lit(results.count()).cast("bigint"))),
    )
    cells = join_aggregate(grid, results, ["position"]).join(
        counts, ["zip", "result"], "left"
    )
    percent = rounded_percent("inspections", "total_inspections").alias("percent")
    return cells.fillna(0, ["inspections"]).select(
        "zip", "result", "inspections", "total_inspections", percent
    )


def build_zip_result_matrix(
    inspections: DataFrame, results: Sequence[str] | None = OUTCOMES
) -> DataFrame:
    """Pivot to one row per ZIP and one zero-filled count column per result. Pass None to use all observed results."""
    pivot_values = None if results is None else list(results)
    return (
        _select_zip_results(inspections)
        .groupBy("zip")
        .pivot("result", pivot_values)
        .count()
        .fillna(0)
    )


def compute_zip_result_percentages(
    inspections: DataFrame, weight: Column | int = 1, *extra_aggs: Column
) -> DataFrame:
    """Count non-null results per padded ZIP, with the percentage for each exact outcome and for all other results."""
    result = F.col("result")
    total = _count_inspections(weight)
    conditions = {name: result == outcome for name, outcome in PERCENT_COLUMNS.items()}
    conditions["other_pct"] = ~result.isin(*PERCENT_COLUMNS.values())
    percentages = [
        rounded_percent(_count_inspections(weight, condition), total).alias(name)
        for name, condition in conditions.items()
    ]
    return (
        _select_zip_results(inspections)
        .groupBy("zip")
        .agg(total.alias("total_inspections"), *percentages, *extra_aggs)
    )


def build_zip_result_map(
    inspections: DataFrame,
    centroids: DataFrame,
    weight: Column | int = 1,
    *extra_aggs: Column,
) -> DataFrame:
    """Join each ZIP's result percentages and any ``extra_aggs`` to its centroid, dropping ZIPs without one."""
    # Both sides have one row per ZIP, so there is no key skew and Spark can choose the join strategy.
    return compute_zip_result_percentages(inspections, weight, *extra_aggs).join(
        usable_centroids(centroids), "zip"
    )


def count_inspections_by_year(
    inspections: DataFrame, outcomes: Sequence[str] = OUTCOMES, weight: Column | int = 1
) -> DataFrame:
    """Count inspections per calendar year whose result exactly matches one of ``outcomes``."""
    filtered = inspections.where(
        F.col("results").isin(list(outcomes)) & F.isnotnull("inspection_date")
    )
    return filtered.groupBy(F.year("inspection_date").alias("year")).agg(
        _count_inspections(weight).alias("inspections")
    )


def compute_fail_counts(
    inspections: DataFrame, *keys: Column | str, weight: Column | int = 1
) -> DataFrame:
    """Count inspections (``total``, including null results) and failures (``fail``) per group."""
    return inspections.groupBy(*keys).agg(
        _count_inspections(weight).alias("total"),
        _count_inspections(weight, is_failure()).alias("fail"),
    )


def compute_fail_rates(counts: DataFrame, min_inspections: Column | int) -> DataFrame:
    """Filter ``compute_fail_counts`` output by ``min_inspections`` and add ``fail_rate``, rounded to two decimals."""
    return counts.where(F.col("total") >= min_inspections).withColumn(
        "fail_rate", rounded_rate("fail", "total")
    )


def compute_business_fail_counts(
    inspections: DataFrame, weight: Column | int = 1
) -> DataFrame:
    """Count inspections and failures per exact business name. Branches that share a name are grouped together."""
    return compute_fail_counts(
        inspections.where(F.isnotnull("dba_name")), "dba_name", weight=weight
    )


def rank_by_fail_rate(
    inspections: DataFrame,
    min_inspections: int = MIN_INSPECTIONS,
    weight: Column | int = 1,
) -> DataFrame:
    """Rank business names with at least ``min_inspections`` in both directions. Equal rounded rates share a rank."""
    businesses = compute_fail_rates(
        compute_business_fail_counts(inspections, weight), min_inspections
    )
    # Safe to broadcast: a rate rounded to two decimals has at most 101 distinct values.
    ranks = F.broadcast(score_ranks(businesses, "fail_rate"))
    return businesses.join(ranks, "fail_rate").select(
        *businesses.columns, "rank_highest", "rank_lowest"
    )


def sort_by_rank(ranking: DataFrame, lowest_first: bool = False) -> DataFrame:
    """Sort a ranking for display, breaking ties by business name."""
    return ranking.orderBy(
        "rank_lowest" if lowest_first else "rank_highest", "dba_name"
    )


def count_businesses_by_threshold(inspections: DataFrame) -> DataFrame:
    """For each observed inspection total, count the business names with exactly that many and at least that many."""
    thresholds = score_ranks(compute_business_fail_counts(inspections), "total")
    return thresholds.select(
        F.col("total").alias("min_inspections"),
        F.col("ties").alias("businesses_at"),
        (F.col("rank_highest") + F.col("ties") - 1).alias("businesses_kept"),
        F.max("total").over(Window.orderBy(F.desc("total"))).alias("max_total"),
    )


def compute_result_distribution(
    inspections: DataFrame, weight: Column | int = 1
) -> DataFrame:
    """Compute the count and unrounded percentage of each distinct non-null result."""
    non_null = inspections.where(F.isnotnull("results"))
    counts = non_null.groupBy(F.col("results").alias("result")).agg(
        _count_inspections(weight).alias("inspections")
    )
    return counts.withColumn(
        "percent",
        100 * F.col("inspections") / counts.agg(F.sum("inspections")).scalar(),
    )


def get_top_inspection_types(
    inspections: DataFrame, count: int = TOP_TYPES, weight: Column | int = 1
) -> DataFrame:
    """Return the most frequent inspection types, trimmed with case preserved. Ties are broken lexicographically."""
    if count not in TOP_TYPES_RANGE:
        raise ValueError(
            f"The number of types must be from {TOP_TYPES_RANGE[0]} to {TOP_TYPES_RANGE[-1]}, not {count}"
        )
    type_counts = (
        inspections.where(F.isnotnull("inspection_type"))
        .groupBy("inspection_type")
        .agg(_count_inspections(weight).alias("inspections"))
        .groupBy(strip("inspection_type").alias("inspection_type"))
        .agg(F.sum("inspections").alias("inspections"))
    )
    return top_rows(type_counts, [F.desc("inspections"), "inspection_type"], count)


def get_zip_options(inspections: DataFrame) -> DataFrame:
    """Return the distinct ZIPs as stored, numbered in lexicographic order."""
    zips = inspections.select("zip").where(F.isnotnull("zip")).distinct()
    return with_position(zips, ["zip"]).withColumn(
        "position", F.col("position").cast("int")
    )


def report_zip_result_map(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Build the map report: result percentages, totals and centroid coordinates per ZIP.

    Returns one row per zero-padded ZIP that has a centroid. Results that do not exactly match one of the five
    outcomes are counted in ``other_pct``.
    """
    return build_zip_result_map(
        read_scoped(spark, data_dir, scope),
        read_table(spark, data_dir, "zip_centroids"),
    )


def report_inspections_by_year(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = Scope(),
    outcomes: Sequence[str] = OUTCOMES,
) -> DataFrame:
    """Build the trend report: inspections per year for the selected outcomes.

    Results must match an outcome exactly. Years with no matching inspections are omitted.
    """
    return count_inspections_by_year(read_scoped(spark, data_dir, scope), outcomes)


def report_fail_rate_ranking(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = Scope(),
    min_inspections: int = MIN_INSPECTIONS,
) -> DataFrame:
    """Build the ranking report: business names ranked by fail rate in both directions.

    Returns one row per name with at least ``min_inspections``; branches of a chain are grouped together. Failure
    matching ignores case and whitespace, and names with the same rounded rate share a rank.
    """
    return rank_by_fail_rate(read_scoped(spark, data_dir, scope), min_inspections)


def report_result_distribution(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Build the distribution report: count and percentage of each result.

    Results are not normalised, so each spelling gets its own row. Null results are excluded, and the percentages
    sum to 100.
    """
    return compute_result_distribution(read_scoped(spark, data_dir, scope))


def report_top_inspection_types(
    spark: SparkSession, data_dir: str, scope: Scope = Scope(), count: int = TOP_TYPES
) -> DataFrame:
    """Build the top-types report: the most frequent inspection types.

    Types are trimmed with case preserved. ``position`` orders them by descending frequency, then lexicographically.
    """
    return get_top_inspection_types(read_scoped(spark, data_dir, scope), count)


def zip_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's ZIP filter options from the full published table.

    ZIPs are returned as stored, without padding, and ``position`` follows their lexicographic order.
    """
    return get_zip_options(read_published(spark, data_dir))


def zip_result_counts(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return the zero-filled count and percentage of every result in every ZIP.

    Has one row for each combination of the padded ZIPs and results in scope, including combinations with no
    inspections, for use in a heat map.
    """
    return build_zip_result_cells(read_scoped(spark, data_dir, scope))


def zip_result_percent(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return the map report's percentages as a table, including ZIPs that have no centroid."""
    return compute_zip_result_percentages(read_scoped(spark, data_dir, scope))


def fail_rate_threshold_range(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return candidate ``min_inspections`` thresholds for the ranking and how many businesses each retains.

    Has one row per distinct inspection total among business names. ``max_total`` is the same in every row and gives
    the upper bound for the dashboard control.
    """
    return count_businesses_by_threshold(read_scoped(spark, data_dir, scope))
