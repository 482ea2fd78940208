"""Fail rates broken down by ZIP, facility category, month and branch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewatch.functions.facilities import facility_category
from platewatch.operators.lookups import join_aggregate
from platewatch.operators.ranking import top_per_group
from platewatch.plans.reports import (
    MIN_INSPECTIONS,
    compute_fail_counts,
    compute_fail_rates,
)
from platewatch.plans.scope import Scope, read_scoped
from platewatch.sources.tables import read_published
from platewatch.sources.workspace import checkpoint


def rank_worst_businesses_per_zip(
    inspections: DataFrame, top_n: int = 10, min_inspections: int = MIN_INSPECTIONS
) -> DataFrame:
    """Return the business names with the highest rounded fail rate in each ZIP, breaking ties by name ascending."""
    valid_inspections = inspections.where(F.isnotnull("zip") & F.isnotnull("dba_name"))
    business_rates = compute_fail_rates(
        compute_fail_counts(valid_inspections, "zip", "dba_name"), min_inspections
    )
    return top_per_group(
        business_rates, ["zip"], [F.desc("fail_rate"), "dba_name"], top_n
    )


def compute_yearly_category_rates(inspections: DataFrame) -> DataFrame:
    """Compute the fail rate per facility category and year, along with the previous calendar year's rate."""
    # Pre-aggregate so the category patterns run once per facility type and year instead of once per inspection.
    facility_type_counts = compute_fail_counts(
        inspections, "facility_type", F.year("inspection_date").alias("year")
    )
    previous_year_window = (
        Window.partitionBy("facility_category").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        facility_type_counts.groupBy(
            facility_category().alias("facility_category"), "year"
        )
        .agg(F.sum("total").alias("total"), F.sum("fail").alias("fail"))
        .withColumn("fail_rate", F.col("fail") / F.col("total"))
        .withColumn("previous_fail_rate", F.max("fail_rate").over(previous_year_window))
    )


def compute_rolling_zip_rates(inspections: DataFrame) -> DataFrame:
    """Compute counts and rolling 12-month totals and fail rates for every month from each ZIP's first to its last.

    The windows run over monthly aggregates, so high-volume ZIPs do not skew the window partitions.
    """
    valid_inspections = inspections.where(
        F.isnotnull("zip") & F.isnotnull("inspection_date")
    )
    monthly_counts = compute_fail_counts(
        valid_inspections, "zip", F.trunc("inspection_date", "month").alias("active")
    )
    next_active_month = F.lead("active").over(
        Window.partitionBy("zip").orderBy("active")
    )
    month_ranges = monthly_counts.withColumn(
        "until", F.coalesce(F.add_months(next_active_month, -1), "active")
    )
    month_offsets = F.sequence(
        F.lit(0), F.months_between("until", "active").cast("int")
    )
    gap_filled_counts = month_ranges.withColumn(
        "step", F.explode(month_offsets)
    ).select(
        "zip",
        F.add_months("active", "step").alias("month"),
        F.when(F.col("step") == 0, F.col("total")).otherwise(0).alias("inspections"),
        F.when(F.col("step") == 0, F.col("fail")).otherwise(0).alias("failures"),
    )
    rolling_window = Window.partitionBy("zip").orderBy("month").rowsBetween(-11, 0)
    rolling_totals = gap_filled_counts.withColumns(
        {
            f"{name}_12m": F.sum(name).over(rolling_window)
            for name in ("inspections", "failures")
        }
    )
    return rolling_totals.withColumn(
        "fail_rate_12m", F.try_divide("failures_12m", "inspections_12m")
    )


def compute_branch_rates(inspections: DataFrame, min_branches: int = 3) -> DataFrame:
    """Compare each license's fail rate with the rest of its chain (licenses sharing a name) and the chain median."""
    valid_inspections = inspections.where(
        F.isnotnull("dba_name") & F.isnotnull("license_")
    )
    branch_counts = checkpoint(
        compute_fail_counts(valid_inspections, "dba_name", "license_")
    )
    branch_rates = branch_counts.withColumn("fail_rate", F.col("fail") / F.col("total"))
    # The exact median only needs each chain's distinct rates and their frequencies.
    rate_frequencies = branch_rates.groupBy("dba_name", "fail_rate").agg(
        F.count("*").alias("ties"),
        F.sum("total").alias("total"),
        F.sum("fail").alias("fail"),
    )
    chain_stats = rate_frequencies.groupBy("dba_name").agg(
        F.sum("ties").alias("branches"),
        F.sum("total").alias("chain_total"),
        F.sum("fail").alias("chain_fail"),
        F.percentile("fail_rate", 0.5, F.col("ties")).alias("median_branch_rate"),
    )
    others_fail_rate = (F.col("chain_fail") - F.col("fail")) / (
        F.col("chain_total") - F.col("total")
    )
    chain_branches = join_aggregate(
        branch_rates,
        chain_stats.where(F.col("branches") >= max(min_branches, 2)),
        ["dba_name"],
    )
    return chain_branches.select(
        *branch_rates.columns,
        "branches",
        others_fail_rate.alias("others_fail_rate"),
        "median_branch_rate",
    )


def worst_businesses_per_zip(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return the ten business names with the highest fail rate in each ZIP.

    A name needs at least five inspections in the ZIP to qualify. ``position`` ranks by rounded rate, then by name.
    """
    return rank_worst_businesses_per_zip(read_scoped(spark, data_dir, scope))


def facility_category_fail_rates(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Compute yearly fail rates by facility category.

    Returns one row per category and year, including the previous calendar year's rate if that year had inspections.
    """
    return compute_yearly_category_rates(read_scoped(spark, data_dir, scope))


def rolling_zip_fail_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled monthly counts and the rolling 12-month fail rate for each ZIP.

    Returns one row per month from a ZIP's first inspection to its last. The rate is null when the 12-month window
    contains no inspections.
    """
    return compute_rolling_zip_rates(read_published(spark, data_dir))


def chain_branch_fail_rates(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Compare the fail rate of each branch with the rest of its chain.

    A chain is a business name with at least three licenses. Returns one row per chain and license, to distinguish an
    outlier branch from a chain-wide problem.
    """
    return compute_branch_rates(read_scoped(spark, data_dir, scope))
