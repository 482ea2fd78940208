"""Approximate aggregations using fixed-size sketches, for cases where an exact result would shuffle every value."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.functions.text import business_name
from platewatch.operators.profiling import aggregate_per_column
from platewatch.operators.sequences import with_window_columns
from platewatch.plans.licenses import LICENSE_KEY, VISIT_ORDER, visits
from platewatch.plans.scope import Scope, read_scoped
from platewatch.schemas import SOURCE_FIELDS
from platewatch.sources.stored import StoredTable
from platewatch.sources.tables import read_published, read_raw
from platewatch.sources.workspace import work_folder

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# Bounds the relative rank error of quantiles at 1/10,000.
_QUANTILE_ACCURACY = 10_000
_GAP_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}


def estimate_column_cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact ``non_null`` count, exact ``max_length`` and estimated ``distinct_values`` per string column."""

    def approx_distinct_count(column: Column) -> Column:
        # Hash the values first because the HLL sketch ignores empty strings.
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(
                F.when(column.isNotNull(), F.xxhash64(column)), _REGISTER_BITS
            )
        )

    aggregations = {
        "non_null": F.count,
        "distinct_values": approx_distinct_count,
        "max_length": lambda column: F.max(F.length(column)),
    }
    return aggregate_per_column(df, columns, aggregations)


def license_sketches(inspections: DataFrame) -> DataFrame:
    """Return the ``inspections`` count and a mergeable HLL ``sketch`` of licenses per ZIP and year."""
    valid_inspections = inspections.where(
        F.isnotnull("zip") & F.isnotnull("license_") & F.isnotnull("inspection_date")
    )
    return valid_inspections.groupBy(
        "zip", F.year("inspection_date").alias("year")
    ).agg(
        F.count("*").alias("inspections"),
        F.hll_sketch_agg("license_", _REGISTER_BITS).alias("sketch"),
    )


def estimate_license_totals(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct ``licenses`` per ZIP and year, per ZIP, per year and overall."""
    return sketches.cube("zip", "year").agg(
        F.sum("inspections").alias("inspections"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("licenses"),
    )


def estimate_frequent_values(
    df: DataFrame, column: str, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return all values that make up at least ``min_share`` of non-null rows, and none below ``min_share - tolerance``.

    A Misra-Gries sketch with m counters has an error of at most 3.5 / m of the total count. The sketch is sized to
    keep the error within half the tolerance, and the result is filtered at ``min_share - tolerance / 2``.
    """
    num_counters = math.ceil(7 / tolerance)
    top_k = math.ceil(1 / (min_share - tolerance))
    sketch = F.call_function(
        "approx_top_k", F.col(column), F.lit(top_k), F.lit(max(num_counters, top_k))
    )
    summary = df.where(F.isnotnull(column)).agg(
        sketch.alias("top"), F.count("*").alias("total_records")
    )
    value_counts = summary.select(
        F.inline("top").alias(column, "records"), "total_records"
    )
    return value_counts.where(
        F.col("records") >= (min_share - tolerance / 2) * F.col("total_records")
    )


def estimate_gap_quantiles(inspections: DataFrame) -> DataFrame:
    """Estimate quantiles of the days between a license's consecutive visits, by the earlier visit's risk level."""
    lag_columns = {"previous": F.struct("inspection_date", "risk")}
    history = with_window_columns(
        visits(inspections, "risk"), LICENSE_KEY, VISIT_ORDER, before=lag_columns
    )
    gap_days = F.datediff("inspection_date", "previous.inspection_date")
    quantiles = F.percentile_approx(
        gap_days, list(_GAP_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        history.where(F.isnotnull("previous.risk"))
        .groupBy(F.col("previous.risk").alias("risk"))
        .agg(
            F.count("*").alias("gaps"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_GAP_QUANTILES)
            ),
        )
    )


def approx_column_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each raw field to profile a large batch cheaply.

    Returns one row per field. Estimates are accurate to about 1%; the non-null count and maximum length are exact.
    """
    return estimate_column_cardinalities(read_raw(spark, data_dir), SOURCE_FIELDS)


def approx_distinct_licenses(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Store a license sketch per ZIP and year, then estimate distinct licenses at every level from the stored sketches.

    Returns one row per ZIP and year, per ZIP, per year and overall; rolled-up dimensions are null. Inspection
    counts are exact, and license counts are accurate to about 1%.
    """
    table = StoredTable(spark, work_folder(spark, "license-sketches"))
    return estimate_license_totals(
        table.replace(license_sketches(read_scoped(spark, data_dir, scope)))
    )


def approx_frequent_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business names that appear in at least 0.5% of the raw records.

    Counts are approximate, to within 0.1% of the total record count. Names just below the threshold may be included.
    """
    return estimate_frequent_values(
        read_raw(spark, data_dir).select(business_name().alias("business_name")),
        "business_name",
    )


def approx_inspection_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the time between inspections for each risk level.

    Returns one row per risk level, with the approximate median, 90th and 99th percentiles in days.
    """
    return estimate_gap_quantiles(read_published(spark, data_dir))
