"""Forecast one year of monthly inspection volume per ZIP code."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.sources.tables import read_published
from platewatch.sources.workspace import checkpoint

_MONTHS = range(1, 13)
# Pseudocount added to each calendar month, so sparse history does not produce spurious seasonality.
_SEASON_PRIOR = 50


def monthly_forecast(
    inspections: DataFrame, year: int, half_life_months: float = 24
) -> DataFrame:
    """Return each ZIP's monthly ``forecast`` and ``actual`` counts for ``year``, fitting on earlier years only.

    The forecast is the ZIP's level times the month's seasonal factor. A single ZIP is too noisy to estimate
    seasonality, so the factors are pooled across all ZIPs. The level is the exponentially weighted mean of the ZIP's
    seasonally adjusted counts since its first month, including empty months, with a half-life of ``half_life_months``.
    """
    valid_df = inspections.where(
        F.isnotnull("zip") & (F.year("inspection_date") <= year)
    )
    monthly_counts = checkpoint(
        valid_df.groupBy(
            "zip", F.trunc("inspection_date", "month").alias("month")
        ).count()
    )
    history = monthly_counts.where(F.year("month") < year)

    volumes = dict(history.groupBy(F.month("month")).sum("count").collect())
    smoothed = [volumes.get(month, 0) + _SEASON_PRIOR for month in _MONTHS]
    seasonality = F.element_at(
        F.lit([12 * volume / sum(smoothed) for volume in smoothed]), F.month("month")
    )

    decay = 0.5 ** (1 / half_life_months)
    age_months = 12 * (year - F.year("month")) - F.month("month")
    total_weight = (1 - F.pow(decay, F.max(age_months) + 1)) / (1 - decay)
    level = (
        F.sum(F.pow(decay, age_months) * F.col("count") / seasonality) / total_weight
    )
    levels = history.groupBy("zip").agg(level.alias("level"))

    forecast_grid = levels.withColumn(
        "month", F.explode(F.lit([date(year, month, 1) for month in _MONTHS]))
    )
    return forecast_grid.join(monthly_counts, ["zip", "month"], "left").select(
        "zip",
        "month",
        F.coalesce("count", F.lit(0)).alias("actual"),
        (F.col("level") * seasonality).alias("forecast"),
    )


def forecast_monthly_inspections(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Forecast a year of monthly inspection volume for every ZIP and return it alongside the actual counts.

    Returns twelve rows per ZIP with inspections before ``year``. The forecast uses no data from ``year`` itself.
    """
    return monthly_forecast(read_published(spark, data_dir), year)
