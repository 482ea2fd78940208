"""Single-scan data profiling for any table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _column(name: str) -> Column:
    """Return the top-level column with this exact name, quoted so that dots are not parsed as nested fields."""
    return F.col("`{}`".format(name.replace("`", "``")))


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    metrics: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return one row per ``column_name``, with each named aggregate of that column."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            *(
                agg_fn(_column(name)).alias(metric_name)
                for metric_name, agg_fn in metrics.items()
            ),
        )
        for name in columns
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's ``data_type`` and its ``total_rows``, ``non_null`` and ``nulls`` counts."""
    counts = aggregate_per_column(
        df, df.columns, {"total_rows": lambda _: F.count("*"), "non_null": F.count}
    )
    types = F.create_map(
        *(F.lit(value) for name_and_type in df.dtypes for value in name_and_type)
    )
    return counts.select(
        "column_name",
        types[F.col("column_name")].alias("data_type"),
        "total_rows",
        "non_null",
        (F.col("total_rows") - F.col("non_null")).alias("nulls"),
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count ``records`` per ``column_name`` and distinct ``value`` (cast to string), including nulls."""
    string_df = df.select(
        *(_column(name).cast("string").alias(name) for name in columns)
    )
    values = string_df.unpivot(
        [], [_column(name) for name in columns], "column_name", "value"
    )
    return values.groupBy("column_name", "value").agg(F.count("*").alias("records"))


def preview_rows(df: DataFrame, order: Sequence[str], num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows sorted by ``order``, which is required because DataFrames are unordered."""
    return df.orderBy(*order).limit(num_rows)
