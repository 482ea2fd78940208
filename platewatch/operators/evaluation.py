"""Prevent expensive expressions from being evaluated more than once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that blocks predicate pushdown, so downstream filters do not recompute it.

    Spark pushes a filter below a projection by inlining the projected expression. It cannot push a filter below
    the ``explode`` that generates the column.
    """
    return df.withColumn(name, expr).withColumn(name, F.explode(F.array(name)))
