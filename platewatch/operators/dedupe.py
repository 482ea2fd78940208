"""Deduplication by key with an explicit sort order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewatch.operators.lookups import join_aggregate


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order``. Each task drops its local duplicates before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_copy", row_number).where(F.col("_copy") == 1).drop("_copy")


def deduplicate_with_aggregates(
    rows: DataFrame, keys: Sequence[str], order: str, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Return the first row per key along with aggregates over all of the key's rows, in one shuffle."""
    payload = F.struct(
        *(name for name in rows.columns if name not in keys and name not in aggregates)
    )
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    groups = rows.groupBy(*keys).agg(
        F.min_by(payload, order).alias("_first"), *agg_exprs
    )
    return groups.select(*keys, "_first.*", *aggregates)


def flag_duplicates(rows: DataFrame, key: Column, order: str) -> DataFrame:
    """Add ``is_later_copy``, which is true if a row with a lower ``order`` has the same non-null key.

    Most keys are unique. Duplicates are found from ``key`` and ``order`` alone, without sending a group to one task.
    """
    keyed = rows.withColumn("_key", key)
    groups = keyed.groupBy("_key").agg(
        F.min(order).alias("_first"), F.count("_key").alias("copies")
    )
    joined = join_aggregate(
        keyed,
        groups.where(F.col("copies") > 1).drop("copies"),
        ["_key"],
        "left",
        spread=[order],
    )
    return joined.select(
        *rows.columns,
        F.coalesce(F.col(order) > F.col("_first"), F.lit(False)).alias("is_later_copy"),
    )
