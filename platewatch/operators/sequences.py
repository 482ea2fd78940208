"""Skew-resistant window functions over the ordered rows of each key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewatch.session import get_hot_key_threshold, get_shuffle_partitions
from platewatch.sources.workspace import checkpoint

# Approximate cap on block boundaries across all keys. The block size grows with the input to stay within it.
_MAX_BLOCK_BOUNDARIES = 10_000
# Blocks are hash-partitioned, so the load is only balanced if each task gets several.
_BLOCKS_PER_TASK = 8
_SAMPLES_PER_BLOCK = 32


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    before: Mapping[str, Column] | None = None,
    after: Mapping[str, Column] | None = None,
    running: Mapping[str, Column] | None = None,
    remaining: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add window columns partitioned by ``keys`` and sorted by ``order``.

    Each mapping pairs output column names with expressions. ``before`` yields the nearest preceding non-null value,
    ``after`` the nearest following non-null value, ``running`` the cumulative sum through the current row, and
    ``remaining`` the sum from the current row onward. Keys and summed values must not be null, and ``order`` must
    be unique within a key.

    Hot keys are split into blocks of consecutive rows, which are processed in parallel and combined using one small
    summary row per block. Sampling only determines the block boundaries and does not affect the result.
    """
    before, after, running, remaining = (
        before or {},
        after or {},
        running or {},
        remaining or {},
    )
    sum_cols = [*running, *remaining]
    df = df.withColumns({**before, **after, **running, **remaining})

    def build_window_exprs(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> dict[str, Column]:
        forward = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        backward = Window.partitionBy(*partition_cols).orderBy(*map(F.desc, order_cols))
        start = Window.unboundedPreceding
        return {
            **{
                name: F.last(name, ignorenulls=True).over(
                    forward.rowsBetween(start, -1)
                )
                for name in before
            },
            **{
                name: F.last(name, ignorenulls=True).over(
                    backward.rowsBetween(start, -1)
                )
                for name in after
            },
            **{
                name: F.sum(name).over(forward.rowsBetween(start, 0))
                for name in running
            },
            **{
                name: F.sum(name).over(backward.rowsBetween(start, 0))
                for name in remaining
            },
        }

    blocks = _split_hot_keys_into_blocks(df, keys, order)
    if blocks is None:
        return df.withColumns(build_window_exprs(keys, order))

    block_keys = [*keys, "_block"]
    sort_key = F.struct(*order)
    block_summaries = (
        blocks.where("_is_cut")
        .groupBy(*block_keys)
        .agg(
            *(
                F.max_by(name, F.when(F.isnotnull(name), sort_key)).alias(name)
                for name in before
            ),
            *(
                F.min_by(name, F.when(F.isnotnull(name), sort_key)).alias(name)
                for name in after
            ),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
    )
    cross_block_exprs = build_window_exprs(keys, ["_block"])
    cross_block_exprs.update(
        {name: cross_block_exprs[name] - F.col(name) for name in sum_cols}
    )
    cross_block_struct = F.struct(
        *(expr.alias(name) for name, expr in cross_block_exprs.items())
    )
    cross_block_values = F.broadcast(
        block_summaries.select(*block_keys, cross_block_struct.alias("_outside"))
    )
    merged_exprs = {
        **{
            name: F.coalesce(name, F.col("_outside")[name])
            for name in [*before, *after]
        },
        **{
            name: F.col(name) + F.coalesce(F.col("_outside")[name], F.lit(0))
            for name in sum_cols
        },
    }
    partial_results = blocks.withColumns(build_window_exprs(block_keys, order))
    return (
        partial_results.join(cross_block_values, block_keys, "left")
        .withColumns(merged_exprs)
        .select(*df.columns)
    )


def _split_hot_keys_into_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame | None:
    """Add a ``_block`` index and an ``_is_cut`` flag marking split keys, or return None if there are no hot keys."""
    row_count = df.count()
    hot_key_threshold = get_hot_key_threshold(df.sparkSession)
    if row_count <= hot_key_threshold:
        return None
    balanced_size = row_count // (
        _BLOCKS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    )
    block_size = max(
        min(hot_key_threshold, balanced_size), row_count // _MAX_BLOCK_BOUNDARIES, 1
    )
    stride = min(_SAMPLES_PER_BLOCK, block_size)
    sort_key = F.struct(*order)
    sample = df.select(*keys, sort_key.alias("place")).sample(
        stride / block_size, seed=0
    )
    numbered = sample.withColumn(
        "number", F.row_number().over(Window.partitionBy(*keys).orderBy("place"))
    )
    split_points = numbered.where(F.col("number") % stride == 0)
    boundaries = checkpoint(
        split_points.groupBy(*keys).agg(
            F.sort_array(F.collect_list("place")).alias("_cuts")
        )
    )
    max_boundaries = boundaries.agg(F.max(F.size("_cuts"))).first()[0]
    if not max_boundaries:
        return None

    # Count the boundaries at or before each row with a binary search, using one projection per bit.
    blocks = df.join(F.broadcast(boundaries), list(keys), "left").withColumn(
        "_block", F.lit(0)
    )
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate_block = F.col("_block") + (1 << bit)
        reached_boundary = F.get("_cuts", candidate_block - 1) <= sort_key
        blocks = blocks.withColumn(
            "_block",
            F.when(reached_boundary, candidate_block).otherwise(F.col("_block")),
        )
    return blocks.withColumn("_is_cut", F.isnotnull("_cuts")).drop("_cuts")
