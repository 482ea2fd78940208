"""Lookup joins that handle large lookup tables and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from platewatch.session import get_broadcast_threshold, get_hot_key_threshold
from platewatch.sources.workspace import checkpoint

# Only the most frequent keys are salted. Keys beyond this limit hold too small a share of the rows to need it.
_MAX_SALTED_KEYS = 10_000


def _estimate_row_bytes(schema: StructType) -> Column:
    size = F.lit(8 * (len(schema) + 1)).cast("bigint")
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size += F.coalesce(F.octet_length(F.to_json(field.name)), F.lit(0))
    return size


def fits_broadcast(df: DataFrame) -> bool:
    """Scan the DataFrame and return whether its estimated uncompressed size is within the broadcast threshold."""
    size = df.agg(F.sum(_estimate_row_bytes(df.schema))).first()[0] or 0
    return size <= get_broadcast_threshold(df.sparkSession)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread: Sequence[str] | None = None,
) -> DataFrame:
    """Run an inner or left shuffle join, salting hot keys to distribute their rows across tasks.

    Only the lookup rows for hot keys are replicated. The salt is a hash of the ``spread`` columns (all columns by
    default), so partitioning is deterministic across task retries. Null keys are salted like any other key.
    """
    threshold = get_hot_key_threshold(df.sparkSession)
    key_hash = F.xxhash64(*keys)
    key_counts = (
        df.groupBy(key_hash.alias("_key_hash"))
        .count()
        .where(F.col("count") > threshold)
    )
    top_keys = key_counts.orderBy(F.desc("count")).limit(_MAX_SALTED_KEYS)
    hot_keys = F.broadcast(
        checkpoint(
            top_keys.select(
                "_key_hash", F.ceil(F.col("count") / threshold).alias("_pieces")
            )
        )
    )
    num_salts = F.coalesce("_pieces", F.lit(1))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.withColumn("_key_hash", key_hash).join(
            hot_keys, "_key_hash", "left"
        )
        return joined.withColumn("_piece", salt).drop("_key_hash", "_pieces")

    # Equal keys produce the same hash only if they have the same type.
    lookup = lookup.withColumns(
        {key: F.col(key).cast(df.schema[key].dataType.simpleString()) for key in keys}
    )
    salted = with_salt(df, F.pmod(F.xxhash64(*(spread or df.columns)), num_salts))
    replicated_lookup = with_salt(
        lookup, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup.hint("merge"), [*keys, "_piece"], how).drop(
        "_piece"
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread: Sequence[str] | None = None,
) -> DataFrame:
    """Join to a stored or checkpointed lookup, using a broadcast join if it fits and a salted join otherwise."""
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, how, spread)


def join_aggregate(
    df: DataFrame,
    agg_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread: Sequence[str] | None = None,
) -> DataFrame:
    """Join to a derived table, such as group totals, checkpointing it so that it is computed only once.

    Use this instead of a window over the whole group, which would send all rows of a hot key to a single task.
    """
    return join_lookup(df, checkpoint(agg_df), keys, how, spread)


def join_on_row_key(df: DataFrame, results: DataFrame, *row_key: str) -> DataFrame:
    """Inner-join wide rows to results computed from a subset of their columns.

    ``row_key`` must be unique on both sides, so no salting is needed and the wide rows are shuffled at most once.
    """
    results = checkpoint(results)
    return df.join(
        F.broadcast(results) if fits_broadcast(results) else results.hint("merge"),
        list(row_key),
    )


def join_lookup_to_wide_rows(
    df: DataFrame, lookup: DataFrame, key: str, row_key: Sequence[str]
) -> DataFrame:
    """Left-join wide rows to a stored or checkpointed lookup without shuffling them by its unique ``key``.

    If the lookup is too large to broadcast, only ``key`` and the unique ``row_key`` are shuffled for the lookup. The
    results are joined back on the row key, which has no skew and is often already the partitioning key.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), key, "left")
    keys_df = checkpoint(df.select(*row_key, key).where(F.isnotnull(key)))
    return df.join(
        salted_join(keys_df, lookup, [key], "inner").drop(key), list(row_key), "left"
    )
