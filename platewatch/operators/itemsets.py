"""Level-wise frequent itemset mining."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.operators.lookups import join_lookup
from platewatch.sources.workspace import materialize

# Each step recomputes the joins since the last materialization. Repeating a few is cheaper than materializing.
_STEPS_PER_TABLE = 3


def items_after(items_col: str, index_col: str) -> Column:
    """Return the array elements after the zero-based position in ``index_col``."""
    return F.slice(items_col, F.col(index_col) + 2, F.size(items_col))


def find_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return all sets of ``items`` that occur in at least ``min_count`` baskets, with their ``count``.

    ``baskets`` must have distinct integer ``items`` in ascending order and a ``count`` of identical baskets. An
    itemset can be frequent only if its prefix is, so each step extends only the frequent itemsets, using the
    remaining items of each basket. Support is counted with a regular aggregation. Unlike FP-growth, which builds one
    in-memory tree per item, no task has to hold every basket that contains a popular item.
    """
    prefixes = baskets.select(
        F.array().cast("array<int>").alias("items"),
        F.col("items").alias("later"),
        "count",
    )
    frequent_itemsets = []
    while True:
        candidates = prefixes.select(
            "*", F.posexplode("later").alias("index", "item")
        ).withColumn("items", F.array_append("items", F.col("item")))
        counts = candidates.groupBy("items").agg(F.sum("count").alias("count"))
        frequent_itemsets.append(materialize(counts.where(F.col("count") >= min_count)))
        if frequent_itemsets[-1].isEmpty():
            return reduce(DataFrame.unionByName, frequent_itemsets)
        frequent_candidates = join_lookup(
            candidates, frequent_itemsets[-1].select("items"), ["items"], "inner"
        )
        extendable = frequent_candidates.where(F.col("index") + 1 < F.size("later"))
        prefixes = extendable.select(
            "items", items_after("later", "index").alias("later"), "count"
        )
        if len(frequent_itemsets) % _STEPS_PER_TABLE == 0:
            prefixes = materialize(
                prefixes.groupBy("items", "later").agg(F.sum("count").alias("count"))
            )
