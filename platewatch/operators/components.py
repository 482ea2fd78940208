"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.operators.lookups import fits_broadcast, salted_join
from platewatch.sources.workspace import checkpoint, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with its ``component``, identified by one representative node.

    ``edges`` holds the endpoints of each edge in ``a`` and ``b``. Each iteration merges every node into its
    neighbour with the lowest hash, which shrinks the graph by a constant factor regardless of topology. Chains
    therefore converge in a logarithmic number of iterations, and no single task gets all edges of a high-degree node.
    """
    active_edges = materialize(_normalize_edges(edges))
    merge_history: list[tuple[DataFrame, bool]] = []
    can_broadcast = False
    while not active_edges.isEmpty():
        merges = checkpoint(
            _select_merge_targets(active_edges, step=len(merge_history))
        )
        can_broadcast = can_broadcast or fits_broadcast(merges)
        merge_history.append((merges, can_broadcast))
        active_edges = materialize(
            _normalize_edges(
                _relabel(
                    _relabel(active_edges, "a", merges, can_broadcast),
                    "b",
                    merges,
                    can_broadcast,
                )
            )
        )
    if not merge_history:
        return active_edges.toDF("node", "component")

    labels, can_broadcast = merge_history.pop()
    for merges, can_broadcast_merges in reversed(merge_history):
        labels = _relabel(merges, "component", labels, can_broadcast)
        can_broadcast = can_broadcast_merges
    return checkpoint(labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.where(F.col("a") != F.col("b"))
    return without_self_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _select_merge_targets(edges: DataFrame, step: int) -> DataFrame:
    """Select each node's neighbour with the lowest hash, seeded by ``step``.

    In even steps a node selects itself if its own hash is lower, which lets small components converge. In odd steps
    it must select a neighbour, so all leaves of a high-degree node merge at once.
    """
    adjacency = edges.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    )
    seed = F.lit(step)
    target = F.min_by("neighbour", F.xxhash64(seed, "neighbour"))
    if step % 2 == 0:
        target = F.when(
            F.xxhash64(seed, "node") < F.xxhash64(seed, target), F.col("node")
        ).otherwise(target)
    return adjacency.groupBy("node").agg(target.alias("component"))


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving nodes without a label unchanged."""
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    joined = (
        df.join(F.broadcast(lookup), column, "left")
        if can_broadcast
        else salted_join(df, lookup, [column])
    )
    return joined.withColumn(column, F.coalesce("_label", column)).select(*df.columns)
