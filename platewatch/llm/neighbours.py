"""Approximate nearest neighbour search over a neighbour graph using beam search, with recall measurement.

All queries traverse the graph together, one iteration at a time. Each query vector is sent to the shards holding its
candidate nodes and only their scores are returned, so the cost depends on the queries and beam width, not graph size.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewatch.llm.arrays import (
    RaggedArray,
    to_list_array,
    run_offsets,
    iter_batch_slices,
)
from platewatch.llm.corpus import read_embeddings
from platewatch.llm.neighbour_graph import (
    NeighbourGraph,
    to_padded_matrix,
    build_graph,
    get_shard_ids,
    select_valid_vectors,
)
from platewatch.llm.steps import materialize_step
from platewatch.operators.lookups import join_lookup

BEAM_WIDTHS = (256, 1024, 4096)
# A shard with more scores to compute than this, such as one holding a hub node, is replicated across several tasks.
SCORES_PER_TASK = 1 << 24
# Split at most this many of the busiest shards; the rest have too small a share of the work to need it.
_MAX_SPLIT_SHARDS = 1000
_EDGES_PER_BATCH = 1 << 20
# Distance is the negated inner product, so an ascending sort puts the nearest first and breaks ties by id.
_BEAM_TYPE = "array<struct<distance: double, node: bigint>>"
_log = logging.getLogger(__name__)


def search_graph(
    graph: NeighbourGraph,
    queries: DataFrame,
    count: int = 20,
    beam: int = BEAM_WIDTHS[0],
) -> DataFrame:
    """Return the approximate top ``count`` vectors by inner product for each valid ``vec_id`` and ``embedding``.

    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score``. Ties go to the smaller id, and
    a query's own id is excluded. Each query keeps the best ``beam`` nodes and expands the newly added ones until its
    results are unchanged for two consecutive iterations. A wider beam improves recall; see ``measure_recall``.
    Invalid queries and an empty graph produce no rows, duplicate rows count once, and other columns are ignored.
    """
    if beam <= count:
        raise ValueError(f"The beam must hold more than the {count} answers")
    state = materialize_step(_get_entry_points(graph, queries))
    finished_dfs = []
    while not state.isEmpty():
        next_state = materialize_step(_expand_frontier(graph, state, count, beam))
        is_active = (F.col("idle_steps") < 2) & (F.size("frontier") > 0)
        state = next_state.where(is_active)
        finished_dfs.append(next_state.where(~is_active))
    for finished_df in finished_dfs:
        state = state.unionByName(finished_df)

    # Among duplicates of a vector, only the smallest ids can appear in the results.
    by_id = (
        Window.partitionBy("embedding")
        .orderBy("vec_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    numbered_vectors = graph.vectors.withColumns(
        {"node": F.min("vec_id").over(by_id), "copy": F.row_number().over(by_id)}
    )
    candidates = state.select("query_id", F.inline(F.slice("beam", 1, count + 1)))
    candidates = candidates.join(
        numbered_vectors.where(F.col("copy") <= count + 1), "node"
    )
    return _rank_top_k(candidates.withColumn("score", 0.0 - F.col("distance")), count)


def _rank_top_k(scored: DataFrame, count: int) -> DataFrame:
    rank = (
        F.row_number()
        .over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        .alias("rank")
    )
    return (
        scored.where("vec_id != query_id")
        .select("query_id", rank, "vec_id", "score")
        .where(F.col("rank") <= count)
    )


def _get_entry_points(graph: NeighbourGraph, queries: DataFrame) -> DataFrame:
    """Start each query at its own vector, if indexed, and at the first node of a shard chosen by hashing its id."""
    entry_points = materialize_step(
        graph.nodes.groupBy("shard").agg(F.min("node").alias("entry"))
    )
    sharded_queries = select_valid_vectors(queries).withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), F.lit(graph.shards))
    )
    own_nodes = graph.nodes.select("embedding", F.col("node").alias("own"))
    fallback_entry = F.lit(entry_points.agg(F.min("entry")).first()[0])
    return (
        join_lookup(sharded_queries, entry_points, ["shard"])
        .join(own_nodes, "embedding", "left")
        .select(
            F.col("vec_id").alias("query_id"),
            "embedding",
            F.array().cast(_BEAM_TYPE).alias("beam"),
            F.array_compact(F.array("own", F.coalesce("entry", fallback_entry))).alias(
                "frontier"
            ),
            F.lit(0).alias("idle_steps"),
        )
    )


def _expand_frontier(
    graph: NeighbourGraph, state: DataFrame, count: int, beam: int
) -> DataFrame:
    """Score the neighbours of each query's frontier and keep the best ``beam`` nodes."""
    frontier_nodes = state.select("query_id", F.explode("frontier").alias("node")).join(
        graph.nodes, "node"
    )
    candidates = state.join(
        frontier_nodes.groupBy("query_id").agg(_collect_flattened("links")), "query_id"
    ).select(
        "query_id",
        "embedding",
        F.coalesce(F.get("beam.distance", beam - 1), F.lit(float("inf"))).alias(
            "farthest"
        ),
        F.array_except("links", F.col("beam.node")).alias("nodes"),
    )
    visits = candidates.mapInArrow(
        partial(_split_by_shard, shards=graph.shards),
        f"{candidates.schema.toDDL()}, shard bigint",
    )
    scored = (
        _score_visits(graph, materialize_step(visits), beam)
        .groupBy("query_id")
        .agg(_collect_flattened("found"))
    )
    next_beam = F.slice(
        F.sort_array(F.concat("beam", F.coalesce("found", F.array()))), 1, beam
    )
    is_unchanged = F.slice("best", 1, count + 1) == F.slice("beam", 1, count + 1)
    return (
        state.join(scored, "query_id", "left")
        .withColumn("best", next_beam)
        .select(
            "query_id",
            "embedding",
            F.col("best").alias("beam"),
            F.array_except("best.node", F.col("beam.node")).alias("frontier"),
            F.when(is_unchanged, F.col("idle_steps") + 1)
            .otherwise(0)
            .alias("idle_steps"),
        )
    )


def _collect_flattened(column: str) -> Column:
    return F.flatten(F.collect_list(column)).alias(column)


def _split_by_shard(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    """Split each query's ``nodes`` into visits: one row per query and shard."""
    for batch in batches:
        for batch_slice in iter_batch_slices(
            batch["nodes"].value_lengths().to_numpy(), _EDGES_PER_BATCH
        ):
            nodes = RaggedArray.from_lists(batch["nodes"][batch_slice])
            visit_keys = nodes.owners() * shards + get_shard_ids(nodes.values, shards)
            order = np.argsort(visit_keys)
            visits = RaggedArray(nodes.values[order], run_offsets(visit_keys[order]))
            query_indices, shard_ids = np.divmod(
                visit_keys[order[visits.offsets[:-1]]], shards
            )
            query_rows = batch[batch_slice].drop_columns("nodes").take(query_indices)
            yield query_rows.append_column("nodes", visits.to_lists()).append_column(
                "shard", shard_ids
            )


def _score_visits(graph: NeighbourGraph, visits: DataFrame, beam: int) -> DataFrame:
    """Score each visit's nodes and return those near enough to enter the query's beam in ``found``."""
    dimensions = graph.dimensions

    def score_shard(shard_visits: pa.Table, shard: pa.Table) -> pa.Table:
        query_vectors, node_vectors = (
            to_padded_matrix(RaggedArray.from_lists(table["embedding"]), dimensions)
            for table in (shard_visits, shard)
        )
        nodes = RaggedArray.from_lists(shard_visits["nodes"])
        node_indices = RaggedArray(
            pc.index_in(nodes.values, shard["node"]).to_numpy(), nodes.offsets
        )
        distances = [np.empty(0)]
        candidates = [np.empty(0, np.int64)]
        for row, max_distance in enumerate(shard_visits["farthest"].to_numpy()):
            distance = -np.einsum(
                "nd,d->n",
                node_vectors.take(node_indices[row], axis=0),
                query_vectors[row],
            )
            is_near = distance <= min(
                max_distance,
                np.partition(distance, beam)[beam] if len(distance) > beam else np.inf,
            )
            distances.append(distance[is_near])
            candidates.append(nodes[row][is_near])
        items = pa.StructArray.from_arrays(
            [np.concatenate(distances), np.concatenate(candidates)],
            ["distance", "node"],
        )
        offsets = np.cumsum([len(node_ids) for node_ids in candidates])
        return shard_visits.select(["query_id"]).append_column(
            "found", to_list_array(items, offsets)
        )

    shard_splits = visits.groupBy("shard").agg(
        F.ceil(F.sum(F.size("nodes")) / SCORES_PER_TASK).alias("pieces")
    )
    skewed_shards = (
        shard_splits.where("pieces > 1")
        .orderBy(F.desc("pieces"))
        .take(_MAX_SPLIT_SHARDS)
    )
    splits_by_shard = F.create_map(
        *(
            F.lit(value).cast("bigint")
            for row in skewed_shards or [(0, 1)]
            for value in row
        )
    )
    num_splits = F.coalesce(splits_by_shard[F.col("shard")], F.lit(1))
    salted_visits = visits.withColumn("piece", F.pmod(F.hash("query_id"), num_splits))
    replicated_nodes = graph.nodes.drop("links").withColumn(
        "piece", F.explode(F.sequence(F.lit(0), num_splits - 1))
    )
    cogrouped = salted_visits.groupBy("shard", "piece").cogroup(
        replicated_nodes.groupBy("shard", "piece")
    )
    return cogrouped.applyInArrow(score_shard, f"query_id bigint, found {_BEAM_TYPE}")


def measure_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    results: DataFrame,
    count: int = 20,
    sample_size: int = 200,
) -> float:
    """Compute recall against a brute-force search of all vectors, using at most ``sample_size`` queries."""
    sample = (
        select_valid_vectors(queries)
        .orderBy(F.xxhash64("vec_id"))
        .limit(sample_size)
        .toArrow()
    )
    dimensions = graph.dimensions
    query_ids = sample["vec_id"].to_numpy()
    query_vectors = to_padded_matrix(
        RaggedArray.from_lists(sample["embedding"]), dimensions
    )

    def select_batch_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (batch.sort_by("vec_id") for batch in batches):
            scores = np.einsum(
                "qd,nd->qn",
                query_vectors,
                to_padded_matrix(
                    RaggedArray.from_lists(batch["embedding"]), dimensions
                ),
            )
            top_indices = np.argsort(-scores, axis=1, kind="stable")[:, : count + 1]
            yield pa.record_batch(
                {
                    "query_id": query_ids.repeat(top_indices.shape[1]),
                    "vec_id": batch["vec_id"].take(top_indices.ravel()),
                    "score": np.take_along_axis(scores, top_indices, axis=1).ravel(),
                }
            )

    ground_truth = _rank_top_k(
        graph.vectors.mapInArrow(
            select_batch_top_k, "query_id bigint, vec_id bigint, score double"
        ),
        count,
    )
    join_keys = ["query_id", "vec_id"]
    joined = ground_truth.join(
        results.select(*join_keys, F.lit(True).alias("is_found")), join_keys, "left"
    )
    hits, total = joined.agg(F.count("is_found"), F.count("*")).first()
    return hits / total if total else 1.0


def search_with_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    count: int = 20,
    beams: Sequence[int] = BEAM_WIDTHS,
    min_recall: float = 0.92,
) -> DataFrame:
    """Try each width in ``beams`` until measured recall reaches ``min_recall``. Larger graphs need wider beams."""
    for beam in beams:
        results = materialize_step(search_graph(graph, queries, count, beam))
        recall = measure_recall(graph, queries, results, count)
        _log.info("A beam of %d found %.3f of the true neighbours", beam, recall)
        if recall >= min_recall:
            break
    else:
        _log.warning(
            "Even the widest beam found only %.3f of the true neighbours; try a higher degree",
            recall,
        )
    return results


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each one whose id is divisible by 20."""
    graph = build_graph(read_embeddings(spark, data_dir))
    return search_with_recall(graph, graph.vectors.where(F.col("vec_id") % 20 == 0))
