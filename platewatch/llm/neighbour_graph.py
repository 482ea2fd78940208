"""A k-nearest-neighbour graph by inner product, built with NN-descent (Dong, Charikar and Li, 2011).

A node's *neighbourhood* (the ``circle`` column) is the node itself, its neighbours and its closest reverse neighbours.
Each iteration joins the vectors of each neighbourhood, scores neighbours of neighbours as candidates, and keeps the
best found so far for each node. Nodes are hash-partitioned into *shards* of bounded size, and joins operate on whole
shards: everything one shard sends to another is packed into a single *message* row (the ``parcel`` column), which holds
each vector once, however many neighbourhoods in the destination need it. No task or broadcast holds all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F

from platewatch.llm.arrays import (
    RaggedArray,
    matrix_to_ragged,
    mix64,
    concat_ranges,
    run_offsets,
)
from platewatch.llm.steps import materialize_step

SHARD_NODES = 4096
# Maximum number of candidates each member receives from a single neighbourhood.
_CANDIDATES_PER_NEIGHBOURHOOD = 4
_NEIGHBOURHOODS_PER_BATCH = 32
_NEIGHBOUR_LIST_SCHEMA = "shard bigint, node bigint, neighbours array<bigint>, scores array<float>, replaced bigint"
_MESSAGE_SCHEMA = "destination bigint, parcel binary"
_MEMBERSHIP_DTYPE = np.dtype([("node", "<i8"), ("host", "<i4")])
_CANDIDATE_DTYPE = np.dtype([("node", "<i8"), ("neighbour", "<i8"), ("score", "<f4")])


@dataclass(frozen=True)
class NeighbourGraph:
    """The indexed ``vectors`` and graph ``nodes``: one per distinct embedding, identified by its smallest ``vec_id``.

    Each node has a ``shard``, an ``embedding`` and ``links``, ordered nearest first. Both DataFrames are materialized.
    """

    vectors: DataFrame
    nodes: DataFrame
    shards: int
    dimensions: int


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return the ``vec_id`` and ``embedding`` of valid rows, keeping the minimum embedding for duplicate ids.

    Rows are dropped if the id is null, or if the vector is null, all zeros, or contains a null or non-finite value.
    """
    is_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    valid_rows = df.where(
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    return valid_rows.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def to_padded_matrix(lists: RaggedArray, width: int, filler: float = 0.0) -> np.ndarray:
    """Convert a ragged array to a matrix with the dtype of ``filler``, padding or truncating each row to ``width``."""
    columns = np.arange(lists.sizes.max(initial=width))
    matrix = np.full((len(lists), len(columns)), filler)
    matrix[columns < lists.sizes[:, None]] = lists.values
    return matrix[:, :width]


def get_shard_ids(nodes: np.ndarray, shards: int) -> np.ndarray:
    return (mix64(nodes) % np.uint64(shards)).astype(np.int64)


def build_graph(
    df: DataFrame, degree: int = 32, tolerance: float = 0.15, most_passes: int = 20
) -> NeighbourGraph:
    """Build a graph with ``degree`` neighbours for every valid ``embedding``. Shorter vectors are zero-padded.

    NN-descent starts from random neighbourhoods and stops when the fraction of edges replaced in an iteration falls
    below ``tolerance``, or after ``most_passes`` iterations.
    """
    vectors = materialize_step(select_valid_vectors(df))
    count, dimensions = vectors.agg(
        F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))
    ).first()
    shards = count // SHARD_NODES + 1
    nodes = materialize_step(
        _shard_and_quantize(
            vectors.groupBy("embedding").agg(F.min("vec_id").alias("node")),
            shards,
            dimensions,
        )
    )
    neighbourhoods = random_neighbourhoods = materialize_step(
        _build_random_neighbourhoods(nodes, shards, degree)
    )
    knn_lists = df.sparkSession.createDataFrame([], _NEIGHBOUR_LIST_SCHEMA).limit(0)
    descent = _NNDescent(shards, dimensions, degree)
    for _ in range(most_passes):
        knn_lists = materialize_step(descent.step(nodes, neighbourhoods, knn_lists))
        neighbourhoods = materialize_step(_build_neighbourhoods(knn_lists, degree))
        num_replaced, num_edges = knn_lists.agg(
            F.sum("replaced"), F.sum(F.size("scores"))
        ).first()
        if not num_edges or num_replaced < tolerance * num_edges:
            break

    shortcuts = random_neighbourhoods.select("node", "shortcuts")
    linked = nodes.join(shortcuts, "node").join(
        neighbourhoods.drop("shard"), "node", "left"
    )
    links = F.array_union(F.coalesce("circle", F.array()), "shortcuts").alias("links")
    return NeighbourGraph(
        vectors,
        materialize_step(linked.select("node", "shard", "embedding", links)),
        shards,
        dimensions,
    )


def _shard_and_quantize(nodes: DataFrame, shards: int, dimensions: int) -> DataFrame:
    """Add each node's ``shard`` and, to reduce shuffle size, a float16 ``code`` of its vector divided by ``scale``."""

    @F.arrow_udf("shard bigint, code binary, scale float")
    def encode_nodes(node: pa.Array, embedding: pa.Array) -> pa.Array:
        matrix = to_padded_matrix(RaggedArray.from_lists(embedding), dimensions)
        scales = np.abs(matrix).max(axis=1)
        columns = {
            "shard": get_shard_ids(node.to_numpy(), shards),
            "code": matrix_to_ragged(
                (matrix / scales[:, None]).astype(np.float16)
            ).to_bytes(),
            "scale": scales.clip(1e-30, 1e30).astype(np.float32),
        }
        return pa.record_batch(columns).to_struct_array()

    return nodes.withColumn("coded", encode_nodes("node", "embedding")).select(
        "node", "embedding", "coded.*"
    )


def _build_random_neighbourhoods(
    nodes: DataFrame, shards: int, degree: int
) -> DataFrame:
    """Initialize each node's neighbourhood from a window around it in two independent random orderings.

    Immediately adjacent nodes remain in the graph as ``shortcuts``. They keep the graph connected, so a search can
    escape an otherwise isolated cluster.
    """

    def collect_nearby_nodes(radius: int) -> Column:
        node_lists = []
        for seed in (F.lit(1), F.lit(2)):
            bucket = F.pmod(F.hash(seed, "node"), F.lit(shards))
            sort_key = F.xxhash64(seed, "node")
            window = (
                Window.partitionBy(bucket)
                .orderBy(sort_key)
                .rowsBetween(-radius, radius)
            )
            node_lists.append(F.collect_list("node").over(window))
        return F.array_union(*node_lists)

    return nodes.select(
        "shard",
        "node",
        collect_nearby_nodes(degree // 2).alias("circle"),
        collect_nearby_nodes(1).alias("shortcuts"),
    )


def _build_neighbourhoods(knn_lists: DataFrame, degree: int) -> DataFrame:
    """Build each node's neighbourhood. A hub's incoming edges are pruned to the top ``degree`` before the shuffle."""
    edges = knn_lists.select(
        F.col("node").alias("source"), F.posexplode("neighbours").alias("place", "node")
    )
    rank = F.row_number().over(Window.partitionBy("node").orderBy("place", "source"))
    top_edges = edges.withColumn("number", rank).where(F.col("number") <= degree)
    reverse_neighbours = top_edges.groupBy("node").agg(
        F.collect_list("source").alias("sources")
    )
    neighbourhood = F.array_union(
        F.array_prepend("neighbours", F.col("node")), F.coalesce("sources", F.array())
    )
    return knn_lists.join(reverse_neighbours, "node", "left").select(
        "shard", "node", neighbourhood.alias("circle")
    )


@dataclass(frozen=True)
class _NNDescent:
    """One NN-descent iteration: the joins between shards and the functions that process each shard's messages."""

    shards: int
    dimensions: int
    degree: int

    def step(
        self, nodes: DataFrame, neighbourhoods: DataFrame, knn_lists: DataFrame
    ) -> DataFrame:
        """Return the updated neighbour lists, sorted by descending score, each with its ``replaced`` count."""

        def cogroup_by_shard(messages: DataFrame, df: DataFrame) -> PandasCogroupedOps:
            return df.groupBy("shard").cogroup(messages.groupBy("destination"))

        thresholds = knn_lists.select(
            "node", F.get("scores", self.degree - 1).alias("floor")
        )
        node_states = nodes.drop("embedding").join(thresholds, "node", "left")
        requests = neighbourhoods.groupBy("shard").applyInArrow(
            lambda shard: self._invite(shard), _MESSAGE_SCHEMA
        )
        members = cogroup_by_shard(requests, node_states).applyInArrow(
            lambda shard, msgs: self._send(shard, msgs), _MESSAGE_SCHEMA
        )
        candidates = cogroup_by_shard(members, neighbourhoods).applyInArrow(
            lambda shard, msgs: self._introduce(shard, msgs), _MESSAGE_SCHEMA
        )
        return cogroup_by_shard(candidates, knn_lists).applyInArrow(
            lambda shard, msgs: self._choose(shard, msgs), _NEIGHBOUR_LIST_SCHEMA
        )

    @property
    def _member(self) -> np.dtype:
        return np.dtype(
            [
                ("node", "<i8"),
                ("scale", "<f4"),
                ("floor", "<f4"),
                ("code", "<f2", (self.dimensions,)),
            ]
        )

    def _invite(self, neighbourhoods: pa.Table) -> pa.Table:
        """Request the vector of each distinct member of this shard's neighbourhoods from the shard that owns it."""
        member_ids = pc.unique(pc.list_flatten(neighbourhoods["circle"])).to_numpy()
        requesting_shards = np.full(len(member_ids), neighbourhoods["shard"][0].as_py())
        return _pack_messages(
            get_shard_ids(member_ids, self.shards),
            [member_ids, requesting_shards],
            _MEMBERSHIP_DTYPE,
        )

    def _send(self, node_states: pa.Table, messages: pa.Table) -> pa.Table:
        """Reply with each requested node's vector and threshold (``floor``), the score of its worst neighbour."""
        requests = _unpack_messages(messages, _MEMBERSHIP_DTYPE)
        matched = node_states.take(
            pc.index_in(requests["node"].copy(), node_states["node"])
        )
        codes = RaggedArray.from_bytes(matched["code"], np.float16).values.reshape(
            -1, self.dimensions
        )
        fields = [
            requests["node"],
            matched["scale"].to_numpy(),
            matched["floor"].fill_null(-np.inf).to_numpy(),
            codes,
        ]
        return _pack_messages(requests["host"], fields, self._member)

    def _introduce(self, neighbourhoods: pa.Table, messages: pa.Table) -> pa.Table:
        """Run the local join on a shard's neighbourhoods, emitting each member's top candidates above its threshold."""
        members = _unpack_messages(messages, self._member)
        id_lists = RaggedArray.from_lists(neighbourhoods["circle"])
        node_ids = members["node"].copy()
        index_lists = RaggedArray(
            pc.index_in(id_lists.values, pa.array(node_ids)).to_numpy(),
            id_lists.offsets,
        )
        member_indices = to_padded_matrix(index_lists, id_lists.sizes.max(), filler=-1)
        sources, targets, scores = map(
            np.concatenate, zip(*_score_neighbourhood_pairs(member_indices, members))
        )
        top_k = _select_top_candidates(sources, targets, scores, self.degree).values
        fields = [node_ids[sources[top_k]], node_ids[targets[top_k]], scores[top_k]]
        return _pack_messages(
            get_shard_ids(fields[0], self.shards), fields, _CANDIDATE_DTYPE
        )

    def _choose(self, knn_lists: pa.Table, messages: pa.Table) -> pa.Table:
        """Merge each node's current neighbours with its incoming candidates and keep the top ``degree``."""
        candidates = _unpack_messages(messages, _CANDIDATE_DTYPE)
        current = RaggedArray.from_lists(knn_lists["neighbours"])
        nodes = np.append(
            knn_lists["node"].to_numpy().repeat(current.sizes), candidates["node"]
        )
        neighbours = np.append(current.values, candidates["neighbour"])
        scores = np.append(
            RaggedArray.from_lists(knn_lists["scores"]).values, candidates["score"]
        )
        sources, targets = (
            pc.index_in(ids, pc.unique(ids).sort()).to_numpy()
            for ids in (nodes, neighbours)
        )
        top_k = _select_top_candidates(sources, targets, scores, self.degree)
        pair_keys = sources.astype(np.int64) << 32 | targets
        is_existing = pc.is_in(
            pair_keys[top_k.values], pa.array(pair_keys[: len(current.values)])
        ).to_numpy(zero_copy_only=False)
        node_ids = nodes[top_k.values[top_k.offsets[:-1]]]
        return pa.table(
            {
                "shard": get_shard_ids(node_ids, self.shards),
                "node": node_ids,
                "neighbours": RaggedArray(
                    neighbours[top_k.values], top_k.offsets
                ).to_lists(),
                "scores": RaggedArray(scores[top_k.values], top_k.offsets).to_lists(),
                "replaced": top_k.where(~is_existing).sizes,
            }
        )


def _pack_messages(
    destinations: np.ndarray, fields: list[np.ndarray], record: np.dtype
) -> pa.Table:
    """Serialize records into one binary message row per destination."""
    order = np.argsort(destinations, kind="stable")
    records = np.empty(len(order), record)
    offsets = run_offsets(destinations[order])
    for name, field in zip(record.names, fields):
        records[name] = field[order]
    packed = RaggedArray(records.view(np.uint8), offsets * record.itemsize).to_bytes()
    return pa.table(
        {
            "destination": destinations[order[offsets[:-1]]].astype(np.int64),
            "parcel": packed,
        }
    )


def _unpack_messages(messages: pa.Table, record: np.dtype) -> np.ndarray:
    return RaggedArray.from_bytes(messages["parcel"], record).values


def _score_neighbourhood_pairs(
    member_indices: np.ndarray, members: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Score the pairs within each neighbourhood, given as a row of ``member_indices`` padded with -1.

    A score is the inner product divided by the source node's scale, which does not change how its neighbours rank.
    """
    codes, scales, thresholds = (
        members[name].astype(np.float32) for name in ("code", "scale", "floor")
    )
    cols = np.arange(member_indices.shape[1])
    for batch in np.split(
        member_indices,
        range(
            _NEIGHBOURHOODS_PER_BATCH, len(member_indices), _NEIGHBOURHOODS_PER_BATCH
        ),
    ):
        vectors = codes.take(batch, axis=0)
        scores = vectors @ (vectors * scales[batch][:, :, None]).swapaxes(1, 2)
        scores[batch < 0] = scores.swapaxes(1, 2)[batch < 0] = scores[:, cols, cols] = (
            -np.inf
        )
        rows = np.arange(len(batch))[:, None]
        threshold = thresholds[batch]
        for _ in range(_CANDIDATES_PER_NEIGHBOURHOOD):
            top_cols = scores.argmax(axis=2)
            top_scores, scores[rows, cols, top_cols] = (
                scores[rows, cols, top_cols],
                -np.inf,
            )
            yield batch[top_scores > threshold], batch[rows, top_cols][
                top_scores > threshold
            ], top_scores[top_scores > threshold]


def _select_top_candidates(
    sources: np.ndarray, targets: np.ndarray, scores: np.ndarray, degree: int
) -> RaggedArray:
    """Return the indices of each source node's top ``degree`` distinct candidates, sorted by descending score."""
    pair_keys = sources.astype(np.int64) << 32 | targets
    order = np.argsort(pair_keys)
    order = order[run_offsets(pair_keys[order])[:-1]]
    # Float bit patterns sort in numeric order once the magnitude bits of negative values are flipped.
    bits = (-scores[order]).view(np.int32)
    order = order[
        np.argsort(
            (sources[order].astype(np.int64) << 32) + (bits ^ (bits >> 31 & 0x7FFFFFFF))
        )
    ]
    ranked = RaggedArray(order, run_offsets(sources[order]))
    return ranked.where(
        concat_ranges(np.zeros(len(ranked), np.int64), ranked.sizes) < degree
    )
