"""Near-duplicate detection: MinHash candidates, verified on full shingle sets and grouped into connected components.

A single duplicate group may contain a third of the corpus, so its pairs are never enumerated:

1. Documents with identical shingle sets are linked to the first of them, and only that one is processed further.
2. Each remaining document is compared with the leader of its prefix lists, which connects most of each group.
3. The inverted join then finds all other pairs with enough collisions, skipping those that already share a leader.

Candidates are verified in bounded-size blocks, each emitting only edges between rows that are not yet connected. Texts
are re-read for verification instead of being carried through the pipeline, and that scan is filtered to candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.llm.arrays import (
    SLICE_BYTES,
    RaggedArray,
    run_offsets,
    iter_batch_slices,
    rebatch_by_key,
)
from platewatch.llm.corpus import read_documents
from platewatch.llm.inverted_join import (
    find_candidate_pairs,
    compute_prefixes,
    assign_leaders,
)
from platewatch.llm.minhash import SimilarityConfig
from platewatch.llm.shingles import shingle_sets
from platewatch.llm.steps import broadcast_if_small, materialize_step
from platewatch.operators.components import connected_components
from platewatch.operators.lookups import join_aggregate

# Upper bound on the expected shingles per block, since a leader's weight is at least its follower count.
BLOCK_SHINGLES = 1 << 23
_SHINGLES_PER_BATCH = 1 << 15


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its group) and ``kept``.

    ``kept`` is true when ``doc_id`` equals ``component_id``. Null texts and texts with no words have no shingles or
    edges. Duplicate rows are preserved, a null ``doc_id`` sorts last, and other columns are ignored.
    """
    groups = _assign_duplicate_groups(docs, similarity)
    is_kept = F.col("key.doc_id").eqNullSafe(F.col("first.doc_id"))
    return groups.select(
        "key.doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group, preserving all columns.

    Rows with the same id and text are deduplicated. Rows whose text has no words are always kept.
    """
    groups = _assign_duplicate_groups(docs, similarity).where(F.col("n_shingles") > 0)
    is_canonical = F.bool_or(F.col("key") == F.col("first")).alias("stays")
    key_stats = groups.groupBy("key").agg(F.count("*").alias("rows"), is_canonical)
    duplicate_keys = materialize_step(
        key_stats.where((F.col("rows") > 1) | ~F.col("stays"))
    )
    keyed_docs = docs.select(_row_key(), F.struct("*").alias("whole"))
    unaffected_docs = keyed_docs.join(
        broadcast_if_small(duplicate_keys.select("key")), "key", "left_anti"
    )
    repeated_docs = keyed_docs.join(
        broadcast_if_small(duplicate_keys.where("stays").select("key")),
        "key",
        "left_semi",
    )
    return unaffected_docs.unionByName(repeated_docs.dropDuplicates(["key"])).select(
        "whole.*"
    )


def _row_key() -> Column:
    """Build a join key that identifies a row across scans, even when ids are null or duplicated."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's ``key`` and ``n_shingles``, with the key of its group's canonical row as ``first``."""
    texts = docs.select(_row_key(), "text")
    sketched = texts.select("key", similarity.sketch("text").alias("sketch"))
    sketches = materialize_step(
        sketched.select(F.monotonically_increasing_id().alias("row"), "key", "sketch.*")
    )
    components = connected_components(
        _find_duplicate_edges(sketches, texts, similarity)
    ).withColumnRenamed("node", "row")
    rows = sketches.select("row", "key", "n_shingles").join(
        broadcast_if_small(components), "row", "left"
    )
    min_key = F.min(F.struct(F.isnull("key.doc_id"), "key")).key.alias("first")
    canonical_keys = (
        rows.where(F.isnotnull("component")).groupBy("component").agg(min_key)
    )
    return join_aggregate(
        rows, canonical_keys, ["component"], "left", ["row"]
    ).withColumn("first", F.coalesce("first", "key"))


def _find_duplicate_edges(
    sketches: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough edges (``a``, ``b``) between rows to connect each duplicate group."""
    non_empty = sketches.where(F.col("n_shingles") > 0)
    canonical = (
        non_empty.groupBy("digest")
        .agg(F.min("row").alias("b"), F.count("*").alias("rows"))
        .where("rows > 1")
    )
    matches = join_aggregate(
        non_empty.select(F.col("row").alias("a"), "digest"),
        canonical,
        ["digest"],
        spread=["a"],
    )
    exact_edges = materialize_step(matches.where("a != b").select("a", "b"))
    deduped = non_empty.drop("digest").join(
        broadcast_if_small(exact_edges.select("a").toDF("row")), "row", "left_anti"
    )

    num_blocks = F.ceil(
        F.col("leader_weight")
        * F.pow(2, F.floor(F.log2("n_shingles")))
        / BLOCK_SHINGLES
    )
    with_leaders = assign_leaders(compute_prefixes(deduped, similarity), similarity)
    with_leaders = materialize_step(
        with_leaders.withColumn(
            "block", F.xxhash64("leader", F.pmod(F.xxhash64("row"), num_blocks))
        )
    )
    singletons = with_leaders.withColumn("label", F.col("row"))
    followers = singletons.where(F.col("collides") & (F.col("row") != F.col("leader")))
    candidates = (
        followers.groupBy("block", "leader")
        .agg(F.collect_list("row"))
        .toDF("block", "row", "partners")
    )
    leader_edges = _confirmed(candidates, followers, singletons, texts, similarity)

    labels = broadcast_if_small(leader_edges.toDF("row", "label"))
    labelled = with_leaders.join(labels, "row", "left").withColumn(
        "label", F.coalesce("label", "row")
    )
    candidates = materialize_step(find_candidate_pairs(labelled, similarity))
    members = labelled.join(candidates.select("block"), "block", "left_semi")
    return exact_edges.union(leader_edges).union(
        _confirmed(candidates, members, labelled, texts, similarity)
    )


def _confirmed(
    asked: DataFrame,
    members: DataFrame,
    labelled: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Verify candidates by exact Jaccard similarity and return edges from candidate ``a`` to probe row ``b``.

    Each row in ``members`` and each probe row in ``asked`` is shuffled to its block once, regardless of how many
    candidates it has there.
    """
    probes = asked.join(labelled.select("row", "key", "label"), "row")
    block_rows = materialize_step(
        probes.unionByName(
            members.select("block", "row", "key", "label"), allowMissingColumns=True
        )
    )
    block_texts = texts.join(
        broadcast_if_small(block_rows.select("key")), "key", "left_semi"
    ).dropDuplicates(["key"])
    with_texts = block_rows.hint("merge").join(block_texts, "key").drop("key")
    blocks = with_texts.repartition("block").sortWithinPartitions("block", "row")

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "block"):
            offsets = run_offsets(batch["block"].to_numpy())
            for chunk in iter_batch_slices(
                RaggedArray.from_bytes(batch["text"]).joined(offsets).sizes, SLICE_BYTES
            ):
                edges = list(
                    _iter_spanning_edges(
                        batch[offsets[chunk.start] : offsets[chunk.stop]], similarity
                    )
                )
                yield pa.record_batch(
                    list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
                )

    return materialize_step(blocks.mapInArrow(verify_partition, "a bigint, b bigint"))


def _iter_spanning_edges(
    blocks: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield an edge for each candidate pair that meets the Jaccard threshold, skipping pairs already connected."""
    sets = shingle_sets(blocks["text"], similarity.words)
    candidates = RaggedArray.from_lists(blocks["partners"])
    all_rows = blocks["row"].to_numpy()
    all_labels = np.array(blocks["label"])
    is_probe = candidates.sizes > 0
    for start, stop in pairwise(run_offsets(blocks["block"].to_numpy())):
        rows = all_rows[start:stop]
        labels = all_labels[start:stop]
        for probe in np.flatnonzero(is_probe[start:stop]):
            probe_set = pa.array(sets[start + probe])
            pending = np.searchsorted(rows, candidates[start + probe])
            batch_size = _SHINGLES_PER_BATCH // len(probe_set) + 1
            while len(pending := pending[labels[pending] != labels[probe]]):
                batch = pending[:batch_size]
                pending = pending[batch_size:]
                batch_sets = sets.take(start + batch)
                is_common = pc.is_in(batch_sets.values, probe_set).to_numpy(
                    zero_copy_only=False
                )
                overlap = np.add.reduceat(
                    is_common, batch_sets.offsets[:-1], dtype=np.int64
                )
                for match in batch[
                    100 * overlap
                    >= similarity.percent
                    * (len(probe_set) + batch_sets.sizes - overlap)
                ]:
                    if labels[match] != labels[probe]:
                        labels[labels == labels[match]] = labels[probe]
                        yield rows[match], rows[probe]


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using an 80% Jaccard similarity threshold on word bigrams."""
    return find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(words=2)
    )
