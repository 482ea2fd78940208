"""Inverted-index similarity join that finds signatures matching in enough coordinates.

A *term* is a coordinate and its value. Two filters prune the search without false negatives:

- **Prefix** (Chaudhuri, Ganti and Kaushik, 2006). With each document's terms sorted by ascending frequency, two
  documents that share ``matches`` terms share one of their first ``coordinates - matches + 1``. Only those short
  posting lists are merged.
- **Skip** (Li, Lu and Lu, 2008). Long posting lists are never read; a pair's collisions there are looked up in its
  signatures. A merge also skips documents known to be linked, and pairs already seen in a rarer term's list.

Joins on a term read materialized tables on both sides, so that adaptive query execution can split skewed partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.llm.arrays import (
    RaggedArray,
    concat_ranges,
    run_offsets,
    iter_batch_slices,
    rebatch_by_key,
)
from platewatch.llm.minhash import SimilarityConfig
from platewatch.llm.steps import materialize_step
from platewatch.session import get_shuffle_partitions

# Approximate maximum number of documents per chunk when merging a posting list.
PIECE_ROWS = 2048
_PAIRS_PER_BATCH = 1 << 16


def compute_prefixes(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the sketches that could have a match, each with the ``coordinates`` and ``terms`` of its prefix.

    Terms unique to one document count toward the prefix length but are omitted. ``weight`` is the total length of the
    prefix's posting lists, so it is highest for the most representative member of a near-duplicate cluster.
    """
    size = config.coordinates
    postings = sketches.select(
        "row", F.posexplode("signature").alias("coordinate", "term")
    )
    shared_terms = materialize_step(
        postings.groupBy("term").count().where(F.col("count") > 1)
    )
    rarest_terms = (
        postings.join(shared_terms.hint("shuffle_hash"), "term")
        .select("row", (F.col("count") * size + F.col("coordinate")).alias("rarity"))
        .repartition("row")
        .groupBy("row")
        .agg(F.collect_list("rarity").alias("all"))
        .where(F.size("all") >= config.matches)
        .select(
            "row",
            F.slice(F.sort_array("all"), 1, F.size("all") - config.matches + 1).alias(
                "rarest"
            ),
        )
    )
    return materialize_step(
        sketches.join(rarest_terms.hint("shuffle_hash"), "row")
        .withColumn(
            "coordinates",
            F.transform("rarest", lambda sort_key: (sort_key % size).cast("smallint")),
        )
        .withColumn(
            "terms",
            F.transform(
                "coordinates", lambda coordinate: F.get("signature", coordinate)
            ),
        )
        .withColumn(
            "weight",
            F.aggregate(
                "rarest",
                F.lit(0.0),
                lambda acc, sort_key: acc + F.floor(sort_key / size),
            ),
        )
        .drop("rarest", "signature")
    )


def assign_leaders(prefixes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the documents that share a prefix term, each with the most frequent ``leader`` of its posting lists.

    A list's leader is its highest-weight document. Also adds ``leader_weight``, and ``collides``, which is true if the
    document matches its leader in enough coordinates.
    """

    @F.arrow_udf("boolean")
    def meets_match_threshold(
        residues: pa.Array, leader_residues: pa.Array
    ) -> pa.Array:
        is_equal = config.residue_matrix(residues) == config.residue_matrix(
            leader_residues
        )
        return pa.array(is_equal.sum(axis=1) >= config.matches)

    postings = prefixes.select("row", "weight", F.explode("terms").alias("term"))
    term_stats = postings.groupBy("term").agg(
        F.count("*").alias("size"), F.max(F.struct("weight", "row")).alias("heaviest")
    )
    leaders = materialize_step(
        term_stats.where(F.col("size") > 1).select(
            "term", F.col("heaviest.row").alias("leader")
        )
    )
    assignments = (
        postings.join(leaders, "term")
        .groupBy("row")
        .agg(F.mode("leader", deterministic=True).alias("leader"))
    )
    leader_lookup = prefixes.select("row", "weight", "residues").toDF(
        "leader", "leader_weight", "leader_residues"
    )
    with_leaders = prefixes.join(assignments, "row").join(leader_lookup, "leader")
    return with_leaders.withColumn(
        "collides", meets_match_threshold("residues", "leader_residues")
    ).drop("leader_residues")


def find_candidate_pairs(prefixes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return all pairs with different ``label`` and enough collisions, as ``partners`` per ``row`` and ``block``.

    Posting lists with a single label are skipped. Long lists are split into chunks, and a pair of chunks forms a tile
    for one task. Chunks of a list's most frequent label are not compared with each other, so a large near-duplicate
    cluster only incurs the cost of comparing it with documents outside the cluster.
    """
    postings = prefixes.select("*", F.posexplode("terms").alias("place", "term"))
    label_counts = postings.groupBy("term", "label").count()
    total_count = F.sum("count")
    main_count = F.max("count")
    # Rows with other labels are replicated to every main-label chunk, so fewer such rows allow smaller chunks.
    main_chunk_size = F.least(
        total_count - main_count + PIECE_ROWS // 8, F.lit(PIECE_ROWS)
    )
    term_stats = label_counts.groupBy("term").agg(
        F.max_by("label", "count").alias("main_label"),
        F.ceil((total_count - main_count) / PIECE_ROWS).alias("other_pieces"),
        F.when(total_count > PIECE_ROWS, F.ceil(main_count / main_chunk_size))
        .otherwise(0)
        .alias("main_pieces"),
    )
    other_chunks = F.col("other_pieces")
    main_chunks = F.col("main_pieces")
    row_hash = F.xxhash64("row")
    chunk_id = F.when(
        F.col("is_main") & (main_chunks > 0),
        other_chunks + F.pmod(row_hash, main_chunks),
    ).otherwise(F.pmod(row_hash, other_chunks))
    replication_factor = F.when(
        F.col("piece") < other_chunks, other_chunks + main_chunks
    ).otherwise(other_chunks)
    tiles = (
        postings.withColumns(
            {
                name: F.slice(name, 1, F.col("place"))
                for name in ("coordinates", "terms")
            }
        )
        .join(materialize_step(term_stats.where(other_chunks > 0)), "term")
        .withColumn("is_main", F.col("label") == F.col("main_label"))
        .withColumn("piece", chunk_id)
        .withColumn("meets", F.explode(F.sequence(F.lit(0), replication_factor - 1)))
        .withColumn(
            "tile",
            F.xxhash64("term", F.least("piece", "meets"), F.greatest("piece", "meets")),
        )
        .withColumn(
            "side",
            F.when(F.col("piece") == F.col("meets"), F.col("label")).otherwise(
                F.col("piece")
            ),
        )
        .select(
            "tile",
            "is_main",
            "side",
            "row",
            "label",
            "block",
            "residues",
            "coordinates",
            "terms",
        )
        .repartition(get_shuffle_partitions(prefixes.sparkSession), "tile")
        .sortWithinPartitions("tile", "is_main", "side")
    )

    def merge_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            rows = batch["row"].to_numpy()
            blocks = batch["block"].to_numpy()
            for left, right in _iter_colliding_pairs(batch, config):
                order = np.lexsort((blocks[right], left))
                left, right = left[order], right[order]
                partners = RaggedArray(rows[right], run_offsets(left, blocks[right]))
                starts = partners.offsets[:-1]
                columns = {
                    "block": blocks[right[starts]],
                    "row": rows[left[starts]],
                    "partners": partners.to_lists(),
                }
                yield pa.record_batch(columns)

    candidates = tiles.mapInArrow(
        merge_postings, "block bigint, row bigint, partners array<bigint>"
    )
    return candidates.groupBy("block", "row").agg(
        F.flatten(F.collect_list("partners")).alias("partners")
    )


def _iter_colliding_pairs(
    postings: pa.RecordBatch, config: SimilarityConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs of postings with enough collisions, in bounded batches.

    Each posting is compared with those on later sides of its tile. Its ``coordinates`` and ``terms`` hold the part of
    its document's prefix that is rarer than the current term.
    """
    tiles, sides, labels = (
        postings[name].to_numpy() for name in ("tile", "side", "label")
    )
    residues = config.residue_matrix(postings["residues"])
    prefixes = RaggedArray.from_lists(postings["terms"])
    rarer_terms = np.zeros(residues.shape, np.int64)
    rarer_terms[
        prefixes.owners(), RaggedArray.from_lists(postings["coordinates"]).values
    ] = prefixes.values
    is_rarer = rarer_terms != 0
    prev_terms = np.where(
        prefixes.sizes > 0,
        np.append(0, prefixes.values)[prefixes.offsets[1:]],
        np.arange(len(postings)),
    )
    side_runs = run_offsets(tiles, sides)
    tile_runs = run_offsets(tiles)
    side_ends, tile_ends = (
        np.repeat(runs[1:], np.diff(runs)) for runs in (side_runs, tile_runs)
    )

    pair_counts = tile_ends - side_ends
    for rows in iter_batch_slices(pair_counts, _PAIRS_PER_BATCH):
        left = np.repeat(np.arange(rows.start, rows.stop), pair_counts[rows])
        right = concat_ranges(side_ends[rows], pair_counts[rows])
        is_new = (prev_terms[left] != prev_terms[right]) & (
            labels[left] != labels[right]
        )
        left, right = left[is_new], right[is_new]
        is_equal = residues.take(left, axis=0) == residues.take(right, axis=0)
        first_match = (is_equal & is_rarer.take(left, axis=0)).argmax(axis=1)
        already_seen = is_rarer[left, first_match] & (
            rarer_terms[left, first_match] == rarer_terms[right, first_match]
        )
        is_candidate = ~already_seen & (
            np.bitwise_count(np.packbits(is_equal, axis=1)).sum(axis=1)
            >= config.matches
        )
        yield left[is_candidate], right[is_candidate]
