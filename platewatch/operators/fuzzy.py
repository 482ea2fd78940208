"""Similarity joins: equi-joins on shared n-grams that find every pair scoring at or above a threshold."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.functions.similarity import (
    fingerprint,
    passes_fingerprint_filter,
    ngram_hashes,
    length_bucket,
    probe_length,
    similarity,
    passes_levenshtein_filter,
)
from platewatch.operators.evaluation import with_pushdown_barrier
from platewatch.operators.lookups import join_lookup, join_aggregate
from platewatch.session import get_shuffle_partitions
from platewatch.sources.workspace import checkpoint

DEFAULT_THRESHOLD = 80

# Texts that share an n-gram are split into tiles of about this size, which are compared pairwise.
_TEXTS_PER_TILE = 1_000
# N-gram frequencies are counted in this many hash buckets to keep the frequency table at a fixed size.
_NGRAM_BUCKETS = 2**13


def with_best_match(
    texts: DataFrame, vocabulary: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add the best-matching vocabulary row and its ``score`` to each row, or nulls if none meets the threshold.

    ``texts`` must have distinct rows with a case-folded ``text``. ``vocabulary`` must be a stored or checkpointed
    table with a case-folded ``entry``, a ``preference`` tiebreaker (lowest first), and any other columns to return.
    """
    probes = _probes(_repartition_for_matching(texts, "text"), threshold)
    index = _build_ngram_index(
        vocabulary.select(F.struct("*").alias("_match")), "_match.entry", threshold
    )
    candidate = F.when(
        passes_fingerprint_filter("_text_print", "_entry_print", threshold),
        F.col("_match"),
    )
    scored = (
        join_lookup(probes, index, ["_gram"], spread=texts.columns)
        .select(*texts.columns, candidate.alias("_match"))
        .distinct()
        .withColumn("score", similarity("text", "_match.entry"))
    )
    sort_key = F.when(
        F.col("score") >= threshold, F.struct(-F.col("score"), "_match.preference")
    )
    best = scored.groupBy(*texts.columns).agg(
        F.min_by(F.struct("_match.*", "score"), sort_key).alias("_best")
    )
    return best.select(*texts.columns, "_best.*")


def find_all_matches(
    texts: DataFrame,
    entries: DataFrame,
    keys: Sequence[str],
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return each distinct ``text`` and ``entry`` pair with equal keys that meets the threshold, with its ``score``.

    Both sides need distinct, case-folded rows, and ``entries`` must be stored or checkpointed. Empty texts never match.
    """
    probes = _probes(_repartition_for_matching(texts, *keys, "text"), threshold)
    index = _build_ngram_index(entries, "entry", threshold)
    joined = join_lookup(probes, index, [*keys, "_gram"], "inner", spread=["text"])
    candidates = joined.where(
        passes_fingerprint_filter("_text_print", "_entry_print", threshold)
    )
    pairs = _repartition_for_matching(
        candidates.select(*keys, "text", "entry").distinct(), *keys, "text", "entry"
    )
    return with_pushdown_barrier(pairs, "score", similarity("text", "entry")).where(
        F.col("score") >= threshold
    )


def _probes(texts: DataFrame, threshold: float) -> DataFrame:
    """Return one row per text and probe ``_gram``, with the text's fingerprint. Empty texts get one null n-gram."""
    prefix = F.when(
        F.col("text") != "",
        F.slice(ngram_hashes("text", threshold), 1, probe_length("text", threshold)),
    )
    fingerprinted = texts.withColumn("_text_print", fingerprint("text"))
    return fingerprinted.withColumn("_gram", F.explode_outer(F.array_distinct(prefix)))


def _build_ngram_index(
    entries: DataFrame, entry_col: str, threshold: float
) -> DataFrame:
    """Build an inverted index with one row per entry and distinct ``_gram``, including the entry's fingerprint."""
    fingerprinted = entries.withColumn("_entry_print", fingerprint(entry_col))
    return fingerprinted.withColumn(
        "_gram", F.explode(F.array_distinct(ngram_hashes(entry_col, threshold)))
    )


def find_similar_pairs(
    texts: DataFrame,
    keys: Sequence[str],
    threshold: float = DEFAULT_THRESHOLD,
    tile_texts: int = _TEXTS_PER_TILE,
) -> DataFrame:
    """Return each distinct pair of texts within a group that meets the threshold, with its ``score``.

    ``texts`` must have one row per group and case-folded ``text``. Non-key columns are returned twice, suffixed
    with ``_a`` for the text that sorts first and ``_b`` for the other.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): with each text's n-grams sorted by ascending
    frequency, two similar texts must share an n-gram in their prefixes. Candidate pairs then pass through
    increasingly expensive filters, none of which produces false negatives.
    """
    payload_cols = [
        "text",
        *(name for name in texts.columns if name not in (*keys, "text")),
    ]
    texts = checkpoint(texts)
    multi_text_groups = (
        texts.groupBy(*keys).count().where(F.col("count") > 1).select(*keys)
    )
    candidate_texts = _repartition_for_matching(
        join_aggregate(texts, multi_text_groups, keys), *keys, "text"
    )
    probes = (
        _select_rarest_ngrams(candidate_texts, threshold)
        .withColumn("_row", F.struct(*payload_cols))
        .drop(*payload_cols)
    )

    pairs = _repartition_for_matching(
        _generate_candidate_pairs(checkpoint(probes), keys, threshold, tile_texts),
        "_row_a",
        "_row_b",
    )
    sides = {"a": F.least("_row_a", "_row_b"), "b": F.greatest("_row_a", "_row_b")}
    ordered = pairs.select(
        *keys,
        *(
            row[name].alias(f"{name}_{side}")
            for name in payload_cols
            for side, row in sides.items()
        ),
    )
    # Without the barrier, this filter would be pushed into the join and run for every n-gram that a pair shares.
    filtered = with_pushdown_barrier(
        ordered, "_is_close", passes_levenshtein_filter("text_a", "text_b", threshold)
    ).where("_is_close")
    scored = with_pushdown_barrier(
        filtered.drop("_is_close"), "score", similarity("text_a", "text_b")
    )
    return scored.where(F.col("score") >= threshold)


def _repartition_for_matching(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions. Spark sizes tasks by bytes, but text comparison is CPU-bound."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def _select_rarest_ngrams(texts: DataFrame, threshold: float) -> DataFrame:
    """Return one row per text and prefix ``_gram``, with its fingerprint and the preceding n-grams in ``_earlier``."""

    def hash_bucket(ngram: Column | str) -> Column:
        return F.pmod(ngram, F.lit(_NGRAM_BUCKETS))

    all_ngrams = texts.select(F.explode(ngram_hashes("text", threshold)).alias("_gram"))
    bucket_counts = dict(all_ngrams.groupBy(hash_bucket("_gram")).count().collect())
    # A JSON literal takes a single JVM call, whereas a list literal would take one call per element.
    counts_json = json.dumps(
        [bucket_counts.get(bucket, 0) for bucket in range(_NGRAM_BUCKETS)]
    )
    frequencies = F.from_json(F.lit(counts_json), "array<bigint>")

    def with_frequency(ngram: Column) -> Column:
        return F.struct(F.get(frequencies, hash_bucket(ngram)), ngram.alias("gram"))

    sorted_ngrams = F.sort_array(
        F.transform(ngram_hashes("text", threshold), with_frequency)
    )["gram"]
    prefix = F.array_distinct(
        F.slice(sorted_ngrams, 1, probe_length("text", threshold))
    )
    prefixes = texts.withColumns({"_prefix": prefix, "_print": fingerprint("text")})
    probes = prefixes.select(
        "*", F.posexplode_outer("_prefix").alias("_index", "_gram")
    )
    return probes.select(
        *texts.columns,
        "_print",
        "_gram",
        F.slice("_prefix", 1, F.col("_index")).alias("_earlier"),
    )


def _generate_candidate_pairs(
    probes: DataFrame, keys: Sequence[str], threshold: float, tile_texts: int
) -> DataFrame:
    """Return the distinct (``_row_a``, ``_row_b``) pairs that share a probe n-gram and pass the fingerprint filter.

    Texts that share an n-gram are split into tiles, and each pair of tiles is joined in one task, which distributes
    hot keys. Only texts in the same or adjacent length buckets are compared.
    """
    block_keys = [*keys, "_gram"]
    large_blocks = (
        probes.groupBy(*block_keys).count().where(F.col("count") > tile_texts)
    )
    tile_counts = large_blocks.select(
        *block_keys, F.ceil(F.col("count") / tile_texts).alias("_tiles")
    )
    tiled = join_aggregate(
        probes, tile_counts, block_keys, "left", spread=["_row"]
    ).fillna(1, ["_tiles"])
    tile_id = F.pmod(F.xxhash64("_row"), "_tiles")
    join_keys = [*block_keys, "_tile_a", "_tile_b", "_band"]
    bucket = length_bucket(F.col("_print.length"), threshold)

    def build_join_side(
        side: str, other_side: str, other_tiles: Column, *buckets: Column
    ) -> DataFrame:
        replicated = tiled.select(
            *block_keys,
            *(
                F.col(name).alias(f"{name}_{side}")
                for name in ("_row", "_print", "_earlier")
            ),
            F.explode(F.array(*buckets)).alias("_band"),
            tile_id.alias(f"_tile_{side}"),
            F.explode(other_tiles).alias(f"_tile_{other_side}"),
        )
        return _repartition_for_matching(replicated, *join_keys)

    left = build_join_side(
        "a",
        "b",
        F.sequence(tile_id, F.col("_tiles") - 1),
        bucket - 1,
        bucket,
        bucket + 1,
    )
    right = build_join_side("b", "a", F.sequence(F.lit(0), tile_id), bucket)
    candidates = left.join(right.hint("merge"), join_keys).where(
        passes_fingerprint_filter("_print_a", "_print_b", threshold)
    )
    is_ordered = (F.col("_tile_a") < F.col("_tile_b")) | (
        F.col("_row_a.text") < F.col("_row_b.text")
    )
    is_first_shared_ngram = ~F.arrays_overlap("_earlier_a", "_earlier_b")
    # Keep these predicates out of the join so that its inner loop reads only the fingerprints.
    unique_pairs = with_pushdown_barrier(
        candidates, "_is_first", is_ordered & is_first_shared_ngram
    ).where("_is_first")
    return unique_pairs.select(*keys, "_row_a", "_row_b")
