"""Tests that sequence packing preserves every token, leaves no gaps and keeps padding low."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from platewatch.llm.bpe import load_codec
from platewatch.llm.corpus import read_documents
from platewatch.llm.packing import (
    split_documents,
    assemble_sequences,
    packed_pieces,
    assign_pieces_to_sequences,
)
from platewatch.llm.packing_plan import (
    PackingPattern,
    enumerate_exact_fits,
    nonnegative_least_squares,
    plan_windows,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    encode_with_reference_tokenizer,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_tuples

LENGTHS_SCHEMA = "doc_id bigint, start bigint, length bigint"


def sequence_lengths(pieces: list[Row], window: int) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous and fit the window."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    assert sorted(sequences) == list(range(len(sequences)))
    totals = []
    for sequence_pieces in sequences.values():
        *offsets, total = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [
            piece.offset for piece in sequence_pieces
        ] == offsets and total <= window
        totals.append(total)
    return totals


@pytest.mark.parametrize("depth", [1, 2, 3, 4])
def test_enumerates_each_exact_fit_once(depth):
    present = np.isin(np.arange(21), [1, 2, 3, 5, 7, 10, 11, 15, 18, 20])
    sizes = [*np.flatnonzero(present)[::-1], 0]
    expected = [
        sizes
        for sizes in combinations_with_replacement(sizes, depth)
        if sum(sizes) == 20
    ]
    assert sorted(map(tuple, enumerate_exact_fits(present, depth))) == sorted(expected)


@pytest.mark.parametrize("seed", range(5))
def test_nnls_solution_satisfies_kkt_conditions(seed):
    histogram = np.append(0, np.random.default_rng(seed).integers(0, 500, 40))
    combinations = enumerate_exact_fits(histogram > 0, 3)
    weights = np.linspace(0, 1, 41)
    repeats = nonnegative_least_squares(combinations, histogram, weights)
    matrix = np.array(
        [weights * np.bincount(sizes, minlength=41) for sizes in combinations]
    )
    neg_gradient = matrix @ (weights * histogram - repeats @ matrix)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 1e-4
        and np.abs(neg_gradient[repeats > 0]).max() < 1e-4
    )


def test_nnls_finds_packing_missed_by_first_fit_decreasing():
    histogram = np.bincount([5, 4, 4, 3, 2, 2] * 1000, minlength=11)
    assert set(plan_windows(histogram)) == {
        PackingPattern((5, 3, 2), 1000),
        PackingPattern((4, 4, 2), 1000),
    }


@pytest.mark.parametrize("slots", [64, 16, 7])
@pytest.mark.parametrize("seed", range(20))
def test_plan_includes_every_piece_exactly_once(seed, slots):
    rng = np.random.default_rng(seed)
    histogram = np.append(
        0,
        rng.integers(0, 10 ** (seed % 12), 64, endpoint=True)
        * (rng.random(64) < seed / 19),
    )
    planned_counts = Counter()
    for pattern in plan_windows(histogram, slots=slots):
        assert sum(pattern.lengths) <= 64 and pattern.repeats > 0
        for length in pattern.lengths:
            planned_counts[length] += pattern.repeats
    assert [planned_counts[length] for length in range(65)] == histogram.tolist()


@pytest.mark.parametrize("typical_length", [10, 100, 800])
def test_plan_is_compact_with_low_padding_for_short_and_long_pieces(typical_length):
    lengths = (
        np.random.default_rng(0)
        .lognormal(np.log(typical_length), 1, 200_000)
        .astype(int)
        % 4096
        + 1
    )
    histogram = np.bincount(lengths, minlength=4097) * 100_003
    patterns = plan_windows(histogram)
    assert histogram @ np.arange(4097) > 0.997 * 4096 * sum(
        pattern.repeats for pattern in patterns
    )
    assert len(patterns) < 3 * 4096


def test_edge_case_documents_round_trip_through_sequences(spark):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "length", "start", "row"
    )
    assigned_df = assign_pieces_to_sequences(
        split_documents(docs_df, load_codec(), window=100), window=100
    )
    pieces = assigned_df.orderBy("start").collect()
    sequence_lengths(pieces, 100)
    sequences = {
        row.sequence_id: np.frombuffer(row.token_bytes, "<u2")
        for row in assemble_sequences(assigned_df).collect()
    }
    tokens_by_doc = defaultdict(list)
    for piece in pieces:
        tokens_by_doc[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert tokens_by_doc == {
        doc_id: [*encode_with_reference_tokenizer(text), 2]
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }


def test_handles_duplicate_rows_null_ids_and_invalid_lengths(spark):
    rows = [(1, 0, 5), (1, 0, 5), (None, None, 5), (2, 0, None), (3, 0, 0), (4, 0, 11)]
    pieces_df = with_conflicting_columns(
        make_df(spark, LENGTHS_SCHEMA, rows), "offset", "row", "piece", "size", "salt"
    )
    assigned_df = assign_pieces_to_sequences(pieces_df, window=10)
    assert collect_sorted_tuples(assigned_df, "sequence_id", "offset") == [
        (None, None)
    ] * 3 + [(0, 0), (0, 5), (1, 0)]
    assert set(collect_sorted_tuples(assigned_df, "row", "piece", "size", "salt")) == {
        ("clash",) * 4
    }
    assert (
        assign_pieces_to_sequences(
            split_documents(documents(spark, []), load_codec())
        ).collect()
        == []
    )


def test_assignment_of_skewed_lengths_is_independent_of_partitioning(spark):
    length = F.when(F.col("id") % 3 == 0, 700).otherwise(F.pmod(F.hash("id"), 4096) + 1)
    pieces_df = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.lit(0).alias("start"), length.alias("length")
    )
    assigned_pieces = assign_pieces_to_sequences(pieces_df).collect()
    remaining_capacity = np.full(len(assigned_pieces), 4096)
    for length in sorted((piece.length for piece in assigned_pieces), reverse=True):
        remaining_capacity[np.argmax(remaining_capacity >= length)] -= length
    first_fit_decreasing_bins = np.count_nonzero(remaining_capacity < 4096)
    assert (
        len(sequence_lengths(assigned_pieces, 4096)) <= 1.01 * first_fit_decreasing_bins
    )
    assert sorted(assigned_pieces) == sorted(
        assign_pieces_to_sequences(pieces_df.repartition(3)).collect()
    )


def test_packs_entire_sample_corpus_with_low_padding(spark, sample_dir):
    pieces = packed_pieces(spark, sample_dir).collect()
    assert np.mean(sequence_lengths(pieces, 4096)) > 0.985 * 4096
    expected = []
    for doc in read_documents(spark, sample_dir).collect():
        token_ids = np.array([*encode_with_reference_tokenizer(doc.text), 2], "<u4")
        doc_pieces = [
            (start, token_ids[start : start + 4096])
            for start in range(0, len(token_ids), 4096)
        ]
        expected += [
            (doc.doc_id, start, len(piece), zlib.crc32(piece), len(token_ids))
            for start, piece in doc_pieces
        ]
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
