"""Test that fingerprints give unbiased estimates of shingle Jaccard similarity for both long and short texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from platewatch.llm.fingerprints import Fingerprinter, as_hex, fingerprint_documents
from platewatch.llm.shingles import shingle_sets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    jaccard,
    generate_words,
    with_conflicting_columns,
    word_shingles,
)
from tests.support import make_df, get_physical_plan


def estimate_similarities(
    spark: SparkSession, fingerprinter: Fingerprinter, pairs: list[tuple]
) -> np.ndarray:
    df = make_df(spark, "a string, b string", pairs)
    return np.array(
        df.select(
            fingerprinter.likeness(
                fingerprinter.fingerprint("a"), fingerprinter.fingerprint("b")
            )
        ).collect()
    )[:, 0]


@pytest.mark.parametrize("width", [1, 2, 5])
def test_shingle_hashing_preserves_intersection_sizes(width):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "A b",
        " a\tB\n",
        "b a",
        "a b a b a b a b",
        "É é",
        "a b c",
    ]
    shingles = shingle_sets(pa.array(texts), width)
    hashed = [set(shingles[row]) for row in range(len(texts))]
    unhashed = [word_shingles(text, width) for text in texts]
    assert shingles.sizes.tolist() == list(map(len, unhashed))
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


@pytest.mark.parametrize(
    ("bits", "words", "spread"),
    [(4, 1500, 0.04), (4, 16, 0.05), (1, 1500, 0.07), (8, 60, 0.05)],
)
def test_estimates_are_unbiased_with_low_variance(spark, bits, words, spread):
    pairs = []
    for seed in range(200):
        base = generate_words(words, seed)
        other = generate_words(words, -seed - 1000)
        prefix_length = words * 3 // 4
        pairs.append(
            (" ".join(base), " ".join(base[:prefix_length] + other[prefix_length:]))
        )
    expected = [jaccard(word_shingles(a, 5), word_shingles(b, 5)) for a, b in pairs]
    errors = estimate_similarities(spark, Fingerprinter(bits=bits), pairs) - expected
    assert abs(errors.mean()) < 0.012 and errors.std() < spread


def test_distinct_single_shingle_texts_have_low_similarity(spark):
    assert (
        estimate_similarities(
            spark,
            Fingerprinter(),
            [(f"a{n}", f"b{n}") for n in range(200)] + [("", "a")],
        ).max()
        < 0.1
    )


def test_edge_case_rows_have_deterministic_fingerprints(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS, [None] * len(EDGE_CASE_TEXTS)), "fingerprint"
    )
    result = fingerprint_documents(docs).select(as_hex("fingerprint"))
    fingerprints = [row[0] for row in result.collect()]
    assert (
        fingerprints[:3] == ["0" * 256] * 3
        and fingerprints[4] == fingerprints[5]
        and len(set(fingerprints)) == len(fingerprints) - 3
    )
    assert [
        row[0]
        for row in fingerprint_documents(docs.coalesce(1))
        .select(as_hex("fingerprint"))
        .collect()
    ] == fingerprints
    assert set(
        estimate_similarities(
            spark, Fingerprinter(), [(text, text) for text in EDGE_CASE_TEXTS]
        )
    ) == {1.0}
    assert "Exchange" not in get_physical_plan(result)
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_fingerprint_size_must_be_multiple_of_64_bits():
    with pytest.raises(ValueError, match="64-bit"):
        Fingerprinter(bins=100, bits=1)
