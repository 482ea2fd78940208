"""Test near-duplicate grouping against a brute-force pairwise comparison of texts."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from platewatch.llm import inverted_join, near_duplicates
from platewatch.llm.corpus import read_documents
from platewatch.llm.inverted_join import find_candidate_pairs, compute_prefixes
from platewatch.llm.minhash import SimilarityConfig
from platewatch.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicates,
    near_duplicate_groups,
)
from platewatch.llm.steps import materialize_step
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    generate_text,
    with_conflicting_columns,
    word_shingles,
)
from tests.support import collect_sorted_tuples


def find_near_duplicates_brute_force(
    texts: list[str | None], width: int
) -> list[tuple]:
    shingles = [word_shingles(text, width) for text in texts]
    groups = np.arange(len(texts))
    for (a, left), (b, right) in combinations(enumerate(shingles), 2):
        total = len(left) + len(right)
        if (
            left
            and groups[a] != groups[b]
            and 9 * min(len(left), len(right)) >= 4 * total <= 9 * len(left & right)
        ):
            groups[np.isin(groups, groups[[a, b]])] = groups[[a, b]].min()
    return [
        (doc_id, len(shingles[doc_id]), group, group == doc_id)
        for doc_id, group in enumerate(groups.tolist())
    ]


def generate_variants(
    count: int, max_edits: int, seed: int, cumulative: bool = False
) -> list[str]:
    """Generate randomly edited copies of one text. If ``cumulative``, each copy builds on the previous one."""
    rng = random.Random(seed)
    base = generate_words(100, seed)
    texts = []
    for _ in range(count):
        words = base if cumulative else list(base)
        for _ in range(rng.randint(1, max_edits)):
            words[rng.randrange(100)] = f"edit{rng.randrange(50)}"
        texts.append(" ".join(words))
    return texts


def test_match_threshold_is_derived_from_false_negative_rate():
    assert (
        SimilarityConfig().matches == 82
        and SimilarityConfig(percent=100).matches == 128
    )
    with pytest.raises(ValueError, match="reliably"):
        SimilarityConfig(percent=5)


def test_minhash_collisions_are_independent_and_match_jaccard_similarity():
    texts = [
        " ".join(f"w{pair}-{offset + word}" for word in range(90))
        for pair in range(2000)
        for offset in (0, 10)
    ]
    signatures = np.array(
        SimilarityConfig(words=1)
        ._sketches(pa.array(texts))
        .field("signature")
        .to_pylist()
    )
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(0.8 * 128, abs=0.4)
    assert collisions.var() == pytest.approx(0.8 * 0.2 * 128, rel=0.12)


def test_join_finds_all_colliding_pairs_with_few_duplicates(spark, monkeypatch):
    monkeypatch.setattr(inverted_join, "PIECE_ROWS", 16)
    config = SimilarityConfig(words=2)
    docs = documents(
        spark, generate_variants(90, 16, seed=1) + generate_variants(10, 9, seed=2)
    )
    sketches = materialize_step(
        docs.withColumn("sketch", config.sketch("text")).selectExpr(
            "doc_id AS row", "sketch.*"
        )
    )
    labelled = compute_prefixes(sketches, config).selectExpr(
        "*", "greatest(row, 40) AS label", "row % 3 AS block"
    )
    candidates = find_candidate_pairs(labelled, config).collect()
    candidate_pairs = [
        tuple(sorted((row, partner)))
        for _, row, partners in candidates
        for partner in partners
    ]

    def find_colliding_pairs(column: str) -> set[tuple[int, int]]:
        values = [
            np.array(list(value))
            for _, value in collect_sorted_tuples(sketches, "row", column)
        ]
        pairs = combinations(range(len(values)), 2)
        return {
            (a, b)
            for a, b in pairs
            if b > 40 and (values[a] == values[b]).sum() >= config.matches
        }

    assert (
        set()
        < find_colliding_pairs("signature")
        <= set(candidate_pairs)
        <= find_colliding_pairs("residues")
    )
    assert len(candidate_pairs) < 1.5 * len(set(candidate_pairs))


def test_groups_chains_and_borderline_pairs_match_brute_force(any_scale, monkeypatch):
    monkeypatch.setattr(inverted_join, "PIECE_ROWS", 40)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 50_000)
    at_threshold = [
        " ".join(f"p{pair}w{word}" for word in range(size))
        for pair in range(20)
        for size in (41, 51)
    ]
    below_threshold = [
        " ".join(f"q{pair}w{word}" for word in range(size))
        for pair in range(20)
        for size in (41, 52)
    ]
    texts = [
        *generate_variants(150, 18, 1),
        *generate_variants(40, 4, 2, True),
        *at_threshold,
        *below_threshold,
        *EDGE_CASE_TEXTS,
    ]
    texts += ["A", "a b", "A\tB "] + [generate_text(30, seed=5)] * 120
    random.Random(0).shuffle(texts)
    assert collect_sorted_tuples(
        find_near_duplicates(documents(any_scale, texts), SimilarityConfig(words=2))
    ) == find_near_duplicates_brute_force(texts, 2)


def test_large_near_duplicate_group_needs_about_one_comparison_per_document(
    spark, monkeypatch
):
    comparison_counts = []
    original_confirmed = near_duplicates._confirmed

    def spy_confirmed(candidates, *args):
        comparison_counts.append(candidates.select(F.explode("partners")).count())
        return original_confirmed(candidates, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", spy_confirmed)
    groups = find_near_duplicates(
        documents(spark, generate_variants(4000, 3, seed=3)), SimilarityConfig(words=2)
    )
    assert collect_sorted_tuples(groups.groupBy("component_id").count()) == [(0, 4000)]
    assert sum(comparison_counts) < 4000


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(200, seed=1)
    other = generate_text(200, seed=2)
    duplicates = [(5, text), (5, text), (7, text + " more"), (None, text)]
    ids, texts = zip(
        *duplicates, (5, other), (None, "x"), (None, "X"), (1, ""), (2, None)
    )
    docs = with_conflicting_columns(
        documents(spark, texts, ids), "key", "row", "whole", "component_id"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert set(collect_sorted_tuples(deduplicated, "doc_id", F.lower("text"))) == {
        (5, text),
        (5, other),
        (None, "x"),
        (1, ""),
        (2, None),
    }
    assert deduplicated.count() == 5


def test_empty_corpus_has_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    texts = [
        text
        for _, text in collect_sorted_tuples(
            read_documents(spark, sample_dir), "doc_id", "text"
        )
    ]
    assert collect_sorted_tuples(
        near_duplicate_groups(spark, sample_dir)
    ) == find_near_duplicates_brute_force(texts, 2)
