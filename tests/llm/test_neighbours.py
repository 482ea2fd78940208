"""Test that graph-based nearest-neighbour search has high recall against brute force and returns exact scores."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from platewatch.llm import neighbour_graph, neighbours
from platewatch.llm.corpus import read_embeddings
from platewatch.llm.neighbour_graph import build_graph
from platewatch.llm.neighbours import (
    measure_recall,
    nearest_embeddings,
    search_graph,
    search_with_recall,
)
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, collect_sorted_tuples

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def find_neighbours_brute_force(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = dict(
            zip(
                vectors,
                (np.array(list(vectors.values())) * vectors[query_id]).sum(axis=1),
            )
        )
        nearest = sorted(
            vectors.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(nearest, 1)
        ]
    return results


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    actual_scores, expected_scores = (
        {(query_id, vec_id): score for query_id, _, vec_id, score in rows}
        for rows in (actual, expected)
    )
    hits = actual_scores.keys() & expected_scores.keys()
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        actual_scores[hit] == pytest.approx(expected_scores[hit], rel=1e-12)
        for hit in hits
    )
    return len(hits) / len(expected_scores)


def test_recall_on_sample_embeddings(spark, large_sample_dir):
    vectors = dict(
        read_embeddings(spark, large_sample_dir).select("vec_id", "embedding").collect()
    )
    expected = find_neighbours_brute_force(
        vectors, sorted(vec_id for vec_id in vectors if vec_id % 20 == 0), 20
    )
    assert (
        recall(
            collect_sorted_tuples(nearest_embeddings(spark, large_sample_dir)), expected
        )
        > 0.98
    )


def test_recall_across_shards_with_clusters_hubs_and_duplicate_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbour_graph, "SHARD_NODES", 300)
    monkeypatch.setattr(neighbours, "SCORES_PER_TASK", 2000)
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(20, 12))[np.arange(3000) % 20]
    points = rng.normal(centroids, 0.3) * rng.lognormal(0, 0.3, (3000, 1))
    points[::3] = 2 * points[0]
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    graph = build_graph(make_df(spark, VECTORS_SCHEMA, vectors.items()), degree=16)
    queries = graph.vectors.where(F.col("vec_id") % 23 == 0)
    result = search_graph(graph, queries, count=10, beam=48)
    true_recall = recall(
        collect_sorted_tuples(result),
        find_neighbours_brute_force(vectors, list(range(0, 3000, 23)), 10),
    )
    assert true_recall > 0.9 and measure_recall(
        graph, queries, result, count=10
    ) == pytest.approx(true_recall)
    assert tuple(
        graph.nodes.agg(F.count("*"), F.max(F.size("links")) <= 2 * 16 + 5).first()
    ) == (2001, True)


def test_beam_width_increases_until_target_recall_is_met(spark, caplog):
    points = np.random.default_rng(1).normal(size=(600, 32)).astype(np.float32).tolist()
    graph = build_graph(
        make_df(spark, VECTORS_SCHEMA, enumerate(points)), degree=4, most_passes=2
    )
    with caplog.at_level("INFO", neighbours.__name__):
        result = search_with_recall(
            graph, graph.vectors.where("vec_id < 20"), count=3, beams=(4, 400, 500)
        )
    assert [record.args[0] for record in caplog.records] == [4, 400]
    assert (
        recall(
            collect_sorted_tuples(result),
            find_neighbours_brute_force(dict(enumerate(points)), list(range(20)), 3),
        )
        >= 0.92
    )


def test_search_finds_candidates_across_isolated_clusters(spark):
    points = np.random.default_rng(2).normal(np.eye(3).repeat(7, axis=0), 0.01)
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    graph = build_graph(make_df(spark, VECTORS_SCHEMA, vectors.items()), degree=4)
    result = collect_sorted_tuples(
        search_graph(graph, graph.vectors), "query_id", "rank", "vec_id"
    )
    assert result == [
        row[:3] for row in find_neighbours_brute_force(vectors, list(vectors), 20)
    ]


def test_handles_edge_case_rows_ties_and_unindexed_queries(spark):
    valid_vectors = {
        -7: [1, 0],
        3: [1, 0],
        4: [0, 1],
        5: [0.5, 0.5],
        6: [-(2.0**100), 0],
        2**62: [1, 0],
        8: [2.0**-140, 0],
    }
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [None, 1],
        [float("nan"), 1],
        [float("-inf"), 1],
    ]
    rows = [
        *valid_vectors.items(),
        (3, [1, 0]),
        (9, [2]),
        (None, [5, 5]),
        *enumerate(invalid_vectors, 100),
    ]
    vectors = with_conflicting_columns(
        make_df(spark, VECTORS_SCHEMA, rows), "node", "shard", "score", "rank"
    )
    result = search_graph(
        build_graph(vectors),
        vectors.unionByName(make_df(spark, VECTORS_SCHEMA, [(50, [1, 3])]), True),
    )
    indexed = valid_vectors | {9: [2, 0]}
    unindexed_query_results = find_neighbours_brute_force(
        indexed | {50: [1, 3]}, [50], 20
    )
    assert collect_sorted_tuples(result) == sorted(
        find_neighbours_brute_force(indexed, list(indexed), 20)
        + unindexed_query_results
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_query_without_candidates_returns_no_rows(spark, rows):
    result = search_graph(
        build_graph(make_df(spark, VECTORS_SCHEMA, rows)),
        make_df(spark, VECTORS_SCHEMA, [(0, [1.0])]),
    )
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert result.collect() == []
