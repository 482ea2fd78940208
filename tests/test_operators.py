"""Test operators against brute-force Python references, using both the small-data and large-data plans."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from platewatch.operators.components import connected_components
from platewatch.operators.fuzzy import find_similar_pairs, with_best_match
from platewatch.operators.itemsets import find_frequent_itemsets
from platewatch.operators.lookups import fits_broadcast, join_lookup
from platewatch.operators.profiling import column_profile, value_counts
from platewatch.operators.sequences import with_window_columns
from platewatch.operators.spatial import sum_within_radius, with_nearest
from platewatch.session import BROADCAST_BYTES_CONF
from tests.support import (
    LARGE_DATA_CONF,
    make_df,
    make_session,
    reference_lcs_length,
    collect_sorted_tuples,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def score(a: str, b: str) -> float:
    return 200 * reference_lcs_length(a, b) / (len(a) + len(b))


def metres(a: tuple, b: tuple) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, a), map(math.radians, b)
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(min(1, math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term)))
    )


def random_words(seed: int, count: int) -> list[str]:
    rng = Random(seed)
    return sorted(
        {"".join(rng.choices("abc🍜", k=rng.randint(1, 9))) for _ in range(count)}
    )


def largest_partition_share(df) -> float:
    sizes = Counter(row[0] for row in df.select(F.spark_partition_id(), "*").collect())
    return max(sizes.values()) / sum(sizes.values())


def test_broadcast_threshold_uses_measured_bytes_not_row_count(spark):
    session = make_session(spark, {BROADCAST_BYTES_CONF: "1000"})
    assert fits_broadcast(
        make_df(session, "key int, text string", [(i, "x") for i in range(10)])
    )
    assert not fits_broadcast(
        make_df(session, "key int, text string", [(1, "x" * 1000)])
    )
    assert not fits_broadcast(
        make_df(session, "key int, texts array<string>", [(1, ["x"] * 1000)])
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_plain_join(any_scale, how):
    df = make_df(
        any_scale,
        "key bigint, id int",
        [([1, None, n % 7][n % 3], n) for n in range(900)],
    )
    lookup_df = make_df(
        any_scale,
        "key int, value string",
        [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (9, "e")],
    )
    assert collect_sorted_tuples(
        join_lookup(df, lookup_df, ["key"], how)
    ) == collect_sorted_tuples(df.join(lookup_df, "key", how))


def test_skewed_key_is_spread_across_partitions(spark):
    session = make_session(spark, {**LARGE_DATA_CONF, **NO_COALESCE_CONF})
    df = make_df(session, "key int, id int", [(1, i) for i in range(4000)])
    assert (
        largest_partition_share(
            join_lookup(df, make_df(session, "key int, value int", [(1, 2)]), ["key"])
        )
        < 0.3
    )
    assert (
        largest_partition_share(
            with_window_columns(df, ["key"], ["id"], before={"previous": F.col("id")})
        )
        < 0.3
    )


def test_window_columns_are_correct_across_block_boundaries(any_scale):
    rng = Random(3)
    rows = [
        (
            0 if n % 3 else rng.randrange(30),
            rng.randrange(4),
            n,
            n if rng.random() < 0.01 else None,
        )
        for n in range(1500)
    ]
    expected = []
    for key in {row[0] for row in rows}:
        ordered = sorted(row for row in rows if row[0] == key)
        for index, row in enumerate(ordered):
            prev_value = next(
                (
                    other[3]
                    for other in reversed(ordered[:index])
                    if other[3] is not None
                ),
                None,
            )
            next_value = next(
                (other[3] for other in ordered[index + 1 :] if other[3] is not None),
                None,
            )
            running_total = sum(other[1] for other in ordered[: index + 1])
            expected.append(
                (*row, prev_value, next_value, running_total, len(ordered) - index)
            )
    result_df = with_window_columns(
        make_df(any_scale, "key int, day int, id int, mark int", rows),
        ["key"],
        ["day", "id"],
        before={"earlier": F.col("mark")},
        after={"later": F.col("mark")},
        running={"days": F.col("day")},
        remaining={"left": F.lit(1)},
    )
    assert collect_sorted_tuples(result_df) == sorted(expected)


@pytest.mark.parametrize("threshold", [40, 66.7, 80, 100])
def test_best_fuzzy_match_agrees_with_brute_force(any_scale, threshold):
    texts = random_words(5, 150)
    entries = random_words(6, 40)
    closest = {
        text: max(entries, key=lambda entry, text=text: score(text, entry))
        for text in texts
    }
    expected = [
        (text, entry, score(text, entry))
        for text, entry in closest.items()
        if score(text, entry) >= threshold
    ]
    matches_df = with_best_match(
        make_df(any_scale, "text string", [(text,) for text in [*texts, "", None]]),
        make_df(any_scale, "preference int, entry string", enumerate(entries)),
        threshold,
    )
    assert (
        collect_sorted_tuples(matches_df.dropna(), "text", "entry", "score") == expected
    )


@pytest.mark.parametrize("threshold", [50, 80, 90])
def test_every_similar_pair_is_found_once(any_scale, threshold):
    long_name = "the very long name " * 20
    long_names = sorted([long_name, long_name.replace("very", "vary")])
    groups = {1: random_words(7, 250), 2: random_words(8, 20), 3: long_names}
    expected = [
        (key, a, b, score(a, b))
        for key, texts in groups.items()
        for a, b in combinations(texts, 2)
        if score(a, b) >= threshold
    ]
    texts = make_df(
        any_scale,
        "key int, text string",
        [(key, text) for key in groups for text in groups[key]],
    )
    assert (
        collect_sorted_tuples(
            find_similar_pairs(texts, ["key"], threshold, tile_texts=25)
        )
        == expected
    )


def test_similar_pairs_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_similar_pairs(
            make_df(spark, "key int, text string", []), ["key"], threshold=0
        )


def test_connected_components_of_chain_star_and_small_graphs(any_scale):
    chain = list(range(300))
    star = list(range(1000, 1200))
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        (-1, -2),
        (-2, -1),
        (5000, 5000),
    ]
    labels_df = connected_components(make_df(any_scale, "a bigint, b bigint", edges))
    components = (
        labels_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")).alias("nodes"))
        .collect()
    )
    assert sorted(row.nodes for row in components) == [[-2, -1], chain, star]
    assert all(row.component in row.nodes for row in components)


def test_connected_components_avoids_plan_explosion_on_long_chain(spark):
    edges_df = spark.range(30_000).select(
        F.col("id").alias("a"), (F.col("id") + 1).alias("b")
    )
    assert [
        row["count"]
        for row in connected_components(edges_df).groupBy("component").count().collect()
    ] == [30_001]


def test_frequent_itemsets_match_brute_force(any_scale):
    rng = Random(9)
    baskets = [
        (sorted(rng.sample(range(9), rng.randint(1, 7))), rng.randint(1, 3))
        for _ in range(120)
    ]
    counts = Counter()
    for items, count in baskets:
        counts.update(
            {
                subset: count
                for size in range(1, 8)
                for subset in combinations(items, size)
            }
        )
    itemsets_df = find_frequent_itemsets(
        make_df(any_scale, "items array<int>, count bigint", baskets), 15
    )
    assert {tuple(items): count for items, count in itemsets_df.collect()} == {
        k: n for k, n in counts.items() if n >= 15
    }


def test_frequent_itemsets_include_all_subsets_of_repeated_basket(spark):
    baskets = make_df(
        spark,
        "items array<int>, count bigint",
        [(list(range(15)), 10), (list(range(60)), 1)],
    )
    assert collect_sorted_tuples(
        find_frequent_itemsets(baskets, 10)
        .groupBy("count")
        .agg(F.count_distinct("items"))
    ) == [(11, 2**15 - 1)]


def test_sum_within_radius_handles_dense_cluster_pole_and_antimeridian(any_scale):
    rng = Random(10)
    dense_cluster = [
        (40 + rng.gauss(0, 0.0015), -89 + rng.gauss(0, 0.0015)) for _ in range(700)
    ]
    pole = [(90 - rng.random() / 300, rng.uniform(-180, 180)) for _ in range(40)]
    antimeridian = [
        (rng.gauss(0, 0.001), rng.choice([-1, 1]) * (180 - rng.random() / 400))
        for _ in range(40)
    ]
    weights = {
        point: rng.randint(1, 5) for point in dense_cluster + pole + antimeridian
    }
    expected = [
        (*point, sum(n for other, n in weights.items() if metres(point, other) <= 250))
        for point in sorted(weights)
    ]
    points_df = make_df(
        any_scale,
        "latitude double, longitude double, n bigint",
        [(*point, n) for point, n in weights.items()],
    )
    assert collect_sorted_tuples(sum_within_radius(points_df, ["n"], 250)) == expected


@pytest.mark.parametrize("first_radius_m", [700, 400_000])
def test_nearest_neighbour_is_found_at_any_distance(any_scale, first_radius_m):
    rng = Random(11)

    def generate_points(count: int) -> list[tuple]:
        local_points = [
            (40 + rng.random() / 10, -89 + rng.random() / 10) for _ in range(count)
        ]
        return local_points + [
            (rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(count // 4)
        ]

    points = generate_points(200)
    candidates = dict(enumerate(generate_points(40)))
    nearest_df = with_nearest(
        make_df(any_scale, "latitude double, longitude double", points),
        make_df(
            any_scale,
            "id int, latitude double, longitude double",
            [(n, *coords) for n, coords in candidates.items()],
        ),
        "id",
        first_radius_m,
    )
    expected = [
        (
            *point,
            min((metres(point, coords), label) for label, coords in candidates.items())[
                1
            ],
        )
        for point in points
    ]
    assert collect_sorted_tuples(
        nearest_df, "latitude", "longitude", "nearest.label"
    ) == sorted(expected)


def test_profiling_handles_special_characters_in_column_names(spark):
    df = make_df(spark, "`:@region` string, `a.b` int", [("x", None), ("x", 1)])
    assert collect_sorted_tuples(column_profile(df)) == [
        (":@region", "string", 2, 2, 0),
        ("a.b", "int", 2, 1, 1),
    ]
    assert collect_sorted_tuples(value_counts(df, df.columns)) == [
        (":@region", "x", 2),
        ("a.b", None, 1),
        ("a.b", "1", 1),
    ]
