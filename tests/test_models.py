"""Model tests: holdout accuracy, data leakage and degenerate training data."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from platewatch.models import (
    districts,
    failure_risk,
    forecast,
    labels,
    shrinkage,
    topics,
)
from platewatch.sources.tables import read_published
from tests.support import make_df, published, raw, collect_sorted_tuples

QUERIES = [
    failure_risk.predict_inspection_failure,
    labels.impute_facility_type,
    labels.predict_violation_code,
    forecast.forecast_monthly_inspections,
    shrinkage.shrunk_fail_rates,
    districts.cluster_inspection_districts,
    topics.violation_comment_topics,
]


@pytest.mark.parametrize("query", QUERIES)
def test_models_handle_edge_case_and_empty_tables(spark, awkward_dir, empty_dir, query):
    result_df = query(spark, awkward_dir)
    empty_df = query(spark, empty_dir)
    assert not result_df.isEmpty()
    assert all(
        None not in row for row in result_df.drop("known_type", "known_code").collect()
    )
    assert (empty_df.dtypes, empty_df.collect()) == (result_df.dtypes, [])


def test_failure_model_meets_min_auc_on_holdout(spark, large_sample_dir):
    scored = (
        failure_risk.predict_inspection_failure(spark, large_sample_dir)
        .toArrow()
        .to_pandas()
    )
    holdout_df = read_published(spark, large_sample_dir).where(
        "inspection_date >= '2023-01-01' AND results IS NOT NULL"
    )
    positives = scored.failed.sum()
    negatives = (~scored.failed).sum()
    auc = (
        scored.fail_probability.rank()[scored.failed].mean() - (positives + 1) / 2
    ) / negatives
    assert scored.inspection_id.nunique() == len(scored) == holdout_df.count()
    assert scored.fail_probability.between(0, 1).all()
    assert auc >= 0.6


def test_failure_model_does_not_leak_same_day_or_future_results(spark, awkward_dir):
    inspections = read_published(spark, awkward_dir)
    cutoff = date(2024, 2, 29)
    relabelled = F.when(
        (F.col("inspection_date") >= cutoff) & F.isnotnull("results"), "Fail"
    ).otherwise(F.col("results"))
    ids_to_cutoff = inspections.where(F.col("inspection_date") <= cutoff).select(
        "inspection_id"
    )
    original, altered = (
        dict(
            collect_sorted_tuples(
                failure_risk.predict_failure_probabilities(df)
                .join(ids_to_cutoff, "inspection_id")
                .drop("failed")
            )
        )
        for df in (inspections, inspections.withColumn("results", relabelled))
    )
    assert original and altered == pytest.approx(original)


def test_failure_probability_defaults_to_half_without_history(spark):
    inspections = published(
        spark, {"inspection_date": date(2024, 1, 1), "license_": None}
    )
    assert collect_sorted_tuples(
        failure_risk.predict_failure_probabilities(inspections)
    ) == [(1, False, 0.5)]


@pytest.mark.parametrize(
    ("query", "accuracy"),
    [(labels.impute_facility_type, 0.85), (labels.predict_violation_code, 0.7)],
)
def test_label_predictions_meet_min_accuracy_on_holdout(
    spark, sample_dir, query, accuracy
):
    label_pairs = [
        row[-2:] for row in query(spark, sample_dir).collect() if row[-2] is not None
    ]
    assert (
        sum(actual == predicted for actual, predicted in label_pairs) / len(label_pairs)
        >= accuracy
    )


def test_facility_type_is_imputed_from_names_case_insensitively(any_scale):
    labelled = [
        ("Süße Ecke", "Bakery"),
        ("Hill Academy", "School"),
        ("Lake Academy", "School"),
    ]
    unlabelled = [("SÜSSE STUBE", None), ("süße stube", " "), (None, None)]
    raw_df = raw(
        any_scale,
        *(
            {"dba_name": name, "facility_type": label}
            for name, label in labelled + unlabelled
        ),
    )
    expected = [(4, None, "bakery"), (5, None, "bakery"), (6, None, "school")]
    assert collect_sorted_tuples(labels.suggest_facility_types(raw_df)) == expected
    assert collect_sorted_tuples(
        labels.suggest_facility_types(raw_df.where("source_seq = 4"))
    ) == [(4, None, None)]


def test_violation_code_is_predicted_from_comment_not_title(spark):
    train = ["1. PESTS - Comments: mouse", "2. WATER - Comments: leak", "LEAK"]
    holdout = [
        "1. PESTS - Comments: leak",
        None,
        "1. PESTS",
        "2. WATER - Comments: ",
        " 2. WATER - Comments: Mouse",
    ]
    inspections = published(
        spark,
        {"violations_list": train},
        {"violations_list": holdout, "inspection_date": date(2023, 1, 1)},
        {"violations_list": train, "inspection_date": None},
    )
    assert collect_sorted_tuples(labels.suggest_violation_codes(inspections)) == [
        (1, 3, None, 2),
        (2, 1, 1, 2),
        (2, 5, None, 1),
    ]


def test_forecast_beats_seasonal_naive_baseline_without_leakage(
    spark, large_sample_dir
):
    inspections = read_published(spark, large_sample_dir)
    last_year = (
        inspections.where("year(inspection_date) = 2023")
        .groupBy("zip", F.month("inspection_date"))
        .count()
    )
    baseline = {
        (zip_code, month): count for zip_code, month, count in last_year.collect()
    }
    rows = collect_sorted_tuples(forecast.monthly_forecast(inspections, 2024))
    history_only_rows = collect_sorted_tuples(
        forecast.monthly_forecast(
            inspections.where("inspection_date < '2024-01-01'"), 2024
        )
    )

    sse = sum((actual - predicted) ** 2 for _, _, actual, predicted in rows)
    assert sse < sum(
        (actual - baseline.get((zip_code, month.month), 0)) ** 2
        for zip_code, month, actual, _ in rows
    )
    assert set(Counter(row[0] for row in rows).values()) == {12}
    assert [row[3] for row in history_only_rows] == pytest.approx(
        [row[3] for row in rows]
    )


def mean_log_likelihood(counts: Counter, alpha: float, beta: float) -> float:
    def log_beta(a: float, b: float) -> float:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    weighted_sum = sum(
        freq * log_beta(fail + alpha, total - fail + beta)
        for (total, fail), freq in counts.items()
    )
    return weighted_sum / counts.total() - log_beta(alpha, beta)


@pytest.mark.parametrize(
    "true_prior", [(2, 6), (0.02, 0.02), (3000, 7000), (1e-6, 1), (900, 0.5)]
)
def test_beta_prior_fits_at_least_as_well_as_grid_search(spark, true_prior):
    rng = np.random.default_rng(13)
    totals = np.append(rng.integers(1, 9, 300), 50_000)
    failures = rng.binomial(totals, rng.beta(*true_prior, len(totals)))
    counts = Counter(zip(totals.tolist(), failures.tolist()))
    fitted_prior = shrinkage.fit_beta_prior(
        make_df(spark, "total bigint, fail bigint", counts.elements())
    )
    grid = np.geomspace(*shrinkage.PRIOR_RANGE, 80)
    assert all(0.01 <= value <= 1000 for value in fitted_prior)
    best_on_grid = max(mean_log_likelihood(counts, a, b) for a in grid for b in grid)
    assert mean_log_likelihood(counts, *fitted_prior) >= best_on_grid - 1e-5


def test_district_clusters_are_non_empty_converged_and_compact(spark, sample_dir):
    rows = np.array(districts.cluster_inspection_districts(spark, sample_dir).collect())
    points = rows[:, :2]
    weights = rows[:, 2]
    district_ids = rows[:, 3]
    centroids = rows[:, 4:]
    sq_dists = ((points - centroids) ** 2).sum(axis=1)
    assert set(district_ids) == set(range(1, 13))
    assert (
        sq_dists
        <= ((points[:, None] - np.unique(centroids, axis=0)) ** 2)
        .sum(axis=2)
        .min(axis=1)
        + 1e-15
    ).all()
    for district_id in range(1, 13):
        mask = district_ids == district_id
        assert (
            math.dist(
                np.average(points[mask], axis=0, weights=weights[mask]),
                centroids[mask][0],
            )
            <= 0.002
        )
    assert (
        sq_dists @ weights
        <= ((points - np.average(points, axis=0, weights=weights)) ** 2).sum(axis=1)
        @ weights
        / 3
    )


@pytest.mark.parametrize(
    ("locations", "count", "expected"), [(3, 12, 3), (13, 12, 12), (5, 1, 1)]
)
def test_few_near_duplicate_locations_produce_no_empty_clusters(
    spark, locations, count, expected
):
    rows = [(40 + i * 1e-9, -89.0, 10**i) for i in range(locations)]
    clustered_df = districts.cluster_districts(
        make_df(spark, "latitude double, longitude double, inspections bigint", rows),
        count,
    )
    assert {row.district for row in clustered_df.collect()} == set(
        range(1, expected + 1)
    )


def test_topic_model_recovers_synthetic_topics(spark):
    rng = Random(14)
    topic_prefixes = ["pest", "heat", "sink", "roof", "milk", "lamp", "door", "trash"]

    def make_inspection(prefix: str) -> dict:
        words = " ".join(prefix + rng.choice("abcdef") for _ in range(15))
        return {"violations_list": [f"1. TITLE - Comments: noted the {words}"]}

    inspections = published(
        spark, *(make_inspection(topic_prefixes[i % 8]) for i in range(800)), {}
    )
    topic_weights = (
        topics.comment_topics(inspections, topics=16, words_per_topic=6)
        .toArrow()
        .to_pandas()
    )
    dominant_topics = topic_weights.loc[
        topic_weights.groupby("inspection_id").weight.idxmax()
    ]
    hits = [
        any(
            word.startswith(topic_prefixes[(row.inspection_id - 1) % 8])
            for word in row.topic_words
        )
        for row in dominant_topics.itertuples()
    ]

    assert topic_weights.groupby(
        "inspection_id"
    ).weight.sum().tolist() == pytest.approx([1] * 800)
    assert np.mean(hits) >= 0.85
    assert not {"noted", "the", "title"} & set(topic_weights.topic_words.explode())


def get_dominant_topics(spark, comments: list[str], **options):
    rows = (
        {"violations_list": [f"1. TITLE - Comments: {comment}"]} for comment in comments
    )
    topic_weights = (
        topics.comment_topics(published(spark, *rows), **options).toArrow().to_pandas()
    )
    assert topic_weights.groupby(
        "inspection_id"
    ).weight.sum().tolist() == pytest.approx([1] * len(comments))
    return topic_weights.loc[topic_weights.groupby("inspection_id").weight.idxmax()]


def test_topic_model_handles_small_corpus_and_comments_without_tokens(spark):
    dominant_topics = get_dominant_topics(
        spark, ["mouse droppings", "warm cooler", "42"], topics=2, words_per_topic=2
    )
    assert list(map(set, dominant_topics.topic_words[:2])) == [
        {"mouse", "droppings"},
        {"warm", "cooler"},
    ]
    assert dominant_topics.weight.tolist() == pytest.approx([1, 1, 0.5], abs=0.01)


def test_topic_model_keeps_terms_that_occur_in_half_of_documents(spark):
    dominant_topics = get_dominant_topics(
        spark,
        ["the mouse droppings", "the warm cooler"] * 50,
        topics=2,
        words_per_topic=2,
    )
    assert (
        list(map(set, dominant_topics.topic_words))
        == [{"mouse", "droppings"}, {"warm", "cooler"}] * 50
    )


def test_large_vocabulary_is_not_truncated(spark):
    words = ["".join(letters) for letters in product("abcdefghijklmnop", repeat=4)]
    dominant_topics = get_dominant_topics(
        spark,
        [" ".join(words[offset::8]) for offset in range(8)],
        topics=1,
        words_per_topic=10**5,
    )
    assert sorted(dominant_topics.topic_words.iloc[0]) == words
