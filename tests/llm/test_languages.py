"""Test language identification: held-out accuracy, score calibration and rejection of unknown languages."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from platewatch.llm import language_model
from platewatch.llm.corpus import DOCUMENTS, bounded_sample, read_documents
from platewatch.llm.language_model import LanguageModel
from platewatch.llm.languages import (
    identify_languages,
    language_predictions,
    train_language_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_tuples

# Three synthetic languages.
SYLLABLES_BY_LANGUAGE = {
    "aa": SYLLABLES,
    "bb": ("ka", "mi", "zu", "po", "vä", "ji"),
    "cc": ("да", "ло", "ни", "ру", "ск"),
}


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    labelled = [
        (lang, generate_text(80, seed, SYLLABLES_BY_LANGUAGE[lang]))
        for lang in SYLLABLES_BY_LANGUAGE
        for seed in range(60)
    ]
    rows = [(None, "no label"), ("dd", None), ("ee", "12 34"), *labelled]
    return train_language_model(
        make_df(
            spark,
            DOCUMENTS,
            [(doc_id, text, lang) for doc_id, (lang, text) in enumerate(rows)],
        )
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, large_sample_dir):
    labels = dict(
        read_documents(spark, large_sample_dir).select("doc_id", "lang").collect()
    )
    predictions = language_predictions(spark, large_sample_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    held_out = [
        (row.lang_pred == labels[row.doc_id], row.score, row.rejected)
        for row in predictions
        if row.held_out
    ]
    accuracy, mean_score, rejection_rate = np.mean(held_out, axis=0)
    assert (
        accuracy > 0.99 and abs(mean_score - accuracy) < 0.02 and rejection_rate < 0.005
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs = documents(spark, [generate_text(30, seed) for seed in range(40)])
    lang = F.when(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, "hidden").otherwise(
        "aa"
    )
    docs.withColumn("lang", lang).write.parquet(f"{tmp_path}/documents.parquet")
    predictions = language_predictions(spark, str(tmp_path))
    assert set(collect_sorted_tuples(predictions, "held_out", "lang_pred")) == {
        (False, "aa"),
        (True, "aa"),
    }


def test_predicts_from_full_text_and_rejects_unknown_languages(spark, model):
    mixed_text = (
        generate_text(4000, 1)
        + " "
        + generate_text(40_000, 2, SYLLABLES_BY_LANGUAGE["bb"])
    )
    texts = [
        generate_text(6, 100).upper(),
        generate_text(6, 100, SYLLABLES_BY_LANGUAGE["cc"]),
        mixed_text,
        "日本語のテキスト" * 9,
        "qxfc xqq cfxq",
    ]
    predictions = identify_languages(documents(spark, texts), model).collect()
    assert model.languages == tuple(SYLLABLES_BY_LANGUAGE)
    assert [row.lang_pred for row in predictions[:3]] == ["aa", "cc", "bb"]
    assert [row.rejected for row in predictions] == [False] * 3 + [True] * 2
    assert all(
        row.lang_pred in SYLLABLES_BY_LANGUAGE and 0 <= row.score <= 1
        for row in predictions
    )


def test_chunking_long_texts_preserves_subwords(model, monkeypatch):
    texts = [generate_text(50, 1) + generate_text(50, 1, SYLLABLES_BY_LANGUAGE["bb"])]
    expected = model.probabilities(texts)
    monkeypatch.setattr(language_model, "_LETTERS_PER_STEP", 7)
    assert np.allclose(model.probabilities(texts), expected, atol=1e-4)


def test_handles_edge_case_rows(spark, model):
    docs = with_conflicting_columns(
        documents(
            spark, ["12 ² 😀", *EDGE_CASE_TEXTS], [None] * (len(EDGE_CASE_TEXTS) + 1)
        ),
        "score",
        "lang_pred",
    )
    predictions = [
        (row.lang_pred, row.score, row.rejected)
        for row in identify_languages(docs, model).collect()
    ]
    assert (
        predictions[:4] == [("und", 0.0, True)] * 4
        and predictions[5] == predictions[6]
        and predictions[-1][0] == "aa"
    )
    assert identify_languages(documents(spark, []), model).collect() == []


def test_model_without_labels_rejects_only_texts_without_letters(spark):
    predictions = identify_languages(
        documents(spark, [None, "word"]), train_language_model(documents(spark, []))
    )
    assert collect_sorted_tuples(
        predictions, "doc_id", "lang_pred", "score", "rejected"
    ) == [(0, "und", 0, True), (1, "und", 0, False)]


def test_sample_is_bounded_balanced_and_independent_of_partitioning(any_scale):
    docs = any_scale.range(20_000).selectExpr(
        "id AS doc_id", "'text' AS text", "if(id < 30, 'rare', 'common') AS lang"
    )
    sample = collect_sorted_tuples(bounded_sample(docs, 200, balanced_by="lang"))
    assert sum(lang == "rare" for *_, lang in sample) == 30 and 100 < len(sample) <= 200
    assert (
        collect_sorted_tuples(
            bounded_sample(docs.repartition(3), 200, balanced_by="lang")
        )
        == sample
    )
