"""Document language identification using a classifier trained on the corpus's own labels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.llm.arrays import map_texts
from platewatch.llm.corpus import bounded_sample, read_documents
from platewatch.llm.language_model import LanguageModel, fit_language_model

UNDETERMINED = "und"
# Below this threshold, a calibrated prediction is more likely wrong than right.
MIN_SCORE = 0.5
# Take one excerpt of each length per sampled document, so training and calibration also cover short texts.
EXCERPT_LENGTHS = (24, 120, 600)
_CALIBRATE_EVERY = 5


def train_language_model(
    labelled: DataFrame, sample_documents: int = 4000
) -> LanguageModel:
    """Train a classifier on the ``text`` and ``lang`` of up to ``sample_documents`` rows, balanced by language.

    Rows with no label or no letters are ignored; if none remain, the model has no languages. Every fifth document
    of each language is held out for calibration. Allow about a thousand documents per language.
    """
    valid_docs = labelled.select("doc_id", "text", "lang").where(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    )
    excerpts = (
        F.substring(
            "text",
            1
            + F.pmod(
                F.hash("text", size), F.greatest(F.length("text") - size, F.lit(1))
            ),
            size,
        )
        for size in map(F.lit, EXCERPT_LENGTHS)
    )
    sample = bounded_sample(
        valid_docs.withColumn("text", F.array(*excerpts)),
        sample_documents,
        balanced_by="lang",
    )
    training, calibration, counts = [], [], {}
    for _, texts, language in sample.collect():
        counts[language] = counts.get(language, 0) + 1
        (training if counts[language] % _CALIBRATE_EVERY else calibration).extend(
            (text, language) for text in texts
        )
    return fit_language_model(training, calibration)


def predict_language(
    text: Column | str, model: LanguageModel, min_score: float = MIN_SCORE
) -> Column:
    """Classify the full text, returning a struct of ``lang_pred``, ``score`` (calibrated probability) and ``rejected``.

    Predictions scoring below ``min_score`` are rejected, as happens with unknown scripts, gibberish and evenly mixed
    languages. Null texts and texts with no letters get ``und`` with score 0 and are rejected. A model with no languages
    returns ``und`` with score 0 for every text, but does not reject texts that contain letters. Ties are broken by
    language name.
    """
    class_names = pa.array([*model.languages, UNDETERMINED])

    def predict_batch(texts: pa.Array) -> pa.Array:
        probs = model.probabilities(texts.to_pylist())
        has_letter = probs.any(axis=1)
        probs[:, -1] = 0
        preds = np.where(has_letter, probs.argmax(axis=1), len(class_names) - 1)
        scores = probs.max(axis=1)
        rejected = ~has_letter | ((scores < min_score) & bool(model.languages))
        return pa.StructArray.from_arrays(
            [class_names.take(preds), scores, rejected],
            ["lang_pred", "score", "rejected"],
        )

    return map_texts(
        text, predict_batch, "lang_pred string, score double, rejected boolean"
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add the three ``predict_language`` fields as columns, overwriting any existing columns with those names.

    Predictions depend only on ``text``. Other columns and duplicate rows are preserved.
    """
    predictions = docs.withColumn(
        "lang_pred", predict_language("text", model, min_score)
    )
    return predictions.withColumns(
        {name: F.col("lang_pred")[name] for name in ("lang_pred", "score", "rejected")}
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the 25% ``held_out`` split from training."""
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    )
    predictions = identify_languages(
        docs, train_language_model(docs.where(~F.col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")
