"""Predict missing labels from text: facility types from names, and violation codes from comments."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.functions.facilities import facility_label
from platewatch.functions.parsing import utc_date
from platewatch.functions.text import is_blank, null_if_empty
from platewatch.functions.violations import item_code, item_comment
from platewatch.operators.lookups import join_lookup
from platewatch.plans.violations import explode_violation_items
from platewatch.schemas import PRIMARY_KEY
from platewatch.sources.tables import ensure_min_partitions, read_published, read_raw
from platewatch.sources.workspace import checkpoint

TRAINING_CUTOFF = date(2023, 1, 1)

# Pseudocount of counterexamples added to every feature, so rare features get lower confidence than frequent ones.
_SMOOTHING = 2
# Emitted once per text. Its rule predicts the most frequent label as a fallback when no other feature matches.
_DEFAULT_FEATURE = "*"


def _explode_features(texts: DataFrame) -> DataFrame:
    """Explode each ``text`` into one row per feature (``cue``): unigrams, bigrams and the default feature."""
    # Uppercase first so that a sharp s and a double s normalize to the same form.
    words = F.regexp_extract_all(F.lower(F.upper("text")), F.lit(r"[\p{L}\p{N}]+"), 0)
    tokens = texts.withColumn("_words", words).select(
        "*", F.posexplode_outer("_words").alias("_index", "_word")
    )
    bigram = F.concat(
        "_word", F.lit(" "), F.coalesce(F.get("_words", F.col("_index") + 1), F.lit(""))
    )
    default_feature = F.when(F.coalesce("_index", F.lit(0)) == 0, _DEFAULT_FEATURE)
    features = tokens.select(
        *texts.columns,
        F.explode(F.array("_word", bigram, default_feature)).alias("cue"),
    )
    return features.where(F.isnotnull("cue"))


@dataclass(frozen=True)
class DecisionList:
    """A classifier that labels a text by its highest-confidence unigram or bigram (Yarowsky, 1994).

    The model is a table with one row per feature. Training is an aggregation and prediction is a join, so neither
    the vocabulary nor the number of labels needs a limit.
    """

    rules: DataFrame

    @classmethod
    def learn(cls, examples: DataFrame) -> DecisionList:
        """Train the model in one pass over rows with a ``text`` and a ``label``."""
        counts = _explode_features(examples).groupBy("cue", "label").count()
        best = F.max(F.struct("count", "label"))
        confidence = F.when(F.col("cue") == _DEFAULT_FEATURE, 0.0).otherwise(
            best["count"] / (F.sum("count") + _SMOOTHING)
        )
        rules = counts.groupBy("cue").agg(
            confidence.alias("confidence"), best["label"].alias("suggestion")
        )
        return cls(checkpoint(rules))

    def predict(self, texts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return each row's ``keys`` and the ``suggestion`` for its ``text``, which is null if the model is empty."""
        matched = join_lookup(
            _explode_features(texts).select(*keys, "cue"),
            self.rules,
            ["cue"],
            spread=keys,
        )
        best_rule = F.max(F.struct("confidence", "suggestion"))
        return matched.groupBy(*keys).agg(best_rule["suggestion"].alias("suggestion"))


def _suggest_labels(
    df: DataFrame, keys: Sequence[str], is_before_cutoff: Column
) -> DataFrame:
    """Train on rows before the cutoff that have a ``label``, and predict a label for all other rows."""
    is_training_row = is_before_cutoff & F.isnotnull("label")
    model = DecisionList.learn(df.where(is_training_row).select("text", "label"))
    return model.predict(df.where(~is_training_row), [*keys, "label"])


def suggest_facility_types(raw: DataFrame, cutoff: date = TRAINING_CUTOFF) -> DataFrame:
    """Predict facility types from DBA and AKA names, for records without one and a holdout from ``cutoff`` onward."""
    records = raw.select(
        "source_seq",
        "received_at",
        F.concat_ws(" ", "dba_name", "aka_name").alias("text"),
        null_if_empty(facility_label()).alias("label"),
    )
    suggestions = _suggest_labels(
        records, ["source_seq"], utc_date("received_at") < cutoff
    )
    return suggestions.withColumnsRenamed(
        {"label": "known_type", "suggestion": "suggested_type"}
    )


def suggest_violation_codes(
    inspections: DataFrame, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict violation codes from text, for items without one and a holdout from ``cutoff`` onward.

    Coded items use only their comment, since the title would leak the label.
    """
    dated = inspections.where(F.isnotnull("inspection_date"))
    items = explode_violation_items(dated, PRIMARY_KEY, "inspection_date").withColumn(
        "label", item_code("item")
    )
    texts = items.withColumn(
        "text",
        F.coalesce(item_comment("item"), F.when(F.isnull("label"), F.col("item"))),
    )
    suggestions = _suggest_labels(
        texts.where(~is_blank("text")),
        [PRIMARY_KEY, "item_no"],
        F.col("inspection_date") < cutoff,
    )
    return suggestions.withColumnsRenamed(
        {"label": "known_code", "suggestion": "predicted_code"}
    )


def impute_facility_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a facility type for the raw records that cleaning drops because they lack one.

    The model is trained on the names in records received before 2023. Later records that have a type are also
    returned, with their ``known_type``, to evaluate accuracy.
    """
    return suggest_facility_types(read_raw(spark, data_dir))


def predict_violation_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a code for the violation items that lack one.

    The model is trained on comments from inspections before 2023. Later items that have a code are also returned,
    with their ``known_code``, to evaluate accuracy.
    """
    return suggest_violation_codes(
        ensure_min_partitions(read_published(spark, data_dir))
    )
