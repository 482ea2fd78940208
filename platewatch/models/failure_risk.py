"""Predict inspection failures using only features available before the inspection."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewatch.functions.outcomes import is_failure
from platewatch.functions.text import match_key
from platewatch.models.labels import TRAINING_CUTOFF
from platewatch.operators.lookups import join_aggregate
from platewatch.plans.reports import compute_fail_counts
from platewatch.schemas import PRIMARY_KEY
from platewatch.sources.tables import read_published
from platewatch.sources.workspace import checkpoint

_FEATURES = ["risk", "visit_type", "facility", "track_record", "last_visit"]
_HASH_BUCKETS = 2**14


def build_visit_features(inspections: DataFrame) -> DataFrame:
    """Build the ``failed`` label and point-in-time categorical features for each inspection with a date and result.

    License history is aggregated by day and includes only prior days. This prevents leakage from the day of the
    visit or later, and limits each window partition to one row per day, even for the busiest license.
    """
    labeled = inspections.where(F.isnotnull("inspection_date") & F.isnotnull("results"))
    join_keys = ["license_", "inspection_date"]
    license_window = Window.partitionBy("license_").orderBy("inspection_date")
    history_window = license_window.rowsBetween(Window.unboundedPreceding, -1)
    # Smooth with a prior of one failure in four visits, so a short history carries little weight.
    smoothed_fail_rate = (F.sum("fail").over(history_window) + 1) / (
        F.sum("total").over(history_window) + 4
    )
    days_since = F.datediff(
        "inspection_date", F.lag("inspection_date").over(license_window)
    )
    history = compute_fail_counts(
        labeled.where(F.isnotnull("license_")), *join_keys
    ).select(
        *join_keys,
        F.floor(10 * smoothed_fail_rate).cast("string").alias("track_record"),
        F.concat_ws(
            "/", F.lag("fail").over(license_window) > 0, F.floor(F.log(4.0, days_since))
        ).alias("last_visit"),
    )
    features = labeled.select(
        PRIMARY_KEY,
        *join_keys,
        is_failure().alias("failed"),
        match_key("risk").alias("risk"),
        match_key("inspection_type").alias("visit_type"),
        F.col("facility_type_clean").alias("facility"),
    )
    return join_aggregate(features, history, join_keys, "left", spread=[PRIMARY_KEY])


def predict_failure_probabilities(
    inspections: DataFrame, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Fit a logistic regression on visits before the cutoff and predict ``fail_probability`` for the rest."""
    features = build_visit_features(inspections)
    is_train = F.col("inspection_date") < cutoff
    # Aggregate identical examples into one weighted row, so the cost per iteration does not grow with the table.
    train_df = checkpoint(
        features.where(is_train).groupBy(*_FEATURES, "failed").count()
    )
    label_counts = dict(train_df.groupBy("failed").sum("count").collect())
    test_df = features.where(~is_train)
    if len(label_counts) < 2:
        base_rate = (label_counts.get(True, 0) + 1) / (sum(label_counts.values()) + 2)
        return test_df.select(
            PRIMARY_KEY, "failed", F.lit(base_rate).alias("fail_probability")
        )

    hasher = FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=_HASH_BUCKETS
    )
    # Scale the L2 penalty by 1/n so it shrinks rare categories toward zero and weakens as the training set grows.
    classifier = LogisticRegression(
        weightCol="count",
        regParam=10 / sum(label_counts.values()),
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    model = classifier.fit(
        hasher.transform(train_df.withColumn("label", F.col("failed").cast("double")))
    )
    predictions = model.transform(hasher.transform(test_df))
    return predictions.select(
        PRIMARY_KEY,
        "failed",
        vector_to_array("probability")[1].alias("fail_probability"),
    )


def predict_inspection_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted failure probability and actual outcome of each recent published inspection.

    There is one row per inspection with a result from 2023 onward. The model is trained on earlier years, so these
    rows also serve as a holdout set for evaluation.
    """
    return predict_failure_probabilities(read_published(spark, data_dir))
