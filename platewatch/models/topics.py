"""Topic model of inspectors' comments, using probabilistic latent semantic analysis (Hofmann, 1999).

Each pass scans every token of every comment. Feature hashing keeps the model at a fixed size, and tasks return only
their partial sums per hash bucket.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewatch.functions.violations import item_comment
from platewatch.operators.lookups import join_lookup
from platewatch.plans.violations import tokenize_comments
from platewatch.schemas import PRIMARY_KEY
from platewatch.sources.tables import ensure_min_partitions, read_published
from platewatch.sources.workspace import materialize

_HASH_BUCKETS = 1 << 16
_PASSES, _MIX_UPDATES = 15, 8
_INSPECTIONS_PER_BATCH = 256
# Gives every word a nonzero probability under every topic.
_SMOOTHING = 1e-3


def comment_topics(
    inspections: DataFrame, topics: int = 12, words_per_topic: int = 8, seed: int = 0
) -> DataFrame:
    """Return one row per commented inspection and ``topic``, with the topic's ``weight`` and top ``topic_words``.

    An inspection's weights sum to 1, and are uniform if its comments have no words. Stop words are not removed:
    words are weighted by inverse document frequency (IDF), so boilerplate phrases contribute very little.
    """
    commented = inspections.where(
        F.exists("violations_list", lambda item: item_comment(item).isNotNull())
    )
    tokenized = commented.select(PRIMARY_KEY, tokenize_comments().alias("words"))
    documents = materialize(
        tokenized.withColumn("buckets", F.transform("words", _hash_bucket))
    )

    doc_freq = (
        documents.select(F.explode(F.array_distinct("buckets")).alias("bucket"))
        .groupBy("bucket")
        .count()
        .toArrow()
    )
    buckets = doc_freq["bucket"].to_numpy()
    idf = np.zeros(_HASH_BUCKETS, np.float32)
    idf[buckets] = np.log((documents.count() + 1) / doc_freq["count"].to_numpy())
    topic_matrix = np.zeros((topics, _HASH_BUCKETS), np.float32)
    topic_matrix[:, buckets] = (
        np.random.default_rng(seed).gamma(2, size=topic_matrix.shape)[:, buckets]
        * doc_freq["count"].to_numpy()
    )
    for _ in range(_PASSES if len(buckets) else 0):
        topic_matrix = _reestimate_topics(documents, topic_matrix, idf)

    bucket_probs = _bucket_probabilities(topic_matrix)

    def infer_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            mixtures = _infer_topic_mixtures(batch["buckets"], bucket_probs, idf)[
                0
            ].astype(float)
            columns = [
                batch[PRIMARY_KEY].take(np.tile(range(len(batch)), topics)),
                np.arange(topics).repeat(len(batch)),
            ]
            yield pa.record_batch(
                [*columns, (mixtures / mixtures.sum(axis=0)).ravel()],
                [PRIMARY_KEY, "index", "weight"],
            )

    top_words_json = json.dumps(
        _get_top_words(documents, topic_matrix * idf, buckets, words_per_topic)
    )
    top_words = F.from_json(F.lit(top_words_json), "array<array<string>>")
    index = F.col("index").cast("int")
    return (
        documents.select(PRIMARY_KEY, "buckets")
        .mapInArrow(infer_weights, f"{PRIMARY_KEY} bigint, index bigint, weight double")
        .select(
            PRIMARY_KEY,
            (index + 1).alias("topic"),
            "weight",
            F.get(top_words, index).alias("topic_words"),
        )
    )


def _hash_bucket(word: Column) -> Column:
    return F.pmod(F.hash(word), F.lit(_HASH_BUCKETS))


def _bucket_probabilities(topic_matrix: np.ndarray) -> np.ndarray:
    """Return the probability of each bucket under each topic."""
    return topic_matrix / np.maximum(
        topic_matrix.sum(axis=1, keepdims=True), _SMOOTHING
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, _INSPECTIONS_PER_BATCH)
            for start in range(0, len(batch), _INSPECTIONS_PER_BATCH)
        )


def _infer_topic_mixtures(
    doc_buckets: pa.Array, bucket_probs: np.ndarray, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each inspection's topic mixture and each token's IDF-weighted responsibilities, one row per topic."""
    buckets = doc_buckets.flatten().to_numpy()
    sizes = doc_buckets.value_lengths().to_numpy()
    token_probs = bucket_probs[:, buckets]
    weights = idf[buckets]
    offsets = (np.cumsum(sizes) - sizes)[sizes > 0]
    mixtures = np.ones((len(bucket_probs), len(sizes)), np.float32)
    for _ in range(_MIX_UPDATES):
        responsibilities = token_probs * mixtures.repeat(sizes, axis=1)
        responsibilities *= weights / responsibilities.sum(axis=0)
        mixtures[:, sizes > 0] = np.add.reduceat(responsibilities, offsets, axis=1)
        mixtures = mixtures / mixtures.sum(axis=0) + _SMOOTHING / len(bucket_probs)
    return mixtures, responsibilities


def _reestimate_topics(
    documents: DataFrame, topic_matrix: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    """Run one expectation-maximization pass and return the updated topic-by-bucket weight matrix."""
    bucket_probs = _bucket_probabilities(topic_matrix)
    topic_cols = [f"theme_{i}" for i in range(len(topic_matrix))]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(bucket_probs.shape)
        for batch in _split_batches(batches):
            for topic_sums, responsibilities in zip(
                sums,
                _infer_topic_mixtures(batch["buckets"], bucket_probs, idf)[1].astype(
                    float
                ),
            ):
                np.add.at(
                    topic_sums, batch["buckets"].flatten().to_numpy(), responsibilities
                )
        nonzero_buckets = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [nonzero_buckets, *sums[:, nonzero_buckets]], ["bucket", *topic_cols]
        )

    partial_sums = documents.select("buckets").mapInArrow(
        sum_partition, f"bucket bigint, {' double, '.join(topic_cols)} double"
    )
    buckets, *sums = (
        column.to_numpy()
        for column in partial_sums.groupBy("bucket").sum(*topic_cols).toArrow().columns
    )
    topic_matrix = np.zeros_like(topic_matrix)
    topic_matrix[:, buckets] = np.array(sums) + _SMOOTHING
    return topic_matrix


def _get_top_words(
    documents: DataFrame, scores: np.ndarray, buckets: np.ndarray, top_n: int
) -> list[list[str]]:
    """Return each topic's top words. Words that share a hash bucket split its score in proportion to their counts."""
    word_counts = (
        documents.select(F.explode("words").alias("word")).groupBy("word").count()
    )
    bucket_total = F.sum("count").over(Window.partitionBy("bucket"))
    shares = word_counts.withColumn("bucket", _hash_bucket(F.col("word"))).withColumn(
        "share", F.col("count") / bucket_total
    )
    score_lists = pa.array(scores[:, buckets].T.tolist(), pa.list_(pa.float32()))
    bucket_scores = documents.sparkSession.createDataFrame(
        pa.table({"bucket": buckets, "scores": score_lists})
    )
    topic_scores = F.posexplode("scores").alias("theme", "score")
    scored = join_lookup(shares, bucket_scores, ["bucket"], "inner").select(
        "word", "share", topic_scores
    )
    rank = F.row_number().over(
        Window.partitionBy("theme").orderBy(
            F.desc(F.col("score") * F.col("share")), "word"
        )
    )
    top_words = sorted(
        scored.select("theme", rank.alias("rank"), "word")
        .where(F.col("rank") <= top_n)
        .collect()
    )
    return [
        [row.word for row in top_words if row.theme == topic]
        for topic in range(len(scores))
    ]


def violation_comment_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics and their top words from the published comments, independently of the official codes.

    Returns one row per commented inspection and topic, with the topic's weight in that inspection.
    """
    return comment_topics(ensure_min_partitions(read_published(spark, data_dir)))
