"""Readers for the corpus tables in a data directory, and bounded sampling for model fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.operators.lookups import join_lookup
from platewatch.sources.tables import ensure_min_partitions
from platewatch.sources.workspace import checkpoint

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
_SAMPLE_HASH_RANGE = 1 << 53


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet corpus table as stored, with all of its columns."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, one document per row, with at least the ``DOCUMENTS`` columns. Small inputs are repartitioned.

    Invalid UTF-8 bytes become replacement characters. Spark tolerates such bytes, but they would fail a Python task.
    """
    return ensure_min_partitions(
        read_corpus_table(spark, data_dir, "documents")
    ).withColumn("text", F.make_valid_utf8("text"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table, which has one ``embedding`` per ``vec_id``."""
    return read_corpus_table(spark, data_dir, "embeddings")


def bounded_sample(
    docs: DataFrame, limit: int, balanced_by: str | None = None
) -> DataFrame:
    """Sample at most ``limit`` documents by hashing ``doc_id``, so the result is independent of partitioning.

    With ``balanced_by``, stratify by that column and give each stratum an equal quota, so rare values are represented.
    Sampling is a filter on the scan, so only sampled rows are transferred.
    """
    sampled = docs.withColumn(
        "_draw",
        F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLE_HASH_RANGE)) / _SAMPLE_HASH_RANGE,
    )
    if balanced_by is None:
        sampled = sampled.where(F.col("_draw") * docs.count() < limit)
    else:
        strata = checkpoint(docs.groupBy(balanced_by).agg(F.count("*").alias("_rows")))
        sampled = join_lookup(sampled, strata, [balanced_by], "inner")
        sampled = sampled.where(
            F.col("_draw") * F.col("_rows") * strata.count() < limit
        )
    return sampled.orderBy("_draw", "text").limit(limit).select(*docs.columns)
