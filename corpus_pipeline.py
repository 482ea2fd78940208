"""Prepare training data from raw documents: language ID, near-duplicate removal, PII redaction and sequence packing.

Each stage takes the Spark session, the previous stage's output and the data directory. ``run`` materializes each
stage's output as Parquet in shared storage, so losing an executor recomputes at most part of one stage.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.llm.bpe import load_codec
from platewatch.llm.corpus import read_documents
from platewatch.llm.languages import predict_language, train_language_model
from platewatch.llm.near_duplicates import drop_near_duplicates
from platewatch.llm.packing import (
    split_documents,
    assemble_sequences,
    assign_pieces_to_sequences,
)
from platewatch.llm.pii import label_by_patterns, redact_personal_data, train_tagger
from platewatch.llm.steps import materialize_step
from platewatch.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the corpus labels and filter out the documents it rejects.

    Documents with null text or no letters are always dropped. If the corpus has no labels, only those are dropped.
    """
    return docs.where(~predict_language("text", train_language_model(docs))["rejected"])


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and near-duplicates (80% five-word shingle overlap), keeping the smallest id per group."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    redacted = redact_personal_data(docs, train_tagger(label_by_patterns(docs)))
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into tokenized pieces and assign each a position in a sequence. Null text is treated as empty."""
    return assign_pieces_to_sequences(split_documents(docs, load_codec()))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the documents in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_step(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and write one row per training sequence."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="a new folder to write the sequences to as Parquet",
    )
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
