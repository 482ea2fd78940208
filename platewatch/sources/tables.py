"""Readers for a data folder's input tables, each stored as ``<name>.parquet`` (one file or a folder of files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.schemas import TABLE_COLUMNS, to_ddl
from platewatch.sources.csv_files import split_csv_records


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(TABLE_COLUMNS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with an input table's schema."""
    return spark.range(0).select(
        *(
            F.lit(None).cast(dtype).alias(col)
            for col, dtype in TABLE_COLUMNS[name].items()
        )
    )


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw source records. Source fields are all strings, and ``source_seq`` defines the record order."""
    return read_table(spark, data_dir, "raw_inspections")


def read_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed, published inspections used by reports."""
    return read_table(spark, data_dir, "published_inspections")


def read_handoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the load job's CSV handoff records, split into string fields."""
    return split_csv_records(
        ensure_min_partitions(read_table(spark, data_dir, "handoff_records"))
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan that would use at most half the cores, before work that costs far more than the read.

    A large table already has enough input splits and is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_core: int = 1 << 30
) -> DataFrame:
    """Read an input table as a file stream, with micro-batches sized to the cluster."""
    reader = spark.readStream.schema(to_ddl(TABLE_COLUMNS[name]))
    reader = reader.option(
        "maxBytesPerTrigger", bytes_per_core * spark.sparkContext.defaultParallelism
    )
    # The file source requires a plain path to be a folder; a glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
