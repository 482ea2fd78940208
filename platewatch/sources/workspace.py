"""Shared storage for intermediate results, so they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from platewatch.session import is_local


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = _create_temp_folder()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def _create_temp_folder() -> str:
    """Create a local temporary folder that is deleted when the process exits."""
    temp_dir = tempfile.mkdtemp(prefix="platewatch-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/platewatch/{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage. Best for narrow rows that are reread in full."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. Best for wide rows where later steps read only a few columns.

    Also use this to truncate lineage in iterative joins. A checkpoint keeps Spark's size estimate, which each join
    multiplies, so after a dozen iterations it is too large to compute with. A Parquet table reports its actual size.
    """
    spark = df.sparkSession
    path = work_folder(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
