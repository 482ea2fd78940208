"""Listing and executor-side streaming of files too large to load as a single column value."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.sources.folders import HadoopFolder


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``path`` and ``length`` in bytes of each file under a directory or glob, without reading it."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return files_df.select(F.col("_metadata.file_path").alias("path"), "length")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file on a shared disk, HDFS or an object store for random-access reads."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


@contextmanager
def new_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the qualified URI of an output directory, which must be empty, and write ``_SUCCESS`` on completion."""
    folder = HadoopFolder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    yield folder.uri()
    folder.create_empty("_SUCCESS")


def partition_file_name(extension: str) -> str:
    """Return a file name that is unique to the current partition and stable across task retries."""
    return f"part-{TaskContext.get().partitionId():05d}{extension}"


@contextmanager
def task_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename it on success, so a failed task never exposes partial output."""
    fs, root = _resolve_filesystem(folder)
    parent, _, basename = f"{root}/{name}".rpartition("/")
    temp_path = f"{parent}/.{basename}.{TaskContext.get().taskAttemptId()}"
    fs.create_dir(parent)
    with fs.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    fs.move(temp_path, f"{parent}/{basename}")
