"""Read and write files that each contain one indented JSON array of records, as used by single-node tools."""

from __future__ import annotations

import shutil
from collections.abc import Iterator, Mapping
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewatch.functions.json_pages import parse_records
from platewatch.operators.lookups import join_lookup
from platewatch.schemas import SOURCE_COLUMNS, to_ddl
from platewatch.session import get_shuffle_partitions
from platewatch.sources.binary_files import list_files, new_folder, open_file, task_file
from platewatch.sources.workspace import checkpoint, materialize, work_folder

_MAX_ERROR_EXAMPLES = 10
_RECORD_SEPARATOR = ",\n"
_COPY_BUFFER_BYTES = 8 << 20


class CorruptFileError(ValueError):
    """Raised when a file is not a single, complete JSON array of objects."""


def write_json_arrays(
    df: DataFrame, folder: str, partition_column: str, order: str, indent: int = 2
) -> None:
    """Write one JSON array file per ``partition_column`` value to a new directory, sorted by the unique column ``order``.

    Each record is written on one indented line, omitting those two columns and any null fields. Sorting and
    serialization run in parallel over range partitions, so even a huge file's single writer only copies bytes.
    """
    spark = df.sparkSession
    staging_dir = work_folder(df.sparkSession, "json-pieces")
    fields = [
        F.col(f"`{name}`")
        for name in df.columns
        if name not in (partition_column, order)
    ]
    partitioned_df = df.repartitionByRange(
        get_shuffle_partitions(spark), partition_column, order
    )
    sorted_df = partitioned_df.sortWithinPartitions(partition_column, order)
    lines_df = sorted_df.select(
        partition_column, F.concat(F.lit(" " * indent), F.to_json(F.struct(*fields)))
    )
    with new_folder(spark, folder) as output_dir:
        lines_df.write.partitionBy(partition_column).options(
            maxRecordsPerFile=0, lineSep=_RECORD_SEPARATOR
        ).text(staging_dir)
        partition_dir = F.split_part("path", F.lit("/"), F.lit(-2)).alias("subfolder")
        part_files_df = (
            list_files(spark, staging_dir)
            .groupBy(partition_dir)
            .agg(F.collect_list("path").alias("paths"))
        )
        files_df = part_files_df.repartition(get_shuffle_partitions(spark), "subfolder")
        files_df.mapInArrow(
            partial(_concatenate_part_files, folder=output_dir), files_df.schema
        ).write.format("noop").mode("append").save()


def _concatenate_part_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Concatenate each output file's part files in partition ID order and wrap them in array brackets."""
    for batch in batches:
        for partition_dir, paths in zip(*batch.to_pydict().values()):
            paths.sort(key=lambda path: int(path.rpartition("/")[2].split("-")[1]))
            with task_file(
                folder, f"{unquote(partition_dir)}/part-00000.json"
            ) as output_file:
                output_file.write(b"[\n")
                for path in paths:
                    with open_file(path) as part_file:
                        size = part_file.size() - len(_RECORD_SEPARATOR) * (
                            path == paths[-1]
                        )
                        shutil.copyfileobj(
                            part_file.get_stream(0, size),
                            output_file,
                            _COPY_BUFFER_BYTES,
                        )
                output_file.write(b"\n]\n")
        yield batch


def read_json_arrays(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str] = SOURCE_COLUMNS,
    indent: int = 2,
) -> DataFrame:
    """Read the given ``columns`` of every record under ``path``, with its ``file`` and zero-based ``position``.

    Spark's multiline JSON reader loads each file in a single task and does not expose record positions. This reader
    splits wherever a record starts on a new line, so large files are read in parallel. Files with different or no
    indentation are still read correctly, as a single chunk. Raises ``CorruptFileError`` for malformed files.
    """
    reader = spark.read.option("lineSep", "\n" + " " * indent + "{").option(
        "recursiveFileLookup", "true"
    )
    chunks_df = reader.text(path)
    parsed_df = materialize(_parse_json_chunks(chunks_df, columns))

    file_window = Window.partitionBy("file").orderBy("split")
    splits_df = checkpoint(
        parsed_df.groupBy("file", "split")
        .agg(
            F.count_if("has_record").alias("records"),
            F.max("serial").alias("last_serial"),
            F.min_by("opens", "serial").alias("opens"),
            F.max_by("closes", "serial").alias("closes"),
            (F.count_if("opens") + F.count_if("closes")).alias("brackets"),
            F.every("parsed").alias("parsed"),
        )
        .withColumn(
            "shift", F.sum("records").over(file_window) - F.col("last_serial") - 1
        )
    )
    _validate_files(splits_df, len(chunks_df.inputFiles()))
    offsets_df = splits_df.select("file", "split", "shift")
    joined_df = join_lookup(
        parsed_df.where("has_record"),
        offsets_df,
        ["file", "split"],
        "inner",
        spread=["serial"],
    )
    return joined_df.select(
        "file", (F.col("serial") + F.col("shift")).alias("position"), "record.*"
    )


def _parse_json_chunks(chunks_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Pad each chunk into a complete JSON array and parse it. ``serial`` is sequential within a file split."""
    text = F.rtrim("value", F.lit(" \t\r\n"))
    opens_array = F.col("text").rlike(r"^\s*+\[")
    closes_array = F.col("text").endswith("]")
    suffix = F.when(closes_array, "").when(
        F.col("text").endswith(",") | F.col("text").endswith("["), "{}]"
    )
    records = parse_records(
        F.concat(F.when(opens_array, "").otherwise("[{"), "text", suffix),
        f"struct<{to_ddl(columns)}>",
    )
    metadata_columns = [
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
    ]
    arrays_df = chunks_df.select(*metadata_columns, text.alias("text")).select(
        "file",
        "split",
        opens_array.alias("opens"),
        closes_array.alias("closes"),
        records.alias("array"),
    )
    # Exclude the empty placeholder object used to close an unterminated chunk.
    num_records = F.array_size("array") - F.when(F.col("closes"), 0).otherwise(1)
    exploded_df = arrays_df.select(
        "file",
        "split",
        "opens",
        "closes",
        num_records.alias("count"),
        F.posexplode_outer(F.slice("array", 1, num_records)).alias("index", "record"),
    )
    return exploded_df.select(
        "file",
        "split",
        F.monotonically_increasing_id().alias("serial"),
        (F.col("opens") & F.coalesce(F.col("index") == 0, F.lit(True))).alias("opens"),
        (
            F.col("closes")
            & F.coalesce(F.col("index") == F.col("count") - 1, F.lit(True))
        ).alias("closes"),
        F.isnotnull("count").alias("parsed"),
        F.isnotnull("index").alias("has_record"),
        "record",
    )


def _validate_files(splits_df: DataFrame, file_count: int) -> None:
    is_valid = (
        F.min_by("opens", "split")
        & F.max_by("closes", "split")
        & (F.sum("brackets") == 2)
        & F.every("parsed")
    )
    files_df = splits_df.groupBy("file").agg(is_valid.alias("whole"))
    corrupt_files = (
        files_df.where(~F.col("whole")).orderBy("file").take(_MAX_ERROR_EXAMPLES)
    )
    if corrupt_files:
        raise CorruptFileError(
            "Not a whole JSON array of objects: "
            + ", ".join(row.file for row in corrupt_files)
        )
    empty_file_count = file_count - files_df.count()
    if empty_file_count:
        raise CorruptFileError(
            f"{empty_file_count} of {file_count} files have no content, not even an empty array"
        )
