"""Compute document lengths in unindexed flat token files by scanning for the end-of-document token id."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.llm.arrays import to_list_array
from platewatch.operators.sequences import with_window_columns
from platewatch.sources.binary_files import open_file
from platewatch.sources.workspace import materialize

_BLOCKS_PER_TASK = 16


def count_tokens(
    files: DataFrame,
    separator_id: int,
    dtype: str = "<u2",
    tokens_per_block: int = 1 << 22,
) -> DataFrame:
    """Return one row per document in the token ``files``, which are listed by ``path`` and ``length`` in bytes.

    Each row has the file's ``path``, the document's zero-based ``position``, its ``start`` token offset, ``n_tokens``
    and a ``terminated`` flag. Separators are not counted, so consecutive separators yield a document of 0 tokens.
    Tokens after a file's last separator form an unterminated document, and a trailing partial token is ignored.
    Empty files and rows with a null yield no documents, paths are deduplicated, and other columns are ignored.

    Files are scanned in blocks, so even a single large file is processed in parallel. A prefix scan over one summary
    row per block then gives each block the start offset of its first document and the number of preceding documents,
    even when a document spans many blocks.
    """
    itemsize = np.dtype(dtype).itemsize
    sizes = (
        files.where(F.isnotnull("path"))
        .groupBy("path")
        .agg(F.expr(f"max(length) div {itemsize}").alias("tokens"))
    )
    block_starts = F.sequence(
        F.lit(0).cast("bigint"), F.col("tokens") - 1, F.lit(tokens_per_block)
    )
    blocks = sizes.where(F.col("tokens") > 0).select(
        "path", "tokens", F.explode(block_starts).alias("block")
    )

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (path, file_tokens, block_start) in enumerate(
                zip(*batch.to_pydict().values())
            ):
                block_size = min(tokens_per_block, file_tokens - block_start)
                with open_file(path) as file:
                    ids = np.frombuffer(
                        file.read_at(block_size * itemsize, block_start * itemsize),
                        dtype,
                        block_size,
                    )
                ends = block_start + np.flatnonzero(ids == separator_id)
                if block_start + block_size == file_tokens and ids[-1] != separator_id:
                    ends = np.append(ends, file_tokens)
                if len(ends):
                    result = batch[i : i + 1].append_column(
                        "ends", to_list_array(pa.array(ends), [0, len(ends)])
                    )
                    yield result.append_column("found", [len(ends)]).append_column(
                        "last_end", ends[-1:]
                    )

    num_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism,
        blocks.count() // _BLOCKS_PER_TASK,
    )
    schema = "path string, tokens bigint, block bigint, ends array<bigint>, found bigint, last_end bigint"
    scanned = materialize(
        blocks.repartition(num_partitions, "path", "block").mapInArrow(
            find_document_ends, schema
        )
    )
    block_offsets = with_window_columns(
        scanned.select("path", "block", "found", "last_end"),
        ["path"],
        ["block"],
        before={"previous_end": F.col("last_end")},
        running={"found_so_far": F.col("found")},
    )
    joined = scanned.drop("found", "last_end").join(block_offsets, ["path", "block"])
    previous_ends = F.slice(
        F.array_prepend("ends", F.coalesce("previous_end", F.lit(-1))),
        1,
        F.size("ends"),
    )
    bounds = F.posexplode(F.arrays_zip(previous_ends.alias("previous"), "ends")).alias(
        "number", "bounds"
    )
    return joined.select("path", "tokens", "found", "found_so_far", bounds).select(
        "path",
        (F.col("found_so_far") - F.col("found") + F.col("number")).alias("position"),
        (F.col("bounds.previous") + 1).alias("start"),
        (F.col("bounds.ends") - F.col("bounds.previous") - 1).alias("n_tokens"),
        (F.col("bounds.ends") < F.col("tokens")).alias("terminated"),
    )
