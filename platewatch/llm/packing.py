"""Pack tokenised documents into training sequences with little padding and few splits.

A document is split only if it exceeds the context window. Spark counts the pieces by length, ``packing_plan`` turns
that small histogram into packing patterns, and each piece is assigned a sequence by its rank among pieces of the same
length. Planning uses only the lengths; the tokens are materialized once and joined to their assignments at the end.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewatch.llm.arrays import RaggedArray, sizes_to_offsets, concat_ranges
from platewatch.llm.bpe import BytePairCodec, load_codec
from platewatch.llm.corpus import read_documents
from platewatch.llm.packing_plan import PackingPattern, plan_windows
from platewatch.llm.steps import materialize_step

WINDOW = 4096
END_ID = 2
_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, token_bytes binary"
# Pieces are numbered in about this many salted groups, allocated by length frequency since lengths may be very skewed.
_NUM_GROUPS = 1 << 14


def split_documents(
    docs: DataFrame, codec: BytePairCodec, window: int = WINDOW, end_id: int = END_ID
) -> DataFrame:
    """Encode each ``text``, append ``end_id``, and split the ids into full windows and a remainder, one row per piece.

    ``token_bytes`` holds the ids as little-endian integers: 16-bit if the vocabulary allows, otherwise 32-bit.
    ``ids_crc32`` is always the checksum of their 32-bit form. A null or empty text yields only the end id. Duplicate
    rows are split independently, a null ``doc_id`` stays null, and other columns are ignored.
    """
    token_dtype = "<u2" if max(codec.size - 1, end_id) < 1 << 16 else "<u4"

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for encoded in codec.encode(batch["text"]):
                token_counts = encoded.sizes + 1
                piece_counts = -(-token_counts // window)
                doc_indices = np.repeat(np.arange(len(encoded)), piece_counts)
                starts = (
                    concat_ranges(np.zeros_like(piece_counts), piece_counts) * window
                )
                lengths = np.minimum(token_counts[doc_indices] - starts, window)
                ids = RaggedArray(
                    np.insert(encoded.values, encoded.offsets[1:], end_id).astype(
                        "<u4"
                    ),
                    sizes_to_offsets(lengths),
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(row_offset + doc_indices),
                        "start": starts,
                        "length": lengths,
                        "ids_crc32": [
                            zlib.crc32(ids[piece]) for piece in range(len(ids))
                        ],
                        "doc_tokens": token_counts[doc_indices],
                        "token_bytes": RaggedArray(
                            ids.values.astype(token_dtype), ids.offsets
                        ).to_bytes(),
                    }
                )
                row_offset += len(encoded)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        encode_and_split, _PIECE_SCHEMA
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, window: int = WINDOW, slots: int = 512, depth: int = 3
) -> DataFrame:
    """Assign each piece a 0-based ``sequence_id`` and an ``offset``. Pieces within a sequence are contiguous.

    ``pieces`` has ``doc_id``, ``start`` and a ``length`` from 1 to ``window``; pieces with a null or out-of-range
    length are left unassigned. Other columns pass through, and existing output columns are replaced. See
    ``plan_windows`` for ``slots`` and ``depth``. The result does not depend on how the input is partitioned.
    """
    spark = pieces.sparkSession
    piece_struct = F.struct("*").alias("piece")
    row_id = F.monotonically_increasing_id().alias("row")
    materialized = materialize_step(
        pieces.drop("sequence_id", "offset").select(piece_struct, row_id)
    )
    lengths = materialized.select(
        "row",
        "piece.doc_id",
        "piece.start",
        F.col("piece.length").cast("bigint").alias("length"),
    )
    lengths = lengths.where(F.col("length").between(1, window))
    histogram = _histogram(lengths, "length", window + 1)

    salts = np.maximum(histogram * _NUM_GROUPS // max(histogram.sum(), 1), 1)
    groups = _broadcast_plan_table(
        spark,
        {
            "length": np.arange(window + 1),
            "first_group": sizes_to_offsets(salts)[:-1],
            "salts": salts,
        },
    )
    group_id = F.col("first_group") + F.pmod(F.xxhash64("doc_id", "start"), "salts")
    salted = lengths.join(groups, "length").select(
        *lengths.columns, group_id.alias("group")
    )
    runs = _plan_assignment_runs(
        plan_windows(histogram, depth, slots), _histogram(salted, "group", salts.sum())
    )

    by_group = Window.partitionBy("group").orderBy("doc_id", "start", "row")
    by_sequence = Window.partitionBy("sequence_id").orderBy(F.desc("group"), "number")
    assignments = (
        salted.withColumn("number", F.row_number().over(by_group) - 1)
        .join(_broadcast_plan_table(spark, runs), "group")
        .where(F.col("number").between(F.col("first_number"), F.col("last_number")))
        .withColumn(
            "sequence_id",
            F.expr("first_sequence + (earlier + number - first_number) div copies"),
        )
        .select(
            "row",
            "sequence_id",
            (F.sum("length").over(by_sequence) - F.col("length")).alias("offset"),
        )
    )
    return materialized.join(assignments.hint("shuffle_hash"), "row", "left").select(
        "piece.*", "sequence_id", "offset"
    )


def _histogram(df: DataFrame, column: str, num_bins: int) -> np.ndarray:
    """Count the rows for each integer value of ``column`` from 0 to ``num_bins - 1``."""
    counts = df.groupBy(column).count().toArrow()
    histogram = np.zeros(num_bins, np.int64)
    histogram[counts[column].to_numpy()] = counts["count"].to_numpy()
    return histogram


def _broadcast_plan_table(
    spark: SparkSession, columns: dict[str, np.ndarray]
) -> DataFrame:
    """Build a broadcast table of plan data. It has a few rows per length and group, regardless of the piece count."""
    return F.broadcast(spark.createDataFrame(pa.table(columns)))


def _plan_assignment_runs(
    patterns: list[PackingPattern], group_sizes: np.ndarray
) -> dict[str, np.ndarray]:
    """Map consecutive pieces in each group to consecutive sequences, with ``copies`` pieces per sequence.

    Pieces are globally ordered by length and group, and each pattern is allocated a contiguous range for each of its
    lengths. A run is the part of an allocation that falls in one group; ``earlier`` is its offset in that allocation.
    """
    first_sequences = sizes_to_offsets([pattern.repeats for pattern in patterns])
    allocations = sorted(
        (length, first_sequence, copies, copies * pattern.repeats)
        for pattern, first_sequence in zip(patterns, first_sequences)
        for length, copies in Counter(pattern.lengths).items()
    )
    _, first_sequences, copies, allocation_sizes = (
        np.array(allocations, np.int64).reshape(-1, 4).T
    )
    allocation_starts = sizes_to_offsets(allocation_sizes)
    group_starts = sizes_to_offsets(group_sizes)
    boundaries = np.union1d(allocation_starts, group_starts)
    allocation_ids, group_ids = (
        np.searchsorted(starts, boundaries[:-1], "right") - 1
        for starts in (allocation_starts, group_starts)
    )
    return {
        "group": group_ids,
        "first_number": boundaries[:-1] - group_starts[group_ids],
        "last_number": boundaries[1:] - group_starts[group_ids] - 1,
        "earlier": boundaries[:-1] - allocation_starts[allocation_ids],
        "copies": copies[allocation_ids],
        "first_sequence": first_sequences[allocation_ids],
    }


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per training sequence with its ``token_bytes``, ``doc_ids`` and their start ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_bytes")))
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.aggregate(
            "pieces.token_bytes", F.lit(b""), lambda acc, x: F.concat(acc, x)
        ).alias("token_bytes"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Pack documents into sequences of at most 4096 tokens and return each piece's position and token id checksum."""
    return assign_pieces_to_sequences(
        split_documents(read_documents(spark, data_dir), load_codec(vocabulary)).drop(
            "token_bytes"
        )
    )
