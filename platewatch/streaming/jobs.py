"""Base classes for streaming jobs, with a checkpoint stored next to the tables and idempotent batch writes.

Inspections may arrive years late and must still be counted, so no job sets a watermark. State keyed by calendar
period, ZIP or name lives in Spark's state store. State with one row per inspection or page would grow too large
for the state store, so it is kept in the result tables instead.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platewatch.operators.dedupe import keep_first
from platewatch.sources.stored import MergedTable


class UpsertTable:
    """A table that upserts each batch by key. Rows matching ``removal`` are tombstones that delete their key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        removal: Column | None = None,
    ):
        keep_latest = partial(keep_first, keys=keys, order=[F.desc("_batch_id")])
        self._versions = MergedTable(
            spark, path, keep_latest, hidden=removal, expire=True
        )

    def exists(self) -> bool:
        """Return whether any batch has been applied."""
        return bool(self._versions.folder.history())

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has already been applied."""
        return self._versions.has(batch_id)

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch with unique keys. Rows with a higher batch id take precedence."""
        self._versions.merge(
            batch_df.withColumn("_batch_id", F.lit(batch_id).cast("bigint")), batch_id
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._versions.read().drop("_batch_id")


class StreamingJob(ABC):
    """Maintains tables under ``output`` from a stream, and resumes from its checkpoint after a restart."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run on the streaming DataFrame, before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a prepared micro-batch. Must be idempotent, as Spark may replay the last batch after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result over all micro-batches processed so far."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Process the available data and stop, or keep running on a trigger ``interval`` such as ``"1 minute"``."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.absorb)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.output}/checkpoint").start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()


class AggregatingJob(StreamingJob):
    """A job whose ``prepare`` is a stateful aggregation by ``keys``. Each batch upserts only the updated groups."""

    output_mode = "update"
    keys: Sequence[str]

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.table = UpsertTable(spark, f"{output}/table", self.keys)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            # The state store commits only once the batch is fully consumed, even if its output is already written.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()
