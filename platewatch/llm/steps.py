"""Materialize the intermediate results of multi-step jobs without retaining their shuffle files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.operators.lookups import fits_broadcast
from platewatch.sources.workspace import materialize

_STEP_SETTINGS = {
    # Once a step is materialized, its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each batch of texts is held off-heap twice: by the executor JVM and by its Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "11m",
}


def materialize_step(df: DataFrame) -> DataFrame:
    """Write a step's result to shared storage with low disk and memory usage, then restore the session config."""
    conf = df.sparkSession.conf
    original_settings = {name: conf.get(name) for name in _STEP_SETTINGS}
    try:
        for name, value in _STEP_SETTINGS.items():
            conf.set(name, value)
        return materialize(df)
    finally:
        for name, value in original_settings.items():
            conf.set(name, value)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a materialized DataFrame for broadcast if its measured size allows, otherwise for a sort-merge join."""
    return F.broadcast(df) if fits_broadcast(df) else df.hint("merge")
