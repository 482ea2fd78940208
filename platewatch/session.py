"""SparkSession setup and accessors for job configuration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

BROADCAST_BYTES_CONF = "spark.platewatch.broadcastBytes"
HOT_KEY_ROWS_CONF = "spark.platewatch.hotKeyRows"

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. Job results do not depend on this tuning."""
    builder = SparkSession.builder.appName("platewatch").config(
        map={**_SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(32 * 1024 * 1024)))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot and split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, "100000"))
