"""Spark session setup and the library's tuning settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

ROWS_PER_TASK = "spark.fareline.rowsPerTask"
BROADCAST_BYTES = "spark.fareline.broadcastBytes"

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Cached DataFrames are small aggregates, so let AQE coalesce their partitions.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Recording the Python call site of every Column operation slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds classes to its session, and the class lookups slow every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Loops and micro-batches reuse more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the jobs. Job results do not depend on this tuning."""
    builder = SparkSession.builder.appName("fareline")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a single group is split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, "100000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the stored size in bytes above which a dimension table is shuffled, not broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(16 * 1024 * 1024)))
