"""Helpers for features that PySpark exposes only through its private JVM handles.

Spark Connect has no such handles, so this is the one module to adapt to support it.
"""

from typing import Any

from pyspark.sql import DataFrame, SparkSession


def get_hadoop_path(spark: SparkSession, path: str) -> Any:
    """Convert a path string to a Hadoop ``Path``."""
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def get_hadoop_file_system(spark: SparkSession, path: str) -> Any:
    """Return the Hadoop ``FileSystem`` for a path."""
    return get_hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which uses file sizes for a file-backed DataFrame."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_auto_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size in bytes at which Spark automatically broadcasts a join side."""
    return spark._jconf.autoBroadcastJoinThreshold()
