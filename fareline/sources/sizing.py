"""Task sizing that keeps the number of rows sorted or hashed per task constant as input grows.

Spark sizes tasks by compressed bytes. Trips are at least ten times larger in memory, and a task
of the default size holds millions of them.
"""

import math

from pyspark.sql import DataFrame

from fareline.session import get_rows_per_task
from fareline.sources.jvm import estimate_size_in_bytes

# Multiplier on the single-group row limit for tasks that process many groups.
_GROUPS_PER_TASK = 4


def estimate_task_count(df: DataFrame) -> int | None:
    """Return the number of tasks needed for ``df``, or None if default parallelism is enough.

    Triggers a count, unless the size estimate is within the limit even at one byte per row.
    """
    spark = df.sparkSession
    rows_per_task = _GROUPS_PER_TASK * get_rows_per_task(spark)
    num_cores = spark.sparkContext.defaultParallelism
    if estimate_size_in_bytes(df) <= rows_per_task * num_cores:
        return None
    num_tasks = math.ceil(df.count() / rows_per_task)
    return num_tasks if num_tasks > num_cores else None
