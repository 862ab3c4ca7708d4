"""Bounded-size sketches, merged across many tasks so the scan can keep small input splits."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    expr,
    lit,
    percentile,
    percentile_approx,
    pmod,
    posexplode,
    spark_partition_id,
    try_divide,
    xxhash64,
)

from fareline.functions.figures import sum_if
from fareline.operators.quantiles import value_counts
from fareline.session import get_shuffle_partitions

_COUNTERS_PER_HEAVY_KEY = 20


def estimate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, Mapping[str, float]],
    rank_error: float,
) -> DataFrame:
    """Return each group's row count (``trips``) and the named approximate quantiles per column.

    The value columns must not contain nulls. Per-partition sketches are merged into several salt
    buckets. Each bucket is then summarized by evenly spaced quantiles, which are few enough to
    combine exactly. With no keys, the result is one row even if the input is empty.
    """
    num_buckets = math.isqrt(get_shuffle_partitions(df.sparkSession))
    # The sketches and the quantile spacing each use a quarter of the error budget.
    num_points = math.ceil(2 / rank_error)
    quantile_grid = expr(
        f"array({', '.join(f'{(n + 0.5) / num_points}D' for n in range(num_points))})"
    )
    sketches = [
        percentile_approx(name, quantile_grid, 2 * num_points).alias(name)
        for name in probabilities
    ]
    estimates = [
        percentile(f"col.{column}", list(quantiles.values()), col("trips"))[
            index
        ].alias(name)
        for column, quantiles in probabilities.items()
        for index, name in enumerate(quantiles)
    ]
    return (
        df.withColumn("lane", spark_partition_id() % num_buckets)
        .groupBy(*keys, "lane")
        .agg(F.count("*").alias("trips"), *sketches)
        .select(*keys, "trips", posexplode(arrays_zip(*probabilities)))
        .groupBy(*keys)
        .agg(sum_if(col("pos") == 0, "trips").alias("trips"), *estimates)
    )


def find_heavy_hitters(
    df: DataFrame, keys: Sequence[str], min_share: float
) -> DataFrame:
    """Return keys covering at least ``min_share`` of the rows, with ``trips`` and ``total_trips``.

    The first pass counts rows in a fixed number of hash buckets. A bucket's count is an upper bound
    for each of its keys, so the second pass only counts keys in buckets that meet the threshold.
    """
    hash_bucket = pmod(xxhash64(*keys), math.ceil(_COUNTERS_PER_HEAVY_KEY / min_share))
    bucket_counts = dict(value_counts(df, hash_bucket).collect())
    total_rows = sum(bucket_counts.values())
    candidate_buckets = [
        bucket
        for bucket, count in bucket_counts.items()
        if count / total_rows >= min_share
    ]
    return (
        value_counts(df.filter(hash_bucket.isin(candidate_buckets)), *keys)
        .withColumn("total_trips", lit(total_rows).cast("long"))
        .filter(try_divide("trips", "total_trips") >= min_share)
    )
