"""Ranking helpers in which tied values share their average rank: 1, 2.5, 2.5, 4."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, pmod, when, xxhash64

from fareline.operators.ordered import add_running_totals
from fareline.session import get_shuffle_partitions

_MAP_SIDE_LIMIT = "spark.sql.optimizer.windowGroupLimitThreshold"
_TOP_N_MERGE_FAN_IN = 64


def round_for_ranking(mean_col: str) -> Column:
    """Round a mean to six decimals, so that floating-point summation order cannot break a tie."""
    return F.round(mean_col, 6)


def average_rank(metric: Column, within: Sequence[str] = ()) -> Column:
    """Return the average rank by descending ``metric``, or null where the metric is null.

    This is a plain window, meant for summaries with at most one row per zone. To rank trips, use
    ``rank_values``.
    """
    window = Window.partitionBy(*within).orderBy(metric.desc_nulls_last())
    min_rank = F.rank().over(window)
    max_rank = count("*").over(window)
    return when(metric.isNotNull(), (min_rank + max_rank) / 2)


def rank_values(
    counts: DataFrame, keys: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Compute each value's average rank among the trips in its group, in descending order.

    ``counts`` are the ``value_counts`` of the keys and the column. Groups may be of any size.
    """
    higher_count = col("trips_total") - col("trips_so_far")
    rank = higher_count + (col("trips") + 1) / 2
    return add_running_totals(counts, keys, column, ["trips"]).select(
        *keys, column, rank.alias(output_col)
    )


def get_top_n_per_group(
    df: DataFrame, within: Sequence[str], order_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``place``.

    Spark pushes the limit down to the map side, so no task emits more than ``n`` rows per group,
    but only up to a threshold. Above it, each group is salted across all tasks, and the top rows
    of each salt bucket are merged in rounds with progressively fewer buckets.
    """

    def filter_top_n(candidates_df: DataFrame, *salt_cols: Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*within, *salt_cols).orderBy(*order_cols)
        )
        return candidates_df.withColumn("place", row_number).filter(col("place") <= n)

    spark = df.sparkSession
    row_hash = xxhash64(*df.columns)
    num_salts = (
        get_shuffle_partitions(spark) if n > int(spark.conf.get(_MAP_SIDE_LIMIT)) else 1
    )
    while num_salts > 1:
        df = filter_top_n(df, pmod(row_hash, num_salts))
        num_salts = num_salts // _TOP_N_MERGE_FAN_IN
    return filter_top_n(df)
