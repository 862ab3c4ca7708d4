"""Tests that the number of tasks scales with the input so partition sizes stay bounded."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from fareline.operators.duplicates import deduplicate_by_id
from fareline.operators.ordered import add_running_totals
from fareline.plans.fleet import concurrent_trips_peak
from fareline.session import ROWS_PER_TASK
from tests.compare import assert_rows
from tests.tables import to_datetime, ride, write_tables


@pytest.fixture
def many(spark, configure) -> int:
    """Lower ROWS_PER_TASK and return a row count that requires more than one task per core."""
    configure({ROWS_PER_TASK: 50})
    return 3_000 + 200 * spark.sparkContext.defaultParallelism


def get_max_partition_size(df, column):
    return max(
        n for _, n in df.groupBy(spark_partition_id()).agg(count(column)).collect()
    )


def test_deduplication_keeps_partition_size_bounded(spark, many):
    trip_id = when(col("id") < 2 * many, col("id") % many).otherwise(7)
    deduplicated_df = deduplicate_by_id(
        spark.range(3 * many).select(trip_id.alias("trip_id"))
    )
    assert_rows(deduplicated_df, [(n,) for n in range(many)])
    assert get_max_partition_size(deduplicated_df, "trip_id") < 400


def test_running_totals_keep_partition_size_bounded(spark, many):
    totals_df = add_running_totals(
        spark.range(many).withColumn("n", lit(1)), [], "id", ["n"]
    )
    assert_rows(
        totals_df.select("id", "n_so_far", "n_total"),
        [(n, n + 1, many) for n in range(many)],
    )
    assert get_max_partition_size(totals_df, "n_so_far") < 800


def test_peak_concurrency_for_day_spanning_multiple_partitions(spark, tmp_path, many):
    trips = [
        ride(n, to_datetime("2022-05-01") + timedelta(seconds=n), seconds=900)
        for n in range(many)
    ]
    assert_rows(
        concurrent_trips_peak(spark, write_tables(tmp_path, trips=trips * 2)),
        [(date(2022, 5, 1), 900, to_datetime("2022-05-01 00:14:59"), many / 4)],
    )
