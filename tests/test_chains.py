"""Tests comparing cab trip chains with a sequential FIFO queue simulation."""

import random
from collections import Counter, defaultdict, deque
from datetime import timedelta

import pyarrow.dataset as ds
import pytest
from pyspark.sql import DataFrameWriter

from fareline.plans.fleet import cab_trip_chains
from fareline.session import ROWS_PER_TASK
from tests.compare import assert_rows
from tests.tables import to_datetime, ride, write_tables


def compute_expected_chains(trips, max_wait):
    queues = defaultdict(deque)
    legs = {}
    revenue = Counter()
    for previous_trip in sorted(
        trips, key=lambda trip: (trip["dropoff_datetime"], trip["trip_id"])
    ):
        queues[previous_trip["dropoff_location_id"]].append(previous_trip)
    queues[None].clear()
    for current_trip in sorted(
        trips, key=lambda trip: (trip["pickup_datetime"], trip["trip_id"])
    ):
        queue = queues[current_trip["pickup_location_id"]]
        pickup_time = current_trip["pickup_datetime"]
        while queue and queue[0]["dropoff_datetime"] < pickup_time - max_wait:
            queue.popleft()
        leg = current_trip["trip_id"], 1, None
        if queue and queue[0]["dropoff_datetime"] <= pickup_time:
            previous_trip = queue.popleft()
            chain_id, leg_number, _ = legs[previous_trip["trip_id"]]
            leg = (
                chain_id,
                leg_number + 1,
                (pickup_time - previous_trip["dropoff_datetime"]).total_seconds(),
            )
        legs[current_trip["trip_id"]] = leg
        revenue[leg[0]] += current_trip["fare_amount"]
    return [(trip_id, *leg, revenue[leg[0]]) for trip_id, leg in legs.items()]


def test_wait_bounds_are_inclusive_and_cabs_match_in_fifo_order(spark, tmp_path):
    trips = [
        ride(2, "2022-01-31 23:40:00"),
        ride(1, "2022-01-31 23:40:00"),
        ride(3, "2022-01-31 23:45:00"),
        ride(4, "2022-01-31 23:50:00", location=4, dropoff_location_id=None),
        ride(5, "2022-02-01 00:20:00", location=4, dropoff_location_id=404, fare=5.0),
        ride(6, "2022-02-01 00:25:00.000001", location=4),
        ride(7, "2022-02-01 00:30:30", location=404),
        ride(8, "2022-02-01 00:00:00", location=None, dropoff_location_id=None),
        ride(9, "2022-01-31 23:50:00", location=4, fare=None),
    ]
    assert_rows(
        cab_trip_chains(spark, write_tables(tmp_path, trips=trips * 2)),
        [
            (1, 1, 1, None, 20.0),
            (4, 1, 2, 0.0, 20.0),
            (2, 2, 1, None, 25.0),
            (5, 2, 2, 1800.0, 25.0),
            (7, 2, 3, 30.0, 25.0),
            (3, 3, 1, None, 10.0),
            (6, 6, 1, None, 10.0),
            (8, 8, 1, None, 10.0),
        ],
    )


@pytest.mark.parametrize("wait_minutes", [0, 7])
def test_busy_queues_match_simulation_across_partitions(
    spark, tmp_path, as_if_large, wait_minutes
):
    rng = random.Random(wait_minutes)
    location_ids = [1, 1, 1, 1, 2, 3, None]
    trips = [
        ride(
            trip_id,
            to_datetime("2022-03-01")
            + timedelta(minutes=rng.choice([60, rng.randrange(200)])),
            seconds=60 * rng.choice([5, rng.randint(1, 20)]),
            fare=float(rng.randint(1, 9)),
            location=rng.choice(location_ids),
            dropoff_location_id=rng.choice(location_ids),
        )
        for trip_id in rng.sample(range(-500, 5_000), 900)
    ]
    result_df = cab_trip_chains(
        spark, write_tables(tmp_path, trips=trips), wait_minutes=wait_minutes
    )
    assert_rows(
        result_df, compute_expected_chains(trips, timedelta(minutes=wait_minutes))
    )


def test_long_chains_are_not_rewritten_per_pointer_doubling_iteration(
    spark, tmp_path, configure, monkeypatch
):
    written_row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count_rows(writer, path):
        original_write(writer, path)
        written_row_counts.append(ds.dataset(path).count_rows())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count_rows)
    configure({ROWS_PER_TASK: 200})
    # IDs this large would lose precision if cast to floating point.
    trips = [
        ride(
            2**60 + n, to_datetime("2022-03-01") + timedelta(minutes=7 * n), location=4
        )
        for n in range(1_000)
    ]
    result_df = cab_trip_chains(spark, write_tables(tmp_path, trips=trips))
    assert_rows(result_df, compute_expected_chains(trips, timedelta(minutes=30)))
    assert sum(written_row_counts) < 3 * len(trips)
