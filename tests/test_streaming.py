"""Tests that streams match batch results regardless of micro-batch boundaries or failures."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from fareline.sources.outputs import OutputFolder
from fareline.sources.snapshots import SnapshotTable
from fareline.streaming import activity, amendments, dashboards, feed, trusted
from fareline.streaming.runner import TriggerConfig
from tests import awkward
from tests.compare import assert_matches_sql, assert_rows
from tests.tables import add_file, to_datetime, make_monthly_row, ride, write_tables

STREAMED_TABLES = ("trips", "trip_corrections", "trip_feed")


def inject_failure_before_checkpoint(monkeypatch):
    """Make every foreachBatch handler fail after writing, so Spark replays the batch on restart."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def register_failing_handler(writer, handler):
        def handle_then_fail(batch_df, batch_id):
            handler(batch_df, batch_id)
            raise RuntimeError("stopped by the test")

        return original_foreach_batch(writer, handle_then_fail)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", register_failing_handler)


@pytest.mark.parametrize(
    "job",
    [
        feed.stream_feed_ingest,
        dashboards.stream_demand_summary,
        dashboards.stream_zone_leaderboard,
        dashboards.stream_quality_alerts,
        activity.stream_zone_hourly,
        activity.stream_daily_close,
        activity.stream_zone_busy_spells,
        amendments.stream_corrections_upsert,
        amendments.stream_trip_correction_join,
    ],
)
def test_handles_out_of_order_data_and_batch_replay(
    spark, tmp_path, output_dir, monkeypatch, job
):
    tables = awkward.generate_tables()
    for name in STREAMED_TABLES:
        random.Random(3).shuffle(tables[name])
    data_dir = write_tables(
        tmp_path, **tables | {n: tables[n][0::3] for n in STREAMED_TABLES}
    )

    def append_batch(batch_index):
        for name in STREAMED_TABLES:
            add_file(data_dir, name, tables[name][batch_index::3])

    job(spark, data_dir, output_dir=output_dir)
    append_batch(1)
    with monkeypatch.context() as patch:
        inject_failure_before_checkpoint(patch)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job(spark, data_dir, output_dir=output_dir)
    append_batch(2)
    assert_matches_sql(job(spark, data_dir, output_dir=output_dir), job, data_dir)


def test_polling_stream_processes_new_files(spark, tmp_path, output_dir):
    job = activity.stream_zone_hourly
    data_dir = write_tables(tmp_path, trips=[ride(1)])
    commits_dir = Path(output_dir, "checkpoints/zone_hourly/commits")

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while not (commits_dir / str(batch_id)).exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        trigger = TriggerConfig(files_per_batch=1, poll_seconds=1)
        future = pool.submit(job, spark, data_dir, pace=trigger, output_dir=output_dir)
        try:
            wait_for_batch(0)
            add_file(data_dir, "trips", [ride(1), ride(2)])
            add_file(data_dir, "trips", [ride(2), ride(3)])
            wait_for_batch(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_matches_sql(future.result(), job, data_dir)


def test_restart_rejects_different_year(spark, empty_city, output_dir):
    activity.stream_zone_hourly(spark, empty_city, output_dir=output_dir)
    with pytest.raises(ValueError, match="other settings.*2022"):
        activity.stream_zone_hourly(spark, empty_city, year=2023, output_dir=output_dir)


def test_stream_rejects_missing_source_but_accepts_empty_directory(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        dashboards.stream_demand_summary(spark, str(tmp_path))
    (tmp_path / "trips.parquet").mkdir()
    assert dashboards.stream_demand_summary(spark, str(tmp_path)).isEmpty()


def test_outlier_bounds_are_unchanged_after_restart(spark, tmp_path, output_dir):
    def make_rows(month):
        return [
            make_monthly_row(month, ride(1)),
            make_monthly_row(month, ride(2, distance=50)),
        ]

    data_dir = write_tables(
        tmp_path, trips=[ride(1)], monthly_trips=make_rows("2023-01")
    )
    trusted.stream_trusted_trips(spark, data_dir, output_dir=output_dir)
    add_file(data_dir, "trips", [ride(n, distance=50) for n in range(2, 9)])
    add_file(data_dir, "monthly_trips", make_rows("2023-02"))
    trusted_df = trusted.stream_trusted_trips(spark, data_dir, output_dir=output_dir)
    result_df = trusted_df.select("file_month", "trip_distance", "zone")
    assert_rows(result_df, [("2023-01", 2.0, "A"), ("2023-02", 2.0, "A")])


def test_late_trip_merges_sessions_across_month_boundary(spark, tmp_path, output_dir):
    start = to_datetime("2022-01-31 23:45")
    end = to_datetime("2022-02-01 00:15")
    data_dir = write_tables(tmp_path, trips=[ride(1, start), ride(2, end)])
    assert (
        activity.stream_zone_busy_spells(spark, data_dir, output_dir=output_dir).count()
        == 2
    )
    add_file(data_dir, "trips", [ride(3, "2022-02-01 00:00")])
    sessions_df = activity.stream_zone_busy_spells(
        spark, data_dir, output_dir=output_dir
    )
    assert_rows(sessions_df, [(1, start, end, 3, 30.0)])


def test_late_trips_are_deduplicated_into_side_table(spark, tmp_path, output_dir):
    late_trip = ride(
        2, loaded_at=to_datetime("2022-01-07 00:00:00"), remarks="held in the cab"
    )
    trips = [
        ride(1, loaded_at=to_datetime("2022-01-06 23:59:59")),
        late_trip,
        late_trip,
    ]
    activity.stream_daily_close(
        spark, write_tables(tmp_path, trips=trips), output_dir=output_dir
    )
    late_trips_df = spark.read.parquet(f"{output_dir}/late_trips")
    assert_rows(late_trips_df.select("trip_id", "remarks"), [(2, "held in the cab")])


def test_alerts_are_retracted_after_valid_records_arrive(spark, tmp_path, output_dir):
    def run_and_count_alerts():
        dashboards.stream_quality_alerts(spark, data_dir, output_dir=output_dir)
        return (
            SnapshotTable(OutputFolder(spark, output_dir) / "vendor_alerts")
            .read()
            .count()
        )

    data_dir = write_tables(tmp_path, trips=[ride(n, fare=n - 2) for n in range(10)])
    assert run_and_count_alerts() == 7
    add_file(data_dir, "trips", [ride(n) for n in range(10, 15)])
    assert run_and_count_alerts() == 0


def test_quarantined_messages_keep_their_payload(spark, tmp_path, output_dir):
    # The truncated message is synthetic test data.
    message = {
        "message_id": 1,
        "received_at": to_datetime("2023-02-01"),
        "payload": '{"fare_amount": 1',
    }
    data_dir = write_tables(tmp_path, trip_feed=[message, message])
    feed.stream_feed_ingest(spark, data_dir, output_dir=output_dir)
    quarantine_df = spark.read.parquet(f"{output_dir}/feed_quarantine")
    assert_rows(
        quarantine_df.select("status", "payload"), [("unreadable", message["payload"])]
    )
