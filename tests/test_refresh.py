"""Test incremental refreshes of the trusted layer."""

from datetime import date
from pathlib import Path

import pytest

from fareline import CleaningRules
from fareline.plans.layers import trusted_trips
from fareline.plans.refresh import IncrementalTrustedLayer, trusted_layer_refresh
from fareline.sources.outputs import OutputFolder
from fareline.sources.snapshots import SnapshotTable
from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tests.interruptions import dying_after
from tests.tables import add_file, ride, write_tables

JANUARY_TRIPS = [
    ride(n, distance=miles, passenger_count=None)
    for n, miles in enumerate([1, 2, 3, 4, 8])
]
FEBRUARY_TRIPS = [
    ride(10 + n, "2022-02-05", distance=miles) for n, miles in enumerate([5, 6, 6, 7])
]
MARCH_TRIPS = [ride(20, "2022-03-05", distance=4)] * 30
EXPECTED_HISTORY = [
    (date(2022, 1, 1), 7.0, 10.0, 4, 0, 0, 4, 40.0),
    (date(2022, 2, 1), 10.5, 10.0, 4, 1, 0, 9, 90.0),
    (date(2022, 3, 1), 4.0, 10.0, 30, 0, 8, 31, 310.0),
]


def assert_matches_full_run(spark, data_dir, output_dir):
    full_df = trusted_trips(spark, data_dir)
    incremental_df = IncrementalTrustedLayer(
        OutputFolder(spark, output_dir), 2022, CleaningRules()
    ).read()
    assert_rows(incremental_df.select(full_df.columns), collect_rows(full_df))


def list_trusted_data_files(output_dir):
    return set(Path(output_dir).glob("refreshed/*/trusted/data/*/*/*.parquet"))


def test_refresh_reclassifies_outliers_and_writes_only_changed_partitions(
    spark, tmp_path, output_dir
):
    data_dir = write_tables(tmp_path, trips=JANUARY_TRIPS)
    assert_rows(
        trusted_layer_refresh(spark, data_dir, output_dir=output_dir),
        EXPECTED_HISTORY[:1],
    )
    initial_files = list_trusted_data_files(output_dir)

    add_file(data_dir, "trips", FEBRUARY_TRIPS)
    for _ in range(2):
        assert_rows(
            trusted_layer_refresh(spark, data_dir, output_dir=output_dir),
            EXPECTED_HISTORY[:2],
        )
        written_partitions = sorted(
            file.parent.name
            for file in list_trusted_data_files(output_dir) - initial_files
        )
        expected_partitions = [
            "2022-01-01_edge",
            "2022-02-01_2022-02-01",
            "2022-02-01_edge",
        ]
        assert written_partitions == [
            f"part={partition}" for partition in expected_partitions
        ]
    assert_matches_full_run(spark, data_dir, output_dir)

    add_file(data_dir, "trips", MARCH_TRIPS)
    assert_rows(
        trusted_layer_refresh(spark, data_dir, output_dir=output_dir), EXPECTED_HISTORY
    )
    assert_matches_full_run(spark, data_dir, output_dir)
    with pytest.raises(ValueError, match="other rules"):
        trusted_layer_refresh(
            spark, data_dir, rules=CleaningRules(3), output_dir=output_dir
        )


def test_redelivered_load_only_adds_new_trips(spark, tmp_path, output_dir, monkeypatch):
    job = trusted_layer_refresh
    late_trip = ride(5, distance=9)
    job(
        spark,
        write_tables(tmp_path, trips=JANUARY_TRIPS + FEBRUARY_TRIPS),
        output_dir=output_dir,
    )
    redelivery_dir = write_tables(tmp_path, trips=[JANUARY_TRIPS[0], late_trip])
    commit = SnapshotTable.replace_parts

    def commit_then_fail(*args, **kwargs):
        commit(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped by the test"
    ):
        patch.setattr(SnapshotTable, "replace_parts", commit_then_fail)
        job(spark, redelivery_dir, output_dir=output_dir)
    full_data_dir = write_tables(
        tmp_path, trips=[*JANUARY_TRIPS, late_trip, *FEBRUARY_TRIPS]
    )
    assert_matches_sql(
        job(spark, redelivery_dir, output_dir=output_dir), job, full_data_dir
    )
    assert_matches_full_run(spark, full_data_dir, output_dir)


def test_crash_while_writing_partial_redelivery_loses_no_trips(
    spark, tmp_path, output_dir
):
    job = trusted_layer_refresh
    late_trip = ride(5, distance=2)
    job(spark, write_tables(tmp_path, trips=JANUARY_TRIPS), output_dir=output_dir)
    redelivery_dir = write_tables(tmp_path, trips=[late_trip])
    with dying_after(1):
        job(spark, redelivery_dir, output_dir=output_dir)
    full_data_dir = write_tables(tmp_path, trips=[*JANUARY_TRIPS, late_trip])
    assert_matches_sql(
        job(spark, redelivery_dir, output_dir=output_dir), job, full_data_dir
    )
