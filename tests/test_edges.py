"""Tests for edge cases and boundary conditions, with hand-computed expected results."""

from datetime import date

from fareline.plans import (
    duplicates,
    efficiency,
    extracts,
    fleet,
    ingest,
    layers,
    quality,
)
from fareline.streaming.trusted import stream_trusted_trips
from tests.compare import assert_rows
from tests.tables import to_datetime, make_monthly_row, ride, write_tables, zone


def test_hard_caps_reject_outliers_within_wide_iqr_fences(spark, tmp_path):
    distances_and_fares = [(60, 300), (99, 499), (100, 400), (80, 500), (120, 600)]
    trips = [
        ride(n, distance=distance, fare=fare)
        for n, (distance, fare) in enumerate(distances_and_fares)
    ]
    monthly_rows = [make_monthly_row("2022-01", trip) for trip in trips]
    data_dir = write_tables(tmp_path, trips=trips, monthly_trips=monthly_rows)

    assert_rows(layers.trusted_trips(spark, data_dir).select("trip_id"), [(0,), (1,)])
    rejected_df = layers.rejected_trips(spark, data_dir).select(
        "trip_id", "failed_rule"
    )
    assert_rows(rejected_df, [(n, "hard_cap") for n in (2, 3, 4)])
    last_step_df = quality.cleaning_funnel(spark, data_dir).filter("rows_rejected > 0")
    assert_rows(last_step_df, [(5, "hard_cap", 5, 3, 2, 1500.0)])
    assert ingest.monthly_file_backfill(spark, data_dir).first().trusted_trips == 2
    assert stream_trusted_trips(spark, data_dir).count() == 2


def test_zones_tied_at_six_decimals_are_sorted_by_code_point(spark, tmp_path):
    names = ["A", "A ", "B", "C", "D", "E", "Z", "a", "z", "Á", "Ñ"]
    data_dir = write_tables(
        tmp_path,
        trips=[ride(n, fare=10 + n * 1e-8, location=n) for n in range(len(names))],
        zone_lookup=[zone(n, "North", name) for n, name in enumerate(names)],
    )
    top_zones_df = efficiency.top_profitable_zones(spark, data_dir).select(
        "zone", "ranking_rentabilidad"
    )
    assert_rows(top_zones_df, [(name, 6.0) for name in names[:10]], ordered=True)


def test_extract_row_cap_can_split_duplicate_group(spark, tmp_path):
    trips = [ride(3), ride(2), ride(2), ride(2), ride(1), ride(0, "2021-01-01")]
    extract_df = extracts.capped_extract(
        spark, write_tables(tmp_path, trips=trips), row_cap=3
    )
    assert_rows(extract_df.select("trip_id"), [(1,), (2,), (2,)])


def test_trip_counts_as_active_on_each_day_until_dropoff(spark, tmp_path):
    trips = [
        ride(1, "2022-05-01 23:00", seconds=25 * 3600),
        ride(2, "2022-05-01 22:00", seconds=3600),
        ride(3, "2022-12-31 23:30", seconds=7200),
    ]
    assert_rows(
        fleet.concurrent_trips_peak(spark, write_tables(tmp_path, trips=trips * 2)),
        [
            (date(2022, 5, 1), 1, to_datetime("2022-05-01 22:00"), 2.0),
            (date(2022, 5, 2), 1, to_datetime("2022-05-02 00:00"), 24.0),
            (date(2022, 12, 31), 1, to_datetime("2022-12-31 23:30"), 0.5),
        ],
    )


def test_extreme_fare_does_not_affect_average_after_leaving_window(spark, tmp_path):
    fares = {"10:10:00": 1e18, "10:30:00": 0.25, "11:10:00": 0.75, "11:10:01": 5.0}
    trips = [
        ride(n, f"2022-01-01 {time}", fare=fares[time]) for n, time in enumerate(fares)
    ]
    assert_rows(
        fleet.trailing_zone_activity(spark, write_tables(tmp_path, trips=trips)),
        [(0, 1, 0, None), (1, 1, 1, 1e18), (2, 1, 2, 5e17), (3, 1, 2, 0.5)],
    )


def test_no_charge_is_refunded_twice(spark, tmp_path):
    fares = {1: -10, 2: 10, 3: -10, 4: -10, 5: 10, 6: 11}
    trips = [ride(trip_id, fare=fare, location=None) for trip_id, fare in fares.items()]
    assert_rows(
        duplicates.refund_matching(spark, write_tables(tmp_path, trips=trips * 2)),
        [(1, 2, 10.0), (3, 5, 10.0), (4, None, 10.0)],
    )
