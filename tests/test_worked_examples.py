"""End-to-end job tests covering ties, nulls and boundary values, with hand-computed results."""

import json
from datetime import date, timedelta
from math import nan
from pathlib import Path

import pytest

from fareline import cli
from fareline.plans import (
    closing,
    demand,
    duplicates,
    fleet,
    outliers,
    quality,
    release,
    zones,
)
from fareline.steps import reading, summarizing
from tests.compare import assert_rows
from tests.tables import (
    to_datetime,
    make_correction,
    make_monthly_row,
    ride,
    write_tables,
    zone,
)


def make_zone_revision(revision_id, effective_at, location_id, borough, name):
    revision_fields = {
        "revision_id": revision_id,
        "effective_at": to_datetime(effective_at),
    }
    return zone(location_id, borough, name) | revision_fields


def read_json_output(*path_parts):
    (file,) = Path(*path_parts).glob("*.json")
    return json.loads(file.read_text())


def test_matches_dropoff_to_next_pickup_in_same_zone(spark, tmp_path, either_size):
    trips = [
        ride(1, "2022-01-04 11:50:00"),
        ride(2, "2022-01-04 11:50:00.5"),
        ride(4, "2022-01-04 12:00:00", location=4, dropoff_location_id=404),
        ride(3, "2022-01-04 12:00:00", location=4, dropoff_location_id=None),
        ride(5, "2022-01-05 12:00:00", location=4, dropoff_location_id=2),
        ride(6, "2022-01-04 12:11:00", location=404, dropoff_location_id=1),
        ride(7, "2022-01-04 13:00:00", location=None, dropoff_location_id=None),
        ride(8, "2022-01-04 12:30:00", location=4, fare=nan),
    ]
    assert_rows(
        fleet.dropoff_to_next_pickup(spark, write_tables(tmp_path, trips=trips * 2)),
        [
            (1, 4, 3, 0.0),
            (2, 4, 5, 86_399.5),
            (3, None, None, None),
            (4, 404, 6, 60.0),
            (5, 2, None, None),
            (6, 1, None, None),
            (7, None, None, None),
        ],
    )


def test_dedup_keeps_one_record_per_trip(spark, tmp_path):
    noon = to_datetime("2022-01-04 12:00")
    first_load = to_datetime("2022-01-05 02:00")
    later_load = to_datetime("2022-02-01")
    trips = [
        ride(1, loaded_at=later_load, tip_amount=1.0),
        *[ride(3, tip_amount=3.0)] * 2,
        ride(2, tip_amount=nan),
        ride(4, fare=-10),
        ride(6, fare=None, location=None),
        ride(5, fare=nan, location=None),
    ]
    assert_rows(
        duplicates.trip_dedup(spark, write_tables(tmp_path, trips=trips)),
        [
            (2, noon, 10.0, None, first_load, 4, 3),
            (4, noon, -10.0, None, first_load, 1, 1),
            (5, noon, None, None, first_load, 2, 2),
        ],
    )


def test_source_reconciliation_reports_mismatches(spark, tmp_path):
    def make_trip(vendor_id, fare=10.0):
        return ride(vendor_id or 0, "2022-12-01 00:00", fare=fare, vendor_id=vendor_id)

    warehouse_trips = [
        make_trip(None, None),
        *map(make_trip, (1, 3, 3, 4)),
        make_trip(5, nan),
    ]
    file_trips = [
        make_trip(None, nan),
        make_trip(2),
        make_trip(3, 9.0),
        make_trip(4, 10.01),
        make_trip(5),
    ]
    data_dir = write_tables(
        tmp_path,
        trips=[*warehouse_trips, ride(9, "2023-01-01 00:00")],
        monthly_trips=[make_monthly_row("2023-01", trip) for trip in file_trips],
    )
    result_df = duplicates.source_reconciliation(spark, data_dir)
    assert_rows(
        result_df.select("vendor_id", *result_df.columns[5:]),
        [
            (1, 1, 0, 10.0, None, "only_warehouse"),
            (2, 0, 1, None, 10.0, "only_file"),
            (3, 2, 1, 10.0, 9.0, "count_differs"),
            (4, 1, 1, 10.0, 10.01, "fare_differs"),
            (5, 1, 1, None, 10.0, "fare_differs"),
        ],
    )


REVISIONS = [
    make_zone_revision(1, "2022-02-01", 1, "North", "A"),
    make_zone_revision(3, "2022-03-01", 1, "North", "a"),
    make_zone_revision(2, "2022-03-01", 1, "North", "overruled"),
    make_zone_revision(4, "2022-04-01", 1, "North", "A"),
    make_zone_revision(5, "2022-02-01", 5, "Unknown", ""),
    make_zone_revision(6, "2022-05-01", 9, "N/A", "New"),
]
LOOKUP = [zone(1, "North", "A"), zone(5, "Unknown", "N/A")]


def test_zone_history_scd2_merge_is_idempotent(spark, tmp_path, output_dir):
    data_dir = write_tables(tmp_path, zone_lookup=LOOKUP, zone_revisions=REVISIONS)
    march = to_datetime("2022-03-01")
    april = to_datetime("2022-04-01")
    for _ in range(2):
        assert_rows(
            zones.zone_lookup_history(spark, data_dir, output_dir=output_dir),
            [
                (1, 1, "North", "A", "Core", None, march),
                (1, 2, "North", "a", "Core", march, april),
                (1, 3, "North", "A", "Core", april, None),
                (5, 1, "Unknown", None, "Core", None, None),
                (9, 1, None, "New", "Core", to_datetime("2022-05-01"), None),
            ],
        )


def test_revenue_uses_zone_names_as_of_pickup_time(spark, tmp_path):
    trips = [
        ride(1, "2022-01-31 23:59:59", fare=1),
        ride(2, "2022-02-28 23:59:59", fare=2),
        *[ride(3, "2022-03-01 00:00:00", fare=4)] * 2,
        ride(4, "2022-04-30", fare=16, location=9),
        ride(5, "2022-05-01", fare=32, location=9),
        ride(6, fare=64, location=None),
        ride(7, "2022-06-01", fare=128, location=5),
    ]
    data_dir = write_tables(
        tmp_path, trips=trips, zone_lookup=LOOKUP, zone_revisions=REVISIONS
    )
    assert_rows(
        zones.zone_revenue_as_of(spark, data_dir),
        [
            ("A", "North", 2, 3.0, 1),
            ("a", "North", 2, 8.0, 2),
            (None, None, 2, 80.0, 0),
            ("New", None, 1, 32.0, 1),
            (None, "Unknown", 1, 128.0, 1),
        ],
    )


def test_imputes_distance_from_route_then_zone_then_global_median(spark, tmp_path):
    known = [
        ride(1, distance=1),
        ride(2, distance=2),
        ride(4, distance=9, location=None),
    ]
    known += [ride(3, distance=7, dropoff_location_id=None)] * 2
    missing = [
        *[ride(5, distance=None)] * 2,
        ride(6, distance=0, dropoff_location_id=None),
        ride(7, distance=nan, location=None),
        ride(8, distance=-1, fare=0),
    ]
    assert_rows(
        quality.route_median_imputation(
            spark, write_tables(tmp_path, trips=known + missing)
        ),
        [*[(5, 10.0, 1.5, "route")] * 2, (6, 10.0, 4.5, "zone"), (7, 10.0, 7.0, "all")],
    )
    unimputed_df = quality.route_median_imputation(
        spark, write_tables(tmp_path, trips=missing[:1])
    )
    assert_rows(unimputed_df, [(5, 10.0, None, None)])


def test_flags_daily_demand_anomalies_beyond_four_deviations(spark, tmp_path):
    pickups = {date(2022, 1, 3) + timedelta(weeks=week): 5 for week in range(52)}
    pickups |= {
        date(2022, 1, day): count for day, count in {3: 0, 10: 1, 17: 9, 24: 10}.items()
    }
    pickups |= {date(2022, 1, 4): 4, date(2022, 12, 31): 5}
    trips = [
        ride(day.toordinal(), str(day)) for day in pickups for _ in range(pickups[day])
    ]
    trips += [ride(1, location=None)] * 9
    assert_rows(
        demand.demand_anomalies(spark, write_tables(tmp_path, trips=trips)),
        [
            (1, date(2022, 1, 3), 0, 5.0, 0.0, "drop"),
            (1, date(2022, 1, 24), 10, 5.0, 0.0, "surge"),
            (1, date(2022, 12, 31), 5, 0.0, 0.0, "surge"),
        ],
    )


def test_drift_is_measured_between_adjacent_months_only(spark, tmp_path):
    distances = {1: [1, 2, 2, 3], 2: [2, 4], 4: [9]}
    trips = [
        ride(10 * m + d, f"2022-0{m}-01", distance=d)
        for m in distances
        for d in distances[m]
    ]
    assert_rows(
        outliers.monthly_distribution_drift(spark, write_tables(tmp_path, trips=trips)),
        [
            ("trip_distance", date(2022, 2, 1), 2, 4, 0.5),
            ("fare_amount", date(2022, 2, 1), 2, 4, 0.0),
        ],
    )


def test_iqr_bounds_are_per_zone_and_inclusive(spark, tmp_path):
    trips = [ride(n, distance=miles) for n, miles in enumerate([1, 2, 3, 4, 7])]
    trips += [
        ride(10 + n, distance=d, location=None) for n, d in enumerate([1, 2, 3, 4, 7.5])
    ]
    trips += [
        ride(20 + n, fare=fare, location=404) for n, fare in enumerate([1, 2, 3, 4, 8])
    ]
    trips += [ride(25, distance=50, fare=9, location=404)]
    assert_rows(
        outliers.zone_iqr_outliers(spark, write_tables(tmp_path, trips=trips)),
        [
            (14, None, "trip_distance", 7.5, -1.0, 7.0),
            (24, 404, "fare_amount", 8.0, -1.0, 7.0),
            (25, 404, "trip_distance", 50.0, 2.0, 2.0),
        ],
    )


def test_quality_report_is_written_as_json(spark, tmp_path, output_dir):
    trips = [ride(1, fare=30), ride(2, seconds=0, fare=15), ride(3, fare=-5)]
    for input_trips in (trips[:1], trips):
        data_dir = write_tables(tmp_path, trips=input_trips)
        summarizing.sink_report_json(spark, data_dir, output_dir=output_dir)
    assert read_json_output(output_dir, "quality_report") == {
        "total_registros_raw": 3,
        "ingreso_total_limpio": 30.0,
        "registros_descartados": 2,
        "registros_descartados_por": "66.67%",
        "ingreso_bruto": 40.0,
        "ingreso_neto": 30.0,
        "impacto_ingresos": 25.0,
    }


def test_strict_casts_validate_only_their_target_columns(spark, tmp_path):
    # The malformed values are synthetic test data.
    timestamps = ["2022-01-01T10:00:00", "2022-02-30 10:00:00", " ", None]
    values = zip(timestamps, [" 07", "8", "N/A", None])
    records = [
        {
            "record_id": n,
            "export_id": 1,
            "pickup_datetime": time,
            "pickup_location_id": location,
        }
        for n, (time, location) in enumerate(values)
    ]
    data_dir = write_tables(tmp_path, text_trips=records)
    assert_rows(
        reading.cast_timestamp_strict(spark, data_dir).drop("dropoff_datetime"),
        [
            (0, to_datetime("2022-01-01 10:00"), False),
            (1, None, True),
            (2, None, False),
            (3, None, False),
        ],
    )
    assert_rows(
        reading.cast_join_keys(spark, data_dir),
        [(0, 7, False), (1, 8, False), (2, None, True), (3, None, False)],
    )
    with pytest.raises(Exception, match="Malformed pickup_datetime: 2022-02-30"):
        reading.cast_timestamp_strict(spark, data_dir, fail_on_malformed=True).collect()
    with pytest.raises(Exception, match="Malformed pickup_location_id: N/A"):
        cli.main(["cast_join_keys", data_dir, "--fail-on-malformed"])


def test_year_close_reports_stage_totals_and_overwrites_previous_run(
    spark, tmp_path, output_dir
):
    trips = [ride(n, f"2022-01-0{n}") for n in range(1, 7)]
    trips += [trips[0], ride(7, "2022-01-02"), ride(8, "2022-01-03", fare=-10)]
    trips += [ride(9, distance=nan)]
    change_log = [
        make_correction(1, "2022-06-01", "delete", ride(4)),
        make_correction(2, "2022-06-01", "upsert", ride(5, "2023-01-01")),
        make_correction(3, "2022-06-01", "upsert", ride(10, "2022-02-01")),
    ]
    closing.year_close_run(
        spark, write_tables(tmp_path, trips=[ride(99)]), output_dir=output_dir
    )
    data_dir = write_tables(tmp_path, trips=trips, trip_corrections=change_log)
    stage_totals_df = closing.year_close_run(spark, data_dir, output_dir=output_dir)

    january = [(10, 80.0), (9, 70.0), (7, 50.0), (6, 40.0), (4, 40.0), (3, 30.0)]
    expected = [
        (stage, date(2022, 1, 1), *totals)
        for stage, totals in zip(closing.STAGES, january)
    ]
    expected += [(stage, date(2022, 2, 1), 1, 10.0) for stage in closing.STAGES[2:]]
    assert stage_totals_df.count() == 72
    assert_rows(stage_totals_df.filter("trips > 0").drop("step"), expected)
    closed_df = spark.read.parquet(f"{output_dir}/closed_year")
    assert_rows(closed_df.select("trip_id"), [(1,), (2,), (6,), (10,)])


def test_release_generalizes_trips_to_finest_k_anonymous_level(
    spark, tmp_path, output_dir
):
    pickups = [
        *[
            ("2022-01-04 12:00", 404),
            ("2022-01-04 12:59:59", 404),
            ("2022-01-04 13:00", 404),
        ],
        *[("2022-01-05 01:00", 1), ("2022-01-05 23:00", 1)],
        *[("2022-01-06", 1), ("2022-01-06", 2)],
        *[("2022-01-05", 2), ("2022-01-31", 3)],
        *[("2022-01-07", None), ("2022-01-07", None), ("2022-02-01", 1)],
    ]
    trips = [
        ride(n, time, 600, 2.9, 1e9, location)
        for n, (time, location) in enumerate(pickups)
    ]
    data_dir = write_tables(tmp_path, trips=trips * 2)
    groups = [
        (1, to_datetime("2022-01-04 12:00"), 404, 4, None, "South"),
        (2, to_datetime("2022-01-05"), 1, 4, "North", "South"),
        (3, to_datetime("2022-01-06"), None, None, "North", "South"),
        (4, to_datetime("2022-01-01"), None, None, "North", "South"),
    ]
    result_df = release.public_trip_release(
        spark, data_dir, min_group=2, output_dir=output_dir
    )
    assert_rows(result_df, [(*group, 2, 500, 2) for group in groups] * 2)
    report = read_json_output(output_dir, "release_report/pickup_year=2022")
    assert report == {
        "level_1": 2,
        "level_2": 2,
        "level_3": 2,
        "level_4": 2,
        "withheld": 4,
    }


def test_release_fails_when_group_is_below_min_size(
    spark, tmp_path, output_dir, monkeypatch
):
    with_levels = release._with_levels
    data_dir = write_tables(tmp_path, trips=[ride(1)])
    monkeypatch.setattr(
        release, "_with_levels", lambda df, names, _: with_levels(df, names, 1)
    )
    with pytest.raises(RuntimeError, match="fewer than 5"):
        release.public_trip_release(spark, data_dir, output_dir=output_dir)
    assert not Path(output_dir, "public_trips").exists()
