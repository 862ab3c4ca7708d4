"""Tests for the persisted output and rerun behavior of batch jobs."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import input_file_name, month, raise_error

from fareline import CleaningRules
from fareline.plans import corrections, ingest, layers, zones
from fareline.sources.files import Folder
from fareline.sources.outputs import OutputFolder
from fareline.sources.schemas import (
    TRIP_VALUE_COLUMNS,
    TRIPS,
    WAREHOUSE_NAMES,
    SchemaError,
)
from fareline.sources.snapshots import SnapshotTable
from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tests.tables import (
    add_file,
    make_arrow_table,
    to_datetime,
    make_correction,
    make_monthly_row,
    ride,
    write_tables,
)


def list_parquet_files(*path_parts):
    return set(Path(*path_parts).rglob("*.parquet"))


def read_snapshot(spark, output_dir, table_name):
    return SnapshotTable(OutputFolder(spark, output_dir) / table_name).read()


def test_raw_extract_rerun_overwrites_only_target_year(spark, tmp_path, output_dir):
    data_dir = write_tables(
        tmp_path, trips=[ride(1, "2021-06-01"), ride(2, "2022-06-01")]
    )
    for year in (2021, 2022):
        layers.raw_year_extract(spark, data_dir, year=year, output_dir=output_dir)
    layers.raw_year_extract(
        spark, write_tables(tmp_path, trips=[ride(3)]), output_dir=output_dir
    )
    stored_df = spark.read.parquet(f"{output_dir}/raw").select("pickup_year", "trip_id")
    assert_rows(stored_df, [(2021, 1), (2022, 3)])


@pytest.mark.parametrize(
    ("job", "table", "trip_id"),
    [
        (layers.trusted_trips, "trusted", 3),
        (layers.refined_trips, "refined", 3),
        (layers.rejected_trips, "quarantine", 4),
    ],
)
def test_layer_is_overwritten_with_all_columns(
    spark, tmp_path, output_dir, job, table, trip_id
):
    for trips in ([ride(1), ride(2, seconds=0)], [ride(3), ride(4, fare=0)]):
        job(spark, write_tables(tmp_path, trips=trips), output_dir=output_dir)
    stored_df = spark.read.parquet(f"{output_dir}/{table}")
    assert set(TRIPS.names) <= set(stored_df.columns)
    assert_rows(stored_df.select("trip_id"), [(trip_id,)])


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (layers.trusted_trips, 2),
        (layers.refined_trips, 2),
        (layers.rejected_trips, 1),
        (layers.cleaned_layers, 3),
    ],
)
def test_layer_requires_only_trip_value_columns(spark, tmp_path, output_dir, job, rows):
    data_dir = write_tables(tmp_path)
    (file,) = list_parquet_files(data_dir, "trips.parquet")
    trips = make_arrow_table("trips", [ride(1), ride(1), ride(2, fare=0)]).select(
        TRIP_VALUE_COLUMNS
    )
    pq.write_table(trips.drop_columns("passenger_count"), file)
    with pytest.raises(SchemaError, match="lacks required columns: passenger_count"):
        job(spark, data_dir, output_dir=output_dir)
    assert not Path(output_dir).exists()
    pq.write_table(trips, file)
    assert len(collect_rows(job(spark, data_dir, output_dir=output_dir))) == rows


@pytest.mark.parametrize("failing", ["write", "move"])
def test_failed_rerun_preserves_existing_layers(
    spark, tmp_path, output_dir, monkeypatch, failing
):
    def run_job(*trips):
        layers.cleaned_layers(
            spark, write_tables(tmp_path, trips=trips), output_dir=output_dir
        )

    def fail_on_quarantine_move(folder, target):
        if "_drafts" in folder.path and "quarantine" in folder.path:
            raise OSError("stopped by the test")
        original_move(folder, target)

    run_job(ride(1), ride(2, fare=0))
    original_move = Folder.move_to
    error_col = raise_error("stopped by the test").cast("int")
    if failing == "write":
        monkeypatch.setattr(
            layers, "with_time_columns", lambda df: df.withColumn("x", error_col)
        )
    else:
        monkeypatch.setattr(Folder, "move_to", fail_on_quarantine_move)
    with pytest.raises(Exception, match="stopped by the test"):
        run_job(ride(3), ride(4, fare=0))
    for table, trip_id in {"trusted": 1, "refined": 1, "quarantine": 2}.items():
        assert_rows(
            spark.read.parquet(f"{output_dir}/{table}").select("trip_id"), [(trip_id,)]
        )


def test_restart_skips_completed_layers_and_overwrites_partial_ones(
    spark, tmp_path, output_dir
):
    data_dir = write_tables(tmp_path, trips=[ride(1), ride(2, fare=0)])
    output = OutputFolder(spark, output_dir)
    layers.LayerRun(output, data_dir).attempt(stop_after="raw")
    run_dir = Path(output_dir, "layer_run/pickup_year=2022")
    raw_files = list_parquet_files(run_dir, "raw")
    spark.range(99).write.parquet(f"{run_dir}/trusted")
    add_file(data_dir, "trips", [ride(3)])

    with pytest.raises(ValueError, match="other settings"):
        layers.LayerRun(output, data_dir, rules=CleaningRules(max_fare=5)).attempt()
    rerun = layers.LayerRun(output, data_dir)
    rerun.attempt()
    assert_rows(
        rerun.summary(),
        [("raw", 2, 10.0, 1), ("trusted", 1, 10.0, 2), ("refined", 1, 10.0, 2)],
    )
    assert raw_files and list_parquet_files(run_dir, "raw") == raw_files


def test_monthly_ingest_rerun_overwrites_only_target_month(spark, tmp_path, output_dir):
    december = make_monthly_row("2022-12", ride(1, "2022-12-05"))
    january = make_monthly_row("2023-01", ride(2))
    for rows in ([december, january, january], [january | {"fare_amount": 4.0}]):
        data_dir = write_tables(tmp_path, monthly_trips=rows)
        stored_df = ingest.monthly_file_ingest(spark, data_dir, output_dir=output_dir)
    result_df = stored_df.select("file_month", "fare_amount", "in_file_month")
    assert_rows(result_df, [("2022-12", 10.0, True), ("2023-01", 4.0, False)])


def test_monthly_ingest_accepts_either_column_alias_but_not_both(spark, tmp_path):
    def ingest_file(dir_name, table):
        (tmp_path / dir_name).mkdir()
        pq.write_table(table, tmp_path / dir_name / "monthly_trips.parquet")
        return collect_rows(ingest.monthly_file_ingest(spark, str(tmp_path / dir_name)))

    source = make_arrow_table("monthly_trips", [make_monthly_row("2022-01", ride(1))])
    expected = ingest_file("published", source)
    assert ingest_file("renamed", source.rename_columns(WAREHOUSE_NAMES)) == expected
    assert ingest_file("older", source.drop_columns("congestion_surcharge")) == expected
    with pytest.raises(SchemaError, match="both spellings"):
        ingest_file(
            "both", source.append_column("pickup_location_id", source["pulocationid"])
        )
    with pytest.raises(SchemaError, match="lacks required columns: fare_amount"):
        ingest_file("lacking", source.drop_columns("fare_amount"))


def test_monthly_ingest_validates_required_columns_per_file(spark, tmp_path):
    valid_row = make_monthly_row("2022-01", ride(1, passenger_count=None))
    data_dir = write_tables(tmp_path / "with space", monthly_trips=[valid_row])
    invalid_table = make_arrow_table(
        "monthly_trips", [make_monthly_row("2022-02", ride(2))]
    ).drop(["fare_amount"])
    pq.write_table(invalid_table, f"{data_dir}/monthly_trips.parquet/february.parquet")
    with pytest.raises(
        SchemaError, match="february.parquet lacks required columns: fare_amount"
    ):
        ingest.monthly_file_ingest(spark, data_dir)
    assert ingest.monthly_file_ingest(spark, data_dir, month="2022-01").count() == 1


def test_monthly_ingest_output_can_be_reingested(spark, tmp_path, output_dir):
    rows = [make_monthly_row("2022-01", ride(1, passenger_count=None))]
    data_dir = write_tables(tmp_path, monthly_trips=rows)
    expected = collect_rows(
        ingest.monthly_file_ingest(spark, data_dir, output_dir=output_dir)
    )
    (tmp_path / "monthly_trips.parquet").symlink_to(f"{output_dir}/monthly_trips")
    assert_rows(ingest.monthly_file_ingest(spark, str(tmp_path)), expected)


def test_backfill_clears_month_with_no_valid_rows(spark, tmp_path, output_dir):
    def backfill(*rows):
        data_dir = write_tables(tmp_path, monthly_trips=rows)
        ingest.monthly_file_backfill(spark, data_dir, output_dir=output_dir)

    january = make_monthly_row("2022-01", ride(1, passenger_count=None))
    february = make_monthly_row("2022-02", ride(2, "2022-02-02"))
    backfill(january, february)
    backfill(february | {"fare_amount": 0.0})
    stored_df = read_snapshot(spark, output_dir, "trusted_monthly_trips")
    result_df = stored_df.select("file_month", "pickup_location_id", "passenger_count")
    assert_rows(result_df, [("2022-01", 1, 1)])


def test_incremental_load_resumes_from_previous_run(spark, tmp_path, output_dir):
    job = ingest.incremental_trip_load
    data_dir = write_tables(tmp_path, trips=[ride(1), ride(1), ride(2, "2022-02-03")])
    job(spark, data_dir, output_dir=output_dir)
    january_dir = Path(
        output_dir, "valid_trips/pickup_year=2022/pickup_month=2022-01-01"
    )
    initial_files = list_parquet_files(january_dir)

    late_trip = ride(4, loaded_at=to_datetime("2022-03-09"))
    add_file(data_dir, "trips", [ride(3, "2022-02-20"), late_trip, late_trip])
    assert_matches_sql(job(spark, data_dir, output_dir=output_dir), job, data_dir)
    assert initial_files and initial_files < list_parquet_files(january_dir)


@pytest.mark.parametrize(
    ("redelivered", "january"), [(range(3), 10), (range(5, 15), 15)]
)
def test_redelivery_only_appends_new_trips(
    spark, tmp_path, output_dir, redelivered, january
):
    february_trips = [ride(100 + n, "2022-02-04") for n in range(10)]
    for trip_ids in (range(10), redelivered):
        data_dir = write_tables(tmp_path, trips=[*map(ride, trip_ids), *february_trips])
        daily_df = ingest.incremental_trip_load(spark, data_dir, output_dir=output_dir)
    expected = [(date(2022, 1, 4), january), (date(2022, 2, 4), 10)]
    assert_rows(daily_df.select("pickup_date", "trips"), expected)


def test_monthly_file_overwrites_only_its_history_partition(
    spark, tmp_path, output_dir
):
    def refresh_history():
        stored_df = ingest.unified_trip_history(spark, data_dir, output_dir=output_dir)
        return stored_df.select(
            "origin", month("pickup_month"), "trip_id", "congestion_surcharge"
        )

    month_end_trip = ride(1, "2022-01-31 23:59:59")
    trips = [
        month_end_trip,
        month_end_trip,
        ride(2, "2022-02-01"),
        ride(3, "2022-03-01"),
    ]
    data_dir = write_tables(
        tmp_path, trips=[*trips, ride(4) | {"pickup_datetime": None}]
    )
    assert_rows(refresh_history(), [("warehouse", n, n, None) for n in (1, 1, 2, 3)])
    january_files = list_parquet_files(
        output_dir, "trip_history/pickup_month=2022-01-01"
    )

    february = make_monthly_row(
        "2022-02", ride(5, "2022-02-28", congestion_surcharge=2.5)
    )
    add_file(
        data_dir,
        "monthly_trips",
        [february, make_monthly_row("2022-03", month_end_trip)],
    )
    expected = [
        ("warehouse", 1, 1, None),
        ("warehouse", 1, 1, None),
        ("file", 2, None, 2.5),
    ]
    assert_rows(refresh_history(), expected)
    files = list_parquet_files(output_dir)
    assert_rows(refresh_history(), expected)
    assert january_files and january_files < files == list_parquet_files(output_dir)


def test_large_history_partition_is_split_into_bounded_files(
    spark, tmp_path, output_dir, as_if_large
):
    num_trips = 1_000 + 100 * spark.sparkContext.defaultParallelism
    trips = [*map(ride, range(num_trips)), ride(0), ride(-1, "2019-07-01")]
    job = ingest.unified_trip_history
    data_dir = write_tables(tmp_path, trips=trips)
    history_df = job(spark, data_dir, output_dir=output_dir)
    assert_matches_sql(history_df, job, data_dir)
    assert (
        max(n for _, n in history_df.groupBy(input_file_name()).count().collect()) < 200
    )


def test_strict_validation_loads_only_fully_valid_exports(spark, tmp_path, output_dir):
    # The malformed values are synthetic test data.
    records = [
        {"record_id": 1, "export_id": 1, "pickup_datetime": "2022-01-01 10:00:00"},
        {"record_id": 2, "export_id": 1, "pickup_location_id": " 07"},
        {"record_id": 3, "export_id": 2, "pickup_location_id": "7"},
        {
            "record_id": 4,
            "export_id": 2,
            "dropoff_datetime": "noon",
            "pickup_location_id": "N/A",
        },
    ]
    data_dir = write_tables(tmp_path, text_trips=records)
    ingest.text_strict_validation(spark, data_dir, output_dir=output_dir)
    loaded_df = spark.read.parquet(f"{output_dir}/exported_trips")
    assert_rows(
        loaded_df.select("record_id", "pickup_datetime", "pickup_location_id"),
        [(1, to_datetime("2022-01-01 10:00"), None), (2, None, 7)],
    )
    assert_rows(
        spark.read.parquet(f"{output_dir}/malformed_values"),
        [(2, 4, "dropoff_datetime", "noon"), (2, 4, "pickup_location_id", "N/A")],
    )


def test_bad_csv_lines_are_quarantined(spark, awkward_city, output_dir):
    assert_rows(
        zones.zone_csv_load(spark, awkward_city, output_dir=output_dir),
        [
            (1, "North", "A again", None, 14),
            (2, "North", " B ", None, 12),
            (3, "South", 'Peñón, "Old" Dock', None, 13),
            (8, "back\\slash", '"', 'The "Yards" Gate', 22),
        ],
    )
    quarantine_df = spark.read.parquet(f"{output_dir}/bad_zone_lines")
    assert_rows(
        quarantine_df.dropna().select("line_no"),
        [(line_no,) for line_no in range(17, 22)],
    )


def test_corrections_merge_is_incremental_and_idempotent(spark, tmp_path, output_dir):
    def merge(trips, change_log):
        data_dir = write_tables(tmp_path, trips=trips, trip_corrections=change_log)
        merged_df = corrections.corrections_merge(
            spark, data_dir, output_dir=output_dir
        )
        return merged_df.select("trip_id", "fare_amount", "last_change_id")

    trips = [ride(1), ride(2, tip_amount=3.0), ride(3)]
    newer_changes = [
        make_correction(5, "2022-06-01", "delete", ride(1)),
        make_correction(6, "2022-06-01", "upsert", ride(2, fare=None)),
    ]
    older_changes = [
        make_correction(7 + n, "2022-05-01", "upsert", ride(n, fare=1))
        for n in (1, 2, 9)
    ]
    assert_rows(merge(trips, newer_changes), [(2, None, 6), (3, 10.0, None)])
    expected = [(2, None, 6), (3, 10.0, None), (4, 10.0, None), (9, 1.0, 16)]
    assert_rows(merge([*trips, ride(4)], older_changes), expected)
    files = list_parquet_files(output_dir)
    for change_log in (older_changes, newer_changes + older_changes):
        assert_rows(merge(trips, change_log), expected)
    assert list_parquet_files(output_dir) == files

    assert_rows(merge([ride(9, tip_amount=4.0)], []), expected)
    tips_df = read_snapshot(spark, output_dir, "corrected_trips").select(
        "trip_id", "tip_amount"
    )
    assert_rows(tips_df.dropna(), [(2, 3.0), (9, 4.0)])


def test_incremental_merge_rewrites_only_changed_load_months(
    spark, tmp_path, output_dir
):
    job = corrections.corrections_merge
    data_dir = write_tables(
        tmp_path, trips=[ride(n, f"2022-0{n}-05") for n in (1, 2, 3)]
    )
    job(spark, data_dir, output_dir=output_dir)
    initial_files = list_parquet_files(output_dir)

    add_file(data_dir, "trips", [ride(4, "2022-03-09")] * 2)
    add_file(
        data_dir,
        "trip_corrections",
        [make_correction(1, "2022-06-01", "upsert", ride(2))],
    )
    for _ in range(2):
        assert_matches_sql(job(spark, data_dir, output_dir=output_dir), job, data_dir)
        rewritten_dirs = {
            file.parent for file in list_parquet_files(output_dir) - initial_files
        }
        assert sorted(folder.name for folder in rewritten_dirs) == [
            "part=202202",
            "part=202203",
        ]


def test_merge_writes_one_file_per_month_partition(
    spark, small_city, output_dir, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    corrections.corrections_merge(spark, small_city, output_dir=output_dir)
    files = list_parquet_files(output_dir)
    assert len(files) == len({file.parent for file in files}) > 12


def test_restatement_reaggregates_only_affected_groups(
    spark, tmp_path, output_dir, monkeypatch
):
    def spy_aggregate(valid_df, changes):
        aggregated_ids.append(sorted(collect_rows(valid_df.select("trip_id"))))
        return aggregate(valid_df, changes)

    job = corrections.restated_zone_revenue
    aggregate = corrections._before_and_after
    aggregated_ids = []
    data_dir = write_tables(
        tmp_path, trips=[ride(n, location=n or None) for n in range(5)]
    )
    job(spark, data_dir, output_dir=output_dir)
    monkeypatch.setattr(corrections, "_before_and_after", spy_aggregate)
    add_file(
        data_dir,
        "trip_corrections",
        [make_correction(1, "2022-06-01", "upsert", ride(0, location=1))],
    )
    add_file(data_dir, "trips", [ride(9, location=4)])
    for _ in range(2):
        assert_matches_sql(job(spark, data_dir, output_dir=output_dir), job, data_dir)
    assert aggregated_ids == [[(0,), (1,), (4,), (9,)]]


def test_restatement_rewrites_only_changed_months(spark, tmp_path, output_dir):
    job = corrections.restated_zone_revenue
    table = "zone_revenue/pickup_year=2022"
    trips = [
        ride(1, fare=0.1),
        ride(2, fare=1e17),
        ride(3, "2022-02-01"),
        ride(4, "2022-03-01"),
    ]
    change_log = [
        make_correction(1, "2022-06-01", "delete", ride(2)),
        make_correction(
            2, "2022-06-01", "upsert", ride(3, "2022-04-01", location=None)
        ),
    ]
    data_dir = write_tables(tmp_path, trips=trips, trip_corrections=change_log)
    assert_matches_sql(job(spark, data_dir, output_dir=output_dir), job, data_dir)
    files = list_parquet_files(output_dir)
    assert_matches_sql(job(spark, data_dir, output_dir=output_dir), job, data_dir)
    assert list_parquet_files(output_dir) == files

    add_file(
        data_dir,
        "trip_corrections",
        [make_correction(3, "2022-07-01", "delete", ride(3))],
    )
    job(spark, data_dir, output_dir=output_dir)
    assert_rows(
        read_snapshot(spark, output_dir, table).select(
            "pickup_month", "trips", "revenue"
        ),
        [(date(2022, 1, 1), 1, 0.1), (date(2022, 3, 1), 1, 10.0)],
    )

    reloaded_dir = write_tables(tmp_path, trips=[ride(4, "2022-03-01", fare=25)])
    assert_matches_sql(
        job(spark, reloaded_dir, output_dir=output_dir), job, reloaded_dir
    )
