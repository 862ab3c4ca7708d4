"""Test ingestion and end-to-end runs on monthly files with schema drift."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fareline import cli
from fareline.plans.ingest import monthly_file_ingest
from fareline.plans.monthly_run import published_file_run
from fareline.sources.monthly import parse_month_from_path
from fareline.sources.schemas import MONTHLY_TRIPS, WAREHOUSE_NAMES, SchemaError
from fareline.steps.reading import rename_aliases, scan_parquet
from fareline.streaming.trusted import stream_trusted_trips
from tests.compare import assert_rows
from tests.tables import make_arrow_table, make_monthly_row, ride, write_tables


def publish(directory, month, trips=None, without=(), names=None, **columns):
    """Write a monthly file without ``file_month``. Extra keywords replace or add columns."""
    rows = [make_monthly_row(month, trip) for trip in trips or [ride(1, f"{month}-05")]]
    table = make_arrow_table("monthly_trips", rows).drop_columns(
        ["file_month", *without]
    )
    table = pa.table(dict(zip(table.column_names, table.columns)) | columns)
    table = table.rename_columns(names or {})
    pq.write_table(table, f"{directory}/trips_{month}.parquet")
    return f"{directory}/trips_{month}.parquet"


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(tmp_path, trips=[ride(1)])


@pytest.fixture
def files(data_dir):
    return f"{data_dir}/monthly_trips.parquet"


@pytest.mark.parametrize(
    ("path", "month"),
    [
        ("s3a://taxi/2021-01/yellow_2022-12.parquet", "2022-12"),
        (
            "/trips_2022-12.parquet/part-00000-aaaaaaaa-2019-11ef-8a0b.snappy.parquet",
            "2022-12",
        ),
        ("/trips/file_month=2023-01/part-0.parquet", "2023-01"),
        ("/downloads/2024-05/trips.parquet", None),
        ("/trips_2022-13.parquet", None),
        ("/trips_2022-12-01.parquet", None),
    ],
)
def test_parse_month_from_path(path, month):
    assert parse_month_from_path(path) == month


def test_files_with_schema_drift_are_read_as_one_table(spark, data_dir, files):
    publish(
        files,
        "2022-10",
        without=["congestion_surcharge"],
        vendorid=pa.array([3], pa.int32()),
    )
    publish(
        files, "2022-11", names={"pulocationid": "PULocationID"}, passenger_count=[2.0]
    )
    publish(
        files,
        "2022-12",
        names=WAREHOUSE_NAMES,
        congestion_surcharge=[2.5],
        airport_fee=[1.25],
    )
    columns = "file_month vendor_id passenger_count pickup_location_id congestion_surcharge".split()
    expected = [
        ("2022-10", 3, 1, 1, None),
        ("2022-11", 1, 2, 1, None),
        ("2022-12", 1, 1, 1, 2.5),
    ]
    assert_rows(monthly_file_ingest(spark, data_dir).select(columns), expected)
    assert_rows(
        monthly_file_ingest(spark, data_dir, month="2022-11").select(columns),
        expected[1:2],
    )
    assert_rows(rename_aliases(spark, data_dir).select(columns), expected)
    declared_dtypes = [
        (field.name, field.dataType.simpleString()) for field in MONTHLY_TRIPS
    ]
    assert scan_parquet(spark, data_dir).dtypes == [
        *declared_dtypes,
        ("airport_fee", "double"),
    ]


def test_scan_error_names_file_with_missing_columns(spark, data_dir, files):
    publish(files, "2022-12", without=["fare_amount"])
    with pytest.raises(
        Exception, match="2022-12.parquet lacks required columns: fare_amount"
    ):
        scan_parquet(spark, data_dir).filter("fare_amount > 0").collect()


def test_stream_fails_on_missing_columns_until_file_is_fixed(
    spark, data_dir, files, output_dir
):
    def run_stream():
        return stream_trusted_trips(spark, data_dir, output_dir=output_dir).select(
            "file_month"
        )

    publish(files, "2023-01")
    assert_rows(run_stream(), [("2023-01",)])
    publish(files, "2023-02", without=["fare_amount"])
    for _ in range(2):
        with pytest.raises(
            StreamingQueryException, match="2023-02.parquet lacks .*: fare_amount"
        ):
            run_stream()
    publish(files, "2023-02", pulocationid=pa.array([1], pa.int32()))
    assert_rows(run_stream(), [("2023-01",), ("2023-02",)])


def test_each_file_runs_independently_and_overwrites_only_its_month(
    spark, data_dir, output_dir
):
    def read_report(month):
        (file,) = Path(output_dir, "monthly_runs", month, "execution_report").glob(
            "*.json"
        )
        return json.loads(file.read_text())

    december_trips = [ride(n, "2022-12-05", location=1 + n % 2) for n in range(4)]
    publish(
        data_dir,
        "2022-12",
        [*december_trips, ride(4, "2022-12-05", distance=40), ride(5)],
    )
    january_path = publish(
        data_dir, "2023-01", [ride(1, "2023-01-05", distance=40, fare=80)]
    )
    assert_rows(
        published_file_run(spark, data_dir, output_dir=output_dir),
        [
            ("2022-12", "A", "North", 2, 5.0, 1.0, 12.0, 1.5, 1.5),
            ("2022-12", "B", "North", 2, 5.0, 1.0, 12.0, 1.5, 1.5),
            ("2023-01", "A", "North", 1, 2.0, 8.0, 240.0, 1.0, 1.0),
        ],
    )
    report = read_report("2022-12")
    assert (
        report["registros"]["total_procesados"],
        report["registros"]["descartados"],
    ) == (5, 1)

    publish(data_dir, "2023-01", [ride(1, "2023-01-05", fare=0)] * 2)
    cli.main(
        [
            "published_file_run",
            data_dir,
            "--output-dir",
            output_dir,
            "--files",
            january_path,
        ]
    )
    assert (
        read_report("2022-12") == report
        and read_report("2023-01")["registros"]["descartados"] == 2
    )
    for table in ("demand_summary", "zone_kpis", "top_zones"):
        assert spark.read.parquet(
            f"{output_dir}/monthly_runs/2023-01/{table}"
        ).isEmpty()


def test_all_files_are_validated_before_writing_output(spark, data_dir, output_dir):
    valid_path = publish(data_dir, "2022-12")
    publish(data_dir, "2023-01", without=["trip_distance", "pulocationid"])
    with pytest.raises(
        SchemaError, match="2023-01.parquet .*: trip_distance, pickup_location_id"
    ):
        published_file_run(spark, data_dir, output_dir=output_dir)
    with pytest.raises(ValueError, match="month of its own"):
        published_file_run(
            spark, data_dir, files=[valid_path, valid_path], output_dir=output_dir
        )
    assert not Path(output_dir).exists()
