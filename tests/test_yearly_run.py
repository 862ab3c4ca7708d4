"""End-to-end tests of the yearly run on 18 trips with hand-verifiable results."""

import json
import logging
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import lit

from fareline import cli
from fareline.plans.yearly_run import batch_run_summary, execution_report_json, run_year
from fareline.sources.schemas import SchemaError
from fareline.sources.tables import read_trips, read_zones
from tests.compare import assert_rows
from tests.tables import ride, write_tables

TRIPS = [
    ride(1, "2022-01-03 06:00:00", 600, 2, 10, 1),
    ride(2, "2022-01-03 09:59:59", 1200, 4, 12, 1, passenger_count=None),
    ride(3, "2022-01-03 10:00:00", 600, 2, 8, 2),
    ride(4, "2022-01-03 15:59:59", 900, 3, 12, 3, passenger_count=0),
    ride(5, "2022-01-03 16:00:00", 600, 1, 9, 4),
    ride(6, "2022-01-03 19:59:59", 60, 1, 8, 4),
    ride(7, "2022-01-03 20:00:00", 600, 2, 10, 5),
    ride(8, "2022-01-03 23:59:59", 600, 3, 11, 6),
    ride(9, "2022-01-04 05:59:59", 630, 3, 12, 99),
    ride(10, seconds=1800, distance=50),
    ride(11, fare=90),
    ride(12, seconds=0),
    ride(13, seconds=-60),
    ride(14, seconds=None),
    ride(15, distance=0),
    ride(16, fare=-10),
    ride(17, fare=None),
    ride(18, "2021-12-31 23:59:59"),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("by-hand"), trips=TRIPS)


def read_json_output(output_dir, name):
    (file,) = Path(output_dir, name).glob("*.json")
    return json.loads(file.read_text())


def test_run_writes_all_reports(spark, data_dir, output_dir, caplog):
    with caplog.at_level(logging.INFO, logger="fareline"):
        summary = batch_run_summary(spark, data_dir, output_dir=output_dir)

    message = "Consulta ejecutada correctamente. Total registros: 17"
    quality_impact = (8, "47.06%", 222.0, 92.0, 100 * 130 / 222)
    assert_rows(summary, [(message, 17, 9, *quality_impact, 17 / 3, 2.5 / 3, 10.0)])
    assert "Rows rejected by time_order: 3" in caplog.messages
    assert "Rows rejected by not_positive: 3" in caplog.messages
    (run_dir,) = Path(output_dir).glob("runs/2022-*")
    assert_rows(
        spark.read.parquet(f"{run_dir}/demand_summary"),
        [
            ("Monday", "Mañana (Pico)", 2, 15.0, 11.0),
            ("Monday", "Mediodía (Valle)", 2, 12.5, 10.0),
            ("Monday", "Noche (Valle)", 2, 10.0, 10.5),
            ("Monday", "Tarde (Pico)", 2, 5.5, 8.5),
            ("Tuesday", "Madrugada", 1, 10.5, 12.0),
        ],
        ordered=True,
    )
    zone_a, zone_b, zone_c = [
        ("A", "North", 2, 4.0, 0.8, 12.0, 2.5, 1.5),
        ("B", "North", 2, 4.0, 0.8, 12.0, 2.5, 1.5),
        ("C", "South", 1, 9.0, 0.9, 6.0, 1.0, 3.0),
    ]
    assert_rows(
        spark.read.parquet(f"{run_dir}/zone_kpis"),
        [zone_a, zone_b, zone_c],
        ordered=True,
    )
    assert_rows(
        spark.read.parquet(f"{run_dir}/top_zones"),
        [zone_c, zone_a, zone_b],
        ordered=True,
    )

    run_summary = read_json_output(run_dir, "run_summary")
    assert run_summary["data_quality_impact"]["ingreso_total_limpio"] == 92
    assert run_summary["data_report"] == read_json_output(
        output_dir, "execution_report"
    )


def test_execution_report_overwrites_previous_and_preserves_nulls(
    spark, data_dir, output_dir
):
    report = execution_report_json(spark, data_dir, output_dir=output_dir).first()
    assert (report.total_procesados, report.descartados, report.corregidos) == (
        17,
        8,
        92,
    )
    assert datetime.fromisoformat(report.fecha_ejecucion) <= datetime.now()
    durations = [report.extract_seconds, report.transform_seconds, report.load_seconds]
    assert all(
        0 <= seconds == round(seconds, 2) <= report.total_seconds
        for seconds in durations
    )

    execution_report_json(spark, data_dir, year=1999, output_dir=output_dir)
    saved_report = read_json_output(output_dir, "execution_report")
    assert list(saved_report) == ["fecha_ejecucion", "registros", "tiempos", "KPIs"]
    assert saved_report["registros"]["total_procesados"] == 0
    assert saved_report["registros"]["Impacto_ingresos_limpieza"] is None
    assert list(saved_report["KPIs"].values()) == [None] * 3
    assert len(list(Path(output_dir).glob("runs/*/run_summary"))) == 2


def test_run_reads_catalog_table_and_csv_lookup(spark, data_dir, tmp_path):
    read_trips(spark, data_dir).write.saveAsTable(
        "warehouse_trips", path=str(tmp_path / "table")
    )
    zones_csv = tmp_path / "zones.csv"
    zones_csv.write_text(
        '"LocationID","Borough","Zone","service_zone"\n1,"North","A","Core"\n'
    )
    summary = batch_run_summary(
        spark, "unused", table="warehouse_trips", zones_csv=str(zones_csv)
    ).first()
    spark.sql("DROP TABLE warehouse_trips")
    assert (summary.dataframe_count, summary.ingreso_promedio_por_milla) == (17, 4.0)


def test_batch_run_summary_rejects_row_cap(data_dir, output_dir):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "batch_run_summary",
                data_dir,
                "--output-dir",
                output_dir,
                "--row-cap",
                "3",
            ]
        )


@pytest.mark.parametrize(
    ("job", "rows"), [("raw_year_extract", 17), ("batch_run_summary", 1)]
)
def test_jdbc_options_are_passed_to_reader(
    spark, data_dir, tmp_path, monkeypatch, job, rows
):
    trips, options = read_trips(spark, data_dir), {}
    monkeypatch.setattr(
        DataFrameReader, "options", lambda self, **kw: options.update(kw) or self
    )
    monkeypatch.setattr(DataFrameReader, "load", lambda _: trips)
    # The JDBC URL and user are dummy values.
    args = "--jdbc-url jdbc:example --table taxi.rides --jdbc-connections 4"
    args += " --jdbc-options user=a=b"
    result_path = str(tmp_path / "result")
    cli.main(
        [
            job,
            data_dir,
            *args.split(),
            "--output-dir",
            str(tmp_path),
            "--save",
            result_path,
        ]
    )
    expected = {
        "url": "jdbc:example",
        "dbtable": "taxi.rides",
        "numPartitions": "4",
        "user": "a=b",
    }
    assert (
        expected.items() <= options.items()
        and spark.read.parquet(result_path).count() == rows
    )


def test_refunds_can_make_revenue_impact_negative(spark, tmp_path):
    data_dir = write_tables(tmp_path, trips=[ride(1, fare=10), ride(2, fare=-5)])
    assert batch_run_summary(spark, data_dir).first().impacto_ingresos == -100


def test_missing_columns_raise_schema_error_before_writing(spark, data_dir, output_dir):
    trips = read_trips(spark, data_dir).drop("fare_amount", "passenger_count")
    with pytest.raises(SchemaError, match="passenger_count, fare_amount"):
        run_year(trips, read_zones(spark, data_dir), output_dir)
    assert not Path(output_dir).exists()


def test_stage_failure_propagates_original_exception(spark, data_dir, output_dir):
    trips = read_trips(spark, data_dir).withColumn("pickup_location_id", lit("depot"))
    with pytest.raises(
        Exception, match="Malformed pickup_location_id: depot"
    ) as exc_info:
        run_year(trips, read_zones(spark, data_dir), output_dir)
    assert exc_info.value.__notes__ == ["The run failed in its extract stage"]
    assert not list(Path(output_dir).rglob("*.json"))
