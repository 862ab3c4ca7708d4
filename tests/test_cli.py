"""Tests for the command-line interface."""

from datetime import date

import pytest

from fareline import cli
from fareline.jobs import get_all_jobs
from tests.compare import assert_rows
from tests.tables import ride, write_tables


def test_passes_options_to_job(spark, tmp_path, output_dir):
    trips = [ride(n, "2021-05-05", fare=10 + n, passenger_count=None) for n in range(3)]
    result_path = str(tmp_path / "result")
    options = [
        "--year",
        "2021",
        "--max-fare",
        "12",
        "--default-passengers",
        "4",
        "--save",
        result_path,
    ]
    data_dir = write_tables(tmp_path, trips=trips)
    cli.main(["trusted_trips", data_dir, "--output-dir", output_dir, *options])
    for path in (result_path, f"{output_dir}/trusted"):
        assert_rows(
            spark.read.parquet(path).select("trip_id", "passenger_count"),
            [(0, 4), (1, 4)],
        )


def test_parses_list_and_date_options():
    parse_args = cli.build_parser().parse_args
    sweep_args = parse_args(["iqr_multiplier_sweep", "in", "--multipliers", "1", "2.5"])
    assert sweep_args.multipliers == [1, 2.5]
    assert parse_args(
        ["zone_demand_forecast", "in", "--start", "2022-06-01"]
    ).start == date(2022, 6, 1)


def test_job_that_writes_tables_requires_output_dir(capsys):
    with pytest.raises(SystemExit):
        cli.main(["trusted_trips", "in"])
    assert "--output-dir" in capsys.readouterr().err


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser()
    for name in get_all_jobs():
        assert name in parser.format_help()
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name, "--help"])
        assert exc_info.value.code == 0 and "data_dir" in capsys.readouterr().out
