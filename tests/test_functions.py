"""Tests for column expressions against hand-computed values. Malformed inputs are synthetic."""

from datetime import date
from math import nan

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from fareline import CleaningRules
from fareline.functions import casts, clock, figures, trip
from tests.compare import collect_rows
from tests.tables import to_datetime, ride, make_trips_df


def assert_expression_results(spark, expression, cases, data_type="string"):
    df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
    results = [
        result for (result,) in collect_rows(df.select(expression(col("value"))))
    ]
    assert dict(zip(cases, results, strict=True)) == cases


def test_time_band_boundaries(spark):
    cases = {None: "Madrugada", 0: "Madrugada", 5: "Madrugada"}
    cases |= {6: "Mañana (Pico)", 9: "Mañana (Pico)"}
    cases |= {10: "Mediodía (Valle)", 15: "Mediodía (Valle)"}
    cases |= {
        16: "Tarde (Pico)",
        19: "Tarde (Pico)",
        20: "Noche (Valle)",
        23: "Noche (Valle)",
    }
    assert_expression_results(spark, clock.time_band, cases, "int")


def test_weekday_name_returns_full_name(spark):
    assert_expression_results(
        spark, clock.weekday_name, {0: "Monday", 6: "Sunday", None: None}, "int"
    )


def test_december_month_bounds_roll_over_to_next_year():
    assert clock.month_bounds("2022-12") == (date(2022, 12, 1), date(2023, 1, 1))


def test_timestamps_in_dst_gap_are_not_shifted(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    trips_df = make_trips_df(spark, [ride(1, "2022-03-13 02:30:00", seconds=2400.5)])
    result_df = trips_df.select(
        trip.duration_seconds(), clock.hour_start(col("pickup_datetime"))
    )
    assert collect_rows(result_df) == [(2400.5, to_datetime("2022-03-13 02:00:00"))]


def test_to_time_accepts_only_supported_timestamp_format(spark):
    valid_cases = {
        " 2022-01-02 03:04:05 ": to_datetime("2022-01-02 03:04:05"),
        "2024-02-29T23:59:59.25": to_datetime("2024-02-29 23:59:59.250"),
    }
    invalid_inputs = [
        "2022",
        "2022-01-02",
        "2022-02-29 00:00:00",
        "2022-01-02 23:59:60",
        "junk",
        "",
        None,
    ]
    invalid_inputs += [
        "2022-01-02 03:04:05Z",
        "2022-01-02 03:04:05.1234567",
        "0000-01-01 00:00:00",
    ]
    assert_expression_results(
        spark, casts.to_time, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_to_number_accepts_only_finite_ascii_decimals(spark):
    valid_cases = {"1.5": 1.5, " -.5 ": -0.5, "+7.": 7.0, "0012E-1": 1.2}
    invalid_inputs = [
        "abc",
        "NaN",
        "inf",
        "1e999",
        "1d",
        "0x10",
        "12,50",
        "７.５",
        ".",
        "1\n",
        None,
    ]
    assert_expression_results(
        spark, casts.to_number, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_to_integer_accepts_only_int64_values(spark):
    valid_cases = {"+012": 12, str(-(2**63)): -(2**63), "0" * 30 + "7": 7}
    assert_expression_results(
        spark,
        casts.to_integer,
        valid_cases | dict.fromkeys([str(2**63), "4.0", "1e2", "1 2", ""]),
    )


def test_cast_strict_allows_missing_and_rejects_malformed_values(spark):
    def cast_strict_integer(_):
        return casts.cast_strict("value", casts.to_integer)

    assert_expression_results(
        spark, cast_strict_integer, {"12": 12, " ": None, None: None}
    )
    with pytest.raises(PySparkException, match="Malformed value: x"):
        spark.createDataFrame([("x",)], "value string").select(
            cast_strict_integer(None)
        ).collect()


def test_converts_nan_to_null(spark):
    assert_expression_results(
        spark, casts.nan_to_null, {nan: None, 0.0: 0.0, None: None}, "double"
    )


def test_percent_and_dollar_formatting_matches_python(spark):
    values = [0.125, 2.675, 12.345, 1234.565, -5.0, 0.0, 1e12]
    assert_expression_results(
        spark,
        figures.percent_text,
        {v: f"{v:.2f}%" for v in values} | {None: None},
        "double",
    )
    assert_expression_results(
        spark, figures.dollar_text, {v: f"${v:,.2f}" for v in values}, "double"
    )


def test_hard_caps_are_exclusive(spark):
    trips = [
        ride(1, distance=99.99, fare=499.99),
        ride(2, distance=100),
        ride(3, fare=500),
    ]
    valid_df = make_trips_df(spark, trips).filter(trip.is_under_caps())
    assert collect_rows(valid_df.select("trip_id")) == [(1,)]


def test_rejects_negative_iqr_multiplier():
    with pytest.raises(ValueError, match="iqr_multiplier"):
        CleaningRules(iqr_multiplier=-1)
