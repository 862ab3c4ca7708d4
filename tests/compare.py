"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from fareline.definitions import build_job_sql, with_shared_ctes

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in data_dir."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        # Parquet statistics exclude NaN, so tell DuckDB not to assume it is absent when pruning.
        connection.sql(
            f"FROM read_parquet('{files}', can_have_nan = true)"
        ).create_view(table.stem)
    return connection


def run_query(data_dir: str, sql: str):
    """Run SQL in DuckDB with the shared CTEs available and return a pandas DataFrame."""
    return connect(data_dir).sql(with_shared_ctes(sql)).df()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame's rows as plain tuples."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def assert_rows(
    actual: DataFrame | Iterable, expected: Iterable, ordered: bool = False
) -> None:
    """Assert that the rows match, including duplicates, with a 1e-9 tolerance for floats."""
    actual = (
        collect_rows(actual)
        if isinstance(actual, DataFrame)
        else [tuple(row) for row in actual]
    )
    expected = [tuple(row) for row in expected]
    if not ordered:
        actual.sort(key=_sort_key)
        expected.sort(key=_sort_key)
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    result: DataFrame, job, data_dir: str, ordered: bool = False
) -> None:
    """Assert that a job's result matches the schema and rows of its reference SQL."""
    assert_matches_query(result, build_job_sql(job), data_dir, ordered)


def assert_matches_query(
    result: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that the result matches the schema and rows of a DuckDB query."""
    expected = connect(data_dir).sql(sql)
    types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    expected_dtypes = list(zip(expected.columns, types, strict=True))
    assert result.dtypes == expected_dtypes, f"{result.dtypes} != {expected_dtypes}"
    assert_rows(result, expected.fetchall(), ordered)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, int | float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    non_floats = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    floats = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    return non_floats, [value is None for value in row], floats
