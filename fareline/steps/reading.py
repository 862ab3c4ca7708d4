"""Steps that read, filter and cast the input data."""

from pyspark.sql import DataFrame, SparkSession

from fareline.operators import exports
from fareline.operators.sampling import limit_by_trip_id
from fareline.plans.inputs import read_raw
from fareline.rules import DEFAULT_YEAR
from fareline.sources.monthly import read_monthly_trips
from fareline.sources.schemas import WAREHOUSE_NAMES
from fareline.sources.tables import read_text_trips
from fareline.sources.warehouse import read_catalog_trips, register_trips


def scan_table(
    spark: SparkSession, data_dir: str, *, table: str | None = None
) -> DataFrame:
    """Read all trips from a catalog table (by default that of ``data_dir``), with NaN as null."""
    return read_catalog_trips(spark, table or register_trips(spark, data_dir))


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published monthly files with their source column names and NaN as null."""
    published_names = {
        warehouse_name: source_name
        for source_name, warehouse_name in WAREHOUSE_NAMES.items()
    }
    return read_monthly_trips(spark, data_dir).withColumnsRenamed(published_names)


def rename_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published monthly files with the warehouse column names."""
    return read_monthly_trips(spark, data_dir)


def filter_pickup_year(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the raw trips: all rows with a pickup in ``year``."""
    return read_raw(spark, data_dir, year)


def limit_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    row_cap: int = 10_000,
) -> DataFrame:
    """Return the raw rows that a trial run with ``row_cap`` processes, keeping all columns."""
    return limit_by_trip_id(read_raw(spark, data_dir, year), row_cap)


def preview_rows(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR, rows: int = 10
) -> DataFrame:
    """Return the first ``rows`` raw trips, ordered by trip ID."""
    return read_raw(spark, data_dir, year).orderBy("trip_id").limit(rows)


def cast_timestamp_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the fleet export timestamps, setting malformed values to null."""
    typed_df = exports.cast_records_lenient(read_text_trips(spark, data_dir))
    return typed_df.select("record_id", *exports.TIME_COLUMNS)


def cast_numeric_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the fleet export distances and fares, setting malformed values to null."""
    typed_df = exports.cast_records_lenient(read_text_trips(spark, data_dir))
    return typed_df.select("record_id", "trip_distance", "fare_amount")


def cast_timestamp_strict(
    spark: SparkSession, data_dir: str, *, fail_on_malformed: bool = False
) -> DataFrame:
    """Cast the fleet export timestamps and flag malformed records, optionally failing the job."""
    records_df = read_text_trips(spark, data_dir)
    return exports.validate_records(records_df, exports.TIME_COLUMNS, fail_on_malformed)


def cast_join_keys(
    spark: SparkSession, data_dir: str, *, fail_on_malformed: bool = False
) -> DataFrame:
    """Cast the fleet export pickup IDs and flag malformed records, optionally failing the job."""
    records_df = read_text_trips(spark, data_dir)
    return exports.validate_records(records_df, [exports.KEY_COLUMN], fail_on_malformed)
