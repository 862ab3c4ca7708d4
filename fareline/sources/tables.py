"""Readers for the input tables. Each is ``<data_dir>/<name>.parquet``, a file or a folder."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from fareline.functions import clock
from fareline.sources import schemas
from fareline.sources.files import Folder

ZONE_NAME_COLUMNS = ("borough", "zone", "service_zone")

# Placeholder values that the zone lookup uses for missing names.
MISSING_NAME_PLACEHOLDERS = ("", "N/A")


def get_table_location(spark: SparkSession, data_dir: str, name: str) -> Folder:
    """Return the location of an input table."""
    return Folder(spark, data_dir) / f"{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, required: Iterable[str] = ()
) -> DataFrame:
    """Read an input table as stored and validate that it has the required columns."""
    df = spark.read.parquet(get_table_location(spark, data_dir, name).path)
    return schemas.require_columns(df, required, name)


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all trips, conformed to the warehouse schema."""
    return schemas.conform_trips(read_table(spark, data_dir, "trips"))


def filter_by_period(trips: DataFrame, start: date, end: date) -> DataFrame:
    """Return the trips picked up from ``start`` (inclusive) to ``end`` (exclusive).

    Spark's Parquet reader cannot push down filters on ``TIMESTAMP_NTZ``. Partition multi-year
    tables by ``pickup_year``, as the stored layers are, so partition pruning skips other years.
    """
    if "pickup_year" in trips.columns:
        last_year = (end - timedelta(days=1)).year
        trips = trips.filter(col("pickup_year").between(start.year, last_year)).drop(
            "pickup_year"
        )
    return trips.filter(clock.in_period(col("pickup_datetime"), start, end))


def filter_by_year(trips: DataFrame, year: int) -> DataFrame:
    """Return the trips picked up in a calendar year."""
    return filter_by_period(trips, date(year, 1, 1), date(year + 1, 1, 1))


def filter_by_month(trips: DataFrame, month: str) -> DataFrame:
    """Return the trips picked up in a month given as ``YYYY-MM``."""
    return filter_by_period(trips, *clock.month_bounds(month))


def read_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change log of trip corrections."""
    required = (
        "change_id",
        "trip_id",
        "changed_at",
        "change_type",
        *schemas.TRIP_VALUE_COLUMNS,
    )
    return schemas.replace_nan_with_null(
        read_table(spark, data_dir, "trip_corrections", required)
    )


def read_text_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fleet exports, with all trip values as unparsed strings."""
    return read_table(spark, data_dir, "text_trips", schemas.TEXT_TRIPS.names)


def replace_placeholders_with_null(zones: DataFrame) -> DataFrame:
    """Replace placeholders for missing zone names with null, leaving real names unchanged."""
    return zones.withColumns(
        {
            name: when(~col(name).isin(*MISSING_NAME_PLACEHOLDERS), col(name))
            for name in ZONE_NAME_COLUMNS
        }
    )


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone lookup, which has one row per ``locationid``."""
    columns = schemas.ZONE_LOOKUP.names
    return replace_placeholders_with_null(
        read_table(spark, data_dir, "zone_lookup", columns).select(columns)
    )


def read_zone_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the effective-dated changes to the zone lookup."""
    columns = schemas.ZONE_REVISIONS.names
    return replace_placeholders_with_null(
        read_table(spark, data_dir, "zone_revisions", columns)
    )
