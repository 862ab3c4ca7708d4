"""Steps that select each derived column of the raw trips alongside its source columns."""

from pyspark.sql import DataFrame, SparkSession

from fareline.operators.enrich import with_pickup_zone, with_ratios, with_time_columns
from fareline.plans.inputs import read_raw
from fareline.rules import DEFAULT_YEAR
from fareline.sources.schemas import ZONE_LOOKUP
from fareline.sources.tables import read_zones


def _select_derived_columns(
    spark: SparkSession, data_dir: str, year: int, *columns: str
) -> DataFrame:
    derived_df = with_ratios(with_time_columns(read_raw(spark, data_dir, year)))
    return derived_df.select("trip_id", *columns)


def join_pickup_zone(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Left join trips to the zone lookup on pickup location; unmatched trips get nulls."""
    enriched_df = with_pickup_zone(
        read_raw(spark, data_dir, year), read_zones(spark, data_dir)
    )
    return enriched_df.select("trip_id", "pickup_location_id", *ZONE_LOOKUP.names)


def pickup_hour(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return each trip's pickup hour (0 to 23)."""
    return _select_derived_columns(spark, data_dir, year, "pickup_datetime", "hour")


def pickup_weekday(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the English name of each trip's pickup weekday."""
    return _select_derived_columns(
        spark, data_dir, year, "pickup_datetime", "day_of_week"
    )


def time_band(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return each trip's pickup time band."""
    return _select_derived_columns(spark, data_dir, year, "hour", "franja_horaria")


def trip_duration(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return each trip's duration in minutes and hours; negative if dropoff precedes pickup."""
    time_columns = ("pickup_datetime", "dropoff_datetime")
    return _select_derived_columns(
        spark, data_dir, year, *time_columns, "trip_duration", "trip_duration_hr"
    )


def fare_per_mile(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return each trip's fare in dollars per mile, or null if the distance is zero."""
    return _select_derived_columns(
        spark, data_dir, year, "fare_amount", "trip_distance", "fare_per_mile"
    )


def fare_per_min(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return each trip's fare in dollars per minute, or null if the duration is zero."""
    return _select_derived_columns(
        spark, data_dir, year, "fare_amount", "trip_duration", "fare_per_min"
    )


def speed_mph(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return each trip's speed in miles per hour, or null if the duration is zero."""
    return _select_derived_columns(
        spark, data_dir, year, "trip_distance", "trip_duration_hr", "speed_mph"
    )
