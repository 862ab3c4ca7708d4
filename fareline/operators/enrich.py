"""Enrich trips with the zone, time and ratio columns used by the pipeline layers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, hour, weekday

from fareline.functions import clock, trip
from fareline.operators.joins import broadcast_if_small

# Reports group by name rather than id, since several location ids can map to one zone.
ZONE_KEY = ("zone", "borough")


def with_pickup_zone(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the lookup's columns for ``pickup_location_id``; null if the id is null or unlisted."""
    return df.join(
        broadcast_if_small(zones),
        col("pickup_location_id") == col("locationid"),
        "left",
    )


def filter_to_named_zones(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Apply ``with_pickup_zone`` and keep only rows with a non-null zone and borough."""
    return with_pickup_zone(df, zones).dropna(subset=list(ZONE_KEY))


def with_time_columns(trips: DataFrame) -> DataFrame:
    """Add the pickup's hour, weekday and time band, and the duration in minutes and in hours."""
    return trips.withColumns(
        {
            "hour": hour("pickup_datetime"),
            "day_of_week": clock.weekday_name(weekday("pickup_datetime")),
            "trip_duration": trip.minutes(),
        }
    ).withColumns(
        {
            "trip_duration_hr": col("trip_duration") / 60,
            "franja_horaria": clock.time_band(col("hour")),
        }
    )


def with_ratios(trips: DataFrame) -> DataFrame:
    """Add fare per mile, fare per minute and speed."""
    return trips.withColumns(
        {
            "fare_per_mile": trip.fare_per_mile(),
            "fare_per_min": trip.fare_per_minute(),
            "speed_mph": trip.speed_mph(),
        }
    )
