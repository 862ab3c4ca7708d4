"""Jobs that analyse the required fleet size and where cabs sit idle."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    hour,
    inline,
    lit,
    struct,
    try_divide,
)

from fareline.operators import timelines
from fareline.operators.chains import build_cab_chains
from fareline.plans.inputs import read_valid
from fareline.rules import DEFAULT_YEAR


def concurrent_trips_peak(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute each day's peak concurrent trip count, peak start time and occupied hours."""
    return timelines.compute_daily_occupancy(read_valid(spark, data_dir, year), year)


def zone_net_flow(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute dropoffs minus pickups by location and hour of day (cab surplus or shortage)."""
    events = [
        struct(
            col(f"{event_type}_location_id").alias("location_id"),
            hour(f"{event_type}_datetime").alias("hour"),
            lit(event_type == "pickup").alias("is_pickup"),
        )
        for event_type in ("pickup", "dropoff")
    ]
    cumulative_window = Window.partitionBy("location_id").orderBy("hour")
    return (
        read_valid(spark, data_dir, year)
        .select(inline(array(*events)))
        .filter(col("location_id").isNotNull())
        .groupBy("location_id", "hour")
        .agg(
            count_if("is_pickup").alias("pickups"),
            count_if(~col("is_pickup")).alias("dropoffs"),
        )
        .withColumn("net_inflow", col("dropoffs") - col("pickups"))
        .withColumn("running_net", F.sum("net_inflow").over(cumulative_window))
    )


def dropoff_to_next_pickup(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Find the next pickup at each valid trip's dropoff location, a lower bound on idle time."""
    return timelines.find_next_pickups(read_valid(spark, data_dir, year))


def trailing_zone_activity(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute the pickup count and mean fare at each valid trip's location in the prior hour."""
    return timelines.compute_trailing_activity(
        read_valid(spark, data_dir, year), minutes=60
    ).select(
        "trip_id",
        "pickup_location_id",
        col("trips").alias("trips_last_hour"),
        try_divide("revenue", "trips").alias("mean_fare_last_hour"),
    )


def cab_trip_chains(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    wait_minutes: int = 30,
) -> DataFrame:
    """Link valid trips into the fewest cab chains, with idle time per leg and revenue per chain."""
    return build_cab_chains(read_valid(spark, data_dir, year), wait_minutes)
