"""Jobs that analyze taxi demand by time and location."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    grouping_id,
    hour,
    lag,
    lit,
    median,
    weekday,
    when,
)

from fareline.functions import clock, trip
from fareline.functions.figures import percent, sum_if
from fareline.operators import kpis
from fareline.operators.enrich import ZONE_KEY, filter_to_named_zones, with_pickup_zone
from fareline.operators.quantiles import merge_counts, value_counts
from fareline.operators.ranks import get_top_n_per_group
from fareline.plans.inputs import read_trusted, read_valid
from fareline.rules import DEFAULT_RULES, DEFAULT_YEAR, CleaningRules
from fareline.sources.monthly import read_monthly_trips
from fareline.sources.scratch import materialize
from fareline.sources.tables import filter_by_month, read_trips, read_zones


def demand_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute trusted trip count, mean duration and mean fare by weekday and time band."""
    return kpis.demand_by_band(read_trusted(spark, data_dir, year, rules)).orderBy(
        *kpis.DEMAND_KEY
    )


def demand_cube(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate demand by borough, weekday and time band, with all subtotals.

    ``rolled_up`` is the grouping id bitmask (4, 2 and 1 respectively), which distinguishes a
    subtotal from trips with a null borough. Trips are pre-aggregated because the cube expands its
    input eightfold.
    """
    keys = ["borough", *kpis.DEMAND_KEY]
    location_totals = kpis.aggregate_demand(
        read_trusted(spark, data_dir, year, rules), ["pickup_location_id"]
    )
    cube = (
        with_pickup_zone(location_totals, read_zones(spark, data_dir))
        .cube(*keys)
        .agg(*kpis.demand_metrics(), grouping_id().cast("int").alias("rolled_up"))
    )
    return cube.select("rolled_up", *cube.columns[:-1])


def _aggregate_daily_pickups(valid_trips: DataFrame) -> DataFrame:
    return (
        valid_trips.filter(col("pickup_location_id").isNotNull())
        .groupBy("pickup_location_id", trip.pickup_date().alias("pickup_date"))
        .agg(count("*").alias("trips"), F.sum("fare_amount").alias("revenue"))
    )


def _fill_missing_dates(
    daily_totals: DataFrame, locations: DataFrame, year: int
) -> DataFrame:
    """Return one row per location and day of the year, zero-filling days with no pickups."""
    date_spine = locations.withColumn("pickup_date", explode(clock.days_of_year(year)))
    return date_spine.join(daily_totals, date_spine.columns, "left").fillna(
        0, ["trips", "revenue"]
    )


def zone_daily_trend(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return daily pickups per lookup zone, with a 7-day mean, 7-day lag and cumulative revenue."""
    locations = read_zones(spark, data_dir).select(
        col("locationid").alias("pickup_location_id")
    )
    date_window = Window.partitionBy("pickup_location_id").orderBy("pickup_date")
    return _fill_missing_dates(
        _aggregate_daily_pickups(read_valid(spark, data_dir, year)), locations, year
    ).select(
        col("pickup_location_id").alias("locationid"),
        "pickup_date",
        "trips",
        "revenue",
        avg("trips").over(date_window.rowsBetween(-6, 0)).alias("trips_7d_mean"),
        lag("trips", 7).over(date_window).alias("trips_week_before"),
        F.sum("revenue").over(date_window).alias("revenue_to_date"),
    )


def demand_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    threshold: float = 4.0,
) -> DataFrame:
    """Find days on which a location's pickup count is an outlier for that weekday.

    ``usual`` is the median over the year and ``spread`` is the median absolute deviation (MAD), so
    the baseline is robust to outliers. A day is returned if it deviates by more than ``threshold``
    MADs, using a minimum MAD of one trip.
    """
    daily_totals = materialize(
        _aggregate_daily_pickups(read_valid(spark, data_dir, year))
    )
    weekday_window = Window.partitionBy("pickup_location_id", weekday("pickup_date"))
    deviation = col("trips") - col("usual")
    return (
        _fill_missing_dates(
            daily_totals, daily_totals.select("pickup_location_id").distinct(), year
        )
        .drop("revenue")
        .withColumn("usual", median("trips").over(weekday_window))
        .withColumn("spread", median(F.abs(deviation)).over(weekday_window))
        .filter(F.abs(deviation) > threshold * greatest("spread", lit(1)))
        .withColumn("direction", when(deviation > 0, "surge").otherwise("drop"))
    )


def zone_peak_hours(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR, places: int = 3
) -> DataFrame:
    """Return each named zone's busiest hours of the week; ties go to the earliest, Monday first."""
    location_counts = value_counts(
        read_valid(spark, data_dir, year),
        "pickup_location_id",
        weekday("pickup_datetime").alias("weekday"),
        hour("pickup_datetime").alias("hour"),
    )
    hourly_counts = merge_counts(
        filter_to_named_zones(location_counts, read_zones(spark, data_dir)),
        *ZONE_KEY,
        "weekday",
        "hour",
    ).withColumn(
        "share", col("trips") / F.sum("trips").over(Window.partitionBy(*ZONE_KEY))
    )
    return get_top_n_per_group(
        hourly_counts, ZONE_KEY, [desc("trips"), "weekday", "hour"], places
    ).select(
        *ZONE_KEY,
        "place",
        clock.weekday_name(col("weekday")).alias("day_of_week"),
        "hour",
        "trips",
        "share",
    )


def year_over_year_zones(
    spark: SparkSession, data_dir: str, *, month: str = "2023-01"
) -> DataFrame:
    """Compare valid trips per location in a published month with warehouse data a year earlier."""
    month_start, _ = clock.month_bounds(month)
    prior_month = f"{month_start.year - 1:04d}-{month_start.month:02d}"

    def select_period(trips: DataFrame, period: str) -> DataFrame:
        return filter_by_month(trips.filter(trip.is_valid()), period).select(
            "pickup_location_id",
            "fare_amount",
            lit(period == month).alias("is_current"),
        )

    is_current = col("is_current")
    prior_trips = count_if(~is_current)
    current_trips = count_if(is_current)
    return (
        select_period(read_trips(spark, data_dir), prior_month)
        .unionByName(select_period(read_monthly_trips(spark, data_dir), month))
        .groupBy("pickup_location_id")
        .agg(
            prior_trips.alias("prior_trips"),
            current_trips.alias("current_trips"),
            sum_if(~is_current, "fare_amount").alias("prior_revenue"),
            sum_if(is_current, "fare_amount").alias("current_revenue"),
            percent(current_trips - prior_trips, prior_trips).alias("trips_change_pct"),
        )
    )
