"""Jobs that measure trip data quality and the impact of cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    grouping,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from fareline.functions import trip
from fareline.functions.figures import percent, percent_decrease, total, sum_if
from fareline.operators import quality
from fareline.operators.cleaning import Cleaner, cleaning_outcomes
from fareline.operators.enrich import ZONE_KEY, with_pickup_zone
from fareline.operators.fences import within
from fareline.operators.joins import broadcast_if_small
from fareline.operators.quantiles import compute_exact_quantiles, value_counts
from fareline.plans.inputs import read_raw, read_trusted
from fareline.rules import DEFAULT_RULES, DEFAULT_YEAR, CleaningRules
from fareline.sources.scratch import materialize
from fareline.sources.tables import read_zones


def quality_impact(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the row count and revenue removed by cleaning for the year."""
    return quality.compute_cleaning_impact(
        cleaning_outcomes(read_raw(spark, data_dir, year), rules)
    )


def revenue_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Return revenue before and after cleaning, labelled and formatted for a chart."""
    return quality.build_revenue_chart_data(
        quality_impact(spark, data_dir, year=year, rules=rules)
    )


def cleaning_funnel(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the row count and revenue removed by each cleaning rule, in rule order."""
    return quality.build_cleaning_funnel(
        cleaning_outcomes(read_raw(spark, data_dir, year), rules)
    )


def column_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Profile column completeness: raw, after the timestamp check and after outlier removal."""
    raw = read_raw(spark, data_dir, year)
    stage_filters = {
        "raw": lit(True),
        "chronological": trip.is_chronological(),
        "inliers": trip.is_valid() & within(Cleaner.fit(raw, rules).fences),
    }
    return quality.profile_columns(raw, stage_filters)


def cleaning_impact_by_zone(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Compare trips and revenue per pickup zone before and after the citywide cleaning rules."""
    raw = read_raw(spark, data_dir, year)
    is_trusted = Cleaner.fit(raw, rules).is_trusted()
    by_location = raw.groupBy("pickup_location_id", is_trusted.alias("trusted")).agg(
        count("*").alias("trips"), F.sum("fare_amount").alias("revenue")
    )
    return (
        with_pickup_zone(by_location, read_zones(spark, data_dir))
        .groupBy(*ZONE_KEY)
        .agg(
            total("trips").alias("raw_trips"),
            sum_if(col("trusted"), "trips").alias("trusted_trips"),
            total("revenue").alias("gross_revenue"),
            sum_if(col("trusted"), "revenue").alias("net_revenue"),
        )
        .withColumn(
            "discarded_pct", percent_decrease(col("raw_trips"), col("trusted_trips"))
        )
    )


def vendor_quality_scorecard(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Count duplicate and invalid records per vendor and month. A record can fail several checks."""
    error_flags = {
        "bad_times": trip.is_not_true(trip.is_chronological()),
        "bad_distances": trip.is_not_true(col("trip_distance") > 0),
        "bad_fares": trip.is_not_true(col("fare_amount") > 0),
        "unknown_zones": isnull("locationid"),
    }
    row_count = count("*")
    # Counting distinct ids shuffles a row per trip; one flag per check keeps those rows narrow.
    counts_by_flags = (
        with_pickup_zone(read_raw(spark, data_dir, year), read_zones(spark, data_dir))
        .withColumns({"pickup_month": trip.pickup_month(), **error_flags})
        .groupBy("vendor_id", "pickup_month", *error_flags)
        .agg(
            row_count.alias("records"),
            (row_count - count_distinct("trip_id")).alias("repeats"),
        )
    )
    return counts_by_flags.groupBy("vendor_id", "pickup_month").agg(
        total("records").alias("records"),
        total("repeats").alias("repeats"),
        *(sum_if(col(flag), "records").alias(flag) for flag in error_flags),
        percent(sum_if(greatest(*error_flags), "records"), total("records")).alias(
            "faulty_pct"
        ),
    )


def implausible_trips(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    rules: CleaningRules = DEFAULT_RULES,
    max_mph: float = 80.0,
    max_seconds: float = 10_800.0,
    max_fare_per_mile: float = 100.0,
) -> DataFrame:
    """Find trusted trips whose excessive speed, duration or fare per mile distorts the zone KPIs."""
    distance = col("trip_distance")
    seconds = trip.duration_seconds()
    return (
        read_trusted(spark, data_dir, year, rules)
        .select(
            "trip_id",
            trip.minutes().alias("minutes"),
            try_divide(3600 * distance, seconds).alias("speed_mph"),
            trip.fare_per_mile().alias("fare_per_mile"),
            (3600 * distance > max_mph * seconds).alias("too_fast"),
            (seconds > max_seconds).alias("too_long"),
            (col("fare_amount") > max_fare_per_mile * distance).alias("too_dear"),
        )
        .filter("too_fast or too_long or too_dear")
    )


def route_median_imputation(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Impute missing or non-positive distances of paid trips so that they can be retained.

    Uses the median distance of valid trips on the same ``route``, falling back to the same
    pickup ``zone`` and then to ``all`` valid trips. ``basis`` records which level was used.
    """
    raw = read_raw(spark, data_dir, year)
    lacks_distance = trip.is_not_true(col("trip_distance") > 0)
    to_impute = raw.filter(
        trip.is_chronological() & (col("fare_amount") > 0) & lacks_distance
    )

    pickup_rolled_up, dropoff_rolled_up = (
        grouping(column) == 1 for column in trip.ROUTE_COLUMNS
    )
    basis = (
        when(pickup_rolled_up, "all").when(dropoff_rolled_up, "zone").otherwise("route")
    )
    counts = materialize(
        value_counts(raw.filter(trip.is_valid()), *trip.ROUTE_COLUMNS, "trip_distance")
        .rollup("trip_distance", *trip.ROUTE_COLUMNS)
        .agg(F.sum("trips").alias("trips"), basis.alias("basis"))
    )
    keys = ["basis", *trip.ROUTE_COLUMNS]
    medians = materialize(
        compute_exact_quantiles(counts, keys, "trip_distance", {"median": 0.5})
    )

    def get_medians(level: str, *join_keys: str) -> DataFrame:
        return medians.filter(col("basis") == level).select(
            *join_keys, col("median").alias(level)
        )

    levels = ("route", "zone", "all")
    by_route = get_medians("route", *trip.ROUTE_COLUMNS)
    by_zone = get_medians("zone", "pickup_location_id")
    return (
        to_impute.join(broadcast_if_small(by_route), list(trip.ROUTE_COLUMNS), "left")
        .join(broadcast_if_small(by_zone), "pickup_location_id", "left")
        .withColumn("all", get_medians("all").scalar())
        .select(
            "trip_id",
            "fare_amount",
            coalesce(*levels).alias("imputed_distance"),
            coalesce(*(when(isnotnull(level), level) for level in levels)).alias(
                "basis"
            ),
        )
    )
