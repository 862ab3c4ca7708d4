"""Jobs that compute trip efficiency metrics: fare per mile, fare per minute and speed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    grouping,
    hour,
    isnull,
    lag,
    lower,
    max_by,
    trim,
    when,
)

from fareline.functions import clock, trip
from fareline.functions.figures import percent, total
from fareline.operators import kpis
from fareline.operators.enrich import (
    ZONE_KEY,
    filter_to_named_zones,
    with_pickup_zone,
    with_ratios,
)
from fareline.operators.joins import look_up
from fareline.operators.quantiles import merge_counts, value_counts
from fareline.operators.ranks import (
    average_rank,
    round_for_ranking,
    rank_values,
    get_top_n_per_group,
)
from fareline.operators.sampling import compute_bootstrap_means
from fareline.operators.sketches import estimate_quantiles
from fareline.plans.inputs import read_trusted, read_valid
from fareline.rules import DEFAULT_RULES, DEFAULT_YEAR, CleaningRules
from fareline.sources.scratch import materialize
from fareline.sources.tables import read_zones


def zone_efficiency(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute each named zone's mean fare per mile, fare per minute and speed, and its two ranks."""
    trusted = read_trusted(spark, data_dir, year, rules)
    return kpis.rank_zones(trusted, read_zones(spark, data_dir)).orderBy(*ZONE_KEY)


def top_profitable_zones(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    rules: CleaningRules = DEFAULT_RULES,
    places: int = 10,
) -> DataFrame:
    """Return the top pickup zones by mean fare per mile, in descending order."""
    trusted = read_trusted(spark, data_dir, year, rules)
    return kpis.get_most_profitable_zones(
        kpis.rank_zones(trusted, read_zones(spark, data_dir)), places
    )


def top_zones_by_band(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    rules: CleaningRules = DEFAULT_RULES,
    places: int = 10,
) -> DataFrame:
    """Return the top pickup zones by mean fare per mile in each time band."""
    time_band = clock.time_band(hour("pickup_datetime")).alias("franja_horaria")
    location_totals = kpis.aggregate_by_location(
        read_trusted(spark, data_dir, year, rules), [time_band]
    )
    zone_means = kpis.zone_means(
        location_totals, read_zones(spark, data_dir), ["franja_horaria"]
    )
    return get_top_n_per_group(
        zone_means, ["franja_horaria"], kpis.profitability_order(), places
    ).select(
        "franja_horaria",
        "place",
        *ZONE_KEY,
        "cantidad_viajes",
        "ingreso_promedio_milla",
    )


def monthly_zone_rank_moves(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute each zone's monthly profitability rank and its month-over-month rank gain."""
    trusted = read_trusted(spark, data_dir, year, rules)
    location_totals = kpis.aggregate_by_location(
        trusted, [trip.pickup_month().alias("pickup_month")]
    )
    rank = average_rank(
        round_for_ranking("ingreso_promedio_milla"), within=["pickup_month"]
    )
    month_window = Window.partitionBy(*ZONE_KEY).orderBy("pickup_month")
    is_consecutive_month = add_months(lag("pickup_month").over(month_window), 1) == col(
        "pickup_month"
    )
    rank_gain = lag("ranking_rentabilidad").over(month_window) - col(
        "ranking_rentabilidad"
    )
    return (
        kpis.zone_means(location_totals, read_zones(spark, data_dir), ["pickup_month"])
        .select("pickup_month", *ZONE_KEY, "ingreso_promedio_milla")
        .withColumn("ranking_rentabilidad", rank)
        .withColumn("places_gained", when(is_consecutive_month, rank_gain))
    )


def borough_efficiency_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Roll up mean efficiency metrics and pooled ratios by zone, borough and city.

    The means weight short and long trips equally; the pooled ratios (ratios of totals) do not.
    """
    location_totals = kpis.aggregate_by_location(
        read_trusted(spark, data_dir, year, rules)
    )
    grain = (
        when(isnull("borough"), "city")
        .when(isnull("zone"), "borough")
        .otherwise("zone")
    )
    return (
        filter_to_named_zones(location_totals, read_zones(spark, data_dir))
        .rollup("borough", "zone")
        .agg(
            *kpis.efficiency_metrics(),
            (F.sum("fare_amount") / F.sum("trip_distance")).alias(
                "pooled_fare_per_mile"
            ),
            (F.sum("trip_distance") / F.sum("hours")).alias("pooled_mph"),
        )
        .select(grain.alias("grain"), "*")
    )


def trip_efficiency_ranks(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each trusted trip's ratios and its fare-per-mile rank citywide and in its location.

    Ranks are computed on distinct fare-per-mile values and joined back to avoid sorting the trips.
    """
    trips = with_ratios(
        read_trusted(spark, data_dir, year, rules).filter(trip.is_kpi_eligible())
    )
    keys = ["pickup_location_id", "fare_per_mile"]
    counts = (
        value_counts(trips, *keys)
        .groupingSets([keys, ["fare_per_mile"]], *keys)
        .agg(F.sum("trips").alias("trips"), (grouping(keys[0]) == 1).alias("citywide"))
    )
    ranks = rank_values(
        counts, ["citywide", "pickup_location_id"], "fare_per_mile", "zone_rank"
    )
    # Each fare-per-mile value has one citywide row and at most one row per location.
    city_rank = max_by("zone_rank", "citywide").over(
        Window.partitionBy("fare_per_mile")
    )
    ranks = materialize(ranks.withColumn("city_rank", city_rank).filter("not citywide"))
    return look_up(trips, ranks, keys, null_safe=True).select(
        "trip_id", *keys, "fare_per_min", "speed_mph", "city_rank", "zone_rank"
    )


def zone_rank_stability(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    rules: CleaningRules = DEFAULT_RULES,
    resamples: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Compute how often each zone is among the ten most profitable across bootstrap resamples.

    A zone whose rank depends on only a few trips gets a low ``top_ten_share``.
    """
    trips = read_trusted(spark, data_dir, year, rules).filter(trip.is_kpi_eligible())
    location_counts = value_counts(
        with_ratios(trips), "pickup_location_id", "fare_per_mile"
    )
    named_zone_counts = filter_to_named_zones(
        location_counts, read_zones(spark, data_dir)
    )
    counts = materialize(merge_counts(named_zone_counts, *ZONE_KEY, "fare_per_mile"))

    # Round so that zones with the same fare per mile tie despite floating-point error in weighting.
    rank = F.rank().over(
        Window.partitionBy("resample").orderBy(F.round("mean", 9).desc())
    )
    top_ten_shares = (
        compute_bootstrap_means(counts, ZONE_KEY, "fare_per_mile", resamples, seed)
        .withColumn("place", rank)
        .groupBy(*ZONE_KEY)
        .agg((count_if(col("place") <= 10) / resamples).alias("top_ten_share"))
    )
    weighted_mean = F.sum(col("fare_per_mile") * col("trips")) / F.sum("trips")
    return (
        counts.groupBy(*ZONE_KEY)
        .agg(
            F.sum("trips").alias("trips"), weighted_mean.alias("ingreso_promedio_milla")
        )
        .join(top_ten_shares, list(ZONE_KEY), "left")
        .fillna(0.0, ["top_ten_share"])
    )


def approx_zone_percentiles(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    rank_error: float = 0.01,
) -> DataFrame:
    """Estimate the median and p95 of fare per mile and speed per location using sketches.

    Unlike means, percentiles need no outlier removal, so all valid trips over a minute are used.
    """
    probabilities = {
        name: {f"{name}_p50": 0.5, f"{name}_p95": 0.95}
        for name in ("fare_per_mile", "speed_mph")
    }
    trips = with_ratios(
        read_valid(spark, data_dir, year).filter(trip.is_kpi_eligible())
    )
    return estimate_quantiles(trips, ["pickup_location_id"], probabilities, rank_error)


def payment_revenue_mix(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Aggregate valid trips, fares, tips and tolls by borough and payment type."""
    amount_columns = {
        "fares": "fare_amount",
        "tips": "tip_amount",
        "tolls": "tolls_amount",
    }
    location_totals = (
        read_valid(spark, data_dir, year)
        .groupBy("pickup_location_id", "payment_type")
        .agg(
            count("*").alias("trips"),
            *(F.sum(column).alias(name) for name, column in amount_columns.items()),
        )
    )
    normalized_type = lower(trim("payment_type"))
    payment = when(normalized_type != "", normalized_type).otherwise("unknown")
    borough_trips = F.sum("trips").over(Window.partitionBy("borough"))
    return (
        with_pickup_zone(location_totals, read_zones(spark, data_dir))
        .groupBy("borough", payment.alias("payment"))
        .agg(*(total(name).alias(name) for name in ("trips", *amount_columns)))
        .select(
            "borough",
            "payment",
            "trips",
            (col("trips") / borough_trips).alias("trip_share"),
            *amount_columns,
            percent(col("tips"), col("fares")).alias("tip_pct"),
        )
    )
