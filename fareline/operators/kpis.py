"""Demand and efficiency metrics.

Output columns use the Spanish names of the published reports. Zone metrics are means of per-trip
ratios, not ratios of totals. Trips are pre-aggregated by location id, so that zone names are
joined to a few hundred rows instead of to every trip.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from fareline.functions import trip
from fareline.operators.enrich import (
    ZONE_KEY,
    filter_to_named_zones,
    with_ratios,
    with_time_columns,
)
from fareline.operators.ranks import average_rank, round_for_ranking

DEMAND_KEY = ("day_of_week", "franja_horaria")

# Maps each mean column of the zone report to the per-trip ratio that it averages.
ZONE_MEANS = {
    "ingreso_promedio_milla": "fare_per_mile",
    "ingreso_promedio_minuto": "fare_per_min",
    "velocidad_promedio_mph": "speed_mph",
}


def aggregate_demand(trips: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count valid trips and sum minutes and fares by weekday, time band and ``group_cols``."""
    return (
        with_time_columns(trips)
        .groupBy(*group_cols, *DEMAND_KEY)
        .agg(
            count("*").alias("trips"),
            F.sum("trip_duration").alias("minutes"),
            F.sum("fare_amount").alias("fares"),
        )
    )


def demand_metrics() -> list[Column]:
    """Return trip count, mean minutes and mean fare expressions for ``aggregate_demand`` output."""
    return [
        F.sum("trips").alias("cantidad_viajes"),
        (F.sum("minutes") / F.sum("trips")).alias("duracion_promedio_min"),
        (F.sum("fares") / F.sum("trips")).alias("tarifa_promedio_usd"),
    ]


def demand_by_band(trips: DataFrame) -> DataFrame:
    """Compute ``demand_metrics`` by weekday and time band, including short and zoneless trips."""
    return aggregate_demand(trips).groupBy(*DEMAND_KEY).agg(*demand_metrics())


def aggregate_by_location(
    trips: DataFrame, group_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Sum the ratios and amounts of trips over one minute by pickup id and ``group_cols``."""
    sum_cols = [*ZONE_MEANS.values(), "fare_amount", "trip_distance", "hours"]
    return (
        with_ratios(trips.filter(trip.is_kpi_eligible()))
        .withColumn("hours", trip.duration_hours())
        .groupBy(*group_cols, "pickup_location_id")
        .agg(count("*").alias("trips"), *(F.sum(name).alias(name) for name in sum_cols))
    )


def aggregate_for_report(trips: DataFrame) -> DataFrame:
    """Compute ``aggregate_demand`` totals and ``aggregate_by_location`` ratio sums in one scan.

    The ratio sums apply only to rows where ``kpi_eligible`` is true.
    """
    sum_cols = {"minutes": "trip_duration", "fares": "fare_amount"}
    sum_cols |= {ratio: ratio for ratio in ZONE_MEANS.values()}
    return (
        with_ratios(with_time_columns(trips))
        .groupBy(
            *DEMAND_KEY,
            "pickup_location_id",
            trip.is_kpi_eligible().alias("kpi_eligible")
        )
        .agg(
            count("*").alias("trips"),
            *(F.sum(column).alias(alias) for alias, column in sum_cols.items())
        )
    )


def efficiency_metrics() -> list[Column]:
    """Return trip count and mean ratio expressions for ``aggregate_by_location`` output."""
    return [
        F.sum("trips").alias("cantidad_viajes"),
        *(
            (F.sum(ratio) / F.sum("trips")).alias(alias)
            for alias, ratio in ZONE_MEANS.items()
        ),
    ]


def zone_means(
    location_totals: DataFrame, zones: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``efficiency_metrics`` per named zone, merging ids with the same ``ZONE_KEY``."""
    return (
        filter_to_named_zones(location_totals, zones)
        .groupBy(*group_cols, *ZONE_KEY)
        .agg(*efficiency_metrics())
    )


def with_zone_ranks(zone_metrics: DataFrame) -> DataFrame:
    """Rank zones by fare per mile (``rentabilidad``) and by speed (``eficiencia``)."""
    return zone_metrics.withColumns(
        {
            "ranking_rentabilidad": average_rank(
                round_for_ranking("ingreso_promedio_milla")
            ),
            "ranking_eficiencia": average_rank(
                round_for_ranking("velocidad_promedio_mph")
            ),
        }
    )


def rank_zones(trusted_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the mean metrics and ranks of every named zone."""
    return with_zone_ranks(zone_means(aggregate_by_location(trusted_trips), zones))


def profitability_order() -> list[Column | str]:
    """Return the zone sort order: fare per mile descending, with ties broken by name."""
    return [round_for_ranking("ingreso_promedio_milla").desc(), *ZONE_KEY]


def get_most_profitable_zones(zone_metrics: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` zones by descending fare per mile, with no minimum trip count."""
    return zone_metrics.orderBy(*profitability_order()).limit(n)


def city_means(zone_metrics: DataFrame) -> DataFrame:
    """Average each metric across zones, weighting zones equally regardless of trip count.

    ``velocidad_promedio_kmph`` is the name that report consumers expect, but it holds miles
    per hour.
    """
    return zone_metrics.agg(
        avg("ingreso_promedio_milla").alias("ingreso_promedio_por_milla"),
        avg("ingreso_promedio_minuto").alias("ingreso_promedio_por_minuto"),
        avg("velocidad_promedio_mph").alias("velocidad_promedio_kmph"),
    )
