"""Forecast pickups per location, weekday and time band."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    get,
    lit,
    posexplode,
    try_divide,
    when,
)

from fareline.functions.figures import total

# Prior strength, in trips, for shrinking a location's weekly seasonality towards the citywide one.
_PRIOR_TRIPS = 30.0


def forecast_weekly_rates(
    history: DataFrame, start: date, half_life_days: float = 90.0
) -> DataFrame:
    """Forecast pickups per ``locationid``, ``weekday`` and ``franja_horaria`` from ``start`` on.

    ``history`` holds stored counts of ``trips`` per location, ``pickup_date`` and band. Days from
    ``start`` on are ignored and earlier ones are weighted by exponential decay. Most locations have
    too few trips to estimate their own weekly seasonality, so each slot is shrunk towards the
    location's level in that band times the citywide seasonality. Sparser slots are shrunk more.
    """
    history = history.filter(col("pickup_date") < start)
    days_ago = datediff(lit(start), "pickup_date")
    min_age, max_age = history.agg(F.min(days_ago), F.max(days_ago)).first()
    weighted_day_counts = [0.0] * 7
    for age in range(min_age, max_age + 1) if max_age else ():
        weighted_day_counts[(start - timedelta(days=age)).weekday()] += 0.5 ** (
            age / half_life_days
        )

    recency_weight = F.pow(0.5, days_ago / half_life_days)
    weekday_totals = [
        total(when(F.weekday("pickup_date") == weekday, col("trips") * recency_weight))
        for weekday in range(7)
    ]
    slots = (
        history.groupBy("locationid", "franja_horaria")
        .agg(array(*weekday_totals).alias("week"))
        .select(
            "locationid", "franja_horaria", posexplode("week").alias("weekday", "seen")
        )
    )

    def sum_trips_by(*keys: str) -> Column:
        return F.sum("seen").over(Window.partitionBy("franja_horaria", *keys))

    expected = try_divide(
        sum_trips_by("locationid") * sum_trips_by("weekday"), sum_trips_by()
    )
    local_adjustment = (col("seen") + _PRIOR_TRIPS) / (expected + _PRIOR_TRIPS)
    rate = try_divide(
        expected * local_adjustment, get(lit(weighted_day_counts), "weekday")
    )
    return slots.select(
        "locationid", "weekday", "franja_horaria", rate.alias("forecast_trips")
    )
