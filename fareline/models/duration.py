"""Predict trip duration from features known at pickup."""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    hour,
    lit,
    log,
    rint,
    weekday,
    when,
)

from fareline.functions import trip
from fareline.operators.joins import broadcast_if_small

# Longer trips use faster roads, so the slope of log minutes over log miles may change at each knot.
_SPLINE_KNOTS = {
    f"bend_{index}": miles for index, miles in enumerate((0.1, 0.5, 2.0, 8.0, 30.0))
}
_LOCATION_COLUMNS = [
    "pickup_zone_id",
    "pickup_borough",
    "dropoff_zone_id",
    "dropoff_borough",
]
_CATEGORICAL_COLUMNS = [*_LOCATION_COLUMNS, "hour", "weekday", "weekend_hour"]


def aggregate_training_data(trips: DataFrame) -> DataFrame:
    """Average trips by route, hour of the week and log-distance bucket of width 0.1.

    The model is linear in the averaged values, so it learns as much from these weighted aggregates
    as from individual trips, and the row count stops growing once every route has been seen.
    """
    log_miles = col("log_miles")
    return (
        _with_base_features(trips)
        .groupBy(
            *trip.ROUTE_COLUMNS,
            "hour",
            "weekday",
            rint(10 * log_miles).alias("distance_class"),
        )
        .agg(
            count("*").alias("trips"),
            avg(log_miles).alias("log_miles"),
            avg(log(trip.minutes())).alias("label"),
        )
    )


def fit(training_df: DataFrame, zones: DataFrame) -> PipelineModel:
    """Fit a linear regression of log minutes to the stored output of ``aggregate_training_data``.

    Distance, hour and location effects are additive on the log scale. The calendar and the zone
    lookup bound the number of coefficients, so the normal equations can be built in a single pass.
    Null, unlisted and unseen locations share one coefficient.
    """
    index_columns = [f"{name}_index" for name in _CATEGORICAL_COLUMNS]
    one_hot_columns = [f"{name}_flags" for name in _CATEGORICAL_COLUMNS]
    stages = [
        StringIndexer(
            inputCols=_CATEGORICAL_COLUMNS,
            outputCols=index_columns,
            handleInvalid="keep",
        ),
        OneHotEncoder(
            inputCols=index_columns,
            outputCols=one_hot_columns,
            dropLast=False,
            handleInvalid="keep",
        ),
        VectorAssembler(
            inputCols=["log_miles", *_SPLINE_KNOTS, *one_hot_columns],
            outputCol="features",
        ),
        LinearRegression(weightCol="trips", regParam=1e-4, standardization=False),
    ]
    return Pipeline(stages=stages).fit(_with_features(training_df, zones))


def predict(model: PipelineModel, trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``predicted_minutes``, using only the distance, the pickup time and both locations."""
    scored = model.transform(_with_features(_with_base_features(trips), zones))
    return scored.select(*trips.columns, exp("prediction").alias("predicted_minutes"))


def _with_base_features(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {
            "log_miles": log("trip_distance"),
            "hour": hour("pickup_datetime"),
            "weekday": weekday("pickup_datetime"),
        }
    )


def _with_features(df: DataFrame, zones: DataFrame) -> DataFrame:
    for prefix in ("pickup", "dropoff"):
        zone_lookup = zones.select("locationid", "borough").toDF(
            f"{prefix}_zone_id", f"{prefix}_borough"
        )
        join_condition = col(f"{prefix}_location_id") == col(f"{prefix}_zone_id")
        df = df.join(broadcast_if_small(zone_lookup), join_condition, "left")
    spline_features = {
        name: greatest(col("log_miles") - math.log(miles), lit(0.0))
        for name, miles in _SPLINE_KNOTS.items()
    }
    return df.withColumns(
        spline_features | {"weekend_hour": when(col("weekday") >= 5, col("hour"))}
    )
