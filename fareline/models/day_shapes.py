"""Cluster pickup locations by their hourly distribution of trips."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, avg, col, lit, zip_with

from fareline.functions.figures import sum_if
from fareline.operators.quantiles import value_counts
from fareline.sources.scratch import materialize

_HOURS = range(24)


def hourly_profiles(trips: DataFrame, min_trips: int) -> DataFrame:
    """Return ``trips`` and a ``profile`` of 24 hourly shares per location with ``min_trips`` or more."""
    located_trips = trips.filter(col("pickup_location_id").isNotNull())
    hourly_shares = [
        sum_if(col("hour") == hour, "trips") / F.sum("trips") for hour in _HOURS
    ]
    return (
        value_counts(
            located_trips, "pickup_location_id", F.hour("pickup_datetime").alias("hour")
        )
        .groupBy("pickup_location_id")
        .agg(F.sum("trips").alias("trips"), array(*hourly_shares).alias("profile"))
        .filter(col("trips") >= min_trips)
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int, num_restarts: int = 5
) -> DataFrame:
    """Cluster profiles with k-means, keeping the lowest-cost model across restarts.

    Adds ``cluster_id``, the cluster's lowest location id, and the ``squared_distance`` from the
    cluster's centroid.
    """
    labelled = _assign_clusters(materialize(profiles), num_clusters, num_restarts)
    profile = col("profile")
    centroids = labelled.groupBy("label").agg(
        F.min("pickup_location_id").alias("cluster_id"),
        array(*(avg(profile[hour]) for hour in _HOURS)).alias("centre"),
    )
    squared_diffs = zip_with(profile, "centre", lambda share, mean: (share - mean) ** 2)
    return labelled.join(centroids, "label").select(
        *profiles.columns,
        "cluster_id",
        aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x).alias(
            "squared_distance"
        ),
    )


def _assign_clusters(
    profiles: DataFrame, num_clusters: int, num_restarts: int
) -> DataFrame:
    if profiles.select("profile").distinct().count() <= num_clusters:
        return profiles.withColumn("label", col("profile"))
    features_df = profiles.withColumn("features", array_to_vector(col("profile")))
    kmeans = KMeans(k=num_clusters, tol=1e-9, maxIter=300, predictionCol="label")
    best_model = min(
        (kmeans.setSeed(seed).fit(features_df) for seed in range(num_restarts)),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(features_df)
