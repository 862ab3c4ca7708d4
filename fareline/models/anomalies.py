"""Score contextual anomalies: trips whose values are normal alone but unusual in combination.

Outlier fences test one column at a time, so they miss a 7-mile ride between neighbouring zones or
a 20-dollar fare for two blocks. Here each trip metric is compared with a peer group: distance with
trips on the same route, duration with trips of similar distance in the same hour, and fare with
trips of similar distance and duration at the same rate. Baselines use medians and quartiles, so
they are robust to anomalies in the historical data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    greatest,
    hour,
    inline,
    lit,
    log,
    rint,
    sqrt,
    struct,
    xxhash64,
)

from fareline.functions import trip
from fareline.operators.joins import broadcast_if_small
from fareline.operators.quantiles import compute_exact_quantiles, value_counts

# Grouping keys for each metric, in fallback order: the first group with enough trips is used.
PEER_GROUP_KEYS = {
    "distance": (trip.ROUTE_COLUMNS, ("pickup_location_id",), ("hour",)),
    "duration": (("distance_class", "hour"), ("distance_class",), ("hour",)),
    "fare": (
        ("rate_code", "distance_class", "duration_class"),
        ("distance_class",),
        ("hour",),
    ),
}

# All on a log scale, where 0.01 is about one percent.
_BIN_WIDTH = 0.25
_RESOLUTION = 0.02
_MIN_SPREAD = 0.08

_NORMAL_IQR = 1.349


def _with_features(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {
            "distance": log("trip_distance"),
            "duration": log(trip.minutes()),
            "fare": log("fare_amount"),
            "hour": hour("pickup_datetime"),
        }
    ).withColumns(
        {
            f"{name}_class": rint(F.col(name) / _BIN_WIDTH)
            for name in ("distance", "duration")
        }
    )


def _peer_group_hash(metric: str, level: int) -> Column:
    """Hash a metric, level and grouping keys. The hash skips nulls, so null flags are included."""
    key_cols = [F.col(name) for name in PEER_GROUP_KEYS[metric][level]]
    return xxhash64(
        lit(metric), lit(level), *key_cols, *(col.isNull() for col in key_cols)
    )


def count_by_peer_group(trips: DataFrame) -> DataFrame:
    """Count valid trips by peer group and rounded value, for all metrics in one scan."""
    memberships = [
        struct(
            _peer_group_hash(metric, level).alias("peer_group"),
            (rint(F.col(metric) / _RESOLUTION) * _RESOLUTION).alias("value"),
        )
        for metric, levels in PEER_GROUP_KEYS.items()
        for level in range(len(levels))
    ]
    peer_values = _with_features(trips).select(inline(array(*memberships)))
    return value_counts(peer_values, "peer_group", "value")


def fit_baselines(counts: DataFrame, min_peers: int = 20) -> DataFrame:
    """Compute the median (``usual``) and robust standard deviation (``spread``) per peer group.

    ``counts`` is the stored output of ``count_by_peer_group``.
    """
    quantiles = {"q1": 0.25, "usual": 0.5, "q3": 0.75}
    spread = greatest((F.col("q3") - F.col("q1")) / _NORMAL_IQR, lit(_MIN_SPREAD))
    return (
        compute_exact_quantiles(counts, ["peer_group"], "value", quantiles)
        .filter(F.col("trips") >= min_peers)
        .select("peer_group", "usual", spread.alias("spread"))
    )


def score(trips: DataFrame, baselines: DataFrame) -> DataFrame:
    """Score valid trips against stored baselines.

    Adds a signed robust z-score per metric as ``<metric>_deviation`` (0 without peers), their
    Euclidean norm as ``anomaly_score``, and the metric that deviates most as ``oddest_aspect``.
    """
    baselines = broadcast_if_small(baselines)
    scored = _with_features(trips)
    for metric, levels in PEER_GROUP_KEYS.items():
        level_cols = [f"deviation_{level}" for level in range(len(levels))]
        for level, name in enumerate(level_cols):
            scored = (
                scored.withColumn("peer_group", _peer_group_hash(metric, level))
                .join(baselines, "peer_group", "left")
                .withColumn(name, (F.col(metric) - F.col("usual")) / F.col("spread"))
                .drop("usual", "spread")
            )
        scored = scored.withColumn(
            f"{metric}_deviation", coalesce(*level_cols, lit(0.0))
        )

    deviations = {metric: F.col(f"{metric}_deviation") for metric in PEER_GROUP_KEYS}
    magnitudes = [
        struct(F.abs(deviation).alias("size"), lit(metric).alias("aspect"))
        for metric, deviation in deviations.items()
    ]
    return scored.select(
        *trips.columns,
        *deviations.values(),
        sqrt(sum(deviation**2 for deviation in deviations.values())).alias(
            "anomaly_score"
        ),
        greatest(*magnitudes)["aspect"].alias("oddest_aspect"),
    )
