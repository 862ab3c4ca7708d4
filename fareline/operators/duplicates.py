"""Deduplicate trip records and match refunds to their charges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when, xxhash64

from fareline.functions.trip import ROUTE_COLUMNS
from fareline.operators.joins import look_up, deduplicate_hot_rows
from fareline.operators.ordered import add_running_totals
from fareline.sources.scratch import materialize
from fareline.sources.sizing import estimate_task_count

# Natural key that identifies a ride across sources with no shared id.
RIDE_KEY = ("vendor_id", "pickup_datetime", "dropoff_datetime", *ROUTE_COLUMNS)


def deduplicate_by_id(trips: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per trip, with ``trip_id`` and the given columns.

    Assumes that rows with the same id are exact duplicates.
    """
    df = trips.select("trip_id", *columns)
    if num_partitions := estimate_task_count(df):
        df = deduplicate_hot_rows(df, "trip_id").repartition(num_partitions, "trip_id")
    return df.distinct()


def deduplicate_rides(trips: DataFrame) -> DataFrame:
    """Keep the earliest loaded record per ride, distance and fare, breaking ties by the lowest id.

    Adds the ``copies`` and ``distinct_ids`` counts. Both steps are aggregates, so any number of
    duplicates of a trip are combined map-side before the shuffle.
    """
    dedup_key = [*RIDE_KEY, "trip_distance", "fare_amount"]
    order_columns = ["loaded_at", "trip_id"]
    other_columns = [
        name for name in trips.columns if name not in dedup_key + order_columns
    ]
    return (
        trips.groupBy(trips.columns)
        .agg(count("*").alias("copies"))
        .groupBy(dedup_key)
        .agg(
            F.min(struct(*order_columns, *other_columns)).alias("record"),
            F.sum("copies").alias("copies"),
            count("*").alias("distinct_ids"),
        )
        .select(*dedup_key, "record.*", "copies", "distinct_ids")
    )


def pair_refunds(trips: DataFrame) -> DataFrame:
    """Pair the n-th refund of a ride and amount with its n-th charge, both ordered by id.

    Returns one row per refund; ``charge_trip_id`` is null for an unmatched refund.
    """
    fare = col("fare_amount")
    is_refund = col("is_refund")
    payment_key = [*RIDE_KEY, "refunded"]
    payments = (
        trips.filter(fare != 0)
        .select(
            "trip_id",
            *RIDE_KEY,
            F.abs(fare).alias("refunded"),
            (fare < 0).alias("is_refund"),
        )
        .withColumn("digest", xxhash64(*payment_key))
    )
    # Few charges are refunded, so prefilter by digest. A hash collision only adds an extra candidate.
    refund_digests = materialize(payments.filter(is_refund).select("digest").distinct())
    candidates = (
        look_up(payments, refund_digests, ["digest"], "left_semi")
        .drop("digest")
        .distinct()
    )
    ranked_payments = add_running_totals(
        candidates.withColumn("turn", lit(1)),
        [*payment_key, "is_refund"],
        "trip_id",
        ["turn"],
    )
    return (
        ranked_payments.groupBy(*payment_key, "turn_so_far")
        .agg(
            F.min(when(is_refund, col("trip_id"))).alias("refund_trip_id"),
            F.min(when(~is_refund, col("trip_id"))).alias("charge_trip_id"),
        )
        .filter(col("refund_trip_id").isNotNull())
        .select("refund_trip_id", "charge_trip_id", "refunded")
    )
