"""Streaming pickup aggregates over time. Each batch is merged however late its trips arrive."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from fareline.functions import clock, trip
from fareline.functions.figures import sum_if
from fareline.operators.timelines import merge_sessions, build_partial_sessions
from fareline.rules import DEFAULT_YEAR
from fareline.sources.outputs import OutputFolder
from fareline.sources.scratch import cached
from fareline.sources.snapshots import SnapshotTable
from fareline.streaming.ledger import SegmentedTable
from fareline.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    get_checkpoint_location,
    run_stream,
    read_valid_trip_stream,
)


def _make_sum_combiner(*keys: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    def combine(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name) for name in incoming_df.columns if name not in keys
        ]
        return stored_df.unionByName(incoming_df).groupBy(*keys).agg(*sum_exprs)

    return combine


def stream_zone_hourly(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain valid trip counts and revenue per pickup location and hour, deduplicating trips."""
    output = OutputFolder(spark, output_dir)
    trips_df = read_valid_trip_stream(spark, data_dir, year, pace).select(
        "trip_id", "pickup_datetime", "pickup_location_id", "fare_amount"
    )
    counted_trips_table = SegmentedTable(
        output, "hourly_counted_trips", trips_df.schema, "trip_id"
    )
    hourly_table = SnapshotTable(output / "zone_hourly")

    def aggregate_by_hour(df: DataFrame) -> DataFrame:
        hour = clock.hour_start(col("pickup_datetime")).alias("window_start")
        return df.groupBy(hour, "pickup_location_id").agg(
            count("*").alias("trips"), F.sum("fare_amount").alias("revenue")
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            increments_df = aggregate_by_hour(
                counted_trips_table.add_new(batch_df, batch_id, "pickup_datetime")
            )
        month = clock.month_label(col("window_start"))
        hourly_table.merge(
            increments_df,
            month,
            _make_sum_combiner("window_start", "pickup_location_id"),
            batch_id,
        )

    checkpoint = get_checkpoint_location(output, "zone_hourly", data_dir, year=year)
    run_stream(trips_df.writeStream.foreachBatch(upsert_batch), checkpoint, pace)
    return hourly_table.read(schema=aggregate_by_hour(trips_df).schema)


def stream_daily_close(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    close_after_hours: int = 72,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    output_dir: str | None = None,
) -> DataFrame:
    """Close each day's totals ``close_after_hours`` after it starts; track late trips separately.

    A trip is late if it was loaded at or after the cutoff for its pickup date. Lateness depends
    only on the record, not on processing time, so replaying history produces the same totals.
    """
    output = OutputFolder(spark, output_dir)
    trips_df = read_valid_trip_stream(spark, data_dir, year, pace)
    columns = ["trip_id", "pickup_datetime", "loaded_at", "fare_amount"]
    on_time_table = SegmentedTable(
        output, "on_time_trips", trips_df.select(columns).schema, "trip_id"
    )
    late_table = SegmentedTable(output, "late_trips", trips_df.schema, "trip_id")
    daily_table = SnapshotTable(output / "daily_close")
    cutoff = clock.day_start(col("pickup_datetime")) + clock.make_interval(
        hours=close_after_hours
    )
    is_late = col("loaded_at") >= cutoff

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        return df.groupBy(trip.pickup_date().alias("pickup_date")).agg(
            count_if(~is_late).alias("on_time_trips"),
            sum_if(~is_late, "fare_amount").alias("on_time_revenue"),
            count_if(is_late).alias("late_trips"),
            sum_if(is_late, "fare_amount").alias("late_revenue"),
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            on_time_df = batch_df.filter(~is_late).select(columns)
            new_trips_df = late_table.add_new(
                batch_df.filter(is_late), batch_id, "pickup_datetime"
            ).select(columns)
            new_trips_df = new_trips_df.union(
                on_time_table.add_new(on_time_df, batch_id, "pickup_datetime")
            )
        daily_table.merge(
            aggregate_by_day(new_trips_df),
            F.year("pickup_date"),
            _make_sum_combiner("pickup_date"),
            batch_id,
        )

    checkpoint = get_checkpoint_location(
        output, "daily_close", data_dir, year=year, close_after_hours=close_after_hours
    )
    run_stream(trips_df.writeStream.foreachBatch(upsert_batch), checkpoint, pace)
    return daily_table.read(schema=aggregate_by_day(trips_df).schema)


def stream_zone_busy_spells(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    gap_minutes: int = 15,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    output_dir: str | None = None,
) -> DataFrame:
    """Sessionize valid pickups by location, with at most ``gap_minutes`` between pickups.

    A late trip can extend a stored session or merge two. Sessions are stored split at month
    boundaries so that a batch rewrites only the affected months, and are merged again on read.
    """
    output = OutputFolder(spark, output_dir)
    trips_df = read_valid_trip_stream(spark, data_dir, year, pace).select(
        "pickup_location_id", "pickup_datetime", "fare_amount"
    )
    sessions_table = SnapshotTable(output / "busy_spells")
    month = clock.month_label(col("first_pickup"))

    def combine(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        partial_sessions_df = stored_df.unionByName(incoming_df).withColumn(
            "month", month
        )
        return merge_sessions(
            partial_sessions_df, ["pickup_location_id", "month"], gap_minutes
        ).drop("month")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        sessions_table.merge(
            build_partial_sessions(batch_df, gap_minutes), month, combine, batch_id
        )

    checkpoint = get_checkpoint_location(
        output, "busy_spells", data_dir, year=year, gap_minutes=gap_minutes
    )
    run_stream(trips_df.writeStream.foreachBatch(upsert_batch), checkpoint, pace)
    stored_df = sessions_table.read(
        schema=build_partial_sessions(trips_df, gap_minutes).schema
    )
    return merge_sessions(stored_df, ["pickup_location_id"], gap_minutes)
