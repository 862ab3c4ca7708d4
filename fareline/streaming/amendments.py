"""Streaming jobs for trip corrections, which can arrive duplicated and out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from fareline.functions import clock
from fareline.operators.changes import latest_per_trip, get_latest_changes
from fareline.operators.joins import look_up
from fareline.sources.outputs import OutputFolder
from fareline.sources.schemas import DOUBLE, LONG, build_schema
from fareline.sources.scratch import cached
from fareline.streaming.ledger import SegmentedTable, get_id_ranges
from fareline.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    get_checkpoint_location,
    read_correction_stream,
    run_stream,
    read_trip_stream,
)

_AMENDMENT_SCHEMA = build_schema(
    change_id=LONG,
    trip_id=LONG,
    old_fare=DOUBLE,
    new_fare=DOUBLE,
    hours_after_load=DOUBLE,
)


def stream_corrections_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain the latest state of each corrected trip, ignoring stale out-of-order changes.

    Each batch writes only its own latest change per trip. Deduplication across batches happens
    on read and during compaction. A deleted trip is kept as a tombstone so that a delayed upsert
    cannot restore it.
    """
    output = OutputFolder(spark, output_dir)
    table_name = "latest_corrections"
    changes_df = read_correction_stream(spark, data_dir, pace).drop("reason")
    latest_table = SegmentedTable(
        output,
        table_name,
        get_latest_changes(changes_df).schema,
        "trip_id",
        latest_per_trip,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_table.append(get_latest_changes(batch_df), batch_id)

    checkpoint = get_checkpoint_location(output, table_name, data_dir)
    run_stream(changes_df.writeStream.foreachBatch(upsert_batch), checkpoint, pace)
    return latest_table.read()


def stream_trip_correction_join(
    spark: SparkSession,
    data_dir: str,
    *,
    within_days: int = 30,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    output_dir: str | None = None,
) -> DataFrame:
    """Join trips to upserts made within ``within_days`` of loading, returning old and new fares.

    Either side can arrive first, with an unbounded delay between them. Without a watermark, a
    stream-stream join would keep every trip in executor state. Instead, both sides are stored in
    tables and each batch is joined to the matching trip ID ranges of the other side.
    """
    output = OutputFolder(spark, output_dir)
    table_name = "amended_fares"
    trips_df = read_trip_stream(spark, data_dir, pace).select(
        "trip_id", "loaded_at", col("fare_amount").alias("old_fare")
    )
    upserts_df = (
        read_correction_stream(spark, data_dir, pace)
        .filter(col("change_type") == "upsert")
        .select(
            "change_id", "trip_id", "changed_at", col("fare_amount").alias("new_fare")
        )
    )
    trips_table = SegmentedTable(output, "loaded_fares", trips_df.schema, "trip_id")
    upserts_table = SegmentedTable(
        output, "changed_fares", upserts_df.schema, "trip_id"
    )
    amendments_table = SegmentedTable(
        output, table_name, _AMENDMENT_SCHEMA, "change_id"
    )
    loaded_at = col("loaded_at")
    changed_at = col("changed_at")
    max_delay = clock.make_interval(days=within_days)

    def build_amendments(
        candidate_trips_df: DataFrame, candidate_upserts_df: DataFrame
    ) -> DataFrame:
        hours = clock.seconds_between(loaded_at, changed_at) / 3600
        return (
            look_up(candidate_upserts_df, candidate_trips_df, ["trip_id"])
            .filter(changed_at.between(loaded_at, loaded_at + max_delay))
            .select(
                "change_id",
                "trip_id",
                "old_fare",
                "new_fare",
                hours.alias("hours_after_load"),
            )
        )

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_trip = isnull("change_id")
        with cached(batch_df):
            batch_trips_df = batch_df.filter(is_trip).select(trips_df.columns)
            batch_upserts_df = batch_df.filter(~is_trip).select(upserts_df.columns)
            new_trips_df = trips_table.add_new(batch_trips_df, batch_id, "loaded_at")
            new_upserts_df = upserts_table.add_new(
                batch_upserts_df, batch_id, "changed_at", "change_id"
            )
        stored_trips_df = trips_table.within(
            get_id_ranges(new_upserts_df, "trip_id", "changed_at")
        )
        earlier_upserts_df = upserts_table.within(
            get_id_ranges(new_trips_df, "trip_id", "loaded_at"), batch_id
        )
        amendments_df = build_amendments(stored_trips_df, new_upserts_df).union(
            build_amendments(new_trips_df, earlier_upserts_df)
        )
        amendments_table.append(amendments_df, batch_id)

    combined_df = trips_df.unionByName(upserts_df, allowMissingColumns=True)
    checkpoint = get_checkpoint_location(
        output, table_name, data_dir, within_days=within_days
    )
    run_stream(combined_df.writeStream.foreachBatch(join_batch), checkpoint, pace)
    return amendments_table.read()
