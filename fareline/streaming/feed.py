"""Streaming ingestion of the live feed of JSON trip messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnull,
    json_object_keys,
    lit,
    size,
    when,
    xxhash64,
)

from fareline.functions import casts, trip
from fareline.operators.cleaning import failed_validation_rule
from fareline.sources.outputs import OutputFolder
from fareline.sources.schemas import TRIP_FEED
from fareline.sources.scratch import cached
from fareline.streaming.ledger import SegmentedTable
from fareline.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    get_checkpoint_location,
    read_stream,
    run_stream,
)

PAYLOAD_FIELDS = {
    "vendor_id": "long",
    "pickup_datetime": "string",
    "dropoff_datetime": "string",
    "passenger_count": "long",
    "trip_distance": "double",
    "fare_amount": "double",
    "pickup_location_id": "long",
    "dropoff_location_id": "long",
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_FEED_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"


def parse_messages(messages_df: DataFrame) -> DataFrame:
    """Parse payloads into columns and add a ``status``. A malformed field does not affect others.

    The status is the first match among ``unreadable`` (not exactly one complete JSON object),
    ``incomplete``, ``time_order``, ``not_positive`` and ``accepted``.
    """
    # from_json ignores trailing content after the first value. To detect it, parse the payload in
    # a two-element array, followed by a sentinel with a hash that the payload cannot itself contain.
    payload_hash = xxhash64("payload")
    wrapped_payload = concat(
        lit("["), "payload", lit(',{"seal":'), payload_hash.cast("string"), lit("}]")
    )
    fields_ddl = ", ".join(
        f"{name}: {data_type}" for name, data_type in PAYLOAD_FIELDS.items()
    )
    parsed = col("parsed")
    # from_json also continues past a malformed string, whereas json_object_keys rejects it.
    is_object = json_object_keys("payload").isNotNull()
    is_single_object = (
        is_object & (size(parsed) == 2) & (get(parsed, 1)["seal"] == payload_hash)
    )
    status = coalesce(
        when(isnull("body"), "unreadable").when(~trip.is_complete(), "incomplete"),
        failed_validation_rule(),
        lit("accepted"),
    )
    return (
        messages_df.withColumn(
            "parsed",
            from_json(
                wrapped_payload,
                f"array<struct<{fields_ddl}, seal: long>>",
                _STRICT_JSON_OPTIONS,
            ),
        )
        .withColumn("body", when(is_single_object, get(parsed, 0)))
        .withColumns({name: _parse_payload_field(name) for name in PAYLOAD_FIELDS})
        .withColumn("status", status)
        .drop("parsed", "body")
    )


def _parse_payload_field(name: str) -> Column:
    value = col("body")[name]
    if PAYLOAD_FIELDS[name] == "string":
        return when(
            casts.is_full_match(value, _FEED_TIMESTAMP_PATTERN), casts.to_time(value)
        )
    return casts.finite_or_null(value) if PAYLOAD_FIELDS[name] == "double" else value


def stream_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    output_dir: str | None = None,
) -> DataFrame:
    """Deduplicate messages, store accepted trips and quarantine the rest with their raw payload."""
    output = OutputFolder(spark, output_dir)
    messages_df = parse_messages(
        read_stream(spark, data_dir, "trip_feed", TRIP_FEED, pace)
    )
    trip_schema = messages_df.drop("payload").schema
    trips_table = SegmentedTable(output, "feed_trips", trip_schema, "message_id")
    quarantine_table = SegmentedTable(
        output, "feed_quarantine", messages_df.schema, "message_id"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_accepted = col("status") == "accepted"
        with cached(batch_df):
            trips_table.add_new(
                batch_df.filter(is_accepted).drop("payload"), batch_id, "received_at"
            )
            quarantine_table.add_new(
                batch_df.filter(~is_accepted), batch_id, "received_at"
            )

    checkpoint = get_checkpoint_location(output, "feed", data_dir)
    run_stream(messages_df.writeStream.foreachBatch(write_batch), checkpoint, pace)
    output_columns = [
        "message_id",
        "status",
        *trip.REQUIRED_COLUMNS,
        "pickup_location_id",
    ]
    return (
        trips_table.read()
        .select(output_columns)
        .union(quarantine_table.read().select(output_columns))
    )
