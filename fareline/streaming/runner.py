"""Helpers for reading input tables as streams and running checkpointed streaming queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from fareline.functions import trip
from fareline.sources import monthly, schemas
from fareline.sources.files import Folder, Journal
from fareline.sources.outputs import OutputFolder
from fareline.sources.tables import get_table_location


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a streaming query.

    Attributes:
        files_per_batch: Maximum files per micro-batch, which limits the work lost on interruption.
        poll_seconds: Trigger interval in seconds. If None, process all available files and stop.
    """

    files_per_batch: int = 1000
    poll_seconds: int | None = None


CATCH_UP_TRIGGER = TriggerConfig()


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    schema: StructType,
    pace: TriggerConfig,
) -> DataFrame:
    """Read an input table as a Parquet file stream."""
    location = get_table_location(spark, data_dir, table_name)
    # The file source requires a directory or glob, so express a single file as a glob pattern.
    path = (
        f"{location.path[:-1]}[{location.path[-1]}]"
        if location.is_file()
        else location.path
    )
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", pace.files_per_batch
    )
    return reader.parquet(path)


def read_trip_stream(
    spark: SparkSession, data_dir: str, pace: TriggerConfig
) -> DataFrame:
    """Read all warehouse trips as a stream."""
    return schemas.conform_trips(
        read_stream(spark, data_dir, "trips", schemas.TRIPS, pace)
    )


def read_valid_trip_stream(
    spark: SparkSession, data_dir: str, year: int, pace: TriggerConfig
) -> DataFrame:
    """Stream the year's trips with pickup before dropoff and a positive distance and fare."""
    return read_trip_stream(spark, data_dir, pace).filter(
        trip.picked_up_in_year(year) & trip.is_valid()
    )


def read_monthly_file_stream(
    spark: SparkSession, data_dir: str, pace: TriggerConfig
) -> DataFrame:
    """Read the published monthly files as a stream, cast to the declared types.

    Undeclared columns are passed through if present in a file at startup. An invalid file fails
    the query before its batch commits and is named in the error; fix it and restart to ingest it.
    """
    location = get_table_location(spark, data_dir, "monthly_trips")
    has_files = location.is_file() or location.names()
    undeclared_columns = (
        monthly.find_undeclared_columns(spark, location.path)
        if has_files
        else StructType()
    )
    monthly_df = read_stream(
        spark,
        data_dir,
        "monthly_trips",
        monthly.build_read_schema(undeclared_columns),
        pace,
    )
    return monthly.conform_monthly_files(monthly_df)


def read_correction_stream(
    spark: SparkSession, data_dir: str, pace: TriggerConfig
) -> DataFrame:
    """Read the trip change log as a stream."""
    changes_df = read_stream(
        spark, data_dir, "trip_corrections", schemas.TRIP_CORRECTIONS, pace
    )
    return schemas.replace_nan_with_null(changes_df)


def get_checkpoint_location(
    output: OutputFolder, stream_name: str, data_dir: str, **settings: float
) -> Folder:
    """Return a stream's checkpoint folder; raise if input or settings differ from the first run."""
    checkpoint = output / "checkpoints" / stream_name
    current_settings = {"data_dir": str(data_dir).rstrip("/"), **settings}
    journal = Journal(checkpoint / "settings")
    if not journal.state:
        journal.record(current_settings)
    elif journal.state != current_settings:
        raise ValueError(
            f"{checkpoint.path} began with other settings: {journal.state}"
        )
    return checkpoint


def run_stream(
    writer: DataStreamWriter, checkpoint: Folder, pace: TriggerConfig
) -> None:
    """Run a stream until it has caught up or is stopped. An interrupted batch is replayed first."""
    if pace.poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{pace.poll_seconds} seconds")
    query = writer.option("checkpointLocation", checkpoint.path).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
