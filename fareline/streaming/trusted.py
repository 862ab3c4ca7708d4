"""Streaming job that cleans monthly files as they are published."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from fareline.operators.cleaning import Cleaner
from fareline.operators.enrich import ZONE_KEY, with_pickup_zone
from fareline.operators.fences import build_exact_fence_table, fences_from_table
from fareline.plans.inputs import read_valid
from fareline.rules import DEFAULT_RULES, DEFAULT_YEAR, CleaningRules
from fareline.sources.outputs import OutputFolder
from fareline.sources.schemas import TRIP_VALUE_COLUMNS
from fareline.sources.snapshots import SnapshotTable
from fareline.sources.tables import read_zones
from fareline.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    get_checkpoint_location,
    read_monthly_file_stream,
    run_stream,
)


def stream_trusted_trips(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    rules: CleaningRules = DEFAULT_RULES,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    output_dir: str | None = None,
) -> DataFrame:
    """Clean each new monthly file, join pickup zones and append it to the streamed trusted layer.

    Quartiles require a complete dataset, so the first run persists IQR fences computed from the
    warehouse trips for ``year``. Later runs reuse them even if the warehouse data has changed.
    """
    output = OutputFolder(spark, output_dir)
    table_name = "streamed_trusted"
    monthly_df = read_monthly_file_stream(spark, data_dir, pace)
    valid_df = read_valid(spark, data_dir, year)
    checkpoint = get_checkpoint_location(
        output, table_name, data_dir, year=year, **asdict(rules)
    )
    fences_table = SnapshotTable(output / "frozen_fences")
    if not fences_table.exists():
        fences_table.replace(build_exact_fence_table(valid_df, rules.iqr_multiplier))
    cleaner = Cleaner(fences_from_table(fences_table.read()), rules)

    trusted_df = with_pickup_zone(
        cleaner.clean(monthly_df), read_zones(spark, data_dir)
    )
    writer = trusted_df.writeStream.format("parquet").option(
        "path", (output / table_name).path
    )
    run_stream(writer.partitionBy("file_month"), checkpoint, pace)
    return output.read(table_name, trusted_df.schema).select(
        "file_month", *TRIP_VALUE_COLUMNS, *ZONE_KEY
    )
