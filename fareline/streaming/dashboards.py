"""Small aggregates held in Spark's state store and published in full after every micro-batch.

Options that affect only the published output, such as alert thresholds, can change between
restarts and take effect with the next batch.
"""

from collections.abc import Callable, Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from fareline.functions import clock, trip
from fareline.functions.figures import percent
from fareline.operators import kpis
from fareline.operators.enrich import ZONE_KEY
from fareline.operators.ranks import get_top_n_per_group
from fareline.rules import DEFAULT_RULES, DEFAULT_YEAR, CleaningRules
from fareline.sources.files import Folder
from fareline.sources.outputs import OutputFolder
from fareline.sources.scratch import cached
from fareline.sources.snapshots import SnapshotTable
from fareline.sources.tables import read_zones
from fareline.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    get_checkpoint_location,
    run_stream,
    read_trip_stream,
    read_valid_trip_stream,
)

View = Callable[[DataFrame], DataFrame]


def _publish_views(
    state_df: DataFrame,
    views: Mapping[str, View],
    output: OutputFolder,
    checkpoint: Folder,
    pace: TriggerConfig,
) -> DataFrame:
    """Materialize each view of a streaming aggregate as a table and return the first one."""
    tables = {name: SnapshotTable(output / name) for name in views}

    def refresh_views(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            for name, view in views.items():
                tables[name].replace(view(batch_df))

    primary_name = next(iter(views))
    run_stream(
        state_df.writeStream.outputMode("complete").foreachBatch(refresh_views),
        checkpoint,
        pace,
    )
    return tables[primary_name].read(schema=views[primary_name](state_df).schema)


def stream_demand_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain demand metrics by weekday and time band over all valid trips received so far."""

    def summarize_demand(totals_df: DataFrame) -> DataFrame:
        return totals_df.groupBy(*kpis.DEMAND_KEY).agg(*kpis.demand_metrics())

    output = OutputFolder(spark, output_dir)
    state_df = kpis.aggregate_demand(
        read_valid_trip_stream(spark, data_dir, year, pace)
    )
    checkpoint = get_checkpoint_location(output, "live_demand", data_dir, year=year)
    return _publish_views(
        state_df, {"live_demand": summarize_demand}, output, checkpoint, pace
    )


def stream_zone_leaderboard(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    rules: CleaningRules = DEFAULT_RULES,
    places: int = 10,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain the top zones by mean fare per mile, using valid trips under the hard caps.

    State is keyed by location ID, so a renamed zone retains its earlier trips after a restart.
    """
    zones_df = read_zones(spark, data_dir)

    def get_top_zones(totals_df: DataFrame) -> DataFrame:
        return get_top_n_per_group(
            kpis.zone_means(totals_df, zones_df), [], kpis.profitability_order(), places
        ).select("place", *ZONE_KEY, "ingreso_promedio_milla", "cantidad_viajes")

    trips_df = read_valid_trip_stream(spark, data_dir, year, pace).filter(
        trip.is_under_caps(rules)
    )
    output = OutputFolder(spark, output_dir)
    state_df = kpis.aggregate_by_location(trips_df)
    checkpoint = get_checkpoint_location(
        output, "live_top_zones", data_dir, year=year, **asdict(rules)
    )
    return _publish_views(
        state_df, {"live_top_zones": get_top_zones}, output, checkpoint, pace
    )


def stream_quality_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    min_records: int = 10,
    max_rejected_pct: float = 20.0,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    output_dir: str | None = None,
) -> DataFrame:
    """Monitor each vendor's rejection rate over a seven-day sliding window on load time.

    Windows that reach ``min_records`` and exceed ``max_rejected_pct`` are also written to an alerts
    table. State is aggregated by day, so each trip is counted once rather than in seven windows.
    """
    record_count = F.sum("records")
    rejected_count = F.sum("rejected")
    should_alert = (record_count >= min_records) & (
        100 * rejected_count > max_rejected_pct * record_count
    )

    def aggregate_by_week(daily_df: DataFrame) -> DataFrame:
        window = F.window("day", "7 days", "1 day")
        return daily_df.groupBy(window["start"].alias("window_start"), "vendor_id").agg(
            record_count.alias("records"),
            rejected_count.alias("rejected"),
            percent(rejected_count, record_count).alias("rejected_pct"),
            should_alert.alias("alert"),
        )

    state_df = (
        read_trip_stream(spark, data_dir, pace)
        .groupBy(clock.day_start(col("loaded_at")).alias("day"), "vendor_id")
        .agg(
            count("*").alias("records"),
            count_if(trip.is_not_true(trip.is_valid())).alias("rejected"),
        )
    )
    views = {
        "vendor_weeks": aggregate_by_week,
        "vendor_alerts": lambda daily_df: aggregate_by_week(daily_df).filter("alert"),
    }
    output = OutputFolder(spark, output_dir)
    return _publish_views(
        state_df,
        views,
        output,
        get_checkpoint_location(output, "vendor_weeks", data_dir),
        pace,
    )
