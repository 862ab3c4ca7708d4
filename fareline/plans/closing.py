"""Year-end close: turn delivered trips into final trips and reconcile revenue at every stage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    element_at,
    explode,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from fareline.functions import clock, trip
from fareline.functions.figures import total
from fareline.operators.changes import get_latest_changes
from fareline.operators.cleaning import Cleaner
from fareline.rules import DEFAULT_RULES, DEFAULT_YEAR, CleaningRules
from fareline.sources.outputs import OutputFolder, year_table_name
from fareline.sources.schemas import TRIP_VALUE_COLUMNS, require_columns
from fareline.sources.scratch import materialize
from fareline.sources.tables import filter_by_year, read_corrections, read_trips

STAGES = ("delivered", "unique", "corrected", "merged", "netted", "trusted")

_RIDE_KEY_COLUMNS = (
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "trip_distance",
)


def year_close_run(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    rules: CleaningRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the year's final trips and a monthly bridge from delivered to final revenue.

    The stages are: deduplicate by id, apply corrections, deduplicate across ids (keeping the
    lowest), net refunds against their charges, and clean the rest. The closed-year table holds each
    trip's id and the six correctable columns. Each source is read once, and both outputs for the
    year are overwritten together. Returns the bridge: trips and revenue per stage and pickup month.
    """
    trips = filter_by_year(
        require_columns(read_trips(spark, data_dir), ["trip_id"], "trips"), year
    )
    latest_changes = get_latest_changes(read_corrections(spark, data_dir))
    records = materialize(_apply_corrections(trips, latest_changes))
    unique = records.filter("copies > 0").select("copies", "delivered.*")
    corrected = filter_by_year(records.select("trip_id", "corrected.*"), year)
    merged = materialize(_deduplicate_and_flag_refunds(corrected))
    netted = merged.filter("not cancelled").select("trip_id", *TRIP_VALUE_COLUMNS)

    output = OutputFolder(spark, output_dir)
    bridge_name = year_table_name("year_bridge", year)
    with output.draft() as staging:
        trusted = netted.filter(Cleaner.fit(netted, rules).is_trusted())
        trusted = staging.table(year_table_name("closed_year", year), trusted)
        later_stages = (unique, corrected, merged, netted, trusted)
        unit_weight_stages = [df.withColumn("copies", lit(1)) for df in later_stages]
        bridge = staging.table(
            bridge_name, _build_revenue_bridge([unique, *unit_weight_stages], year)
        )
    return output.read(bridge_name, bridge.schema)


def _apply_corrections(trips: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Return each trip id's row count (``copies``) and its ``delivered`` and ``corrected`` values.

    A deleted trip's corrected values are all null, so any year filter excludes it.
    """
    unique = trips.groupBy("trip_id", *TRIP_VALUE_COLUMNS).agg(
        count("*").alias("copies")
    )
    changes = latest_changes.select(
        "trip_id", struct(*TRIP_VALUE_COLUMNS).alias("change")
    )
    return unique.join(changes, "trip_id", "full").select(
        "trip_id",
        "copies",
        struct("pickup_datetime", "fare_amount").alias("delivered"),
        coalesce("change", struct(*TRIP_VALUE_COLUMNS)).alias("corrected"),
    )


def _deduplicate_and_flag_refunds(trips: DataFrame) -> DataFrame:
    """Deduplicate by ride key and fare, and flag refunds and refunded charges as ``cancelled``.

    A charge and its refund share a group, so deduplication and netting need only one aggregation.
    """
    is_refund = trip.is_true(col("fare_amount") < 0)

    def get_lowest_id_record(condition: Column) -> Column:
        trip_id = when(condition, col("trip_id"))
        return struct(
            F.min(trip_id).alias("trip_id"),
            min_by("passenger_count", trip_id).alias("passenger_count"),
            min_by("fare_amount", trip_id).alias("fare_amount"),
        )

    return (
        trips.groupBy(*_RIDE_KEY_COLUMNS, F.abs("fare_amount"))
        .agg(
            array(
                get_lowest_id_record(is_refund), get_lowest_id_record(~is_refund)
            ).alias("sides"),
            bool_or(is_refund).alias("cancelled"),
        )
        .select(*_RIDE_KEY_COLUMNS, "cancelled", inline("sides"))
        .dropna(subset=["trip_id"])
    )


def _build_revenue_bridge(stages: list[DataFrame], year: int) -> DataFrame:
    """Aggregate trips and revenue by stage and month, including months with no trips."""
    bridge_rows = (
        stages[0]
        .sparkSession.tvf.explode(lit(list(range(1, len(stages) + 1))))
        .toDF("step")
        .withColumn("pickup_datetime", explode(clock.days_of_year(year)))
        .withColumn("pickup_datetime", col("pickup_datetime").cast("timestamp_ntz"))
    )
    for step, trips in enumerate(stages, start=1):
        stage_rows = trips.select("pickup_datetime", "copies", "fare_amount")
        stage_rows = stage_rows.withColumn("step", lit(step))
        bridge_rows = bridge_rows.unionByName(stage_rows, allowMissingColumns=True)
    stage = element_at(lit(list(STAGES)), col("step")).alias("stage")
    return bridge_rows.groupBy(
        "step", stage, trip.pickup_month().alias("pickup_month")
    ).agg(
        total("copies").alias("trips"),
        total(col("copies") * col("fare_amount")).alias("revenue"),
    )
