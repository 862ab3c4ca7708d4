"""Open data release of trips, k-anonymized on time and location."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from fareline.functions import clock, trip
from fareline.functions.figures import sum_if
from fareline.operators.duplicates import deduplicate_by_id
from fareline.operators.joins import broadcast_if_small, look_up
from fareline.operators.quantiles import value_counts
from fareline.plans.inputs import read_valid
from fareline.rules import DEFAULT_RULES, DEFAULT_YEAR
from fareline.sources.outputs import OutputFolder, year_table_name
from fareline.sources.scratch import materialize
from fareline.sources.tables import read_zones

log = logging.getLogger(__name__)

BOROUGH_COLUMNS = ("pickup_borough", "dropoff_borough")

# Grouping keys at each generalization level: time period, origin and destination.
GENERALIZATION_LEVELS = {
    1: ("hour", *trip.ROUTE_COLUMNS),
    2: ("day", *trip.ROUTE_COLUMNS),
    3: ("day", *BOROUGH_COLUMNS),
    4: ("month", *BOROUGH_COLUMNS),
}

_GROUP_KEYS = ("detail_level", "period_start", *trip.ROUTE_COLUMNS, *BOROUGH_COLUMNS)


def public_trip_release(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    min_group: int = 5,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish valid trips without ids, generalizing time and location to reach k-anonymity.

    A trip is released at the first level where its group has at least ``min_group`` unreleased
    trips, and suppressed if there is none. Miles and dollars are rounded down and capped. Group
    sizes are validated on the staged files, which are then published with per-level trip counts.
    """
    amounts = [
        _cap_and_floor("trip_distance", DEFAULT_RULES.max_distance).alias("miles"),
        _cap_and_floor("fare_amount", DEFAULT_RULES.max_fare).alias("dollars"),
    ]
    hour = clock.hour_start(col("pickup_datetime")).alias("hour")
    zones = read_zones(spark, data_dir)
    trips = materialize(
        deduplicate_by_id(
            read_valid(spark, data_dir, year), hour, *trip.ROUTE_COLUMNS, *amounts
        )
    )
    cells = materialize(
        _with_levels(value_counts(trips, *GENERALIZATION_LEVELS[1]), zones, min_group)
    )

    level = col("detail_level")
    released = (
        look_up(trips, cells.filter(level.isNotNull()), GENERALIZATION_LEVELS[1])
        .withColumns(
            {column: when(level <= 2, col(column)) for column in trip.ROUTE_COLUMNS}
        )
        .select(*_GROUP_KEYS, "miles", "dollars", "group_size")
    )
    report = cells.agg(
        *(
            sum_if(level == number, "trips").alias(f"level_{number}")
            for number in GENERALIZATION_LEVELS
        ),
        sum_if(level.isNull(), "trips").alias("withheld"),
    )

    output = OutputFolder(spark, output_dir)
    table_name = year_table_name("public_trips", year)
    with output.draft() as staging:
        # Sort the rows, since their original order would leak finer-grained times and locations.
        staged = staging.table(
            table_name, released.sortWithinPartitions(released.columns)
        )
        if (
            not value_counts(staged, *_GROUP_KEYS)
            .filter(col("trips") < min_group)
            .isEmpty()
        ):
            raise RuntimeError(
                f"The release has a group of fewer than {min_group} trips"
            )
        report = staging.report(year_table_name("release_report", year), report)
        log.info("Trips by level of detail: %s", report.first().asDict())
    return output.read(table_name, released.schema)


def _cap_and_floor(amount: str, cap: float) -> Column:
    return floor(least(amount, lit(cap))).cast("int")


def _with_levels(cells: DataFrame, zones: DataFrame, min_group: int) -> DataFrame:
    """Add ``detail_level``, ``period_start`` and ``group_size`` to each (hour, route) cell.

    Suppressed cells get nulls. A cell's trips share a group at every level. The calendar and the
    zone lookup bound the number of cells per group, so plain window functions are sufficient.
    """
    for location, borough in zip(trip.ROUTE_COLUMNS, BOROUGH_COLUMNS, strict=True):
        borough_lookup = zones.select("locationid", "borough").toDF(location, borough)
        cells = cells.join(broadcast_if_small(borough_lookup), location, "left")
    cells = cells.withColumns(
        {
            "day": clock.day_start(col("hour")),
            "month": clock.month_start(col("hour")).cast("timestamp_ntz"),
            "group": lit(None),
        }
    )
    for level, keys in GENERALIZATION_LEVELS.items():
        is_eligible = isnull("group") & isnotnull(keys[1]) & isnotnull(keys[2])
        # Salt ineligible cells to avoid skew: cells with ids missing from the lookup are unbounded.
        window = Window.partitionBy(
            *keys, when(~is_eligible, xxhash64(*GENERALIZATION_LEVELS[1]))
        )
        group_size = F.sum("trips").over(window)
        group = struct(
            lit(level).alias("detail_level"),
            col(keys[0]).alias("period_start"),
            group_size.alias("group_size"),
        )
        is_released = is_eligible & (group_size >= min_group)
        cells = cells.withColumn(
            "group", when(is_released, group).otherwise(col("group"))
        )
    return cells.select(*GENERALIZATION_LEVELS[1], *BOROUGH_COLUMNS, "trips", "group.*")
