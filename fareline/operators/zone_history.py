"""The zone lookup as a slowly changing dimension (SCD Type 2)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    lag,
    lead,
    max_by,
    row_number,
    struct,
)
from pyspark.sql.window import WindowSpec

from fareline.operators.joins import broadcast_if_small
from fareline.sources.scratch import materialize
from fareline.sources.tables import ZONE_NAME_COLUMNS


def _zone_history_window() -> WindowSpec:
    return Window.partitionBy("locationid").orderBy(asc_nulls_first("valid_from"))


def _build_zone_change_log(zones: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return each location's names by ``valid_from``, which is null for the base lookup row."""
    latest_revisions = (
        revisions.groupBy("locationid", col("effective_at").alias("valid_from"))
        .agg(max_by(struct(*ZONE_NAME_COLUMNS), "revision_id").alias("names"))
        .select("locationid", "names.*", "valid_from")
    )
    return zones.unionByName(latest_revisions, allowMissingColumns=True)


def build_zone_versions(zones: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build each location's numbered versions and validity periods, skipping no-op revisions.

    If several revisions share an effective time, the one with the highest id is used.
    """
    names = struct(*ZONE_NAME_COLUMNS)
    window = _zone_history_window()
    return (
        _build_zone_change_log(zones, revisions)
        .withColumn("is_new", ~names.eqNullSafe(lag(names).over(window)))
        .filter("is_new")
        .select(
            "locationid",
            row_number().over(window).alias("version_no"),
            *ZONE_NAME_COLUMNS,
            "valid_from",
            lead("valid_from").over(window).alias("valid_to"),
        )
    )


def with_zone_at_pickup(
    trips: DataFrame, zones: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Add zone names as of pickup time (point-in-time join) and flag those set by a revision."""
    next_valid_from = lead("valid_from").over(_zone_history_window())
    zone_history = materialize(
        _build_zone_change_log(zones, revisions).withColumn("valid_to", next_valid_from)
    )
    pickup_time, valid_from, valid_to = map(
        col, ("pickup_datetime", "valid_from", "valid_to")
    )
    join_condition = (
        (col("pickup_location_id") == col("locationid"))
        & (valid_from.isNull() | (valid_from <= pickup_time))
        & (valid_to.isNull() | (pickup_time < valid_to))
    )
    return (
        trips.join(broadcast_if_small(zone_history), join_condition, "left")
        .withColumn("is_revised", valid_from.isNotNull())
        .drop("valid_from", "valid_to")
    )
