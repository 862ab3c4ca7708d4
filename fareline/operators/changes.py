"""Apply a change log of corrections idempotently, regardless of the order of its changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, isnull, lag, lit, max_by, struct, when

from fareline.sources.schemas import TRIP_VALUE_COLUMNS

_CHANGE_COLUMNS = ("change_id", "changed_at", "deleted", *TRIP_VALUE_COLUMNS)

# Maps each column of a corrected trip to the change field it is set from.
_APPLIED_COLUMN_MAP = dict(
    zip(
        ("last_change_id", "last_changed_at", *_CHANGE_COLUMNS[2:]),
        _CHANGE_COLUMNS,
        strict=True,
    )
)


def get_latest_changes(corrections: DataFrame) -> DataFrame:
    """Return each trip's latest upsert or delete. Deletes are flagged ``deleted``, with null values."""
    is_delete = col("change_type") == "delete"
    changes = corrections.filter(
        col("change_type").isin("upsert", "delete")
    ).withColumns(
        {"deleted": is_delete}
        | {name: when(~is_delete, col(name)) for name in TRIP_VALUE_COLUMNS}
    )
    return latest_per_trip(changes)


def latest_per_trip(changes: DataFrame) -> DataFrame:
    """Keep each trip's latest change, breaking ties by the highest ``change_id``.

    Uses an aggregate rather than a window, so a trip with many changes is reduced map-side.
    """
    latest = max_by(struct(*_CHANGE_COLUMNS), struct("changed_at", "change_id"))
    return (
        changes.groupBy("trip_id")
        .agg(latest.alias("latest"))
        .select("trip_id", "latest.*")
    )


def with_empty_change_columns(trips: DataFrame) -> DataFrame:
    """Add the empty change-tracking columns that ``apply_changes`` expects."""
    return trips.withColumns(
        {
            "last_change_id": lit(None).cast("long"),
            "last_changed_at": lit(None).cast("timestamp_ntz"),
            "deleted": lit(False),
        }
    )


def as_changes(trips: DataFrame) -> DataFrame:
    """Convert corrected trips to the changes that recreate them, in the ``get_latest_changes`` schema."""
    return trips.select(
        "trip_id",
        *(col(name).alias(field) for name, field in _APPLIED_COLUMN_MAP.items()),
    )


def get_unapplied_changes(trips: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Return the changes that ``apply_changes`` would apply."""
    applied_changes = trips.select(
        "trip_id", "last_change_id", "last_changed_at"
    ).dropna()
    return (
        _pack_changes(latest_changes)
        .join(applied_changes, "trip_id", "left")
        .filter(_is_newer_change())
        .select("trip_id", "change.*")
    )


def apply_changes(
    trips: DataFrame, latest_changes: DataFrame, cluster_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate trips and apply each upsert or delete that is newer than the last one applied.

    ``latest_changes`` must include each trip's ``loaded_at``, null if the trip does not exist.
    ``cluster_by`` holds expressions over ``loaded_at`` and ``trip_id``. One shuffle on those keys
    co-locates each trip with its duplicates and its change, so writing needs no further shuffle.

    A deleted trip is kept as a tombstone flagged ``deleted``, so that an older upsert in a later
    log cannot restore it.
    """
    partition_keys = {f"_key_{i}": key for i, key in enumerate(cluster_by)}
    change = col("change")
    is_trip = col("is_trip")
    # Sort the change first, then corrected rows before uncorrected ones. The first trip row is kept.
    window = Window.partitionBy(*partition_keys, "trip_id").orderBy(
        is_trip, isnull("last_change_id")
    )
    is_first_trip = ~lag(is_trip, 1, False).over(window)
    should_keep = when(is_trip, is_first_trip).otherwise(isnull("loaded_at"))
    matched_change = coalesce(change, lag(change).over(window))
    updates = {
        name: when(_is_newer_change(), change[field]).otherwise(col(name))
        for name, field in _APPLIED_COLUMN_MAP.items()
    }
    return (
        trips.unionByName(
            _pack_changes(latest_changes, "loaded_at"), allowMissingColumns=True
        )
        .withColumns(partition_keys | {"is_trip": change.isNull()})
        .repartition(*partition_keys)
        .withColumns({"is_kept": should_keep, "change": matched_change})
        .filter("is_kept")
        .withColumns(updates)
        .select(trips.columns)
    )


def _pack_changes(latest_changes: DataFrame, *extra_columns: str) -> DataFrame:
    return latest_changes.select(
        "trip_id", *extra_columns, struct(*_CHANGE_COLUMNS).alias("change")
    )


def _is_newer_change() -> Column:
    change_id = col("change.change_id")
    changed_at = col("change.changed_at")
    last_change_id = col("last_change_id")
    last_changed_at = col("last_changed_at")
    is_newer = (changed_at > last_changed_at) | (
        (changed_at == last_changed_at) & (change_id > last_change_id)
    )
    return change_id.isNotNull() & (last_change_id.isNull() | is_newer)
