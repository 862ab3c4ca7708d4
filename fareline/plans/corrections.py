"""Jobs that apply the corrections log to stored trips and summaries."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    pmod,
    try_element_at,
    when,
    xxhash64,
)

from fareline.functions import clock, trip
from fareline.functions.figures import total, sum_if
from fareline.operators.changes import (
    apply_changes,
    as_changes,
    latest_per_trip,
    get_unapplied_changes,
    with_empty_change_columns,
    get_latest_changes,
)
from fareline.operators.digests import aggregate_digest, collect_digests_by_label
from fareline.operators.duplicates import deduplicate_by_id
from fareline.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    deduplicate_hot_rows,
)
from fareline.plans.inputs import read_valid
from fareline.rules import DEFAULT_YEAR
from fareline.session import get_rows_per_task, get_shuffle_partitions
from fareline.sources.outputs import OutputFolder, year_table_name
from fareline.sources.schemas import TRIP_VALUE_COLUMNS
from fareline.sources.scratch import materialize
from fareline.sources.snapshots import SnapshotTable, get_partition_values
from fareline.sources.tables import read_corrections, read_trips

# Maps each load month to its row count and trip id digest.
LoadMonthStats = dict[str, list[int]]

# Partition for trips inserted by the corrections log, which have no load time.
_INSERTED_PARTITION = "0"

# Buckets are hash-partitioned across tasks, so several per task are needed to balance the load.
_BUCKETS_PER_TASK = 4

_GROUP_KEYS = ("pickup_month", "pickup_location_id")


def corrections_merge(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the corrections into the stored trips: update, insert and delete by trip id.

    The table is partitioned by load month, with a digest of each month's ids in its metadata. A run
    compares only the months whose digest differs, and rewrites only those with a new trip or
    change. The table tracks each trip's last change, so a log can be replayed or merged in batches.
    Updates become visible only once fully written.
    """
    table = SnapshotTable(OutputFolder(spark, output_dir) / "corrected_trips")
    trips = with_empty_change_columns(read_trips(spark, data_dir))
    latest_changes = get_latest_changes(read_corrections(spark, data_dir))
    loads = table.notes() | collect_digests_by_label(trips, _load_month(), "trip_id")
    cluster_keys = [_load_month(), _bucket_id(spark, loads)]
    if table.exists():
        _merge_incremental_changes(table, trips, latest_changes, loads, cluster_keys)
    else:
        changes = _with_load_times(materialize(latest_changes), trips)
        merged = apply_changes(
            deduplicate_hot_rows(trips, "trip_id"), changes, cluster_keys
        )
        table.replace_parts(merged, _load_month(), notes=loads)
    return (
        table.read()
        .filter("not deleted")
        .select("trip_id", *TRIP_VALUE_COLUMNS, "last_change_id")
    )


def _merge_incremental_changes(
    table: SnapshotTable,
    trips: DataFrame,
    latest_changes: DataFrame,
    loads: LoadMonthStats,
    cluster_keys: list[Column],
) -> None:
    """Detect new trips and changes from a few narrow columns, and rewrite only their partitions."""
    months_with_new_trips = _find_months_with_new_trips(table, trips, loads)
    changes = materialize(get_unapplied_changes(table.read(), latest_changes))
    if not months_with_new_trips and changes.isEmpty():
        table.note(loads)
        return

    incoming_trips = deduplicate_hot_rows(
        _filter_load_months(trips, months_with_new_trips), "trip_id"
    )
    loaded_trips = (
        table.read().filter(isnotnull("loaded_at")).unionByName(incoming_trips)
    )
    # Reapply the log's inserts, since the warehouse may have delivered those trips in the meantime.
    changes = latest_per_trip(
        changes.unionByName(as_changes(table.read([_INSERTED_PARTITION])))
    )
    changes = materialize(_with_load_times(materialize(changes), loaded_trips))
    months = {*months_with_new_trips, *get_partition_values(changes, _load_month())} - {
        _INSERTED_PARTITION
    }
    merged = apply_changes(
        table.read(months).unionByName(incoming_trips), changes, cluster_keys
    )
    table.replace_parts(
        merged, _load_month(), [*months, _INSERTED_PARTITION], notes=loads
    )


def _with_load_times(changes: DataFrame, trips: DataFrame) -> DataFrame:
    """Add each trip's ``loaded_at`` to the materialized changes, or null if there is no match."""
    changed = trips.join(
        broadcast_if_small(changes.select("trip_id")), "trip_id", "left_semi"
    )
    return changes.join(deduplicate_by_id(changed, "loaded_at"), "trip_id", "left")


def _load_month() -> Column:
    """Return the partition key as YYYYMM. Unlike the pickup month, corrections never change it."""
    return coalesce(
        100 * F.year("loaded_at") + F.month("loaded_at"), lit(int(_INSERTED_PARTITION))
    )


def _filter_load_months(trips: DataFrame, months: list[str]) -> DataFrame:
    return trips.filter(_load_month().isin([int(month) for month in months]))


def _find_months_with_new_trips(
    table: SnapshotTable, trips: DataFrame, loads: LoadMonthStats
) -> list[str]:
    stored_stats = table.notes()
    months = [month for month in loads if month not in stored_stats]
    if changed_months := [
        month for month in stored_stats if loads[month] != stored_stats[month]
    ]:
        new_trips = _filter_load_months(trips, changed_months).join(
            table.read(changed_months), "trip_id", "left_anti"
        )
        months += get_partition_values(new_trips, _load_month())
    return months


def _bucket_id(spark: SparkSession, loads: LoadMonthStats) -> Column:
    """Hash trip ids into buckets so each load month's file count scales with its row count."""
    row_counts = {int(month): row_count for month, (row_count, _) in loads.items()}
    row_counts[int(_INSERTED_PARTITION)] = max(row_counts.values(), default=1)
    rows_per_bucket = sum(row_counts.values()) / (
        _BUCKETS_PER_TASK * get_shuffle_partitions(spark)
    )
    bucket_counts = [
        math.ceil(n / max(rows_per_bucket, get_rows_per_task(spark)))
        for n in row_counts.values()
    ]
    buckets_by_month = map_from_arrays(lit(list(row_counts)), lit(bucket_counts))
    return pmod(F.hash("trip_id"), try_element_at(buckets_by_month, _load_month()))


def restated_zone_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Restate the stored monthly revenue per pickup location, and return before and after values.

    The first run writes the uncorrected summary as a baseline. Later runs reaggregate only the
    groups affected by new trips or changes. A group is replaced only if its trips or fares differ
    from the stored ones, so applying a log is idempotent.
    """
    output = OutputFolder(spark, output_dir)
    summary, intermediate, checkpoint = (
        SnapshotTable(output / year_table_name(name, year))
        for name in ("zone_revenue", "zone_revenue_workings", "zone_revenue_inputs")
    )
    valid = read_valid(spark, data_dir, year).withColumn(
        "pickup_month", trip.pickup_month()
    )
    input_state = materialize(
        _build_input_state(
            valid, get_latest_changes(read_corrections(spark, data_dir)), year
        )
    )
    changes = input_state.dropna(subset=["trip_id"])
    if checkpoint.exists():
        affected_groups = materialize(
            _find_affected_groups(valid, input_state, checkpoint.read())
        )
        if affected_groups.isEmpty():
            return _build_restatement_report(intermediate, summary)

        def join_affected_groups(df: DataFrame, how: str = "left_semi") -> DataFrame:
            return join_null_safe(
                df, broadcast_if_small(affected_groups), _GROUP_KEYS, how
            )

        recomputed = join_affected_groups(
            _before_and_after(join_affected_groups(valid), changes)
        )
        intermediate.replace(
            join_affected_groups(intermediate.read(), "left_anti").unionByName(
                recomputed
            )
        )
    else:
        intermediate.replace(_before_and_after(valid, changes))

    def read_metrics(suffix: str) -> DataFrame:
        metrics = (
            col(f"{metric}_{suffix}").alias(metric)
            for metric in ("trips", "revenue", "digest")
        )
        return intermediate.read().select(*_GROUP_KEYS, *metrics).filter("trips > 0")

    month = clock.month_label(col("pickup_month"))
    if not summary.exists():
        summary.replace_parts(read_metrics("before"), month)
    summary.merge(
        _find_changed_groups(summary.read(), read_metrics("after")),
        month,
        _upsert_groups,
    )
    # Write the checkpoint last so that an interrupted run is reprocessed.
    checkpoint.replace(input_state)
    return _build_restatement_report(intermediate, summary)


def _build_input_state(
    valid: DataFrame, latest_changes: DataFrame, year: int
) -> DataFrame:
    """Capture all inputs to the summary: a trip digest per group and the latest change per trip.

    Each change holds the trip's corrected group and fare, with a null month if the corrected trip
    is invalid or outside the year.
    """
    month = when(trip.picked_up_in_year(year) & trip.is_valid(), trip.pickup_month())
    changes = latest_changes.select(
        "trip_id",
        "change_id",
        month.alias("pickup_month"),
        "pickup_location_id",
        "fare_amount",
    )
    digests = valid.groupBy(*_GROUP_KEYS).agg(
        aggregate_digest("trip_id", "fare_amount").alias("digest")
    )
    return changes.unionByName(digests, allowMissingColumns=True)


def _find_affected_groups(
    valid: DataFrame, current_state: DataFrame, previous_state: DataFrame
) -> DataFrame:
    """Find groups whose trips changed, plus the source and target groups of changed corrections."""
    combined = current_state.unionByName(previous_state)
    state_diff = materialize(
        combined.groupBy(combined.columns).count().filter("count = 1")
    )
    groups = state_diff.dropna(subset=["pickup_month"]).select(*_GROUP_KEYS)
    changed_ids = state_diff.select("trip_id").dropna()
    if not changed_ids.isEmpty():
        original_trips = valid.join(
            broadcast_if_small(changed_ids), "trip_id", "left_semi"
        )
        groups = groups.union(original_trips.select(*_GROUP_KEYS))
    return groups.distinct()


def _before_and_after(valid: DataFrame, changes: DataFrame) -> DataFrame:
    """Aggregate each group before and after corrections, with digests for exact change detection.

    Corrected totals are recomputed from scratch. Subtracting from the old sum would leave
    floating-point error wherever a correction removes an extreme outlier fare.
    """
    columns = ["trip_id", *_GROUP_KEYS, "fare_amount"]
    originals = (
        valid.select(columns)
        .dropDuplicates(["trip_id"])
        .join(changes.select("trip_id", "change_id"), "trip_id", "left")
        .withColumn("is_original", lit(True))
    )
    replacements = changes.dropna(subset=["pickup_month"]).select(
        *columns, "change_id", lit(False).alias("is_original")
    )
    is_original = col("is_original")
    is_current = ~is_original | isnull("change_id")
    row_hash = xxhash64("trip_id", "fare_amount")
    return (
        originals.unionByName(replacements)
        .groupBy(*_GROUP_KEYS)
        .agg(
            count_if(is_original).alias("trips_before"),
            count_if(is_current).alias("trips_after"),
            sum_if(is_original, "fare_amount").alias("revenue_before"),
            sum_if(is_current, "fare_amount").alias("revenue_after"),
            bit_xor(when(is_original, row_hash)).alias("digest_before"),
            bit_xor(when(is_current, row_hash)).alias("digest_after"),
        )
    )


def _find_changed_groups(stored: DataFrame, restated: DataFrame) -> DataFrame:
    """Return new and updated groups, plus a tombstone (``trips = 0``) for each deleted group."""
    upserts = join_null_safe(
        restated, stored, [*_GROUP_KEYS, "trips", "digest"], "left_anti"
    )
    tombstones = join_null_safe(stored, restated, _GROUP_KEYS, "left_anti").withColumn(
        "trips", lit(0)
    )
    return upserts.unionByName(tombstones)


def _upsert_groups(stored: DataFrame, changed: DataFrame) -> DataFrame:
    unchanged = join_null_safe(stored, changed, _GROUP_KEYS, "left_anti")
    return unchanged.unionByName(changed.filter("trips > 0"))


def _build_restatement_report(
    intermediate: SnapshotTable, summary: SnapshotTable
) -> DataFrame:
    """Return each group's uncorrected metrics alongside those in the stored summary."""
    restated = summary.read().withColumnsRenamed(
        {"trips": "trips_after", "revenue": "revenue_after"}
    )
    metrics = ("trips_before", "trips_after", "revenue_before", "revenue_after")
    return (
        intermediate.read()
        .select(*_GROUP_KEYS, "trips_before", "revenue_before")
        .unionByName(restated, allowMissingColumns=True)
        .groupBy(*_GROUP_KEYS)
        .agg(*(total(name).alias(name) for name in metrics))
    )
