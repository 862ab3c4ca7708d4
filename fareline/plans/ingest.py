"""Jobs that ingest trips from the published monthly files, the warehouse and fleet exports."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, lit

from fareline.functions import clock, trip
from fareline.functions.casts import is_full_match
from fareline.functions.figures import sum_if
from fareline.operators import exports
from fareline.operators.cleaning import with_default_passengers
from fareline.operators.digests import collect_digests_by_label
from fareline.operators.fences import FENCED_COLUMNS, GroupFences, is_within_fences
from fareline.operators.quantiles import value_counts
from fareline.rules import DEFAULT_RULES, DEFAULT_YEAR, CleaningRules
from fareline.sources.files import Folder, Journal
from fareline.sources.monthly import read_monthly_trips
from fareline.sources.outputs import OutputFolder, year_table_name
from fareline.sources.schemas import TRIP_VALUE_COLUMNS
from fareline.sources.scratch import materialize
from fareline.sources.snapshots import SnapshotTable, get_partition_values
from fareline.sources.tables import filter_by_year, read_text_trips, read_trips

log = logging.getLogger(__name__)


def monthly_file_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest the published files with warehouse column names, partitioned by file month.

    Loads all files, or only the file for ``month``; other partitions are left unchanged.
    ``in_file_month`` flags rows whose pickup time falls within their file's month.
    """
    trips_df = read_monthly_trips(spark, data_dir, month, check_first=True).withColumn(
        "in_file_month", trip.is_true(trip.picked_up_in_file_month())
    )
    output = OutputFolder(spark, output_dir)
    output.write_partitions("monthly_trips", trips_df, ["file_month"])
    return output.read("monthly_trips", trips_df.schema).select(
        "file_month",
        "vendor_id",
        *TRIP_VALUE_COLUMNS,
        "dropoff_location_id",
        "congestion_surcharge",
        "in_file_month",
    )


def monthly_file_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Clean and write each published month using its own IQR fences, and report what was dropped.

    The files are scanned twice regardless of the number of months. Rerunning a month overwrites
    only that month's partition, even if it no longer has any trusted trips.
    """
    trips_df = read_monthly_trips(spark, data_dir, month, check_first=True)
    is_raw = trip.picked_up_in_file_month()
    is_valid = is_raw & trip.is_valid()
    within_limits = (
        is_within_fences("trip_distance")
        & is_within_fences("fare_amount")
        & trip.is_under_caps(rules)
    )

    counts_df = materialize(
        value_counts(
            trips_df,
            "file_month",
            is_raw.alias("raw"),
            is_valid.alias("valid"),
            *FENCED_COLUMNS,
        )
    )
    fences = GroupFences.fit(
        counts_df.filter("valid"), ["file_month"], lit(rules.iqr_multiplier)
    )

    trusted_df = (
        fences.attach(trips_df.filter(is_valid))
        .filter(within_limits)
        .select(trips_df.columns)
    )
    file_month = col("file_month")
    months = get_partition_values(
        counts_df.filter(is_full_match(file_month, r"\d{4}-\d\d")), file_month
    )
    table = SnapshotTable(OutputFolder(spark, output_dir) / "trusted_monthly_trips")
    table.replace_parts(with_default_passengers(trusted_df, rules), file_month, months)

    raw_condition = col("raw")
    trusted_condition = col("valid") & within_limits
    revenue = col("fare_amount") * col("trips")
    return (
        fences.attach(counts_df)
        .groupBy("file_month")
        .agg(
            F.sum("trips").alias("file_rows"),
            sum_if(raw_condition, "trips").alias("raw_trips"),
            sum_if(trusted_condition, "trips").alias("trusted_trips"),
            sum_if(raw_condition, revenue).alias("gross_revenue"),
            sum_if(trusted_condition, revenue).alias("net_revenue"),
            F.max("trip_distance_upper").alias("distance_upper"),
            F.max("fare_amount_upper").alias("fare_upper"),
        )
    )


def incremental_trip_load(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    replayed_batches: int = 1,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally load valid trips, one batch per load month, and return daily totals.

    The table is partitioned by pickup month, then load month. Duplicates of a trip share a load
    time, so a batch appends only the IDs missing from its own partitions. Existing rows are never
    overwritten, even if a batch is redelivered with fewer trips.

    A journal records each loaded batch with a digest of its IDs, so a restart skips unchanged
    batches. Finally, the latest ``replayed_batches`` batches are replayed regardless of the
    journal, as if the warehouse had redelivered them.
    """
    output = OutputFolder(spark, output_dir)
    table = year_table_name("valid_trips", year)
    journal = Journal(output / year_table_name("loaded_batches", year))
    trips_df = read_trips(spark, data_dir)
    valid_df = (
        filter_by_year(trips_df, year)
        .filter(trip.is_valid())
        .withColumn("load_month", trip.load_month())
    )

    batch_digests = collect_digests_by_label(trips_df, trip.load_month(), "trip_id")
    pending_months = [
        month
        for month in sorted(batch_digests)
        if journal.state.get(month) != batch_digests[month]
    ]
    pending_months += sorted(batch_digests)[
        max(len(batch_digests) - replayed_batches, 0) :
    ]
    # Stage all batches in one scan; filtering per batch would rescan the source each time.
    is_pending = clock.is_in_dates(col("load_month"), pending_months)
    staged_df = OutputFolder(spark).replace(
        "landed", valid_df.filter(is_pending), ["load_month"]
    )
    staged_df = staged_df.withColumn("pickup_month", trip.pickup_month())
    for month in pending_months:
        _append_batch(
            output / table, staged_df.filter(col("load_month") == month), month
        )
        journal.record({month: batch_digests[month]})
        log.info("Loaded the batch of %s", month)

    return (
        output.read(table, staged_df.schema)
        .groupBy(trip.pickup_date().alias("pickup_date"))
        .agg(
            count("*").alias("trips"),
            F.sum("fare_amount").alias("revenue"),
            count_if(col("load_month") > col("pickup_month")).alias("late_trips"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def _append_batch(table: Folder, batch_df: DataFrame, month: str) -> None:
    partitions = [
        table / pickup_month / f"load_month={month}" for pickup_month in table.names()
    ]
    new_trips_df = batch_df.distinct()
    if existing_paths := [
        partition.path for partition in partitions if partition.exists()
    ]:
        existing_ids_df = table.spark.read.schema(
            batch_df.select("trip_id").schema
        ).parquet(*existing_paths)
        new_trips_df = new_trips_df.join(existing_ids_df, "trip_id", "left_anti")
    new_trips_df.write.partitionBy("pickup_month", "load_month").parquet(
        table.path, mode="append"
    )


def unified_trip_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write a unified trip history, preferring each month's published file over the warehouse.

    A journal records a digest of each month's source rows, and only months whose digest changed
    are rewritten. Publishing a month therefore leaves all other partitions untouched.
    """
    output = OutputFolder(spark, output_dir)
    table_name = "trip_history"
    month = trip.pickup_month()
    published_df = read_monthly_trips(spark, data_dir, check_first=True)
    warehouse_df = read_trips(spark, data_dir).filter(
        col("pickup_datetime").isNotNull()
    )

    # Warehouse rows that share an ID are duplicates, so hashing a month's IDs is sufficient.
    source_digests = collect_digests_by_label(warehouse_df, month, "trip_id")
    valid_months_df = published_df.filter(
        is_full_match(col("file_month"), r"\d{4}-(0[1-9]|1[0-2])")
    )
    published_digests = collect_digests_by_label(
        valid_months_df, concat("file_month", lit("-01")), *published_df.columns
    )
    source_digests |= published_digests
    journal = Journal(output / "history_sources")
    stored_digests = journal.state.get("months", {})
    changed_months = {
        month_start
        for month_start in source_digests | stored_digests
        if source_digests.get(month_start, []) != stored_digests.get(month_start, [])
    }

    warehouse_updates_df = warehouse_df.filter(
        clock.is_in_dates(month, changed_months - published_digests.keys())
    )
    published_updates_df = published_df.filter(
        trip.picked_up_in_file_month() & clock.is_in_dates(month, changed_months)
    )
    history_df = (
        warehouse_updates_df.withColumn("origin", lit("warehouse"))
        .unionByName(
            published_updates_df.withColumn("origin", lit("file")),
            allowMissingColumns=True,
        )
        .withColumn("pickup_month", month)
        .drop("file_month")
    )
    if changed_months:
        # Invalidate the digests first so these months are always rewritten after an interruption.
        journal.record({"months": stored_digests | dict.fromkeys(changed_months)})
        output.write_partitions(
            table_name, history_df, ["pickup_month"], changed_months
        )
        journal.record({"months": source_digests})
    output_columns = [
        "origin",
        "pickup_month",
        "trip_id",
        *TRIP_VALUE_COLUMNS,
        "congestion_surcharge",
    ]
    return output.read(table_name, history_df.schema).select(output_columns)


def text_lenient_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the fleet exports, setting malformed values to null and flagging complete records."""
    typed_df = exports.cast_records_lenient(read_text_trips(spark, data_dir))
    return typed_df.select(
        "record_id", *TRIP_VALUE_COLUMNS, trip.is_complete().alias("complete")
    )


def text_strict_validation(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load fleet exports with no malformed timestamp or pickup ID, and return validation results.

    Each export is accepted or rejected as a whole. All malformed values are listed for the sender.
    """
    records_df = read_text_trips(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    with output.draft() as staging:
        validation_df = staging.table(
            "export_verdicts", exports.validate_exports(records_df)
        )
        staging.table(
            "exported_trips", exports.get_accepted_records(records_df, validation_df)
        )
        staging.table("malformed_values", exports.find_malformed_values(records_df))
    return output.read("export_verdicts", validation_df.schema)
