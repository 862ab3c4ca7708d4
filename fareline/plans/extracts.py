"""Jobs that extract subsets of trips for inspection or trial runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, isnull, lit, when

from fareline.functions import trip
from fareline.operators import cleaning
from fareline.operators.duplicates import deduplicate_by_id
from fareline.operators.ranks import get_top_n_per_group
from fareline.operators.sampling import limit_by_trip_id, stratified_sample
from fareline.plans.inputs import read_raw, read_valid
from fareline.rules import DEFAULT_RULES, DEFAULT_YEAR, CleaningRules
from fareline.sources.schemas import TRIP_VALUE_COLUMNS


def capped_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    row_cap: int = 10_000,
) -> DataFrame:
    """Return the raw rows with the lowest trip IDs as a deterministic extract for trial runs."""
    return limit_by_trip_id(
        read_raw(spark, data_dir, year).select("trip_id", *TRIP_VALUE_COLUMNS), row_cap
    )


def stage_previews(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    rules: CleaningRules = DEFAULT_RULES,
    raw_rows: int = 10,
    stage_rows: int = 5,
) -> DataFrame:
    """Preview the first rows by ID of raw trips, both invalid categories and trusted trips."""
    raw_df = read_raw(spark, data_dir, year)
    outcome = coalesce(
        cleaning.Cleaner.fit(raw_df, rules).failed_rule(), lit("trusted")
    )
    output_columns = ["trip_id", *trip.REQUIRED_COLUMNS]
    max_rows = max(raw_rows, stage_rows)
    # The top N raw rows are a subset of the top N rows per outcome, so one scan covers all stages.
    staged_df = (
        get_top_n_per_group(
            raw_df.select(outcome.alias("outcome"), *output_columns),
            ["outcome"],
            ["trip_id"],
            max_rows,
        )
        .withColumn("stage", explode(array(lit("raw"), "outcome")))
        .filter(~col("stage").isin(*cleaning.LIMIT_RULES))
    )
    return (
        get_top_n_per_group(staged_df, ["stage"], ["trip_id"], max_rows)
        .filter(
            col("place") <= when(col("stage") == "raw", raw_rows).otherwise(stage_rows)
        )
        .select("stage", col("place").alias("row_no"), *output_columns)
    )


def basic_valid_trips(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return trips with ordered timestamps and positive amounts, keeping outliers for analysis."""
    return read_valid(spark, data_dir, year).select("trip_id", *TRIP_VALUE_COLUMNS)


def missing_and_caps_clean(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Apply only the missing-value rules and hard caps to raw trips, and flag imputed values."""
    filtered_df = (
        read_raw(spark, data_dir, year, trip.is_complete() & trip.is_under_caps(rules))
        .select("trip_id", *TRIP_VALUE_COLUMNS)
        .withColumn("passenger_count_filled", isnull("passenger_count"))
    )
    return cleaning.with_default_passengers(filtered_df, rules)


def stratified_trip_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    per_zone: int = 50,
    seed: int = 0,
) -> DataFrame:
    """Return a weighted random sample of valid trips, stratified by pickup location."""
    trips_df = deduplicate_by_id(
        read_valid(spark, data_dir, year),
        "pickup_location_id",
        "pickup_datetime",
        "trip_distance",
        "fare_amount",
    )
    return stratified_sample(trips_df, ["pickup_location_id"], per_zone, seed)
