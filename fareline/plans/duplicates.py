"""Jobs that deduplicate and match trip records, within the warehouse and across sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from fareline.operators.duplicates import RIDE_KEY, deduplicate_rides, pair_refunds
from fareline.operators.near_duplicates import group_near_duplicates
from fareline.plans.inputs import read_valid
from fareline.rules import DEFAULT_YEAR
from fareline.sources.monthly import read_monthly_trips
from fareline.sources.tables import filter_by_month, read_trips


def trip_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trips delivered more than once, under the same id or different ids."""
    trips = read_trips(spark, data_dir).select(
        "trip_id", *RIDE_KEY, "trip_distance", "fare_amount", "tip_amount", "loaded_at"
    )
    return deduplicate_rides(trips).select(
        "trip_id",
        "pickup_datetime",
        "fare_amount",
        "tip_amount",
        "loaded_at",
        "copies",
        "distinct_ids",
    )


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the charge it reverses; cleaning drops refunds but keeps the charges."""
    return pair_refunds(read_trips(spark, data_dir))


def near_duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    tolerance_seconds: int = 60
) -> DataFrame:
    """Transitively group valid trips that differ only by id and a small clock drift."""
    return group_near_duplicates(read_valid(spark, data_dir, year), tolerance_seconds)


def source_reconciliation(
    spark: SparkSession, data_dir: str, *, month: str = "2022-12"
) -> DataFrame:
    """Return the month's rides that differ between the warehouse and the published files."""

    def select_source(trips: DataFrame, is_warehouse: bool) -> DataFrame:
        return filter_by_month(trips, month).select(
            *RIDE_KEY, "fare_amount", lit(is_warehouse).alias("in_warehouse")
        )

    in_warehouse = col("in_warehouse")
    fare = col("fare_amount")
    status = (
        when(col("file_rows") == 0, "only_warehouse")
        .when(col("warehouse_rows") == 0, "only_file")
        .when(col("warehouse_rows") != col("file_rows"), "count_differs")
        .when(~col("warehouse_fare").eqNullSafe(col("file_fare")), "fare_differs")
    )
    return (
        select_source(read_trips(spark, data_dir), True)
        .unionByName(select_source(read_monthly_trips(spark, data_dir), False))
        .groupBy(*RIDE_KEY)
        .agg(
            count_if(in_warehouse).alias("warehouse_rows"),
            count_if(~in_warehouse).alias("file_rows"),
            F.max(when(in_warehouse, fare)).alias("warehouse_fare"),
            F.max(when(~in_warehouse, fare)).alias("file_fare"),
        )
        .withColumn("status", status)
        .filter(col("status").isNotNull())
    )
