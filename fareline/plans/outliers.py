"""Jobs that compute and evaluate the IQR fences used for outlier detection."""

from collections.abc import Sequence
from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    floor,
    isnull,
    least,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fareline.functions import trip
from fareline.functions.figures import total, sum_if
from fareline.operators import fences
from fareline.operators.cleaning import cleaning_outcomes
from fareline.operators.fences import FENCED_COLUMNS, GroupFences, is_within_fences
from fareline.operators.ordered import add_running_totals
from fareline.operators.quantiles import value_counts
from fareline.plans.inputs import read_valid
from fareline.rules import DEFAULT_RULES, DEFAULT_YEAR, CleaningRules
from fareline.sources.outputs import OutputFolder, year_table_name
from fareline.sources.scratch import materialize


def iqr_fences(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    multiplier: float = DEFAULT_RULES.iqr_multiplier,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the year's exact quartiles and IQR fences for distance and fare, for later runs."""
    fences_df = fences.build_exact_fence_table(
        read_valid(spark, data_dir, year), multiplier
    )
    return OutputFolder(spark, output_dir).replace(
        year_table_name("fences", year), fences_df
    )


def approx_iqr_fences(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    multiplier: float = DEFAULT_RULES.iqr_multiplier,
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute IQR fences from approximate quartiles, for high-cardinality columns."""
    valid_df = read_valid(spark, data_dir, year)
    approx_fences = fences.approximate_fences(valid_df, multiplier, rank_error)
    return fences.build_fence_table(valid_df.withColumn("trips", lit(1)), approx_fences)


def iqr_multiplier_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    multipliers: Sequence[float] = (1.0, 1.5, 2.0, 3.0),
) -> DataFrame:
    """Compute the trip count and revenue retained at each IQR multiplier in a single scan."""
    indexed_multipliers = posexplode(lit([float(value) for value in multipliers]))
    group_keys = ["setting", "multiplier"]
    counts_df = (
        materialize(value_counts(read_valid(spark, data_dir, year), *FENCED_COLUMNS))
        # Add a zero-count row so every multiplier appears in the result even with no trips.
        .unionByName(spark.range(1).toDF("trips"), allowMissingColumns=True)
        .select("*", indexed_multipliers.alias(*group_keys))
        .withColumn("setting", col("setting") + 1)
    )
    is_inlier = is_within_fences("trip_distance") & is_within_fences("fare_amount")
    return (
        GroupFences.fit(counts_df, group_keys, col("multiplier"))
        .attach(counts_df)
        .groupBy(group_keys)
        .agg(
            F.max("trip_distance_upper").alias("distance_upper"),
            F.max("fare_amount_upper").alias("fare_upper"),
            sum_if(is_inlier, "trips").alias("rows_kept"),
            sum_if(is_inlier, col("fare_amount") * col("trips")).alias("revenue_kept"),
        )
    )


def zone_iqr_outliers(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    multiplier: float = DEFAULT_RULES.iqr_multiplier,
) -> DataFrame:
    """Find valid trips outside per-pickup-location IQR fences, which adapt to e.g. airports."""
    valid_df = read_valid(spark, data_dir, year)
    counts_df = materialize(
        value_counts(valid_df, "pickup_location_id", *FENCED_COLUMNS)
    )
    location_fences = GroupFences.fit(
        counts_df, ["pickup_location_id"], lit(multiplier)
    )
    violations = [
        when(
            ~is_within_fences(column),
            struct(
                lit(column).alias("column_name"),
                col(column).alias("observed"),
                col(f"{column}_lower").alias("lower_fence"),
                col(f"{column}_upper").alias("upper_fence"),
            ),
        )
        for column in FENCED_COLUMNS
    ]
    return (
        location_fences.attach(valid_df)
        .where(~(is_within_fences("trip_distance") & is_within_fences("fare_amount")))
        .withColumn("first_breach", coalesce(*violations))
        .select("trip_id", "pickup_location_id", "first_breach.*")
    )


def iqr_until_stable(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    multiplier: float = DEFAULT_RULES.iqr_multiplier,
) -> DataFrame:
    """Remove outliers iteratively until none remain, and return one summary row per pass.

    The trips are scanned once; each pass operates on trip counts grouped by distance and fare.
    """
    counts_df = materialize(
        value_counts(read_valid(spark, data_dir, year), *FENCED_COLUMNS)
    )
    pass_results = [
        asdict(result)
        for result in fences.run_passes_until_stable(counts_df, multiplier)
    ]
    schema = StructType.fromDDL(
        "round_no int, rows_in long, rows_out long, "
        "distance_upper double, fare_upper double, revenue_out double"
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(pass_results, to_arrow_schema(schema))
    )


def fare_distance_histogram(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Count valid and trusted trips in 1-mile by $5 bins; the bins at the caps are open-ended."""
    miles = floor(least("trip_distance", lit(rules.max_distance)))
    dollars = floor(least("fare_amount", lit(rules.max_fare)))
    return (
        cleaning_outcomes(read_valid(spark, data_dir, year), rules)
        .groupBy(
            miles.cast("int").alias("miles_from"),
            (dollars - dollars % 5).cast("int").alias("fare_from"),
        )
        .agg(
            total("trips").alias("valid_trips"),
            sum_if(isnull("failed_rule"), "trips").alias("trusted_trips"),
        )
    )


def monthly_distribution_drift(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Measure month-over-month drift in distance and fare, which makes saved IQR fences stale.

    ``ks_distance`` is the exact two-sample Kolmogorov-Smirnov statistic, from 0 to 1.
    """
    group_keys = ["column_name", "pickup_month"]
    unpivoted_df = (
        read_valid(spark, data_dir, year)
        .withColumn("pickup_month", trip.pickup_month())
        .unpivot("pickup_month", list(FENCED_COLUMNS), "column_name", "value")
    )
    # Each count is used twice: as its own month's sample and as the next month's baseline.
    lag = col("lag")
    paired_counts_df = (
        value_counts(unpivoted_df, *group_keys, "value")
        .withColumn("lag", explode(lit([0, 1])))
        .withColumn("pickup_month", add_months("pickup_month", lag))
        .groupBy(*group_keys, "value")
        .agg(
            sum_if(lag == 0, "trips").alias("now"),
            sum_if(lag == 1, "trips").alias("before"),
        )
    )
    current_cdf, previous_cdf = (
        try_divide(f"{period}_so_far", f"{period}_total")
        for period in ("now", "before")
    )
    return (
        add_running_totals(paired_counts_df, group_keys, "value", ["now", "before"])
        .groupBy(group_keys)
        .agg(
            F.sum("now").alias("trips"),
            F.sum("before").alias("previous_trips"),
            F.max(F.abs(current_cdf - previous_cdf)).alias("ks_distance"),
        )
        .where("trips > 0 and previous_trips > 0")
    )
