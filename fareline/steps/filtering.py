"""Steps that apply each cleaning rule separately. In a full run, earlier rules mask later ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if

from fareline.functions import trip
from fareline.operators import cleaning, fences
from fareline.operators.quantiles import compute_exact_quantiles, value_counts
from fareline.plans.inputs import read_raw, read_trusted, read_valid
from fareline.rules import DEFAULT_RULES, DEFAULT_YEAR
from fareline.sources.scratch import materialize


def filter_chronological(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return raw trips whose pickup precedes their dropoff."""
    return read_raw(spark, data_dir, year).filter(trip.is_chronological())


def filter_positive(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return raw trips with a positive distance and fare."""
    return read_raw(spark, data_dir, year, trip.has_positive_amounts())


def filter_basic_validity(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return raw trips that pass both validation rules, keeping all columns."""
    return read_valid(spark, data_dir, year)


def rejected_rows(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return raw trips that fail validation, including on nulls, with the first failed rule."""
    tagged_df = read_raw(spark, data_dir, year).withColumn(
        "failed_rule", cleaning.failed_validation_rule()
    )
    return tagged_df.dropna(subset=["failed_rule"])


def reject_counts(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Count rejected raw trips by the first validation rule they fail."""
    failed_rule = cleaning.failed_validation_rule()
    return (
        read_raw(spark, data_dir, year)
        .agg(
            *(
                count_if(failed_rule == rule).alias(rule)
                for rule in cleaning.VALIDATION_RULES
            )
        )
        .unpivot([], None, "failed_rule", "rejected")
    )


def exact_quartiles(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute exact distance and fare quartiles, each over all valid trips."""
    unpivoted_df = read_valid(spark, data_dir, year).unpivot(
        [], list(fences.FENCED_COLUMNS), "column_name", "value"
    )
    counts_df = materialize(value_counts(unpivoted_df, "column_name", "value"))
    return compute_exact_quantiles(
        counts_df, ["column_name"], "value", fences.QUARTILES
    )


def filter_iqr(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    column: str = "trip_distance"
) -> DataFrame:
    """Return valid trips within the IQR fences of one numeric column."""
    return fences.drop_outliers(read_valid(spark, data_dir, year), [column])


def filter_iqr_chain(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Filter valid trips by distance IQR fences, then by the remaining trips' fare IQR fences."""
    return fences.drop_outliers(read_valid(spark, data_dir, year))


def drop_missing(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return raw trips with a non-null pickup time, dropoff time, distance and fare."""
    return read_raw(spark, data_dir, year, trip.is_complete())


def fill_defaults(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return raw trips with missing passenger counts filled with 1."""
    return cleaning.with_default_passengers(read_raw(spark, data_dir, year))


def filter_hard_caps(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return raw trips under the hard caps on distance and fare."""
    return read_raw(spark, data_dir, year, trip.is_under_caps())


def filter_kpi_eligible(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return trusted trips that meet the minimum duration for zone KPIs."""
    return read_trusted(spark, data_dir, year, DEFAULT_RULES).filter(
        trip.is_kpi_eligible()
    )
