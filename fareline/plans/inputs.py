"""Readers for the raw, valid and trusted trips that jobs use as input."""

from pyspark.sql import Column, DataFrame, SparkSession

from fareline.functions import trip
from fareline.operators.cleaning import Cleaner, with_default_passengers
from fareline.rules import CleaningRules
from fareline.sources.schemas import conform_trips
from fareline.sources.tables import filter_by_year, read_table


def read_raw(
    spark: SparkSession, data_dir: str, year: int, predicate: Column | None = None
) -> DataFrame:
    """Read trips picked up in ``year``, filtered by any ``predicate`` (see ``conform_trips``)."""
    return filter_by_year(
        conform_trips(read_table(spark, data_dir, "trips"), predicate), year
    )


def read_valid(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    """Read the year's trips that have ordered timestamps and a positive distance and fare."""
    return read_raw(spark, data_dir, year, trip.is_valid())


def read_trusted(
    spark: SparkSession, data_dir: str, year: int, rules: CleaningRules
) -> DataFrame:
    """Read the year's trips that pass all cleaning rules. Fitting the IQR fences costs one scan."""
    source_df = read_table(spark, data_dir, "trips")
    cleaner = Cleaner.fit(filter_by_year(conform_trips(source_df), year), rules)
    trusted_df = filter_by_year(conform_trips(source_df, cleaner.is_trusted()), year)
    return with_default_passengers(trusted_df, rules)
