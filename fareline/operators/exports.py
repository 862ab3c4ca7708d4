"""Type casting and validation for fleet exports, whose values all arrive as strings."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from fareline.functions import casts
from fareline.operators.joins import look_up

TIME_COLUMNS = ("pickup_datetime", "dropoff_datetime")
KEY_COLUMN = "pickup_location_id"

# Misparsing these columns would assign a trip to the wrong period or zone.
STRICT_COLUMNS = (*TIME_COLUMNS, KEY_COLUMN)

COLUMN_CASTS = {
    "pickup_datetime": casts.to_time,
    "dropoff_datetime": casts.to_time,
    "passenger_count": casts.to_integer,
    "trip_distance": casts.to_number,
    "fare_amount": casts.to_number,
    "pickup_location_id": casts.to_integer,
}


def cast_records_lenient(records: DataFrame) -> DataFrame:
    """Cast every trip column to its target type, replacing malformed values with null."""
    return records.withColumns(
        {name: cast(col(name)) for name, cast in COLUMN_CASTS.items()}
    )


def cast_records_strict(records: DataFrame) -> DataFrame:
    """Cast like ``cast_records_lenient``, but fail on a malformed timestamp or pickup id."""
    return records.withColumns(
        {
            name: (
                casts.cast_strict(name, cast)
                if name in STRICT_COLUMNS
                else cast(col(name))
            )
            for name, cast in COLUMN_CASTS.items()
        }
    )


def _any_malformed(*columns: str) -> Column:
    return reduce(
        or_, (casts.is_malformed(col(name), COLUMN_CASTS[name]) for name in columns)
    )


def validate_records(
    records: DataFrame, columns: Sequence[str], fail_on_malformed: bool
) -> DataFrame:
    """Return ``record_id``, the given strict columns after casting, and a ``malformed`` flag.

    The flag is set if any of those columns is malformed. Unlike a lenient cast alone, this
    distinguishes malformed values from missing ones.
    """
    flagged_df = records.withColumn("malformed", _any_malformed(*columns))
    typed_df = (
        cast_records_strict(flagged_df)
        if fail_on_malformed
        else cast_records_lenient(flagged_df)
    )
    return typed_df.select("record_id", *columns, "malformed")


def validate_exports(records: DataFrame) -> DataFrame:
    """Return one row per export with its error counts, marked ``accepted`` if it has no errors."""
    bad_time = col("bad_time")
    bad_key = col("bad_key")
    return (
        records.withColumns(
            {
                "bad_time": _any_malformed(*TIME_COLUMNS),
                "bad_key": _any_malformed(KEY_COLUMN),
            }
        )
        .groupBy("export_id")
        .agg(
            count("*").alias("records"),
            count_if(bad_time).alias("bad_times"),
            count_if(bad_key).alias("bad_location_ids"),
            F.min(when(bad_time | bad_key, col("record_id"))).alias("first_bad_record"),
        )
        .withColumn("accepted", col("first_bad_record").isNull())
    )


def get_accepted_records(
    records: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Return typed records of accepted exports, given materialized ``validate_exports`` output."""
    accepted_df = look_up(
        records, validation_results.filter("accepted"), ["export_id"], "left_semi"
    )
    return cast_records_strict(accepted_df).select(records.columns)


def find_malformed_values(records: DataFrame) -> DataFrame:
    """Return one row per malformed timestamp or pickup id with its record, column and raw value."""
    error_structs = [
        struct(
            lit(name).alias("column_name"),
            when(_any_malformed(name), col(name)).alias("value"),
        )
        for name in STRICT_COLUMNS
    ]
    return records.select(
        "export_id", "record_id", inline(array(*error_structs))
    ).dropna(subset=["value"])
