"""Row-level trip metrics and predicates.

These expect the warehouse column names with NaN already replaced by null, as returned by
``fareline.sources.schemas.conform_trips``. A predicate on a missing value evaluates to null, so
``where`` drops the row; use ``is_not_true`` to select such rows.
"""

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnotnull, lit, try_divide

from fareline.functions import clock
from fareline.rules import DEFAULT_RULES, CleaningRules

ROUTE_COLUMNS = ("pickup_location_id", "dropoff_location_id")
REQUIRED_COLUMNS = (
    "pickup_datetime",
    "dropoff_datetime",
    "trip_distance",
    "fare_amount",
)


def duration_seconds() -> Column:
    """Return the time from pickup to dropoff in fractional seconds."""
    return clock.seconds_between(col("pickup_datetime"), col("dropoff_datetime"))


def minutes() -> Column:
    """Return the trip duration in fractional minutes."""
    return duration_seconds() / 60


def duration_hours() -> Column:
    """Return the trip duration in fractional hours."""
    return minutes() / 60


def pickup_date() -> Column:
    """Return the pickup date."""
    return col("pickup_datetime").cast("date")


def pickup_month() -> Column:
    """Return the first day of the pickup month."""
    return clock.month_start(col("pickup_datetime"))


def load_month() -> Column:
    """Return the first day of the month in which the trip was loaded into the warehouse."""
    return clock.month_start(col("loaded_at"))


def fare_per_mile() -> Column:
    """Return the fare in dollars per mile, or null if the distance is zero."""
    return try_divide("fare_amount", "trip_distance")


def fare_per_minute() -> Column:
    """Return the fare in dollars per minute, or null if the duration is zero."""
    return try_divide("fare_amount", minutes())


def speed_mph() -> Column:
    """Return the speed in mph with no plausibility check, or null if the duration is zero."""
    return try_divide("trip_distance", duration_hours())


def picked_up_in_year(year: int) -> Column:
    """Check that the pickup falls in the given calendar year."""
    return clock.in_period(
        col("pickup_datetime"), date(year, 1, 1), date(year + 1, 1, 1)
    )


def picked_up_in_file_month() -> Column:
    """Check that the pickup month matches the month of the trip's source file."""
    return clock.month_label(col("pickup_datetime")) == col("file_month")


def is_complete() -> Column:
    """Check that both timestamps, the distance and the fare are non-null."""
    return reduce(and_, map(isnotnull, REQUIRED_COLUMNS))


def is_chronological() -> Column:
    """Check that the pickup is strictly before the dropoff."""
    return col("pickup_datetime") < col("dropoff_datetime")


def has_positive_amounts() -> Column:
    """Check that distance and fare are both positive."""
    return (col("trip_distance") > 0) & (col("fare_amount") > 0)


def is_valid() -> Column:
    """Check that the trip passes row-level validation, which does not depend on other trips."""
    return is_chronological() & has_positive_amounts()


def is_under_caps(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Check that distance and fare are both strictly below their hard caps."""
    return (col("trip_distance") < rules.max_distance) & (
        col("fare_amount") < rules.max_fare
    )


def is_kpi_eligible() -> Column:
    """Check that the trip qualifies for ratio KPIs: positive amounts and over a minute long."""
    return has_positive_amounts() & (duration_seconds() > 60)


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return coalesce(condition, lit(False))


def is_not_true(condition: Column) -> Column:
    """Return true where a condition is false or null."""
    return ~is_true(condition)
