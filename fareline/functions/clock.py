"""Date and time expressions for local timestamps (``timestamp_ntz``).

Taxi meters record wall-clock time without a time zone. Several Spark date functions convert via
the session time zone and shift values that fall in a daylight-saving gap; these helpers do not.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    elt,
    lit,
    make_dt_interval,
    sequence,
    substring_index,
    trunc,
    when,
)

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Time band labels used in reports, mapped to their start hour.
TIME_BANDS = {
    "Madrugada": 0,
    "Mañana (Pico)": 6,
    "Mediodía (Valle)": 10,
    "Tarde (Pico)": 16,
    "Noche (Valle)": 20,
}


def date_to_timestamp(day: date) -> Column:
    """Convert a date to a timestamp literal at midnight."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def in_period(ts: Column, start: date, end: date) -> Column:
    """Check ``start <= ts < end`` using a simple range filter that allows predicate pushdown."""
    return (ts >= date_to_timestamp(start)) & (ts < date_to_timestamp(end))


def is_in_dates(day: Column, days: Iterable[str]) -> Column:
    """Check whether a date is in ``days``, given as ``YYYY-MM-DD`` strings."""
    return day.isin([lit(date_str).cast("date") for date_str in sorted(days)])


def month_bounds(month: str) -> tuple[date, date]:
    """Return the first day of a ``YYYY-MM`` month and the first day of the next month."""
    start = date.fromisoformat(f"{month}-01")
    return start, date(start.year + start.month // 12, start.month % 12 + 1, 1)


def days_of_year(year: int) -> Column:
    """Return an array of all dates in the year."""
    return sequence(lit(date(year, 1, 1)), lit(date(year, 12, 31)))


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def epoch_micros(ts: Column) -> Column:
    """Return integer microseconds since 1970-01-01 00:00, for exact timestamp arithmetic."""
    return (
        (ts - date_to_timestamp(date(1970, 1, 1))).cast("decimal(19,6)") * 1_000_000
    ).cast("long")


def month_start(ts: Column) -> Column:
    """Return the first day of the month as a date."""
    return trunc(ts.cast("date"), "month")


def month_label(ts: Column) -> Column:
    """Format a timestamp as ``YYYY-MM``."""
    return substring_index(ts.cast("date").cast("string"), "-", 2)


def day_start(ts: Column) -> Column:
    """Truncate a timestamp to the start of the day."""
    return ts.cast("date").cast("timestamp_ntz")


def hour_start(ts: Column) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return day_start(ts) + make_dt_interval(hours=F.hour(ts))


def make_interval(days: int = 0, hours: int = 0, minutes: int = 0) -> Column:
    """Build a fixed day-time interval to add to a timestamp."""
    return make_dt_interval(lit(days), lit(hours), lit(minutes))


def weekday_name(weekday: Column) -> Column:
    """Map a ``weekday()`` index (Monday is 0) to its full English name."""
    return elt(weekday + 1, *map(lit, WEEKDAYS))


def time_band(hour: Column) -> Column:
    """Map an hour of the day to its time band. A null hour defaults to the first band."""
    first_band, *later_bands = TIME_BANDS
    cases = (when(hour >= TIME_BANDS[band], band) for band in reversed(later_bands))
    return coalesce(*cases, lit(first_band))
