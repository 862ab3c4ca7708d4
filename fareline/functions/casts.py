"""Strict string casts that accept one format per type.

Spark's built-in casts are too lenient for ingestion: they parse ``2022`` as a timestamp, ``1f``
as a number and ``inf`` as a fare. Each cast here first validates the entire trimmed value against
a regex.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnan,
    lit,
    raise_error,
    trim,
    when,
)

Cast = Callable[[Column], Column]

_TIMESTAMP_PATTERN = (
    r"(?!0000)\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
)
_NUMBER_PATTERN = r"[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?"
_INTEGER_PATTERN = r"[+-]?\d++"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check that the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    trimmed = trim(text)
    return when(is_full_match(trimmed, pattern), trimmed.try_cast(data_type))


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null. Spark would otherwise treat it as greater than every number."""
    return when(~isnan(number), number)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def to_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS``, allowing ``T`` and up to six decimals; null if invalid."""
    return _cast_if_matches(text, _TIMESTAMP_PATTERN, "timestamp_ntz")


def to_number(text: Column) -> Column:
    """Parse a finite double with optional sign, decimal point and exponent; null if invalid."""
    return finite_or_null(_cast_if_matches(text, _NUMBER_PATTERN, "double"))


def to_integer(text: Column) -> Column:
    """Parse a 64-bit integer with an optional sign; null if invalid or out of range."""
    return _cast_if_matches(text, _INTEGER_PATTERN, "long")


def is_malformed(text: Column, cast: Cast) -> Column:
    """Check whether a value fails the cast. Null and blank values are missing, not malformed."""
    return text.isNotNull() & (trim(text) != "") & cast(text).isNull()


def cast_strict(column_name: str, cast: Cast) -> Column:
    """Cast a string column, failing the job on a malformed value instead of returning null."""
    text = col(column_name)
    error = raise_error(concat(lit(f"Malformed {column_name}: "), text))
    return coalesce(cast(text), when(trim(text) != "", error))
