"""Totals, percentages and number formatting for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_number,
    lit,
    replace,
    try_divide,
    when,
)


def total(amount: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(amount), lit(0))


def sum_if(condition: Column, amount: Column | str) -> Column:
    """Sum ``amount`` over the rows that match a condition, defaulting to 0."""
    return total(when(condition, col(amount) if isinstance(amount, str) else amount))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is zero."""
    return try_divide(numerator * 100.0, denominator)


def percent_decrease(before: Column, after: Column) -> Column:
    """Return the percentage decrease from ``before`` to ``after``; negative for an increase."""
    return percent(before - after, before)


def percent_text(value: Column) -> Column:
    """Format a percentage, e.g. ``12.34%``."""
    return concat(replace(format_number(value, 2), lit(",")), lit("%"))


def dollar_text(amount: Column) -> Column:
    """Format a dollar amount independently of locale, e.g. ``$1,234.56`` or ``$-5.00``."""
    return concat(lit("$"), format_number(amount, 2))
