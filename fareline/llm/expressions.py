"""Helpers for row-level array expressions that need no Python UDF or shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    get,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Inside a lambda, Spark would recompute it per use."""
    return transform(array(value), lambda bound: body(bound))[0]


def total(numbers: Column) -> Column:
    """Return the sum of an array as a double."""
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)


def distinct(structs: Column) -> Column:
    """Sort and deduplicate an array of structs. ``array_distinct`` would compare every pair."""
    return let(
        sort_array(structs),
        lambda ordered: F.filter(
            ordered, lambda x, i: ~x.eqNullSafe(get(ordered, i - 1))
        ),
    )


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum or maximum.

    The stride doubles in each pass. Appending to an array instead would take quadratic time.
    """
    passes = sequence(lit(0), log2(size(numbers) + 1).cast("int"))

    def apply_pass(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(
                combine(get(acc, i - stride), x)
            ),
        )

    return aggregate(
        transform(passes, lambda n: F.pow(2, n).cast("int")), numbers, apply_pass
    )


def find_matches(text: Column, pattern: str) -> Column:
    """Find the leftmost non-overlapping matches of a regex, which must not match the empty string.

    Each match is a struct of ``start``, exclusive ``end`` (0-based code points) and ``value``.
    """

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        deltas = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        matches = zip_with(
            values,
            prefix_scan(deltas, lambda acc, x: acc + x),
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return when(size(values) > 0, matches).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)
