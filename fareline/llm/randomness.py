"""Statistical randomness tests for strings, implemented as column expressions.

A string is interpreted as digits of the smallest encoding that fits it, and tested for

- uniformity over that alphabet (chi-squared), by symbol and by character class;
- the number of runs in the alphabet's lower and upper half;
- serial correlation between adjacent symbols.

Passing these tests proves little for a short string, since ordinary words often pass too. The
statistics are therefore combined into a p-value: the probability that ordinary text of the same
length looks as random. It decreases with length and is used to control the false discovery rate.
"""

import math
from functools import reduce
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    cbrt,
    coalesce,
    exp,
    greatest,
    length,
    lit,
    position,
    replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    when,
    zip_with,
)

from fareline.llm.expressions import let, total

# Alphabets commonly used to encode keys, smallest first.
_ALPHANUMERIC = ascii_uppercase + ascii_lowercase + digits
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper-case hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper-case base36": digits + ascii_uppercase,
    "base62": _ALPHANUMERIC,
    "base64": _ALPHANUMERIC + "+/",
    "base64url": _ALPHANUMERIC + "-_",
}

# Probability that two letters drawn from ordinary words or identifiers are equal.
_INDEX_OF_COINCIDENCE = 0.055

# Fraction of truly random strings that each test may reject.
_SIGNIFICANCE_LEVEL = 0.001


def detect_alphabet(value: Column) -> Column:
    """Return the smallest alphabet that covers the string, or null if none does.

    Single-case alphabets require both letters and digits, or plain words and numbers would match.
    """
    is_mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]")

    def match_alphabet(alphabet: str) -> Column:
        is_match = translate(value, alphabet, "") == ""
        return when(
            is_match & is_mixed if len(alphabet) < len(_ALPHANUMERIC) else is_match,
            alphabet,
        )

    return coalesce(*map(match_alphabet, ENCODINGS.values()))


def compute_randomness_stats(value: Column, alphabet: Column) -> Column:
    """Compute the test statistics for a string of at least two symbols.

    ``symbols`` and ``classes`` are chi-squared values; ``runs`` and ``serial`` are z-scores.
    """
    n = length(value).cast("double")
    k = length(alphabet)

    def chi_squared_term(observed: Column, n_symbols: Column | int) -> Column:
        return coalesce(
            try_divide((observed - n * n_symbols / k) ** 2, n * n_symbols / k), lit(0.0)
        )

    def count_chars(string: Column, char_class: str) -> Column:
        return length(string) - length(translate(string, char_class, ""))

    symbol_terms = transform(
        split(alphabet, ""),
        lambda symbol: chi_squared_term(n - length(replace(value, symbol)), 1),
    )
    class_terms = [
        chi_squared_term(
            count_chars(value, char_class), count_chars(alphabet, char_class)
        )
        for char_class in (ascii_uppercase, ascii_lowercase, digits + "+/-_")
    ]

    def build_stats(products: Column) -> Column:
        sign_changes = size(F.filter(products, lambda product: product < 0))
        return struct(
            total(symbol_terms).alias("symbols"),
            sum(class_terms).alias("classes"),
            ((2 * sign_changes - (n - 1)) / sqrt(n - 1)).alias("runs"),
            (total(products) / ((k * k - 1) / 12 * sqrt(n - 1))).alias("serial"),
        )

    def multiply_adjacent(values: Column) -> Column:
        left, right = (F.slice(values, start, size(values) - 1) for start in (1, 2))
        return zip_with(left, right, lambda x, y: x * y)

    centred = transform(
        split(value, ""), lambda char: position(char, alphabet) - (k + 1) / 2
    )
    return let(let(centred, multiply_adjacent), build_stats)


def ordinary_text_p_value(value: Column) -> Column:
    """Return a string's p-value against ordinary text; 1 if it fails a test or fits no encoding."""

    def stats_to_p_value(alphabet: Column, stats: Column) -> Column:
        k, normal = length(alphabet), NormalDist()
        passes_tests = (
            (
                _chi_squared_z(stats["symbols"], k - 1)
                < normal.inv_cdf(1 - _SIGNIFICANCE_LEVEL)
            )
            & (stats["classes"] < -2 * math.log(_SIGNIFICANCE_LEVEL))
            & (F.abs(stats["runs"]) < normal.inv_cdf(1 - _SIGNIFICANCE_LEVEL / 2))
            & (F.abs(stats["serial"]) < normal.inv_cdf(1 - _SIGNIFICANCE_LEVEL / 2))
        )
        # For ordinary text the sum is non-central chi-squared, with noncentrality proportional to
        # the length. Patnaik's approximation converts it to a scaled central chi-squared.
        combined = stats["symbols"] + stats["runs"] ** 2 + stats["serial"] ** 2
        dof = k + 1
        noncentrality = length(value) * greatest(
            _INDEX_OF_COINCIDENCE * k - 1, lit(1.0)
        )
        scale = (dof + 2 * noncentrality) / (dof + noncentrality)
        z = _chi_squared_z(combined / scale, (dof + noncentrality) / scale)
        return when(passes_tests, let(z, _normal_cdf)).otherwise(1.0)

    def compute_p_value(alphabet: Column) -> Column:
        p_value = let(
            compute_randomness_stats(value, alphabet),
            lambda stats: stats_to_p_value(alphabet, stats),
        )
        return when(alphabet.isNull(), 1.0).otherwise(p_value)

    return let(detect_alphabet(value), compute_p_value)


def apply_benjamini_hochberg(candidates: Column, fdr: float) -> Column:
    """Keep structs whose ``chance`` passes Benjamini-Hochberg at false discovery rate ``fdr``."""

    def filter_significant(items: Column) -> Column:
        p_values = sort_array(items["chance"])
        cutoff = array_max(
            F.filter(p_values, lambda p, i: p <= fdr * (i + 1) / size(items))
        )
        return let(
            cutoff, lambda max_p: F.filter(items, lambda item: item["chance"] <= max_p)
        )

    return let(candidates, filter_significant)


def _chi_squared_z(value: Column, dof: Column) -> Column:
    """Convert a chi-squared value to a z-score using the Wilson-Hilferty transformation."""
    variance = 2 / (9 * dof)
    return (cbrt(value / dof) - 1 + variance) / sqrt(variance)


def _normal_cdf(z: Column) -> Column:
    """Approximate the standard normal CDF (Abramowitz and Stegun, 26.2.17)."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    coefficients = (1.330274429, -1.821255978, 1.781477937, -0.356563782, 0.319381530)
    series = reduce(lambda acc, coefficient: (acc + coefficient) * t, coefficients, 0.0)
    tail = exp(-z * z / 2) / math.sqrt(2 * math.pi) * series
    return when(z < 0, tail).otherwise(1 - tail)
