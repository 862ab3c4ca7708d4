"""Exact quantiles, computed from counts of distinct values.

Taximeters produce only a few thousand distinct distances and fares, so counting values first
reduces any number of trips to a small table before anything is shuffled or sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, percentile, when

from fareline.functions.figures import total
from fareline.operators.ordered import add_running_totals
from fareline.session import get_rows_per_task


def value_counts(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per distinct combination of values, with its row count in ``trips``."""
    return df.groupBy(*columns).agg(count("*").alias("trips"))


def merge_counts(counts: DataFrame, *columns: Column | str) -> DataFrame:
    """Roll up ``value_counts`` to fewer grouping columns."""
    return counts.groupBy(*columns).agg(F.sum("trips").alias("trips"))


def get_max_group_size(counts: DataFrame, keys: Sequence[str]) -> int:
    """Return the number of rows in the largest group."""
    if not keys:
        return counts.count()
    return counts.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def compute_exact_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities: Mapping[str, float],
    max_group_size: int | None = None,
) -> DataFrame:
    """Compute quantiles per group, interpolating linearly at zero-based position ``p * (n - 1)``.

    Spark's ``percentile`` holds all distinct values of a group in one task's memory, so it is used
    only when every group is known to be small. Otherwise the values at the target positions are
    found from running totals, which works for any number of distinct values.

    Args:
        counts: Materialized ``value_counts`` that include ``keys`` and ``column``.
        keys: The grouping columns. If empty, the result is one row even for empty input.
        column: The value column; nulls are ignored.
        probabilities: A mapping from each output column name to its probability ``p``.
        max_group_size: A known upper bound on ``get_max_group_size``, to avoid computing it.

    Returns:
        The keys, the group's ``trips`` and one column per probability.
    """
    counts = counts.filter(col(column).isNotNull())
    if max_group_size is None:
        max_group_size = get_max_group_size(counts, keys)
    if max_group_size > get_rows_per_task(counts.sparkSession):
        return _compute_quantiles_by_position(
            merge_counts(counts, *keys, column), keys, column, probabilities
        )

    quantiles = percentile(column, list(probabilities.values()), col("trips"))
    return counts.groupBy(*keys).agg(
        total("trips").alias("trips"),
        *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
    )


def _compute_quantiles_by_position(
    counts: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    def interpolate_quantile(probability: float) -> Column:
        position = (col("trips_total") - 1) * probability
        low = F.min(when(col("trips_so_far") > floor(position), col(column)))
        high = F.min(when(col("trips_so_far") > ceil(position), col(column)))
        fraction = F.max(position - floor(position))
        return when(low == high, low).otherwise((1 - fraction) * low + fraction * high)

    return (
        add_running_totals(counts, keys, column, ["trips"])
        .groupBy(*keys)
        .agg(
            total("trips").alias("trips"),
            *(
                interpolate_quantile(probability).alias(name)
                for name, probability in probabilities.items()
            ),
        )
    )
