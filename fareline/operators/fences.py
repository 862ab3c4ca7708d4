"""Outlier fences: a multiple of the interquartile range (IQR) below Q1 and above Q3.

Columns are filtered sequentially. Fare quartiles are computed only from trips within the distance
fences, so that distance outliers do not distort the fare bounds.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, isnotnull, lit, struct

from fareline.functions.figures import total, sum_if
from fareline.operators.joins import broadcast_if_small, join_null_safe
from fareline.operators.quantiles import (
    compute_exact_quantiles,
    get_max_group_size,
    value_counts,
)
from fareline.operators.sketches import estimate_quantiles
from fareline.rules import DEFAULT_RULES
from fareline.sources.scratch import cached, materialize

FENCED_COLUMNS = ("trip_distance", "fare_amount")
QUARTILES = {"q1": 0.25, "q3": 0.75}


@dataclass(frozen=True)
class Fence:
    """The quartiles and inclusive bounds of one column; all None if there were no trips."""

    column_name: str
    rows_in: int
    q1: float | None
    q3: float | None
    lower_fence: float | None
    upper_fence: float | None

    @classmethod
    def around(
        cls,
        column_name: str,
        rows_in: int,
        q1: float | None,
        q3: float | None,
        multiplier: float,
    ) -> "Fence":
        """Build a fence from the quartiles and an IQR multiplier."""
        if q1 is None or q3 is None:
            return cls(column_name, rows_in, None, None, None, None)
        margin = multiplier * (q3 - q1)
        return cls(column_name, rows_in, q1, q3, q1 - margin, q3 + margin)

    def admits(self) -> Column:
        """Return a predicate for values within the bounds. Null bounds match no rows."""
        return col(self.column_name).between(
            lit(self.lower_fence), lit(self.upper_fence)
        )


def within(fences: Iterable[Fence]) -> Column:
    """Return a predicate for rows within all of the given fences."""
    condition = lit(True)
    for fence in fences:
        condition &= fence.admits()
    return condition


def fences_from_counts(
    counts: DataFrame,
    max_values: int,
    multiplier: float,
    columns: Sequence[str] = FENCED_COLUMNS,
) -> tuple[Fence, ...]:
    """Compute exact fences from materialized ``value_counts``.

    ``max_values`` is an upper bound on the number of values in any column.
    """
    fences: list[Fence] = []
    for column in columns:
        stats = compute_exact_quantiles(
            counts.filter(within(fences)), [], column, QUARTILES, max_values
        ).first()
        fences.append(Fence.around(column, stats.trips, stats.q1, stats.q3, multiplier))
    return tuple(fences)


def drop_outliers(
    trips: DataFrame,
    columns: Sequence[str] = FENCED_COLUMNS,
    multiplier: float = DEFAULT_RULES.iqr_multiplier,
) -> DataFrame:
    """Keep the rows within the exact fences of each column in turn. Null values are dropped."""
    with cached(value_counts(trips, *columns)) as counts:
        fences = fences_from_counts(counts, counts.count(), multiplier, columns)
    return trips.filter(within(fences))


@dataclass(frozen=True)
class OutlierPass:
    """Statistics from one pass of the distance and fare outlier filters."""

    round_no: int
    rows_in: int
    rows_out: int
    distance_upper: float | None
    fare_upper: float | None
    revenue_out: float


def run_passes_until_stable(counts: DataFrame, multiplier: float) -> list[OutlierPass]:
    """Remove distance and fare outliers from materialized ``value_counts`` until none remain."""
    remaining_df, row_count = counts, counts.count()
    range_exprs = [array(F.min(column), F.max(column)) for column in FENCED_COLUMNS]
    total_exprs = [count("*"), total("trips"), total(col("fare_amount") * col("trips"))]
    passes: list[OutlierPass] = []
    while row_count:
        distance_fence, fare_fence = fences_from_counts(
            remaining_df, row_count, multiplier
        )
        inliers_df = remaining_df.filter(within([distance_fence, fare_fence]))
        row_count, rows_out, revenue, distance_range, fare_range = inliers_df.agg(
            *total_exprs, *range_exprs
        ).first()
        upper_bounds = distance_fence.upper_fence, fare_fence.upper_fence
        passes.append(
            OutlierPass(
                len(passes) + 1,
                distance_fence.rows_in,
                rows_out,
                *upper_bounds,
                revenue,
            )
        )
        if rows_out == distance_fence.rows_in:
            break
        # The inliers' min and max are equivalent to all fences so far, so the filter never grows.
        remaining_df = counts.filter(
            col("trip_distance").between(*distance_range)
            & col("fare_amount").between(*fare_range)
        )
    return passes


def approximate_fences(
    trips: DataFrame, multiplier: float, rank_error: float
) -> tuple[Fence, ...]:
    """Estimate fences from quantile sketches, whose size is independent of column cardinality."""
    fences: list[Fence] = []
    for column in FENCED_COLUMNS:
        inliers_df = trips.filter(within(fences) & isnotnull(column))
        rows_in, q1, q3 = estimate_quantiles(
            inliers_df, [], {column: QUARTILES}, rank_error
        ).first()
        fences.append(Fence.around(column, rows_in, q1, q3, multiplier))
    return tuple(fences)


def build_fence_table(counts: DataFrame, fences: Sequence[Fence]) -> DataFrame:
    """Return one row per fence, with the number of trips remaining after it in ``rows_kept``."""
    fence_structs = [
        struct(
            lit(fence.column_name).alias("column_name"),
            lit(fence.rows_in).cast("long").alias("rows_in"),
            lit(fence.q1).cast("double").alias("q1"),
            lit(fence.q3).cast("double").alias("q3"),
            lit(fence.lower_fence).cast("double").alias("lower_fence"),
            lit(fence.upper_fence).cast("double").alias("upper_fence"),
            sum_if(within(fences[: index + 1]), "trips").alias("rows_kept"),
        )
        for index, fence in enumerate(fences)
    ]
    return counts.agg(array(*fence_structs).alias("fences")).select(inline("fences"))


def build_exact_fence_table(trips: DataFrame, multiplier: float) -> DataFrame:
    """Build the table of exact fences for valid trips in a single scan."""
    counts = materialize(value_counts(trips, *FENCED_COLUMNS))
    return build_fence_table(
        counts, fences_from_counts(counts, counts.count(), multiplier)
    )


def fences_from_table(fence_table: DataFrame) -> tuple[Fence, ...]:
    """Load fences from stored ``build_fence_table`` output, which has one row per fenced column."""
    fences_by_column = {
        row.column_name: Fence(**row.asDict())
        for row in fence_table.drop("rows_kept").collect()
    }
    return tuple(fences_by_column[column] for column in FENCED_COLUMNS)


def is_within_fences(column: str) -> Column:
    """Return a predicate for values within the group bounds added by ``GroupFences.attach``."""
    return col(column).between(col(f"{column}_lower"), col(f"{column}_upper"))


@dataclass(frozen=True)
class GroupFences:
    """Per-group fences, materialized as a table of ``<column>_lower`` and ``<column>_upper``."""

    keys: Sequence[str]
    bounds: DataFrame

    @classmethod
    def fit(
        cls, counts: DataFrame, keys: Sequence[str], multiplier: Column
    ) -> "GroupFences":
        """Compute exact distance and then fare fences per group from materialized ``value_counts``.

        Null is a valid grouping key. ``multiplier`` may reference the key columns.
        """
        max_group_size = get_max_group_size(counts, keys)
        margin = multiplier * (col("q3") - col("q1"))

        def compute_bounds(df: DataFrame, column: str) -> DataFrame:
            return compute_exact_quantiles(
                df, keys, column, QUARTILES, max_group_size
            ).select(
                *keys,
                (col("q1") - margin).alias(f"{column}_lower"),
                (col("q3") + margin).alias(f"{column}_upper"),
            )

        distance_col, fare_col = FENCED_COLUMNS
        distance_fences = cls(keys, materialize(compute_bounds(counts, distance_col)))
        fare_bounds = compute_bounds(
            distance_fences.attach(counts).filter(is_within_fences(distance_col)),
            fare_col,
        )
        combined_bounds = join_null_safe(
            distance_fences.bounds, fare_bounds, keys, "left"
        )
        return cls(keys, materialize(combined_bounds))

    def attach(self, df: DataFrame) -> DataFrame:
        """Left join each row to its group's bounds, which are null if the group has none."""
        return join_null_safe(df, broadcast_if_small(self.bounds), self.keys, "left")
