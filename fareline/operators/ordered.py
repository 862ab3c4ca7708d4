"""Ordered window computations that scale to groups of any size.

A plain window sorts each group in one task, which fails when one zone has a third of all trips
or when there is no partition key. Here the ordering column is range-partitioned into slices of
roughly equal size, and the window runs per group and slice. Aggregates from the other slices are
carried into each slice's window as an extra row.

As in Spark's own range partitioning, boundaries come from a random sample. They affect only how
balanced the slices are, never the result. Positions (the values of the ordering column) must be
non-null numbers or timestamps.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    lit,
    pmod,
    rand,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, TimestampNTZType
from pyspark.sql.window import WindowSpec

from fareline.functions.clock import epoch_micros
from fareline.functions.figures import total
from fareline.operators.joins import find_hot_keys
from fareline.session import get_rows_per_task, get_shuffle_partitions
from fareline.sources.jvm import estimate_size_in_bytes
from fareline.sources.scratch import materialize
from fareline.sources.sizing import estimate_task_count

# Integer positions must lie strictly between -MAX_POSITION and MAX_POSITION.
MAX_POSITION = 2**62

Aggregates = Mapping[str, Callable[[str], Column]]

_SLICE = "_slice"
_LANE = "_lane"
_CARRIED = "_carried"
_NUMBER = "_number"

# Slices are hash-partitioned across tasks, so it takes several per task to balance the load.
_SLICES_PER_TASK = 8
_SAMPLES_PER_SLICE = 20

# Rows wider than this count as multiple rows when estimating the number of tasks.
_ESTIMATED_ROW_BYTES = 100


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    ties: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Add an inclusive running total and a group total for each of ``sum_cols``.

    The new columns are ``<column>_so_far`` and ``<column>_total``. Rows with the same position are
    ordered by the tiebreaker columns in ``ties``. If there may be many such rows, the first
    tiebreaker must be numeric so that a skewed position can be sliced further. If rows vary widely
    in size, set ``weight`` to the column by which the slices should be balanced.
    """
    materialized_df = materialize(df)
    num_tasks = None if weight else estimate_task_count(materialized_df)
    df = _assign_slice_ids(
        materialized_df,
        order_col,
        ties,
        weight,
        num_tasks and _SLICES_PER_TASK * num_tasks,
    )
    group_window = Window.partitionBy(*keys).orderBy(_SLICE)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry_df = (
        df.groupBy(*keys, _SLICE)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .withColumns(
            {name: F.sum(name).over(preceding_window) for name in sum_cols}
            | {
                "_totals": struct(
                    *(F.sum(name).over(full_window).alias(name) for name in sum_cols)
                )
            }
        )
    )
    slice_window = Window.partitionBy(*keys, _SLICE).orderBy(
        desc(_CARRIED), order_col, *ties
    )
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        f"{name}_so_far": F.sum(name).over(running_window) for name in sum_cols
    }
    group_totals = {
        f"{name}_total": first(f"_totals.{name}").over(running_window)
        for name in sum_cols
    }
    return _apply_slice_windows(
        df, carry_df, running_totals | group_totals, num_tasks, keys
    ).drop("_totals")


def aggregate_preceding_and_following(
    materialized_df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    id_col: str,
    before: Aggregates,
    after: Aggregates,
) -> DataFrame:
    """Replace columns with their aggregate over the group's strictly preceding or following rows.

    Each aggregate must be able to merge its own partial results, as ``sum`` and ``min`` do.
    Positions must be integers. Only skewed groups are sliced. Rows with the same position do not
    depend on each other, so a skewed position is split further by salting on ``id_col``.
    """

    def build_window_exprs(window: WindowSpec, sort_col: str) -> dict[str, Column]:
        directions = (before, window.orderBy(sort_col)), (
            after,
            window.orderBy(desc(sort_col)),
        )
        return {
            name: agg_func(name).over(
                ordered_window.rangeBetween(Window.unboundedPreceding, -1)
            )
            for aggregates, ordered_window in directions
            for name, agg_func in aggregates.items()
        }

    hot_hashes = find_hot_keys(materialized_df, xxhash64(*keys))
    if not hot_hashes:
        return materialized_df.withColumns(
            build_window_exprs(Window.partitionBy(*keys), order_col)
        )

    is_hot = xxhash64(*keys).isin(hot_hashes)
    boundaries = _borders(materialized_df.filter(is_hot), col(order_col))
    skewed_positions = _find_skewed_positions(boundaries)
    splits = _build_splits(
        [*boundaries, *(position + 1 for position in skewed_positions)]
    )
    num_salts = coalesce(
        *(
            when(col(_SLICE) == splits.index(position), n)
            for position, n in skewed_positions.items()
        ),
        lit(1),
    )
    sliced_df = (
        _bucketize(materialized_df, col(order_col), splits, _SLICE)
        .withColumn(_SLICE, when(is_hot, col(_SLICE)).otherwise(0))
        .withColumn(_LANE, pmod(F.hash(id_col), num_salts))
    )
    carry_df = (
        sliced_df.filter(is_hot)
        .groupBy(*keys, _SLICE)
        .agg(
            *(
                agg_func(name).alias(name)
                for name, agg_func in {**before, **after}.items()
            )
        )
        .withColumns(build_window_exprs(Window.partitionBy(*keys), _SLICE))
        .withColumn(order_col, explode(lit([-MAX_POSITION, MAX_POSITION])))
        .withColumn(_LANE, explode(sequence(lit(0), num_salts - 1)))
    )
    window_exprs = build_window_exprs(
        Window.partitionBy(*keys, _SLICE, _LANE), order_col
    )
    return _apply_slice_windows(sliced_df, carry_df, window_exprs).drop(_LANE)


def assign_range_slices(
    materialized_df: DataFrame,
    order_col: str,
    ties: Sequence[str],
    num_slices: int,
    output_col: str,
) -> DataFrame:
    """Split ordered rows into about ``num_slices`` even slices, with ascending ids in ``output_col``."""
    return _assign_slice_ids(
        materialized_df, order_col, ties, None, max(num_slices, 2)
    ).withColumnRenamed(_SLICE, output_col)


def _assign_slice_ids(
    materialized_df: DataFrame,
    order_col: str,
    ties: Sequence[str],
    weight: str | None,
    num_slices: int | None = None,
) -> DataFrame:
    """Assign each row a slice id that increases with the sort order."""
    is_timestamp = isinstance(
        materialized_df.schema[order_col].dataType, TimestampNTZType
    )
    position = epoch_micros(col(order_col)) if is_timestamp else col(order_col)
    boundaries = _borders(materialized_df, position, weight, num_slices)
    sliced_df = _bucketize(materialized_df, position, _build_splits(boundaries), _SLICE)
    skewed_positions = list(_find_skewed_positions(boundaries))
    if not (
        skewed_positions
        and ties
        and isinstance(materialized_df.schema[ties[0]].dataType, NumericType)
    ):
        return sliced_df

    # A skewed position is a slice boundary, so its rows sort before all others in that slice.
    is_skewed = position.isin(skewed_positions)
    tiebreaker = coalesce(ties[0], lit(-math.inf))
    num_subslices = num_slices and sum(_find_skewed_positions(boundaries).values())
    splits = _build_splits(
        _borders(materialized_df.filter(is_skewed), tiebreaker, weight, num_subslices)
    )
    sliced_df = _bucketize(
        sliced_df, when(is_skewed, tiebreaker).otherwise(math.inf), splits, _LANE
    )
    return sliced_df.withColumn(_SLICE, col(_SLICE) * len(splits) + col(_LANE)).drop(
        _LANE
    )


def _borders(
    materialized_df: DataFrame,
    value_expr: Column,
    weight: str | None = None,
    num_slices: int | None = None,
) -> list[float]:
    """Estimate slice boundaries as evenly spaced quantiles of ``value_expr``.

    If ``num_slices`` is not given, it is derived from the size of the data.
    """
    spark = materialized_df.sparkSession
    row_weight = col(weight) if weight else lit(1)
    row_count, total_weight = materialized_df.agg(count("*"), total(row_weight)).first()
    row_count = max(
        row_count, estimate_size_in_bytes(materialized_df) / _ESTIMATED_ROW_BYTES, 1
    )
    num_tasks = min(
        math.ceil(row_count / get_rows_per_task(spark)), get_shuffle_partitions(spark)
    )
    num_slices = num_slices or _SLICES_PER_TASK * num_tasks
    sample_df = materialized_df.filter(
        rand(seed=0) * total_weight / (_SAMPLES_PER_SLICE * num_slices) < row_weight
    )
    probabilities = [index / num_slices for index in range(1, num_slices)]
    values_df = sample_df.select(value_expr.cast("double").alias(_NUMBER))
    return values_df.approxQuantile(
        _NUMBER, probabilities, relativeError=0.1 / num_slices
    )


def _find_skewed_positions(boundaries: list[float]) -> dict[float, int]:
    """Map each position that spans several slices to its number of boundaries.

    Magnitudes of 2**53 or more are skipped, since doubles cannot distinguish all such integers.
    """
    return {
        position: n
        for position, n in Counter(boundaries).items()
        if n > 1 and abs(position) < 2**53
    }


def _build_splits(boundaries: Iterable[float]) -> list[float]:
    # Always include zero, since Bucketizer needs an interior split even for empty input.
    return sorted({-math.inf, 0.0, *boundaries, math.inf})


def _bucketize(
    df: DataFrame, value_expr: Column, splits: list[float], output_col: str
) -> DataFrame:
    bucketizer = Bucketizer(
        splits=splits, inputCol=_NUMBER, outputCol=output_col, handleInvalid="keep"
    )
    df = bucketizer.transform(df.withColumn(_NUMBER, value_expr.cast("double")))
    return df.withColumn(output_col, col(output_col).cast("long")).drop(_NUMBER)


def _apply_slice_windows(
    df: DataFrame,
    carry_df: DataFrame,
    window_exprs: dict[str, Column],
    num_tasks: int | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Evaluate window expressions over each slice and its carry rows, then drop the carry rows."""
    df = df.withColumn(_CARRIED, lit(False)).unionByName(
        carry_df.withColumn(_CARRIED, lit(True)), allowMissingColumns=True
    )
    if num_tasks:
        df = df.repartition(num_tasks, *keys, _SLICE)
    return df.withColumns(window_exprs).filter(~col(_CARRIED)).drop(_CARRIED, _SLICE)
