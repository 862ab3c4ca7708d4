"""Test running totals, quantiles, ranks and IQR bounds against pandas on small and large inputs."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, spark_partition_id, when

from fareline.operators import ordered
from fareline.operators.fences import drop_outliers
from fareline.operators.quantiles import compute_exact_quantiles, value_counts
from fareline.operators.ranks import average_rank, rank_values
from tests.compare import assert_rows


@pytest.fixture(scope="module")
def values() -> pd.DataFrame:
    """Return skewed data: a hot key with a frequent value, a narrow-range group and tiny groups."""
    rng = np.random.default_rng(1)
    groups = {
        "hot": [*rng.normal(0, 100, 600).round(1), *[2.5] * 400],
        "narrow": 1e9 + rng.random(200) * 1e-3,
        "unnamed": rng.integers(0, 5, 30) * 1.0,
        "pair": [1.0, 2.0],
        "single": [-7.0],
    }
    return pd.DataFrame(
        [(k, v) for k, vs in groups.items() for v in vs], columns=["key", "value"]
    )


def make_value_counts(spark, values):
    df = spark.createDataFrame(values).withColumn("key", nullif("key", lit("unnamed")))
    return value_counts(df, "key", "value")


def test_running_totals(spark, values, either_size):
    actual = ordered.add_running_totals(
        make_value_counts(spark, values), ["key"], "value", ["trips"]
    )
    expected = values.groupby(["key", "value"], as_index=False).size()
    by_key = expected.groupby("key")["size"]
    expected = expected.assign(so_far=by_key.cumsum(), total=by_key.transform("sum"))
    assert_rows(actual.fillna("unnamed"), expected.itertuples(index=False))


def test_following_aggregate_skips_runs_of_nulls(spark, either_size):
    non_null_values = {("a", 3): 30, ("a", 4): 40, ("a", 290): 70, ("b", 150): 1}
    rows = [
        (key, pos, non_null_values.get((key, pos)))
        for key in "abc"
        for pos in range(300)
    ]
    df = spark.createDataFrame(rows, "key string, at long, value long")
    expected = [
        (
            key,
            pos,
            next(
                (v for (k, p), v in non_null_values.items() if k == key and p > pos),
                None,
            ),
        )
        for key, pos, _ in rows
    ]
    actual = ordered.aggregate_preceding_and_following(
        df, ["key"], "at", "at", {}, {"value": F.min}
    )
    assert_rows(actual, expected)


def crowded(spark):
    """Build 6,000 rows, of which the middle 4,000 share the same sort key."""
    sort_key = when(col("id").between(1_000, 4_999), 1_000).otherwise(col("id"))
    return spark.range(6_000).withColumns({"key": lit(0), "at": sort_key, "n": lit(1)})


def get_max_partition_size(df, column):
    return max(
        n for _, n in df.groupBy(spark_partition_id()).agg(F.count(column)).collect()
    )


def test_preceding_and_following_sums_with_skewed_sort_key(
    spark, as_if_large, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = crowded(spark).withColumn("m", lit(1))
    sums = ordered.aggregate_preceding_and_following(
        df, ["key"], "at", "id", {"n": F.sum}, {"m": F.sum}
    )
    expected = [
        (n, 1_000, 1_000) if 1_000 <= n < 5_000 else (n, n or None, 5_999 - n or None)
        for n in range(6_000)
    ]
    assert_rows(sums.select("id", "n", "m"), expected)
    assert get_max_partition_size(sums, "n") < 2_000


def test_running_totals_with_skewed_sort_key(spark, as_if_large, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    totals = ordered.add_running_totals(crowded(spark), [], "at", ["n"], ties=["id"])
    assert_rows(totals.select("id", "n_so_far"), [(n, n + 1) for n in range(6_000)])
    assert get_max_partition_size(totals, "n_so_far") < 2_000


def test_skewed_group_is_split_across_partitions(spark, as_if_large, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    one_group = (
        spark.range(20_000).select(1e9 + col("id") * 1e-6, lit(1)).toDF("at", "n")
    )
    totals = ordered.add_running_totals(one_group, [], "at", ["n"])
    partition_counts = (
        totals.groupBy(spark_partition_id()).agg(F.count("n_so_far")).collect()
    )
    assert max(count for _, count in partition_counts) < 20_000 / 3


def test_exact_quantiles(spark, values, either_size):
    quantiles = {"least": 0.0, "q1": 0.25, "median": 0.5, "p90": 0.9, "most": 1.0}
    actual = compute_exact_quantiles(
        make_value_counts(spark, values), ["key"], "value", quantiles
    )
    expected = [
        (key, len(group), *group["value"].quantile(list(quantiles.values())))
        for key, group in values.groupby("key")
    ]
    assert_rows(actual.fillna("unnamed"), expected)


def test_rank_values(spark, values, either_size):
    actual = rank_values(make_value_counts(spark, values), ["key"], "value", "rank")
    expected = values.assign(rank=values.groupby("key")["value"].rank(ascending=False))
    assert_rows(
        actual.fillna("unnamed"), expected.drop_duplicates().itertuples(index=False)
    )


def test_ties_share_their_average_rank(spark):
    df = spark.createDataFrame([(9,), (7,), (7,), (5,), (None,)], "value int")
    ranked = df.select("value", average_rank(col("value")))
    assert_rows(ranked, [(9, 1.0), (7, 2.5), (7, 2.5), (5, 4.0), (None, None)])


@pytest.mark.parametrize(
    ("given", "kept"),
    [
        ([1, 2, 3, 4, 7], [1, 2, 3, 4, 7]),
        ([1, 2, 3, 4, 7.5, None], [1, 2, 3, 4]),
        ([5, 5, 5, 5, 6], [5, 5, 5, 5]),
    ],
)
def test_iqr_bounds_are_inclusive(spark, given, kept):
    df = spark.createDataFrame(
        [(value and float(value),) for value in given], "value double"
    )
    assert_rows(drop_outliers(df, ["value"]), [(float(value),) for value in kept])


def test_fare_bounds_are_computed_after_dropping_distance_outliers(spark):
    rows = [(1.0, 1.0), (1.0, 2.0), (1.0, 3.0), (1.0, 4.0), (1.0, 8.0), (50.0, 9.0)]
    df = spark.createDataFrame(rows, "trip_distance double, fare_amount double")
    assert_rows(drop_outliers(df), rows[:4])
