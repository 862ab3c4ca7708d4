"""Join helpers for large tables and skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, xxhash64

from fareline.session import (
    get_broadcast_threshold,
    get_rows_per_task,
    get_shuffle_partitions,
)
from fareline.sources.jvm import get_auto_broadcast_threshold, estimate_size_in_bytes

# Expected number of sampled rows for a key with enough rows to fill one task.
_SAMPLES_PER_TASK = 100


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a file-backed dimension table if its files are small enough.

    A larger table is returned unchanged. The join then shuffles both sides, and adaptive query
    execution splits any skewed partitions.
    """
    is_small = estimate_size_in_bytes(df) <= get_broadcast_threshold(df.sparkSession)
    return broadcast(df) if is_small else df


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping one copy of each key column."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Inner, left or semi join to a materialized lookup table of any size with one row per key.

    Spark broadcasts a small table automatically. With a large one, all rows of a hot key would be
    shuffled to one task. To avoid that skew, hot keys use a separate broadcast join against just
    their lookup rows, of which there are at most two per shuffle partition. ``df`` may be scanned
    several times, so it should be cheap to recompute.
    """

    def join(left: DataFrame, right: DataFrame) -> DataFrame:
        if null_safe:
            return join_null_safe(left, right, keys, how)
        return left.join(right, list(keys), how)

    if estimate_size_in_bytes(lookup_df) <= get_auto_broadcast_threshold(
        df.sparkSession
    ):
        return join(df, lookup_df)
    # Cast before hashing: hashes depend on the data type, which may differ between the two sides.
    key_hash = xxhash64(
        *(col(key).try_cast(lookup_df.schema[key].dataType) for key in keys)
    )
    hot_hashes = find_hot_keys(df, key_hash)
    if not hot_hashes:
        return join(df, lookup_df)
    is_hot = key_hash.isin(hot_hashes)
    hot_joined_df = join(df.filter(is_hot), broadcast(lookup_df.filter(is_hot)))
    return join(df.filter(~is_hot), lookup_df).union(hot_joined_df)


def deduplicate_hot_rows(df: DataFrame, key: str) -> DataFrame:
    """Drop exact duplicates among rows with a hot key, to reduce skew when shuffling by that key."""
    key_hash = xxhash64(key)
    hot_hashes = find_hot_keys(df, key_hash)
    if not hot_hashes:
        return df
    return df.filter(~key_hash.isin(hot_hashes)).union(
        df.filter(key_hash.isin(hot_hashes)).distinct()
    )


def find_hot_keys(df: DataFrame, key_expr: Column) -> list[int]:
    """Return the key values that fill at least half a shuffle partition.

    Detection uses a random sample, so it may affect partitioning but must never affect results.
    """
    max_hot_keys = 2 * get_shuffle_partitions(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_TASK / get_rows_per_task(df.sparkSession))
    sample_df = df.select(key_expr.alias("value")).sample(fraction, seed=0)
    counts = dict(
        sample_df.rollup("value").count().orderBy(desc("count")).take(max_hot_keys + 1)
    )
    threshold = max(counts.pop(None, 0) / max_hot_keys, _SAMPLES_PER_TASK / 10)
    return [key for key, count in counts.items() if count >= threshold]
