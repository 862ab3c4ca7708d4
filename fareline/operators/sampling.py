"""Extracts, samples and bootstrap resamples that are deterministic across runs and retries."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    least,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from fareline.operators.joins import join_null_safe
from fareline.operators.ordered import add_running_totals
from fareline.operators.quantiles import get_max_group_size, value_counts
from fareline.operators.ranks import get_top_n_per_group
from fareline.sources.scratch import materialize

_DRAWS_PER_CHUNK = 1_000_000
_IDS_PER_BLOCK = 1 << 14


def limit_by_trip_id(trips: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` rows with the lowest ``trip_id``, in no particular order.

    A global top-N would send all ``n`` rows through one task. Instead, row counts per block of ids
    locate the block containing the cutoff. Only that block is sorted; earlier blocks are selected
    with a plain filter.
    """
    trip_id = col("trip_id")
    block_counts = value_counts(
        trips, trip_id.bitwiseAND(-_IDS_PER_BLOCK).alias("first_id")
    )
    blocks_from_cutoff = add_running_totals(
        block_counts, [], "first_id", ["trips"]
    ).where(col("trips_so_far") >= n)
    preceding_count = col("trips_so_far") - col("trips")
    first_id, rows_before_block = blocks_from_cutoff.agg(
        F.min("first_id"), F.min(preceding_count)
    ).first()
    if first_id is None:
        return trips
    cutoff_block = trips.where(trip_id.between(first_id, first_id + _IDS_PER_BLOCK - 1))
    return trips.where(trip_id < first_id).union(
        cutoff_block.orderBy(trip_id).limit(n - rows_before_block)
    )


def stratified_sample(
    trips: DataFrame, strata: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample up to ``sample_size`` trips per stratum; ``weight`` is how many trips each represents.

    Trip ids must be unique. Rows are selected by a hash of the id and seed, so row order is
    irrelevant. The input is materialized once and reused for both the sample and the counts.
    """
    trips = materialize(trips)
    hash_order = [xxhash64("trip_id", lit(seed)), "trip_id"]
    stratum_size = count("*")
    weights = trips.groupBy(*strata).agg(
        (stratum_size / least(stratum_size, lit(sample_size))).alias("weight")
    )
    return join_null_safe(
        get_top_n_per_group(trips, strata, hash_order, sample_size).drop("place"),
        weights,
        strata,
    )


def compute_bootstrap_means(
    counts: DataFrame, keys: Sequence[str], column: str, num_resamples: int, seed: int
) -> DataFrame:
    """Compute each group's ``mean`` for every ``resample`` of a Poisson bootstrap.

    Every trip gets an independent Poisson(1) weight, so the n trips that share a value in the
    materialized ``value_counts`` need just one Poisson(n) draw. Values are hashed into chunks of
    bounded size, each with its own seed. A group is omitted from resamples where it has zero weight.
    """
    num_chunks = max(
        1,
        math.ceil(get_max_group_size(counts, keys) * num_resamples / _DRAWS_PER_CHUNK),
    )
    chunk_id = pmod(xxhash64(column), lit(num_chunks))
    chunk_seed = shiftrightunsigned(xxhash64(*keys, chunk_id, lit(seed)), 1)

    def resample_chunk(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(column)
        rng = np.random.default_rng(key[-1])
        weights = rng.poisson(pdf["trips"], size=(num_resamples, len(pdf)))
        partial_sums = {
            "resample": np.arange(num_resamples),
            "weight": weights.sum(axis=1),
            "amount": (weights * pdf[column].to_numpy()).sum(axis=1),
        }
        return pd.DataFrame(dict(zip(keys, key[:-1], strict=True)) | partial_sums)

    schema = f"{counts.select(*keys).schema.toDDL()}, resample long, weight long, amount double"
    return (
        counts.withColumn("chunk_seed", chunk_seed)
        .groupBy(*keys, "chunk_seed")
        .applyInPandas(resample_chunk, schema)
        .where(col("weight") > 0)
        .groupBy(*keys, "resample")
        .agg((F.sum("amount") / F.sum("weight")).alias("mean"))
    )
