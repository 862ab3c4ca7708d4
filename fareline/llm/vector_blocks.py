"""Block-partitioned vector search.

Indexed rows are hash-partitioned by id into blocks of bounded size. So are the queries, since their
number also grows with the table. A task searches one index block for one query block, and the top
results of all blocks are merged. Nothing is broadcast, and duplicate vectors do not cause skew.
"""

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from fareline.session import get_shuffle_partitions
from fareline.sources.scratch import materialize

BLOCK_ROWS = 16384

# Takes a query block and an index block; returns the top ids and their scores for each query.
BlockSearch = Callable[[pa.Table, pa.Table], Iterable[tuple[np.ndarray, np.ndarray]]]


def filter_finite_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` (as doubles) for non-empty, finite vectors with an id."""
    typed_vectors = vectors.select(
        col("vec_id").cast("long").alias("vec_id"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    return typed_vectors.filter(isnotnull("vec_id") & (size("vector") > 0) & is_finite)


def assign_blocks(vectors: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    """Deduplicate by id and add ``dimension`` and ``block``. Also return the number of blocks.

    For a duplicated id, the lexicographically smallest vector is kept.
    """
    vectors = materialize(
        vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )
    num_blocks = max(1, math.ceil(vectors.count() / block_rows))
    block_cols = {
        "dimension": size("vector"),
        "block": pmod(F.hash("vec_id"), num_blocks),
    }
    return vectors.withColumns(block_cols), num_blocks


def search_blocks(
    queries: DataFrame,
    index: DataFrame,
    num_blocks: int,
    search: BlockSearch,
    score_type: pa.DataType,
    block_rows: int,
) -> DataFrame:
    """Return ``query_id``, ``vec_id`` and ``score`` from every block of each query's dimension."""
    queries, num_query_blocks = assign_blocks(queries, block_rows)
    queries = queries.withColumnRenamed("block", "query_block").withColumn(
        "block", _explode_range(num_blocks)
    )
    index = index.withColumn("query_block", _explode_range(num_query_blocks))

    def search_tile(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
        results = (
            list(search(query_block, index_block.sort_by("vec_id")))
            if len(query_block) and len(index_block)
            else []
        )
        counts = [len(ids) for ids, _ in results]
        return pa.table(
            {
                "query_id": np.repeat(query_block["vec_id"].to_numpy(), counts or 0),
                "vec_id": pa.chunked_array([ids for ids, _ in results], pa.int64()),
                "score": pa.chunked_array(
                    [scores for _, scores in results], score_type
                ),
            }
        ).combine_chunks()

    # Tiles are small but compute-heavy, so their partitions must not be coalesced by size.
    tile_keys = ("dimension", "query_block", "block")
    num_partitions = get_shuffle_partitions(index.sparkSession)
    grouped = [
        df.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)
        for df in (queries, index)
    ]
    score_sql_type = "long" if pa.types.is_integer(score_type) else "double"
    schema = f"query_id long, vec_id long, score {score_sql_type}"
    return grouped[0].cogroup(grouped[1]).applyInArrow(search_tile, schema)


def top_k_per_query(results: DataFrame, order: Column, k: int) -> DataFrame:
    """Return the top ``k`` results per query with their ``rank``; ties go to the smaller id.

    Spark also applies the limit before the shuffle, so each task sends at most k rows per query.
    """
    rank = row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id"))
    return results.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))
