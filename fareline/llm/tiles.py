"""Pairwise comparison within groups of any size, without materializing a row per pair.

Each group is hash-partitioned into blocks of bounded size. A *tile* holds either two of its blocks
or a single one. Tiles are distributed across tasks like any other key, and each task returns only
a summary per member. Most groups fit in one block and therefore one tile.

The number of tiles grows quadratically with group size, but oversized groups usually consist of
near duplicates of one text. Each member is therefore first compared with the consensus of a small
sample, and those close enough to need no comparison with each other form the *core*. Only pairs
with at least one *outer* (non-core) member are then compared in a tile.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from fareline.functions.figures import sum_if
from fareline.llm.arrays import find_run_offsets
from fareline.operators.joins import look_up
from fareline.operators.ranks import get_top_n_per_group
from fareline.sources.scratch import materialize

# Takes a block including its group's sample, and a mask of sample rows; returns the core mask.
CorePredicate = Callable[[pa.RecordBatch, np.ndarray], np.ndarray]

_TILE_KEY = ("group", "low_block", "high_block")
_PANEL_SIZE = 9


def with_cores(
    members: DataFrame, is_core: CorePredicate, summed: Sequence[str] = ()
) -> DataFrame:
    """Prepare members for ``in_tiles``, setting each core member's ``hub`` to the lowest core node.

    Each member has a ``group``, a ``node``, a ``load`` (the fraction of a block it fills) and
    ``blocks`` (its group's block count). Each ``summed`` column's core total is ``core_<name>``.
    """
    members = materialize(members)
    defaults = {"hub": lit(None).cast("long"), "outer_blocks": lit(1)}
    defaults |= {f"core_{name}": lit(0) for name in ("blocks", *summed)}
    single_block_df = members.filter("blocks = 1").withColumns(defaults)
    multi_block_df = members.filter("blocks > 1")
    if multi_block_df.isEmpty():
        return single_block_df

    def flag_core_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, offsets in rebatch_by_tile(batches, ("group", "block")):
            for block in (
                rows[start:end] for start, end in zip(offsets[:-1], offsets[1:])
            ):
                in_sample = block["place"].is_valid().to_numpy(zero_copy_only=False)
                block = block.append_column(
                    "in_core", pa.array(is_core(block, in_sample))
                )
                yield block.drop_columns(["block", "place"]).filter(~in_sample)

    samples_df = get_top_n_per_group(
        multi_block_df, ["group"], [xxhash64("node")], _PANEL_SIZE
    )
    flagged_df = materialize(
        multi_block_df.withColumn("block", _assign_block(col("blocks")))
        .unionByName(
            samples_df.withColumn("block", _explode_block_ids(col("blocks"))),
            allowMissingColumns=True,
        )
        .repartition("group", "block")
        .sortWithinPartitions("group", "block")
        .mapInArrow(
            flag_core_members,
            StructType([*multi_block_df.schema]).add("in_core", "boolean"),
        )
    )
    in_core = col("in_core")
    group_stats_df = flagged_df.groupBy("group").agg(
        F.min(when(in_core, col("node"))).alias("hub"),
        ceil(sum_if(~in_core, "load")).alias("outer_blocks"),
        ceil(sum_if(in_core, "load")).alias("core_blocks"),
        *(sum_if(in_core, name).alias(f"core_{name}") for name in summed),
    )
    enriched_df = look_up(flagged_df, materialize(group_stats_df), ["group"])
    return single_block_df.unionByName(
        enriched_df.withColumn("hub", when(in_core, col("hub"))).drop(in_core)
    )


def in_tiles(members: DataFrame, sort_key: Column) -> DataFrame:
    """Replicate each member to every tile containing its ``block``, and sort within each tile."""
    n_outer = col("outer_blocks")
    n_core = col("core_blocks")
    is_outer = isnull("hub")
    return (
        members.filter(n_outer > 0)
        .withColumn(
            "block",
            when(is_outer, _assign_block(n_outer)).otherwise(
                n_outer + _assign_block(n_core)
            ),
        )
        .withColumn(
            "other",
            _explode_block_ids(when(is_outer, n_outer + n_core).otherwise(n_outer)),
        )
        .withColumn("low_block", least("block", "other"))
        .withColumn("high_block", greatest("block", "other"))
        .drop("other", "load", "hub", "blocks", "outer_blocks", "core_blocks")
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, sort_key)
    )


def rebatch_by_tile(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str] = _TILE_KEY
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch a partition so that no tile is split, yielding each batch with its tile offsets."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        offsets = find_run_offsets(
            np.column_stack([rows[name].to_numpy() for name in keys])
        )
        if len(offsets) > 2:
            yield rows[: offsets[-2]], offsets[:-1]
        pending = [rows[offsets[-2] :]]
    for rows in pending:
        yield rows, np.array([0, len(rows)])


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("node"), n_blocks)


def _explode_block_ids(n_blocks: Column) -> Column:
    return explode(sequence(lit(0), n_blocks - 1))
