"""Log-structured tables for streaming appends, whose cost scales with the micro-batch size."""

import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from fareline.functions.clock import month_start
from fareline.session import get_rows_per_task, get_shuffle_partitions
from fareline.sources.files import Journal, create_empty_df
from fareline.sources.outputs import OutputFolder

IdRange = tuple[int, int]

_SEGMENT_PREFIX = "segment="
_COMPACTION_FAN_IN = 4
_MAX_ID_RANGES = 32


def get_id_ranges(df: DataFrame, key: str, time_column: str) -> list[IdRange]:
    """Return the min and max ID per month. IDs increase over time, so the ranges are narrow."""
    monthly_bounds_df = df.groupBy(month_start(col(time_column))).agg(
        F.min(key), F.max(key)
    )
    id_ranges = sorted((low, high) for _, low, high in monthly_bounds_df.collect())
    group_size = math.ceil(len(id_ranges) / _MAX_ID_RANGES) or 1
    groups = (
        id_ranges[start : start + group_size]
        for start in range(0, len(id_ranges), group_size)
    )
    return [(group[0][0], max(high for _, high in group)) for group in groups]


class _Segment(NamedTuple):
    folder: str
    batch_id: int
    rows: int
    lowest: int
    highest: int


class SegmentedTable:
    """A Parquet table with one segment per micro-batch, sorted by the integer column ``key``.

    Size-tiered compaction merges earlier segments through ``resolve`` whenever four are of similar
    size, until they are large enough to use the whole cluster. A table of n small batches thus has
    about log n segments, and each row is rewritten about log n times. A journal records each
    segment's folder and key range, plus the last committed batch ID, making replays idempotent.
    """

    def __init__(
        self,
        output: OutputFolder,
        name: str,
        schema: StructType,
        key: str,
        resolve: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        self._output = output
        self._name = name
        self._schema = schema
        self._key, self._resolve = key, resolve
        self._journal = Journal(output / name / "_journal")

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a micro-batch idempotently and return its rows as read back from storage."""
        if batch_id > self._journal.state.get("batch_id", -1):
            segments = self._folded(self._segments()) + self._write(df, batch_id)
            self._journal.record({"batch_id": batch_id, "segments": segments})
        self._withdraw_unlisted()
        return self._read(
            [segment for segment in self._segments() if segment.batch_id == batch_id]
        )

    def add_new(
        self,
        batch_df: DataFrame,
        batch_id: int,
        time_column: str,
        id_column: str | None = None,
    ) -> DataFrame:
        """Deduplicate a cached micro-batch and append the rows whose ID is not already stored.

        ``id_column`` defaults to the table key. Rows sharing an ID are assumed to be exact
        duplicates, so only the batch's own key ranges need to be checked.
        """
        id_column = id_column or self._key
        new_rows_df = batch_df.distinct()
        if self._segments():
            # Semi-join on the batch's IDs first to avoid shuffling stored rows for a small batch.
            candidates_df = self.within(get_id_ranges(batch_df, self._key, time_column))
            existing_df = candidates_df.join(
                batch_df.select(id_column).distinct(), id_column, "left_semi"
            )
            new_rows_df = new_rows_df.join(existing_df, id_column, "left_anti").select(
                batch_df.columns
            )
        return self.append(new_rows_df, batch_id)

    def read(self) -> DataFrame:
        """Read all segments and apply ``resolve`` to their rows."""
        return self._resolve(self._read(self._segments()))

    def within(
        self, id_ranges: Sequence[IdRange], before_batch: float = math.inf
    ) -> DataFrame:
        """Read rows whose key is in any of ``id_ranges``, pruning non-overlapping segments."""
        overlapping = [
            segment
            for segment in self._segments()
            if segment.batch_id < before_batch
            and any(
                low <= segment.highest and segment.lowest <= high
                for low, high in id_ranges
            )
        ]
        is_in_range = reduce(
            or_,
            (col(self._key).between(*id_range) for id_range in id_ranges),
            lit(False),
        )
        return self._read(overlapping).filter(is_in_range)

    def _segments(self) -> list[_Segment]:
        return [_Segment(*entry) for entry in self._journal.state.get("segments", [])]

    def _read(self, segments: Sequence[_Segment]) -> DataFrame:
        spark = self._output.spark
        table_dir = self._output / self._name
        if not segments:
            return create_empty_df(spark, self._schema)
        return spark.read.schema(self._schema).parquet(
            *((table_dir / s.folder).path for s in segments)
        )

    def _write(self, df: DataFrame, batch_id: int) -> list[_Segment]:
        folder = f"{_SEGMENT_PREFIX}{batch_id}-{uuid.uuid4().hex}"
        path = (self._output / self._name / folder).path
        df.sortWithinPartitions(self._key).write.parquet(path)
        written_df = self._output.spark.read.schema(self._schema).parquet(path)
        row_count, *key_range = written_df.agg(
            count("*"), F.min(self._key), F.max(self._key)
        ).first()
        return [_Segment(folder, batch_id, row_count, *key_range)] if row_count else []

    def _folded(self, segments: list[_Segment]) -> list[_Segment]:
        spark = self._output.spark
        size_tiers = defaultdict(list)
        for segment in segments:
            if segment.rows < get_rows_per_task(spark) * get_shuffle_partitions(spark):
                size_tiers[int(math.log(segment.rows, _COMPACTION_FAN_IN))].append(
                    segment
                )
        for tier in size_tiers.values():
            if len(tier) >= _COMPACTION_FAN_IN:
                merged_df = self._resolve(
                    self._read(tier).repartitionByRange(self._key)
                )
                compacted = self._write(
                    merged_df, max(segment.batch_id for segment in tier)
                )
                segments = [
                    segment for segment in segments if segment not in tier
                ] + compacted
        return segments

    def _withdraw_unlisted(self) -> None:
        """Remove superseded and uncommitted segments so plain Parquet readers can use the table."""
        self._output.recover(self._name)
        folders = {
            name
            for name in (self._output / self._name).names()
            if name.startswith(_SEGMENT_PREFIX)
        }
        if orphaned_folders := folders - {
            segment.folder for segment in self._segments()
        }:
            with self._output.draft() as draft:
                for name in orphaned_folders:
                    draft.path_for(f"{self._name}/{name}")
