"""Snapshot-based Parquet tables for read-modify-write updates.

Overwriting such a table in place would destroy the input needed for a retry. Instead, each update
is written to a new folder and committed with one small journal entry. If a job fails midway,
readers continue to see the previous snapshot.
"""

import uuid
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from fareline.sources.files import Folder, Journal, create_empty_df
from fareline.sources.scratch import cached

_PARTITION_COLUMN = "part"


def get_partition_values(df: DataFrame, partition_expr: Column) -> list[str]:
    """Collect the distinct partition values of ``df`` as strings."""
    return [str(value) for (value,) in df.select(partition_expr).distinct().collect()]


class SnapshotTable:
    """A table with atomic updates. Superseded files are left in place.

    A large table can be partitioned so that an update rewrites only the affected partitions. The
    partition expression must have bounded cardinality, such as a month, and evaluate to non-null
    integers or plain strings.
    """

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._journal = Journal(folder / "journal")

    def exists(self) -> bool:
        """Return whether the table has any committed state."""
        return bool(self._journal.state)

    def includes(self, batch_id: int) -> bool:
        """Return whether this micro-batch was already applied and must be skipped on replay."""
        last_batch_id = self._journal.state.get("batch_id")
        return last_batch_id is not None and batch_id <= last_batch_id

    def notes(self) -> dict[str, Any]:
        """Return the job-defined metadata for the current snapshot, such as its sources."""
        return self._journal.state.get("notes", {})

    def note(self, notes: dict[str, Any]) -> None:
        """Replace the job-defined metadata without changing the data."""
        self._journal.record({"notes": notes})

    def read(
        self, partitions: Iterable[str] | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read all or selected current partitions. Pass a schema if the table may not exist."""
        partition_paths = self._parts()
        selected_partitions = partition_paths if partitions is None else partitions
        paths = [
            (self._folder / partition_paths[value]).path
            for value in selected_partitions
            if value in partition_paths
        ]
        if schema is None:
            if not self.exists():
                raise FileNotFoundError(
                    f"No table has been stored in {self._folder.path}"
                )
            schema = StructType.fromJson(self._journal.state["schema"])
        spark = self._folder.spark
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(spark, schema)
        )

    def replace(self, df: DataFrame) -> None:
        """Replace the entire contents of an unpartitioned table with ``df``."""
        data_path = f"data/{uuid.uuid4().hex}/all"
        df.write.parquet((self._folder / data_path).path)
        self._commit({"all": data_path}, df.schema, None)

    def replace_parts(
        self,
        df: DataFrame,
        partition_expr: Column,
        partitions: Iterable[str] = (),
        batch_id: int | None = None,
        notes: dict[str, Any] | None = None,
    ) -> None:
        """Replace the listed partitions with ``df``.

        ``df`` may add new partitions but must not contain rows for an unlisted existing one.
        New ``notes`` are committed atomically with the data.
        """
        data_path = f"data/{uuid.uuid4().hex}"
        df.withColumn(_PARTITION_COLUMN, partition_expr).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet((self._folder / data_path).path)
        partition_paths = self._parts()
        for value in partitions:
            partition_paths.pop(value, None)
        for entry in (self._folder / data_path).names():
            value = entry.removeprefix(f"{_PARTITION_COLUMN}=")
            if value in partition_paths:
                raise ValueError(
                    f"Rows fall into the stored part {value}, which was not listed"
                )
            partition_paths[value] = f"{data_path}/{entry}"
        self._commit(partition_paths, df.schema, batch_id, notes)

    def merge(
        self,
        incoming_df: DataFrame,
        partition_expr: Column,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Rewrite the partitions in ``incoming_df`` as ``merge_fn(existing rows, incoming_df)``.

        With a ``batch_id``, the merge is idempotent: an already applied micro-batch is skipped.
        """
        if batch_id is not None and self.includes(batch_id):
            return
        with cached(incoming_df):
            partitions = get_partition_values(incoming_df, partition_expr)
            if partitions or not self.exists():
                merged_df = merge_fn(
                    self.read(partitions, incoming_df.schema), incoming_df
                )
                rebalanced_df = (
                    merged_df.withColumn(_PARTITION_COLUMN, partition_expr)
                    .hint("rebalance", _PARTITION_COLUMN)
                    .drop(_PARTITION_COLUMN)
                )
                self.replace_parts(rebalanced_df, partition_expr, partitions, batch_id)

    def superseded(self) -> list[str]:
        """List the folders not referenced by the current snapshot, for cleanup between runs."""
        active_paths = set(self._parts().values())
        data_folder = self._folder / "data"
        all_paths = (
            f"data/{name}/{partition}"
            for name in data_folder.names()
            for partition in (data_folder / name).names()
        )
        return [
            (self._folder / path).path for path in all_paths if path not in active_paths
        ]

    def _parts(self) -> dict[str, str]:
        """Return the relative path of each current partition, keyed by partition value."""
        return dict(self._journal.state.get("parts", {}))

    def _commit(
        self,
        partition_paths: dict[str, str],
        schema: StructType,
        batch_id: int | None,
        notes: dict[str, Any] | None = None,
    ) -> None:
        entry = {
            "parts": partition_paths,
            "schema": schema.jsonValue(),
            "batch_id": batch_id,
        }
        self._journal.record(entry if notes is None else entry | {"notes": notes})
