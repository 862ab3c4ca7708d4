"""Output storage for job tables and reports.

Nothing is overwritten in place. New data is written in full to a staging folder and then swapped
in. Previous versions are kept under ``_superseded`` for the owner to clean up. If a process
crashes mid-swap, the next writer of those tables rolls the swap back first.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DatetimeType, NumericType, StructType

from fareline.sources.files import Folder, create_empty_df
from fareline.sources.scratch import create_scratch_folder
from fareline.sources.sizing import estimate_task_count

_SWAPPING, _RECORD = "_swapping", "_tables.json"


def year_table_name(name: str, year: int) -> str:
    """Return the relative path of a table's partition for one pickup year."""
    return f"{name}/pickup_year={year:d}"


@dataclass(frozen=True)
class _TableSwap:
    """A swap of tables for new versions. ``existed`` records which tables existed beforehand.

    While the swap is in progress, ``_swapping/<label>`` holds the old tables and a manifest.
    """

    output: Folder
    label: str
    existed: dict[str, bool]

    @property
    def _old(self) -> Folder:
        return self.output / _SWAPPING / self.label

    def touches(self, name: str) -> bool:
        """Return whether the swap includes this folder, an ancestor or a descendant."""
        path_pairs = ((f"{name}/", f"{table_name}/") for table_name in self.existed)
        return any(
            left.startswith(right) or right.startswith(left)
            for left, right in path_pairs
        )

    def run(self, staging_folder: Folder) -> None:
        if any(self.existed.values()):
            self._old.create_json(_RECORD, self.existed)
        try:
            for name in self.existed:
                _move_if_exists(self.output / name, self._old / name)
                _move_if_exists(staging_folder / name, self.output / name)
        except BaseException:
            self.undo()
            raise
        self._close()

    def undo(self) -> None:
        """Restore the old tables, regardless of where the swap or an earlier rollback stopped."""
        for name, existed in self.existed.items():
            if not existed or (self._old / name).exists():
                _move_if_exists(self.output / name, self._old / "_undone" / name)
                _move_if_exists(self._old / name, self.output / name)
        self._close()

    def _close(self) -> None:
        _move_if_exists(self._old, self.output / "_superseded" / self.label)


def _move_if_exists(source: Folder, target: Folder) -> None:
    if source.exists():
        source.move_to(target)


def _repartition_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Repartition for a partitioned write, in which each task sorts its rows by partition key.

    Large inputs are range-partitioned evenly, so a large output partition spans many tasks and a
    small one gets few files. Numeric and datetime columns serve as secondary range keys.
    """
    if not partition_by or not (num_tasks := estimate_task_count(df)):
        return df
    secondary_keys = [
        df[index]
        for index, field in enumerate(df.schema)
        if isinstance(field.dataType, NumericType | DatetimeType)
    ]
    return df.repartitionByRange(num_tasks, *partition_by, *secondary_keys)


class StagedOutput:
    """Tables that are staged first and then published together, or not at all."""

    def __init__(self, output: "OutputFolder", staging_folder: Folder) -> None:
        self._output = output
        self._folder = staging_folder
        self._names: dict[str, None] = {}

    def path_for(self, name: str) -> str:
        """Register ``name`` for replacement and return its staging path.

        If nothing is written there, publishing removes the existing table from the output.
        """
        self._names[name] = None
        return (self._folder / name).path

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Stage a full table and read it back. The result is valid only until publishing."""
        path = self.path_for(name)
        _repartition_for_write(df, partition_by).write.partitionBy(
            *partition_by
        ).parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)

    def partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        overwrite_values: Iterable[str] = (),
    ) -> None:
        """Stage an overwrite of the top-level partitions present in ``df``.

        Partitions in ``overwrite_values`` are replaced even if ``df`` has no rows for them.
        """
        staged_table = self._folder / name
        _repartition_for_write(df, partition_by).write.partitionBy(
            *partition_by
        ).parquet(staged_table.path)
        for partition in [
            *staged_table.names(),
            *(f"{partition_by[0]}={value}" for value in overwrite_values),
        ]:
            self.path_for(f"{name}/{partition}")

    def report(self, name: str, report: DataFrame) -> DataFrame:
        """Stage a single-row report as JSON, keeping null fields, and read it back like ``table``."""
        path = self.path_for(name)
        report.write.json(path, ignoreNullFields=False)
        return report.sparkSession.read.json(path, report.schema, mode="FAILFAST")

    def publish(self) -> None:
        """Swap in the staged folders. If any move fails, roll back all of them."""
        self._output.recover(*self._names)
        existed = {name: (self._output / name).exists() for name in self._names}
        _TableSwap(self._output, self._folder.path.rpartition("/")[2], existed).run(
            self._folder
        )


class OutputFolder(Folder):
    """A folder of named tables.

    A job only replaces the tables that it names, so several jobs can share a folder without
    affecting other files in it. Without a path, tables are written to scratch space and deleted
    on application exit.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        super().__init__(
            spark, create_scratch_folder(spark).path if path is None else path
        )

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table. If a schema is given, a missing table is read as an empty DataFrame."""
        table = self / name
        if schema is None:
            return self.spark.read.parquet(table.path)
        if not table.exists():
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(table.path).select(schema.names)

    def read_report(self, name: str, schema: StructType) -> DataFrame:
        """Read a JSON report."""
        return self.spark.read.json((self / name).path, schema, mode="FAILFAST")

    def recover(self, *names: str) -> None:
        """Roll back incomplete swaps of these tables. Only their single writer may call this.

        Publishing does this automatically. A job that builds on its own table must call it
        before reading.
        """
        for label in (self / _SWAPPING).names():
            backup_folder = self / _SWAPPING / label
            if (backup_folder / _RECORD).is_file():
                swap = _TableSwap(self, label, backup_folder.read_json(_RECORD))
                if any(map(swap.touches, names)):
                    swap.undo()

    @contextmanager
    def draft(self) -> Iterator[StagedOutput]:
        """Yield a ``StagedOutput`` and publish it if the ``with`` block succeeds."""
        staging_folder = (self / "_drafts").make_temporary(
            f"{datetime.now():%Y%m%dT%H%M%S}"
        )
        try:
            staged = StagedOutput(self, staging_folder)
            yield staged
            staged.publish()
        finally:
            staging_folder.remove()

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the entire table with ``df`` and read it back."""
        with self.draft() as staged:
            staged.table(name, df, partition_by)
        return self.read(name, df.schema)

    def write_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        overwrite_values: Iterable[str] = (),
    ) -> None:
        """Replace partitions as in ``StagedOutput.partitions``, leaving all others unchanged."""
        with self.draft() as staged:
            staged.partitions(name, df, partition_by, overwrite_values)

    def replace_report(self, name: str, report: DataFrame) -> DataFrame:
        """Write a single-row report as JSON, keeping null fields, and read it back."""
        with self.draft() as staged:
            staged.report(name, report)
        return self.read_report(name, report.schema)
