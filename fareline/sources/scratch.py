"""Intermediate results, kept in the cluster's shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from fareline.sources.files import Folder, TemporaryFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

# The folder backing each materialized DataFrame, and those created by the current `advance` step.
_scratch_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()
_step_folders: ContextVar[list[TemporaryFolder]] = ContextVar("of_step")


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only a local session may fall back to a temporary one."""
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fareline-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create an empty shared folder that is deleted on application exit."""
    return Folder(spark, get_checkpoint_root(spark)).make_temporary("fareline")


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once, write it to scratch space and read it back.

    This truncates the lineage like ``checkpoint()``. Using Parquet also provides size statistics
    for join strategy selection and enables column pruning.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    rows.write.parquet((folder / "rows").path)
    materialized_df = spark.read.schema(rows.schema).parquet((folder / "rows").path)
    _scratch_folders[materialized_df] = folder
    _step_folders.get([]).append(folder)
    return materialized_df


def advance(state: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run one loop iteration, materialize the next state and delete obsolete scratch data.

    This deletes whatever ``step`` materialized, and ``state`` if it came from ``materialize``.
    """
    intermediate_folders: list[TemporaryFolder] = []
    token = _step_folders.set(intermediate_folders)
    try:
        next_state = step(state)
    finally:
        _step_folders.reset(token)
    next_state = materialize(next_state)
    for folder in filter(
        None, [*intermediate_folders, _scratch_folders.pop(state, None)]
    ):
        folder.remove()
    return next_state


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
