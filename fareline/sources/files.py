"""File utilities for any file system that Spark can access (HDFS, object stores, local)."""

import json
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from fareline.sources import jvm


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(columns).filter(lit(False))


class Folder:
    """A folder accessed through the Hadoop FileSystem API. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        if not path:
            raise ValueError("The path of a folder must not be empty")
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for readers without access to Spark's configuration."""
        return (
            self._file_system().makeQualified(self._location()).toUri().toASCIIString()
        )

    def exists(self) -> bool:
        """Return whether the path exists and is a folder."""
        return self._file_system().isDirectory(self._location())

    def is_file(self) -> bool:
        """Return whether the path exists and is a file."""
        return self._file_system().isFile(self._location())

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding the hidden ones that Spark also skips."""
        if not self.exists():
            return []
        entries = self._file_system().listStatus(self._location())
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def make_temporary(self, prefix: str) -> "TemporaryFolder":
        """Create a uniquely named temporary subfolder."""
        return TemporaryFolder(self, prefix)

    def move_to(self, target: "Folder") -> None:
        """Move the folder to ``target``, which must not already exist."""
        file_system = self._file_system()
        destination = target._location()
        file_system.mkdirs(destination.getParent())
        if file_system.exists(destination) or not file_system.rename(
            self._location(), destination
        ):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def read_json(self, name: str) -> Any:
        """Parse a small JSON file."""
        stream = self._file_system().open(self._location(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, value: Any) -> None:
        """Create a small JSON file atomically, so readers never see a partial write."""
        file_system = self._file_system()
        temp_path = self._location(f".{name}.{uuid.uuid4().hex}")
        final_path = self._location(name)
        stream = file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        if file_system.exists(final_path) or not file_system.rename(
            temp_path, final_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another run")

    def _location(self, name: str | None = None) -> Any:
        return jvm.get_hadoop_path(
            self.spark, f"{self.path}/{name}" if name else self.path
        )

    def _file_system(self) -> Any:
        return jvm.get_hadoop_file_system(self.spark, self.path)


class TemporaryFolder(Folder):
    """A folder created by this run and deleted on application exit, unless removed earlier."""

    def __init__(self, parent: Folder, prefix: str) -> None:
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        file_system = self._file_system()
        file_system.mkdirs(self._location())
        file_system.deleteOnExit(self._location())

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        file_system = self._file_system()
        file_system.delete(self._location(), True)
        file_system.cancelDeleteOnExit(self._location())


class Journal:
    """A job's durable progress log: numbered JSON files, the latest holding the current state.

    Concurrent writers are not supported.
    """

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        names = folder.names()
        self._number = int(names[-1].removesuffix(".json")) if names else 0
        self.state: dict[str, Any] = folder.read_json(names[-1]) if names else {}

    def record(self, changes: dict[str, Any]) -> None:
        """Merge ``changes`` into the state and persist it as a new entry."""
        state = {**self.state, **changes}
        self._folder.create_json(f"{self._number + 1:010d}.json", state)
        self._number += 1
        self.state = state
