"""Tests for reading, validating and writing tables."""

from decimal import Decimal
from math import nan
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import col, lit

from fareline.functions import trip
from fareline.sources import scratch
from fareline.sources.files import Folder, Journal
from fareline.sources.outputs import OutputFolder
from fareline.sources.schemas import (
    TRIP_VALUE_COLUMNS,
    TRIPS,
    SchemaError,
    conform_trips,
)
from fareline.sources.snapshots import SnapshotTable
from fareline.sources.warehouse import read_jdbc_trips
from fareline.sources.zone_csv import read_zone_csv
from tests.compare import assert_rows, collect_rows
from tests.tables import to_datetime, ride, make_trips_df


def test_conform_trips_normalizes_column_names_and_types(spark):
    raw_df = spark.createDataFrame(
        [
            (
                "2022-01-01 10:00:00",
                "2022-01-01T10:05:00",
                nan,
                Decimal(3),
                Decimal(1),
                "12",
                "x",
            )
        ],
        "tpep_pickup_datetime string, tpep_dropoff_datetime string, passenger_count double, "
        "trip_distance decimal(38,9), fare_amount decimal(38,9), PULocationID string, note string",
    )
    result_df = conform_trips(raw_df).select(
        *TRIP_VALUE_COLUMNS, "note", trip.fare_per_mile()
    )
    timestamps = to_datetime("2022-01-01 10:00"), to_datetime("2022-01-01 10:05")
    assert collect_rows(result_df) == [(*timestamps, None, 3.0, 1.0, 12, "x", 1 / 3)]


def test_conform_trips_rejects_conflicting_column_aliases(spark):
    trips_df = make_trips_df(spark, [ride(1)]).withColumn("PULocationID", lit(1))
    with pytest.raises(SchemaError, match="pickup_location_id and PULocationID"):
        conform_trips(trips_df)


def test_conform_trips_rejects_incompatible_type(spark):
    trips_df = make_trips_df(spark, [ride(1)]).withColumn("pickup_datetime", lit(1.5))
    with pytest.raises(SchemaError, match="pickup_datetime is double"):
        conform_trips(trips_df)


def test_zone_csv_preserves_names_and_reads_placeholders_as_null(spark, tmp_path):
    path = tmp_path / "zones.csv"
    lines = [
        "id,borough,zone,service",
        '1,"Añel","Dock, ""Old"" ","N/A"',
        '2,Unknown,"",Core',
    ]
    path.write_text("\n".join(lines), encoding="utf-8")
    expected = [(1, "Añel", 'Dock, "Old" ', None), (2, "Unknown", None, "Core")]
    assert_rows(read_zone_csv(spark, str(path)), expected)


def test_jdbc_read_partitions_year_by_pickup_time(spark, monkeypatch):
    df = make_trips_df(spark, [ride(1), ride(2, "2023-01-01")])
    options = {}
    monkeypatch.setattr(
        DataFrameReader, "options", lambda self, **kw: options.update(kw) or self
    )
    monkeypatch.setattr(
        DataFrameReader, "load", lambda _: df.toDF(*map(str.upper, TRIPS.names))
    )

    result_df = read_jdbc_trips(
        spark, "jdbc:example", "trips", 2022, 24, {"fetchsize": "5"}
    )
    assert result_df.columns == TRIPS.names and collect_rows(
        result_df.select("trip_id")
    ) == [(1,)]
    assert options == {
        "url": "jdbc:example",
        "dbtable": "trips",
        "partitionColumn": "pickup_datetime",
        "lowerBound": "2022-01-01 00:00:00",
        "upperBound": "2023-01-01 00:00:00",
        "numPartitions": "24",
        "fetchsize": "5",
    }


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set(scratch.CHECKPOINT_DIR, str(tmp_path))
    materialized_df = scratch.materialize(session.range(5))
    assert materialized_df.count() == 5
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())


def test_advance_deletes_intermediate_files_but_preserves_input(spark, tmp_path):
    def increment_ids(df):
        intermediates.append(scratch.materialize(df.withColumn("id", col("id") + 1)))
        return intermediates[-1]

    def input_files_exist(df):
        return all(Path(urlparse(file).path).exists() for file in df.inputFiles())

    spark.range(2).write.parquet(str(tmp_path / "input"))
    states = [spark.read.parquet(str(tmp_path / "input"))]
    intermediates = []
    for _ in range(2):
        states.append(scratch.advance(states[-1], increment_ids))
    assert list(map(input_files_exist, states + intermediates)) == [
        True,
        False,
        True,
        False,
        False,
    ]
    assert_rows(states[-1], [(2,), (3,)])


def make_session_without_shared_storage(master):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.get_checkpoint_root(make_session_without_shared_storage("yarn"))


def test_local_session_creates_and_reuses_temp_checkpoint_dir():
    session = make_session_without_shared_storage("local[2]")
    assert Path(scratch.get_checkpoint_root(session)).is_dir()
    assert scratch.get_checkpoint_root(session) == scratch.get_checkpoint_root(session)


def test_output_folder_rejects_empty_path(spark):
    with pytest.raises(ValueError, match="must not be empty"):
        OutputFolder(spark, "")


def test_journal_persists_state_and_detects_concurrent_writer(spark, output_dir):
    journal = Journal(Folder(spark, output_dir))
    stale_journal = Journal(Folder(spark, output_dir))
    journal.record({"a": 1})
    journal.record({"b": "ñ"})
    with pytest.raises(FileExistsError):
        stale_journal.record({"c": 3})
    assert Journal(Folder(spark, output_dir)).state == {"a": 1, "b": "ñ"}


def test_failed_replace_leaves_table_unchanged(spark, output_dir):
    table = SnapshotTable(Folder(spark, output_dir))
    table.replace(spark.range(3))
    failing_df = spark.range(9).selectExpr("if(id < 8, id, raise_error('stop'))")
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df.toDF("id"))
    assert_rows(SnapshotTable(Folder(spark, output_dir)).read(), [(0,), (1,), (2,)])


def test_superseded_files_are_retained_and_listed(spark, output_dir):
    table = SnapshotTable(Folder(spark, output_dir))
    table.replace(spark.range(3))
    previous_df = table.read()
    table.replace(spark.range(1))
    (folder,) = table.superseded()
    assert previous_df.count() == 3 and all(
        folder in file for file in previous_df.inputFiles()
    )


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, output_dir):
    table = SnapshotTable(Folder(spark, output_dir))
    partition = col("id") % 2
    table.merge(
        spark.range(4), partition, lambda stored, new: stored.union(new), batch_id=0
    )
    even_files = table.read(["0"]).inputFiles()
    for _ in range(2):
        table.merge(
            spark.range(5, 6),
            partition,
            lambda stored, new: stored.union(new),
            batch_id=1,
        )
    assert_rows(table.read(), [(0,), (1,), (2,), (3,), (5,)])
    assert table.read(["0"]).inputFiles() == even_files
    assert [Path(folder).name for folder in table.superseded()] == ["part=1"]


def test_replace_parts_rejects_overwriting_unlisted_partition(spark, output_dir):
    table = SnapshotTable(Folder(spark, output_dir))
    partition = col("id") % 2
    table.replace_parts(spark.range(4), partition)
    with pytest.raises(ValueError, match="stored part 1"):
        table.replace_parts(spark.range(2), partition, ["0"])
    assert table.read().count() == 4
