"""Test that micro-batch cost scales with batch size rather than table size."""

import time
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import lit, to_date

from fareline.sources.outputs import OutputFolder
from fareline.streaming.amendments import stream_corrections_upsert
from fareline.streaming.ledger import SegmentedTable, get_id_ranges
from fareline.streaming.runner import TriggerConfig
from tests.compare import assert_matches_sql, assert_rows
from tests.interruptions import dying_after
from tests.tables import add_file, make_correction, ride, write_tables


def count_written_rows(output_dir):
    return sum(
        pq.read_metadata(file).num_rows for file in Path(output_dir).rglob("*.parquet")
    )


def messages(spark, start, end):
    return spark.range(start, end, numPartitions=1).withColumn(
        "at", to_date(lit("2023-02-01"))
    )


def test_small_batches_have_bounded_read_and_write_amplification(spark, output_dir):
    initial_batch = messages(spark, 0, 5_000)
    table = SegmentedTable(
        OutputFolder(spark, output_dir), "messages", initial_batch.schema, "id"
    )
    initial_files = set(table.add_new(initial_batch, 0, "at").inputFiles())
    for batch_id in range(1, 21):
        end = 5_001 + 5 * batch_id
        batch = messages(spark, end - 6, end)
        assert len(table.within(get_id_ranges(batch, "id", "at")).inputFiles()) <= 1
        assert len(table.add_new(batch, batch_id, "at").inputFiles()) == 1
        assert len(table.read().inputFiles()) <= 9

    assert initial_files < set(table.read().inputFiles())
    assert count_written_rows(output_dir) <= 5_000 + 3 * 101
    assert_rows(
        spark.read.parquet(f"{output_dir}/messages").select("id"), zip(range(5_101))
    )


def test_uncommitted_segment_is_removed(spark, output_dir):
    batch = messages(spark, 0, 3)
    table = SegmentedTable(
        OutputFolder(spark, output_dir), "messages", batch.schema, "id"
    )
    batch.write.parquet(f"{output_dir}/messages/segment=0-stopped")
    for _ in range(2):
        assert table.add_new(batch, 0, "at").count() == 3
    assert spark.read.parquet(f"{output_dir}/messages").count() == 3


def test_replay_completes_interrupted_segment_cleanup(spark, output_dir):
    batch = messages(spark, 0, 3)
    table = SegmentedTable(
        OutputFolder(spark, output_dir), "messages", batch.schema, "id"
    )
    for attempt in range(2):
        batch.write.parquet(f"{output_dir}/messages/segment=0-stopped{attempt}")
    with dying_after(1):
        table.add_new(batch, 0, "at")
    table.add_new(batch, 0, "at")
    assert spark.read.parquet(f"{output_dir}/messages").count() == 3


def test_small_correction_batches_do_not_rewrite_large_segment(
    spark, tmp_path, output_dir
):
    upserts = [
        make_correction(n, "2022-06-10", "upsert", ride(n)) for n in range(3_000)
    ]
    data_dir = write_tables(tmp_path, trip_corrections=upserts)
    for day in range(1, 21):
        time.sleep(0.01)
        corrected_at = f"2022-06-{day:02}"
        deletes = [
            make_correction(10_000 * day + n, corrected_at, "delete", ride(day * n))
            for n in range(5)
        ]
        add_file(data_dir, "trip_corrections", deletes)
    job = stream_corrections_upsert
    latest = job(
        spark, data_dir, pace=TriggerConfig(files_per_batch=1), output_dir=output_dir
    )
    assert_matches_sql(latest, job, data_dir)
    assert (
        count_written_rows(output_dir) <= 3_000 + 3 * 100
        and len(latest.inputFiles()) <= 9
    )
