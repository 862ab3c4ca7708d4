"""Test that physical plans include the optimizations needed for large inputs."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, spark_partition_id, when

from fareline.operators.enrich import with_pickup_zone
from fareline.operators.joins import look_up
from fareline.plans import efficiency, extracts, fleet, layers, modelling, quality
from fareline.sources.scratch import materialize
from fareline.sources.tables import read_zones
from fareline.steps import filtering
from tests.compare import assert_rows, collect_rows
from tests.tables import ride, write_tables


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_zone_report_scans_five_columns_after_computing_iqr_bounds(
    spark, small_city, capsys
):
    plan = get_query_plan(efficiency.top_profitable_zones(spark, small_city), capsys)
    assert plan.count("trips.parquet") == 1
    assert "GreaterThanOrEqual(pickup_datetime,2022-01-01T00:00)" in plan
    (read_schema,) = re.findall(r"ReadSchema: struct<(pickup_datetime.*)>", plan)
    assert len(read_schema.split(",")) == 5
    assert "BroadcastHashJoin" in plan
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_quality_impact_does_not_rescan_trips(spark, small_city, capsys):
    assert "trips.parquet" not in get_query_plan(
        quality.quality_impact(spark, small_city), capsys
    )


def test_stratified_sample_applies_limit_before_shuffle(spark, small_city, capsys):
    plan = get_query_plan(extracts.stratified_trip_sample(spark, small_city), capsys)
    assert "row_number(), 50, Partial" in plan


def test_large_sample_matches_result_with_map_side_limit(spark, city, configure):
    multi_stage_sample = collect_rows(
        extracts.stratified_trip_sample(spark, city, per_zone=2000)
    )
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": 2000})
    assert_rows(
        extracts.stratified_trip_sample(spark, city, per_zone=2000), multi_stage_sample
    )
    assert sum(weight > 1 for *_, weight in multi_stage_sample) == 2000


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (extracts.basic_valid_trips, "GreaterThan(trip_distance,0.0)"),
        (filtering.filter_hard_caps, "LessThan(fare_amount,500.0)"),
        (efficiency.top_profitable_zones, "LessThanOrEqual(trip_distance,"),
    ],
)
def test_amount_filters_are_pushed_down(spark, small_city, capsys, job, pushed):
    assert pushed in get_query_plan(job(spark, small_city), capsys)


@pytest.mark.parametrize(
    ("job", "stored_tables", "shuffles"),
    [
        (fleet.dropoff_to_next_pickup, 1, 2),
        (fleet.trailing_zone_activity, 1, 2),
        (extracts.stratified_trip_sample, 1, 3),
        (modelling.robust_tariff_fit, 0, 1),
    ],
)
def test_total_scan_and_shuffle_counts_per_job(
    spark, small_city, capsys, monkeypatch, job, stored_tables, shuffles
):
    write_plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        write_plans.append(get_query_plan(writer._df, capsys))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    plans = get_query_plan(job(spark, small_city), capsys) + "".join(write_plans)
    assert len(write_plans) == stored_tables and plans.count("trips.parquet") == 1
    assert len(re.findall(r"\(\d+\) Exchange", plans)) == shuffles


def test_lookup_too_large_to_broadcast_uses_skew_join(
    spark, small_city, as_if_large, configure, capsys
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    location = when(col("id") % 2 == 0, 1).otherwise(col("id") % 265)
    trips = spark.range(50_000, numPartitions=8).withColumn(
        "pickup_location_id", location
    )
    enriched = with_pickup_zone(trips, read_zones(spark, small_city))
    assert len(enriched.collect()) == 50_000
    plan = get_query_plan(enriched, capsys)
    assert "skew=true" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_hot_keys_bypass_shuffle(spark, as_if_large, configure, how):
    configure({"spark.sql.adaptive.enabled": False})
    join_key = when(col("id") % 3 == 0, 4).when(col("id") % 3 == 1, col("id"))
    df = spark.range(9_000, numPartitions=8).select(join_key.cast("int").alias("key"))
    lookup_df = materialize(
        spark.range(0, 9_000, 2).select(col("id").alias("key"), "id")
    )
    joined = look_up(df, lookup_df, ["key"], how)
    assert_rows(joined, df.join(lookup_df, "key", how).collect())
    partition_counts = joined.groupBy(spark_partition_id()).count().collect()
    assert max(count for _, count in partition_counts) <= 9_000 / 8


def test_year_partitions_are_pruned(spark, tmp_path, output_dir, capsys):
    data_dir = write_tables(tmp_path, trips=[ride(1, "2021-06-01"), ride(2)])
    for year in (2021, 2022):
        layers.raw_year_extract(spark, data_dir, year=year, output_dir=output_dir)
    (tmp_path / "trips.parquet").symlink_to(f"{output_dir}/raw")
    valid_trips = extracts.basic_valid_trips(spark, str(tmp_path))
    plan = get_query_plan(valid_trips, capsys)
    assert re.search(
        r"PartitionFilters: .*pickup_year#\d+ >= 2022.*pickup_year#\d+ <= 2022", plan
    )
    assert_rows(valid_trips.select("trip_id"), [(2,)])


def test_jobs_leave_nothing_cached(spark, small_city):
    efficiency.zone_efficiency(spark, small_city).collect()
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
