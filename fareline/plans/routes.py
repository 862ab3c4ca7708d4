"""Jobs that analyze the route network. A route is an ordered (pickup, dropoff) location pair."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    least,
    rint,
    trunc,
    when,
    xxhash64,
)

from fareline.functions import clock, trip
from fareline.functions.trip import ROUTE_COLUMNS
from fareline.graphs.communities import refine_communities
from fareline.graphs.pagerank import pagerank
from fareline.graphs.paths import find_shortest_paths
from fareline.operators.enrich import ZONE_KEY
from fareline.operators.joins import broadcast_if_small
from fareline.operators.quantiles import (
    compute_exact_quantiles,
    get_max_group_size,
    value_counts,
)
from fareline.operators.sketches import find_heavy_hitters
from fareline.plans.inputs import read_valid
from fareline.rules import DEFAULT_YEAR
from fareline.sources.outputs import OutputFolder, year_table_name
from fareline.sources.scratch import materialize
from fareline.sources.tables import read_table, read_zones


def _read_trips_with_route(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    return read_valid(spark, data_dir, year).dropna(subset=list(ROUTE_COLUMNS))


def _build_flow_edges(trips: DataFrame) -> DataFrame:
    return value_counts(trips, *ROUTE_COLUMNS).toDF("source", "target", "weight")


def route_flow_matrix(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Aggregate trips and revenue between named zones, with origin share and return trip count."""
    zones = read_zones(spark, data_dir).select("locationid", *ZONE_KEY).dropna()
    origin = ["pickup_zone", "pickup_borough"]
    destination = ["dropoff_zone", "dropoff_borough"]
    flows = (
        _read_trips_with_route(spark, data_dir, year)
        .groupBy(*ROUTE_COLUMNS)
        .agg(count("*").alias("trips"), F.sum("fare_amount").alias("revenue"))
        .join(
            broadcast_if_small(zones.toDF(ROUTE_COLUMNS[0], *origin)), ROUTE_COLUMNS[0]
        )
        .join(
            broadcast_if_small(zones.toDF(ROUTE_COLUMNS[1], *destination)),
            ROUTE_COLUMNS[1],
        )
        .groupBy(*origin, *destination)
        .agg(F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue"))
    )
    trips = col("trips")
    origin_key = array(*origin)
    dest_key = array(*destination)
    pair_total = F.sum(trips).over(
        Window.partitionBy(least(origin_key, dest_key), greatest(origin_key, dest_key))
    )
    return flows.withColumns(
        {
            "origin_share": trips / F.sum(trips).over(Window.partitionBy(*origin)),
            "return_trips": when(origin_key == dest_key, trips).otherwise(
                pair_total - trips
            ),
        }
    )


def route_duration_percentiles(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute the exact median and 90th-percentile duration in minutes per route and time band.

    ``slowdown`` is the band's median divided by the route's median across all bands.
    """
    counts = materialize(
        value_counts(
            _read_trips_with_route(spark, data_dir, year).filter(
                trip.is_kpi_eligible()
            ),
            *ROUTE_COLUMNS,
            clock.time_band(hour("pickup_datetime")).alias("franja_horaria"),
            trip.minutes().alias("minutes"),
        )
    )
    max_group_size = get_max_group_size(counts, ROUTE_COLUMNS)
    quantiles = {"median_minutes": 0.5, "p90_minutes": 0.9}
    by_band = compute_exact_quantiles(
        counts, [*ROUTE_COLUMNS, "franja_horaria"], "minutes", quantiles, max_group_size
    )
    by_route = compute_exact_quantiles(
        counts, ROUTE_COLUMNS, "minutes", {"usual": 0.5}, max_group_size
    ).drop("trips")
    return (
        by_band.join(by_route, list(ROUTE_COLUMNS))
        .withColumn("slowdown", col("median_minutes") / col("usual"))
        .drop("usual")
    )


def approx_distinct_routes(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate the distinct routes per day, month and year from stored daily sketches.

    Each day's HyperLogLog sketch takes at most 16 KB and has a standard error under 1%. Monthly
    and yearly estimates merge the stored sketches, which avoids rescanning the trips.
    """
    daily_sketches = (
        _read_trips_with_route(spark, data_dir, year)
        .groupBy(trip.pickup_date().alias("day"))
        .agg(
            count("*").alias("trips"),
            hll_sketch_agg(xxhash64(*ROUTE_COLUMNS), lgConfigK=14).alias("sketch"),
        )
    )
    return (
        OutputFolder(spark, output_dir)
        .replace(year_table_name("route_sketches", year), daily_sketches)
        .withColumns({grain: trunc("day", grain) for grain in ("month", "year")})
        .unpivot(["trips", "sketch"], ["day", "month", "year"], "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("trips").alias("trips"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("routes"),
        )
    )


def approx_heavy_routes(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    min_share: float = 0.002,
) -> DataFrame:
    """Find routes with at least ``min_share`` of all trips, using bounded memory."""
    heavy_hitters = find_heavy_hitters(
        _read_trips_with_route(spark, data_dir, year), ROUTE_COLUMNS, min_share
    )
    return heavy_hitters.withColumnRenamed("trips", "estimated_trips")


def zone_flow_pagerank(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    damping: float = 0.85,
) -> DataFrame:
    """Compute each location's PageRank on the trip-weighted route graph. Scores sum to 1."""
    scores = pagerank(
        _build_flow_edges(_read_trips_with_route(spark, data_dir, year)), damping
    )
    return scores.toDF("location_id", "score")


def zone_fastest_paths(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR, min_trips: int = 3
) -> DataFrame:
    """Find the shortest paths between locations, weighting each route by its median duration.

    Only routes with at least ``min_trips`` trips longer than a minute are used as edges.
    """
    inter_zone_trips = _read_trips_with_route(spark, data_dir, year).filter(
        trip.is_kpi_eligible()
        & (col("pickup_location_id") != col("dropoff_location_id"))
    )
    # Whole microseconds sum without floating-point error, so equally fast paths compare equal.
    micros = rint(trip.duration_seconds() * 1e6).alias("micros")
    counts = materialize(value_counts(inter_zone_trips, *ROUTE_COLUMNS, micros))
    edges = (
        compute_exact_quantiles(counts, ROUTE_COLUMNS, "micros", {"cost": 0.5})
        .filter(col("trips") >= min_trips)
        .drop("trips")
        .toDF("source", "target", "cost")
    )
    return find_shortest_paths(edges).select(
        col("source").alias("from_location_id"),
        col("target").alias("to_location_id"),
        (col("cost") / 1e6).alias("seconds"),
        "legs",
    )


def zone_flow_communities(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Detect service areas: communities of zones in the lookup whose trips are mostly internal.

    Communities are initialized from the lookup's raw borough names, so the resulting
    ``modularity`` is at least that of the boroughs.
    """
    zones = read_table(spark, data_dir, "zone_lookup", ["locationid", "borough"])
    edges = _build_flow_edges(_read_trips_with_route(spark, data_dir, year)).filter(
        "source != target"
    )
    for endpoint in ("source", "target"):
        edges = edges.join(
            broadcast_if_small(zones), col(endpoint) == col("locationid"), "semi"
        )
    initial_communities = zones.select(
        col("locationid").alias("node"),
        F.min("locationid").over(Window.partitionBy("borough")).alias("community"),
    )
    return refine_communities(edges, initial_communities).toDF(
        "locationid", "community_id", "modularity"
    )
