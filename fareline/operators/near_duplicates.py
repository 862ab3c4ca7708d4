"""Near-duplicate detection for trips submitted several times with clock drift.

Two records are linked if their match keys are equal and both timestamps are within a tolerance.
Pairwise comparison would be quadratic in a burst of duplicates. Instead, each record is a point
(pickup, dropoff) on a grid whose cell width is the tolerance. Points in the same cell are always
linked, points in non-adjacent cells never are, and each pair of adjacent cells is checked in one
sorted pass. Duplicate groups are the connected components of the linked cells.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from fareline.functions.clock import epoch_micros
from fareline.functions.trip import ROUTE_COLUMNS
from fareline.graphs.components import connected_components
from fareline.operators.joins import look_up
from fareline.sources.scratch import materialize

_MATCH_KEY = ("vendor_id", *ROUTE_COLUMNS, "trip_distance", "fare_amount")
_CELL_KEY = (*_MATCH_KEY, "pickup_cell", "dropoff_cell")

# Adjacency is symmetric, so four of the eight neighbours cover every pair of cells once.
_NEIGHBOUR_OFFSETS = ((1, 0), (0, 1), (1, 1), (1, -1))


def group_near_duplicates(trips: DataFrame, tolerance_seconds: int) -> DataFrame:
    """Return ``group_id`` (lowest trip id) and ``group_size`` for each trip with near duplicates."""
    if tolerance_seconds <= 0:
        raise ValueError(f"tolerance_seconds must be positive, got {tolerance_seconds}")
    cell_width = tolerance_seconds * 1_000_000
    points = materialize(
        _filter_duplicate_candidates(_assign_grid_cells(trips, cell_width), cell_width)
    )
    components = connected_components(_find_linked_cell_pairs(points, cell_width))
    cells = materialize(
        points.groupBy(*_CELL_KEY)
        .agg(F.min("trip_id").alias("node"), count("*").alias("trips"))
        .join(components, "node", "left")
        .select(*_CELL_KEY, "trips", coalesce("component", "node").alias("group_id"))
    )
    group_sizes = materialize(
        cells.groupBy("group_id")
        .agg(F.sum("trips").alias("group_size"))
        .filter(col("group_size") > 1)
    )
    grouped_cells = materialize(look_up(cells, group_sizes, ["group_id"]))
    return look_up(points, grouped_cells, _CELL_KEY).select(
        "trip_id", "group_id", "group_size"
    )


def _assign_grid_cells(trips: DataFrame, cell_width: int) -> DataFrame:
    """Split both timestamps into a cell start and an offset within the cell, in microseconds."""
    coordinates = []
    for axis in ("pickup", "dropoff"):
        micros = epoch_micros(col(f"{axis}_datetime"))
        offset = pmod(micros, lit(cell_width))
        coordinates += [
            (micros - offset).alias(f"{axis}_cell"),
            offset.alias(f"{axis}_offset"),
        ]
    return trips.dropna(subset=list(_MATCH_KEY)).select(
        "trip_id", *_MATCH_KEY, *coordinates
    )


def _filter_duplicate_candidates(points: DataFrame, cell_width: int) -> DataFrame:
    """Return the distinct points that share a match key with another trip near their pickup time.

    This prunes most points. Pickups in the same or adjacent cells share a two-cell window. Only
    hashes and ids are shuffled to find windows with several ids; a hash collision just keeps an
    extra candidate.
    """
    cell = col("pickup_cell")
    points = points.withColumn("digest", xxhash64(*_MATCH_KEY))
    candidate_cells = materialize(
        points.withColumn("pickup_cell", explode(array(cell - cell_width, cell)))
        .groupBy("digest", cell)
        .agg((F.min("trip_id") < F.max("trip_id")).alias("is_shared"))
        .filter("is_shared")
        .select("digest", explode(array(cell, cell + cell_width)).alias("pickup_cell"))
        .distinct()
    )
    return (
        look_up(points, candidate_cells, candidate_cells.columns, "left_semi")
        .drop("digest")
        .distinct()
    )


def _find_linked_cell_pairs(points: DataFrame, cell_width: int) -> DataFrame:
    """Return edges between adjacent cells with linked points, using each cell's lowest trip id.

    A point in the far cell is within the tolerance of a point in the near cell if and only if, on
    both axes, its offset in the step direction (its depth) is no greater than the near point's.
    """
    neighbour_structs = [
        struct(
            lit(pickup_step).cast("long").alias("pickup_step"),
            lit(dropoff_step).cast("long").alias("dropoff_step"),
            lit(far).alias("is_far"),
        )
        for pickup_step, dropoff_step in _NEIGHBOUR_OFFSETS
        for far in (False, True)
    ]
    is_far = col("is_far")
    pair_keys = [*_CELL_KEY, "pickup_step", "dropoff_step"]
    pair_coordinates = {}
    for axis in ("pickup", "dropoff"):
        step = col(f"{axis}_step")
        pair_coordinates[f"{axis}_cell"] = (
            col(f"{axis}_cell") - is_far.cast("long") * step * cell_width
        )
        pair_coordinates[f"{axis}_depth"] = step * col(f"{axis}_offset")

    pair_window = Window.partitionBy(*pair_keys).orderBy("pickup_depth")
    min_far_depth = F.min(when(is_far, col("shallowest"))).over(pair_window)
    return (
        points.select("*", inline(array(*neighbour_structs)))
        .withColumns(pair_coordinates)
        .groupBy(*pair_keys, "is_far", "pickup_depth")
        .agg(
            F.min("dropoff_depth").alias("shallowest"),
            F.max("dropoff_depth").alias("deepest"),
            F.min("trip_id").alias("trip_id"),
        )
        .withColumn("is_linked", ~is_far & (min_far_depth <= col("deepest")))
        .groupBy(*pair_keys)
        .agg(
            F.min(when(~is_far, col("trip_id"))).alias("source"),
            F.min(when(is_far, col("trip_id"))).alias("target"),
            bool_or("is_linked").alias("is_linked"),
        )
        .filter("is_linked")
        .select("source", "target")
    )
