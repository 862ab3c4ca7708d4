"""Connected components."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    stack,
    struct,
    when,
)

from fareline.session import get_shuffle_partitions
from fareline.sources.scratch import advance, materialize

# Salt buckets are hash-partitioned, so several per task are needed to balance the load.
_SALT_BUCKETS_PER_TASK = 4
_MIN_HUB_DEGREE = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the minimum id reachable from it.

    The minimum node of each component is omitted from the output. Edges are rewired by alternating
    large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014), so even a long chain converges in a logarithmic number of steps. Each step is
    a window over a node's edges, and hub edges are salted across all tasks to avoid skew.
    """
    edges = materialize(
        edges.filter(col("source") != col("target")).select(
            greatest("source", "target").alias("high"),
            least("source", "target").alias("low"),
        )
    )
    while True:
        needs_rewiring, hubs = _check_convergence_and_hubs(edges)
        if not needs_rewiring:
            return edges.toDF("node", "component")
        edges = advance(edges, partial(_rewire_edges, hubs=hubs))


def _check_convergence_and_hubs(edges: DataFrame) -> tuple[bool, dict[int, int]]:
    """Return whether another iteration is needed, and a map of each hub to its minimum neighbour.

    The graph has converged to stars when every node with a lower neighbour has no other edge.
    A hub's edges would fill at least half a task, so there are at most two hubs per task.
    """
    node, min_neighbour, degree = map(col, ("node", "lowest", "degree"))
    is_hub = degree >= max(
        edges.count() / get_shuffle_partitions(edges.sparkSession), _MIN_HUB_DEGREE
    )
    needs_rewiring, hubs = (
        _symmetrize_edges(edges)
        .groupBy(node)
        .agg(F.min("other").alias("lowest"), count("*").alias("degree"))
        .agg(
            count_if((min_neighbour < node) & (degree > 1)) > 0,
            collect_list(when(is_hub, struct(node, min_neighbour))),
        )
        .first()
    )
    return needs_rewiring, dict(hubs)


def _rewire_edges(edges: DataFrame, hubs: dict[int, int]) -> DataFrame:
    """Run one large-star step and one small-star step.

    Hub edges are salted, so each bucket looks up the hub's global minimum neighbour in ``hubs``.
    """
    adjacency = _symmetrize_edges(edges)
    num_buckets = _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(edges.sparkSession)
    node, other, high, low = map(col, ("node", "other", "high", "low"))
    hub_min_neighbours = map_from_arrays(lit(list(hubs)), lit(list(hubs.values())))

    def get_hub_min(centre: Column) -> Column:
        return when(
            centre.isin(*hubs), hub_min_neighbours.cast("map<long, long>")[centre]
        )

    def get_bucket_min(centre: Column, neighbour: Column) -> Column:
        salt = when(centre.isin(*hubs), pmod(F.hash(neighbour), num_buckets))
        return F.min(neighbour).over(Window.partitionBy(centre, salt))

    # Large star: connect each node's higher neighbours to the minimum of it and its neighbours.
    min_node = least(node, get_bucket_min(node, other), get_hub_min(node))
    edges = adjacency.withColumns({"high": other, "low": min_node}).filter(other > node)

    # Small star: connect each node and its lower neighbours to the minimum among them.
    rewired_node = explode(array(low, when(low == col("in_lane"), high)))
    return (
        edges.withColumn("in_lane", get_bucket_min(high, low))
        .select(rewired_node, least("in_lane", get_hub_min(high)))
        .toDF("high", "low")
        .filter(high > low)
        .distinct()
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "high", "low", "low", "high").alias("node", "other")
    )
