"""Weighted PageRank."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from fareline.operators.joins import join_null_safe
from fareline.sources.scratch import advance, materialize

_ITERATIONS_PER_CHECK = 10

# Without a self-loop, scores would oscillate forever between the hub and a graph of dangling nodes.
_HUB_SELF_LOOP_PROB = 0.25


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return each ``node`` with its ``score``, its stationary probability under a random walk.

    With probability ``damping`` the walk follows an outgoing edge, chosen by ``weight``. Otherwise,
    and always from a dangling node, it teleports to a random node. Teleports go through a virtual
    hub node with a null id, so each iteration is one join and one sum, with no global aggregation.
    Iteration stops once the total absolute change in scores is within ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, got {damping}")
    edges = materialize(edges)
    nodes = materialize(
        edges.unpivot("weight", ["source", "target"], "end", "node")
        .groupBy("node")
        .agg(F.sum(when(col("end") == "source", col("weight"))).alias("outgoing"))
    )
    node_count = max(nodes.count(), 1)
    transitions = materialize(_build_transitions(edges, nodes, node_count, damping))

    scores = nodes.select(
        col("node").alias("source"), lit(1 / node_count).alias("score")
    )
    delta = 1.0
    while delta > tolerance:
        scores = advance(scores, partial(_run_power_iterations, moves=transitions))
        delta = scores.agg(F.sum(F.abs("change"))).first()[0] or 0.0

    node_scores = scores.filter(col("source").isNotNull())
    normalized_score = col("score") / node_scores.agg(F.sum("score")).scalar()
    return node_scores.select(
        col("source").alias("node"), normalized_score.alias("score")
    )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Build the transition probabilities from ``source`` to ``target``, including the hub."""
    hub = lit(None)
    edge_transitions = edges.join(nodes, col("source") == col("node")).select(
        "source", "target", (damping * col("weight") / col("outgoing")).alias("chance")
    )
    to_hub = nodes.select(
        "node", hub, when(isnull("outgoing"), 1.0).otherwise(1 - damping)
    )
    from_hub = nodes.select(hub, "node", lit((1 - _HUB_SELF_LOOP_PROB) / node_count))
    self_loop = edges.sparkSession.range(1, numPartitions=1).select(
        hub, hub, lit(_HUB_SELF_LOOP_PROB)
    )
    return edge_transitions.union(to_hub).union(from_hub).union(self_loop)


def _run_power_iterations(earlier: DataFrame, moves: DataFrame) -> DataFrame:
    """Run a batch of power iterations and return each score with its ``change`` over the batch."""
    scores = earlier
    for _ in range(_ITERATIONS_PER_CHECK):
        scores = (
            join_null_safe(scores, moves, ["source"])
            .groupBy(col("target").alias("source"))
            .agg(F.sum(col("score") * col("chance")).alias("score"))
        )
    return (
        scores.withColumn("change", col("score"))
        .union(earlier.select("source", lit(0.0), -col("score")))
        .groupBy("source")
        .agg(F.sum("score").alias("score"), F.sum("change").alias("change"))
    )
