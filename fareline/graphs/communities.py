"""Community detection on undirected graphs by modularity optimization of an initial assignment."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    struct,
    when,
)

from fareline.sources.scratch import materialize


@dataclass(frozen=True)
class _CommunityState:
    """A materialized assignment with each node's best target community (``offer``) and ``gain``."""

    members: DataFrame
    modularity: float
    best_gain: float
    best_node: int

    def after_moving(self, should_move: Column) -> DataFrame:
        community = when(should_move, col("offer")).otherwise(col("community"))
        return self.members.select("node", "degree", community.alias("community"))

    def trials(self) -> Iterator[DataFrame]:
        """Yield candidate assignments, from the most node moves to the fewest.

        Simultaneous moves can cancel out, so the fallback is a single move with a guaranteed gain.
        """
        yield self.after_moving(col("gain") > 0)
        yield self.after_moving(col("gain") >= self.best_gain / 4)
        yield self.after_moving(col("node") == self.best_node)


def refine_communities(
    edges: DataFrame, initial: DataFrame, tolerance: float = 5e-4
) -> DataFrame:
    """Move nodes and merge communities until neither adds more than ``tolerance`` to modularity.

    These are the two phases of the Louvain method (Blondel et al., 2008), with nodes moved in
    parallel. Only improving steps are accepted, so modularity never drops below its initial value.

    Args:
        edges: ``source``, ``target`` and ``weight``, without self-loops. Direction is ignored.
        initial: A non-null initial ``community`` for every ``node`` in ``edges``.
        tolerance: The modularity gain that a change must exceed to trigger another iteration.

    Returns:
        Each ``node`` that has an edge, its ``community`` labeled by the minimum member id, and the
        overall ``modularity``.
    """
    both_directions = array(
        struct(col("source").alias("node"), col("target").alias("neighbour")),
        struct(col("target").alias("node"), col("source").alias("neighbour")),
    )
    adjacency = materialize(edges.select(inline(both_directions), "weight"))
    # Normalize weights by the total degree so that modularity needs no further scaling.
    total_degree = adjacency.agg(F.sum("weight")).first()[0] or 1
    adjacency = adjacency.withColumn("weight", col("weight") / total_degree)
    degrees = adjacency.groupBy("node").agg(F.sum("weight").alias("degree"))

    state = _evaluate_communities(adjacency, materialize(degrees.join(initial, "node")))
    while True:
        while state.best_gain > tolerance:
            threshold = state.modularity + state.best_gain / 2
            candidates = (
                _evaluate_communities(adjacency, members) for members in state.trials()
            )
            state = next(
                candidate
                for candidate in candidates
                if candidate.modularity >= threshold
            )
        merge_pairs = materialize(
            _find_merge_pairs(adjacency, state.members, tolerance)
        )
        if merge_pairs.isEmpty():
            break
        merged = state.members.join(merge_pairs, "community", "left").select(
            "node", "degree", coalesce("offer_taken", "community").alias("community")
        )
        state = _evaluate_communities(adjacency, merged)

    labels = state.members.groupBy("community").agg(F.min("node").alias("name"))
    return state.members.join(labels, "community").select(
        "node",
        col("name").alias("community"),
        lit(state.modularity).alias("modularity"),
    )


def _join_communities(adjacency: DataFrame, members: DataFrame) -> DataFrame:
    """Join each edge to the community and community volume (total degree) of both endpoints."""
    volume = F.sum("degree").over(Window.partitionBy("community"))
    assignments = members.select("node", "degree", "community", volume.alias("volume"))
    neighbours = assignments.drop("degree").toDF("neighbour", "offer", "offer_volume")
    return adjacency.join(neighbours, "neighbour").join(assignments, "node")


def _evaluate_communities(adjacency: DataFrame, members: DataFrame) -> _CommunityState:
    degree, volume = col("degree"), col("volume")
    is_internal = col("offer") == col("community")
    move_score = when(~is_internal, col("weight") - degree * col("offer_volume"))
    internal_weight = F.sum(when(is_internal, col("weight")).otherwise(0))
    member_columns = ["node", "degree", "community", "volume"]
    scored_members = materialize(
        _join_communities(adjacency, members)
        .repartition("node")
        .groupBy(*member_columns, "offer", "offer_volume")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(*member_columns)
        .agg(
            (internal_weight - degree * volume).alias("contribution"),
            max_by("offer", struct(move_score, "offer")).alias("offer"),
            (
                2 * (F.max(move_score) - internal_weight + degree * (volume - degree))
            ).alias("gain"),
        )
    )
    modularity, best_gain, best_node = scored_members.agg(
        F.sum("contribution"), F.max("gain"), max_by("node", struct("gain", "node"))
    ).first()
    return _CommunityState(
        scored_members, modularity or 0.0, best_gain or 0.0, best_node
    )


def _find_merge_pairs(
    adjacency: DataFrame, members: DataFrame, tolerance: float
) -> DataFrame:
    """Find community pairs that are mutual best matches, so their merge gains are additive."""
    gain = 2 * (F.sum("weight") - col("volume") * col("offer_volume"))
    pair = struct(
        greatest("community", "offer").alias("community"),
        least("community", "offer").alias("offer_taken"),
    )
    return (
        _join_communities(adjacency, members)
        .filter(col("community") > col("offer"))
        .groupBy("community", "volume", "offer", "offer_volume")
        .agg(gain.alias("gain"))
        .filter(col("gain") > tolerance)
        .select(
            "gain",
            pair.alias("pair"),
            explode(array("community", "offer")).alias("side"),
        )
        .groupBy("side")
        .agg(F.max(struct("gain", "pair"))["pair"].alias("pair"))
        .groupBy("pair")
        .count()
        .filter(col("count") == 2)
        .select("pair.*")
    )
