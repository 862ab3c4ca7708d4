"""All-pairs weighted shortest paths."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from fareline.sources.scratch import advance, materialize


def find_shortest_paths(edges: DataFrame) -> DataFrame:
    """Find the minimum ``cost``, and the fewest ``legs`` at that cost, for each connected pair.

    ``edges`` must have one row per ordered pair of distinct nodes, with a positive cost. Each
    iteration extends only the paths improved by the last one, so work shrinks as costs converge.
    """
    edges = materialize(edges)
    next_edges = edges.select(
        col("source").alias("target"),
        col("target").alias("end"),
        col("cost").alias("extra"),
    )

    def extend_paths(best_paths: DataFrame, legs: int) -> DataFrame:
        extended_paths = (
            best_paths.filter(col("legs") == legs - 1)
            .join(next_edges, "target")
            .filter(col("source") != col("end"))
            .select("source", "end", col("cost") + col("extra"), lit(legs))
        )
        previous_cost = F.min(when(col("legs") < legs, col("cost")))
        return (
            best_paths.union(extended_paths)
            .groupBy("source", "target")
            .agg(
                F.min("cost").alias("cost"),
                when(previous_cost == F.min("cost"), F.min("legs"))
                .otherwise(legs)
                .alias("legs"),
            )
        )

    best_paths, legs = edges.select("source", "target", "cost", lit(1).alias("legs")), 1
    while not best_paths.filter(col("legs") == legs).isEmpty():
        legs += 1
        best_paths = advance(best_paths, partial(extend_paths, legs=legs))
    return best_paths
