"""Exact top-k inner product search with pivot-based pruning.

By the triangle inequality, the distance between a query and a row is at least the difference of
their distances to any pivot. The largest difference gives an upper bound on their inner product, as
``2 q.x = |q|^2 + |x|^2 - |q - x|^2``. Rows are scored in descending order of that bound until it
falls below the k-th best score. The savings depend on the data: pruning skips most of the work for
clustered vectors, but little for uniformly distributed high-dimensional vectors.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, floor, transform
from pyspark.sql.types import ArrayType, DoubleType, StructType

from fareline.llm.arrays import matrix_to_column, column_to_matrix
from fareline.llm.vector_blocks import (
    BLOCK_ROWS,
    top_k_per_query,
    filter_finite_vectors,
    assign_blocks,
    search_blocks,
)
from fareline.sources.scratch import materialize

# Bounds are widened by this fraction of the largest squared norm, well above any rounding error.
_EPSILON = 1e-9
_INITIAL_STEP_SIZE = 64


def pivot_distances(vectors: np.ndarray, pivots: int) -> np.ndarray:
    """Return each row's distance to each pivot, choosing pivots by farthest-first traversal."""
    points = vectors.astype(np.float64)
    columns = []
    min_distances = np.linalg.norm(points - points[0], axis=1)
    for _ in range(min(pivots, len(points))):
        columns.append(np.linalg.norm(points - points[min_distances.argmax()], axis=1))
        min_distances = np.minimum(min_distances, columns[-1])
    return np.column_stack(columns)


class PivotTable:
    """One block of integer vectors, sorted by id, with their pivot distances."""

    def __init__(self, vectors: np.ndarray, distances: np.ndarray) -> None:
        self._vectors = vectors
        self._points = vectors.astype(np.float64)
        self._distances = np.ascontiguousarray(distances.T)
        self._pivots = self._points[self._distances.argmin(axis=1)]
        self._squares = np.square(self._points).sum(axis=1)
        self.scored = 0

    def top(
        self, query: np.ndarray, k: int, allowed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top ``k`` rows in the ``allowed`` mask."""
        bounds = self._upper_bounds(query.astype(np.float64))
        candidates = np.argsort(-bounds)
        candidates = candidates[allowed[candidates]]
        top_indices = top_scores = np.zeros(0, np.int64)
        step = max(k, _INITIAL_STEP_SIZE)
        while len(candidates) and (
            len(top_indices) < k or bounds[candidates[0]] >= top_scores[-1]
        ):
            indices = candidates[:step]
            candidates = candidates[step:]
            step = 2 * step
            scores = self._scores(query, indices)
            meets_cutoff = scores >= (
                top_scores[-1] if len(top_indices) == k else scores.min()
            )
            top_indices = np.append(top_indices, indices[meets_cutoff])
            top_scores = np.append(top_scores, scores[meets_cutoff])
            order = np.lexsort((top_indices, ~top_scores))[:k]
            top_indices = top_indices[order]
            top_scores = top_scores[order]
        return top_indices, top_scores

    def _upper_bounds(self, query: np.ndarray) -> np.ndarray:
        min_distances = np.zeros(len(self._points))
        for distances, query_distance in zip(
            self._distances, np.linalg.norm(self._pivots - query, axis=1)
        ):
            np.maximum(
                min_distances, np.abs(distances - query_distance), out=min_distances
            )
        tolerance = _EPSILON * (query @ query + self._squares.max())
        return np.maximum(
            (query @ query + self._squares - min_distances**2) / 2 + tolerance,
            -(2.0**63),
        )

    def _scores(self, query: np.ndarray, indices: np.ndarray) -> np.ndarray:
        self.scored += len(indices)
        point = query.astype(np.float64)
        # Doubles are exact as long as no partial sum can reach 2**53.
        if point @ point * self._squares[indices].max() < 2.0**104:
            return (self._points[indices] @ point).astype(np.int64)
        exact_scores = self._vectors[indices].astype(object) @ query.astype(object)
        return np.clip(exact_scores, -(2**63), 2**63 - 1).astype(np.int64)


class PivotIndex:
    """An index over ``vec_id`` and ``embedding`` that stores vectors with their pivot distances.

    Each component x is quantized to ``floor(scale * x)``, so scores are exact; components and
    scores are clamped to the 64-bit range. A row is excluded, as both query and candidate, if its
    id or vector is null, or if the vector is empty or has a null or non-finite component. Rows are
    deduplicated by id. Other columns are ignored.
    """

    def __init__(
        self,
        vectors: DataFrame,
        *,
        scale: int = 256,
        pivots: int = 32,
        block_rows: int = BLOCK_ROWS,
    ) -> None:
        def add_distances(block: pa.Table) -> pa.Table:
            distances = pivot_distances(column_to_matrix(block["vector"]), pivots)
            return block.append_column("distances", matrix_to_column(distances))

        self._scale, self._block_rows = scale, block_rows
        blocked_df, self._blocks = assign_blocks(self._quantized(vectors), block_rows)
        schema = StructType([*blocked_df.schema]).add(
            "distances", ArrayType(DoubleType())
        )
        blocks = blocked_df.groupBy("dimension", "block")
        self._rows = materialize(blocks.applyInArrow(add_distances, schema))

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's top ``k`` matches: ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Candidates are all rows with the query's dimension, excluding its own id. Ties go to the
        smaller id. A query with fewer than ``k`` candidates returns all of them, possibly none.
        """

        def search_block(
            query_block: pa.Table, block: pa.Table
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            ids = block["vec_id"].to_numpy()
            table = PivotTable(
                column_to_matrix(block["vector"]), column_to_matrix(block["distances"])
            )
            for query_id, query in zip(
                query_block["vec_id"].to_numpy(),
                column_to_matrix(query_block["vector"]),
            ):
                indices, scores = table.top(query, k, ids != query_id)
                yield ids[indices], scores

        if k < 1:
            raise ValueError(f"k must be positive, got {k}")
        candidates_df = search_blocks(
            self._quantized(queries),
            self._rows,
            self._blocks,
            search_block,
            pa.int64(),
            self._block_rows,
        )
        return top_k_per_query(candidates_df, desc("score"), k)

    def _quantized(self, vectors: DataFrame) -> DataFrame:
        quantized = transform("vector", lambda x: floor(x * self._scale))
        return filter_finite_vectors(vectors).withColumn("vector", quantized)
