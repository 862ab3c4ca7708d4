"""Approximate nearest neighbour search with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree hashes a vector to a long code, one bit per random hyperplane, and is stored as a sorted
array of those codes. Nearby vectors share long prefixes. A query starts at its longest prefix match
in the forest and then shortens the prefix in all trees at once, one bit at a time, until it has
enough candidates. The required candidate count is calibrated per block against brute force.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, count, exists, lit

from fareline.llm.arrays import column_to_matrix, concat_ranges
from fareline.llm.vector_blocks import (
    BLOCK_ROWS,
    BlockSearch,
    top_k_per_query,
    filter_finite_vectors,
    assign_blocks,
    search_blocks,
)

# A key is a one-byte tree index followed by a hash code, so all trees share one array.
_HASH_BITS = 56
_MAX_TREES = 256


class HashForest:
    """An in-memory LSH forest over one block of vectors."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int) -> None:
        self._vectors = vectors
        self._centre = np.median(vectors, axis=0)
        shape = (trees, vectors.shape[1], _HASH_BITS)
        self._planes = np.random.default_rng(seed).standard_normal(shape)
        self._roots = np.arange(trees, dtype=np.uint64) << np.uint64(_HASH_BITS)
        centred = vectors - self._centre
        keys = np.stack([self._strings(centred @ planes) for planes in self._planes])
        order = np.argsort(keys, axis=1)
        self._keys = (
            np.take_along_axis(keys, order, axis=1) | self._roots[:, None]
        ).ravel()
        self._places = order.ravel()

    def ascend(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Yield a mask of the rows sharing a hash prefix with the query, longest prefix first."""
        keys = self._strings((query - self._centre) @ self._planes) | self._roots
        low = high = np.searchsorted(self._keys, keys)
        # In a sorted array, the longest prefix match is adjacent to the key's insertion point.
        adjacent_keys = self._keys.take([low - 1, low], mode="clip")
        is_candidate = np.zeros(len(self._vectors), bool)
        for suffix_bits in range(
            int((adjacent_keys ^ keys).min()).bit_length(), _HASH_BITS + 1
        ):
            suffix_mask = np.uint64((1 << suffix_bits) - 1)
            new_low = np.searchsorted(self._keys, keys & ~suffix_mask)
            new_high = np.searchsorted(self._keys, keys | suffix_mask, side="right")
            added = concat_ranges(
                np.append(new_low, high), np.append(low - new_low, new_high - high)
            )
            is_candidate[self._places[added]] = True
            low, high = new_low, new_high
            yield is_candidate

    def candidates(self, query: np.ndarray, min_candidates: int) -> np.ndarray:
        """Return the row indices at the first level with at least ``min_candidates`` matches."""
        for is_candidate in self.ascend(query):
            if np.count_nonzero(is_candidate) >= min_candidates:
                break
        return np.flatnonzero(is_candidate)

    def enough_for(self, recall: float, k: int, probes: int) -> int:
        """Estimate the minimum candidate count for the given recall@k from sampled probe rows."""
        all_indices = np.arange(len(self._vectors))
        required_counts = [0]
        for probe in all_indices[:: -(-len(all_indices) // probes)]:
            query = self._vectors[probe]
            missing, _ = find_k_nearest(
                self._vectors, np.delete(all_indices, probe), query, k
            )
            num_seen = 0
            for is_candidate in self.ascend(query):
                required_counts += [num_seen + 1] * np.count_nonzero(
                    is_candidate[missing]
                )
                missing = missing[~is_candidate[missing]]
                num_seen = np.count_nonzero(is_candidate)
                if not len(missing):
                    break
        return max(k + 1, int(np.quantile(required_counts, recall, method="higher")))

    @staticmethod
    def _strings(projections: np.ndarray) -> np.ndarray:
        packed = np.zeros((len(projections), 8), np.uint8)
        packed[:, 1:] = np.packbits(projections > 0, axis=1)
        return packed.view(">u8")[:, 0].astype(np.uint64)


def find_k_nearest(
    vectors: np.ndarray, indices: np.ndarray, query: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the k nearest of ``indices`` with exact distances, breaking ties by lower index."""
    diffs = vectors[indices]
    diffs -= query
    distances = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
    if len(indices) > k:
        within_cutoff = distances <= np.partition(distances, k - 1)[k - 1]
        indices = indices[within_cutoff]
        distances = distances[within_cutoff]
    order = np.lexsort((indices, distances))[:k]
    return indices[order], distances[order]


class NeighbourIndex:
    """A nearest neighbour index over ``vec_id`` and ``embedding`` rows, partitioned into blocks.

    A block's forest is larger than its vectors and faster to build than to load, so it is built by
    the task that searches the block. A row is excluded, both as query and as candidate, if its id
    or vector is null, or if the vector is empty, zero or has a null or non-finite component.
    Duplicate ids count once. Other columns are ignored.
    """

    def __init__(self, vectors: DataFrame, *, block_rows: int = BLOCK_ROWS) -> None:
        self._rows, self._blocks = assign_blocks(
            _filter_nonzero_vectors(vectors), block_rows
        )
        self._block_rows = block_rows

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        target_recall: float = 0.98,
        trees: int = 64,
        probes: int = 100,
        seed: int = 0,
    ) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each query.

        Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, the exact Euclidean distance. Ties
        are broken by the smaller id. Candidates are all rows with the query's dimension, except the
        one with its id; if there are at most ``k``, all are returned. The search depth is
        calibrated to ``target_recall`` on at most ``probes`` rows per block.
        """
        if not 0 < trees <= _MAX_TREES:
            raise ValueError(f"A forest has 1 to {_MAX_TREES} trees, got {trees}")

        def search_forest(
            query_rows: pa.Table, block: pa.Table
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            ids = block["vec_id"].to_numpy()
            vectors = column_to_matrix(block["vector"])
            forest = HashForest(vectors, trees, seed)
            min_candidates = forest.enough_for(target_recall, k, probes)
            for query_id, query in zip(
                query_rows["vec_id"].to_numpy(), column_to_matrix(query_rows["vector"])
            ):
                candidates = forest.candidates(query, min_candidates)
                indices, distances = find_k_nearest(
                    vectors, candidates[ids[candidates] != query_id], query, k
                )
                yield ids[indices], distances

        return self._best(queries, k, search_forest)

    def recall(self, queries: DataFrame, results: DataFrame, k: int) -> float:
        """Compute the recall@k of ``results`` against brute-force ground truth."""

        def search_exact(
            query_rows: pa.Table, block: pa.Table
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            ids = block["vec_id"].to_numpy()
            vectors = column_to_matrix(block["vector"])
            for query_id, query in zip(
                query_rows["vec_id"].to_numpy(), column_to_matrix(query_rows["vector"])
            ):
                indices, distances = find_k_nearest(
                    vectors, np.flatnonzero(ids != query_id), query, k
                )
                yield ids[indices], distances

        retrieved = results.select("query_id", "vec_id", lit(True).alias("found"))
        ground_truth = self._best(queries, k, search_exact).join(
            retrieved, ["query_id", "vec_id"], "left"
        )
        num_hits, num_expected = ground_truth.agg(count("found"), count("*")).first()
        return num_hits / num_expected if num_expected else 1.0

    def _best(self, queries: DataFrame, k: int, search: BlockSearch) -> DataFrame:
        if k < 1:
            raise ValueError(f"k must be positive, got {k}")
        block_results = search_blocks(
            _filter_nonzero_vectors(queries),
            self._rows,
            self._blocks,
            search,
            pa.float64(),
            self._block_rows,
        )
        return top_k_per_query(block_results, asc("score"), k)


def _filter_nonzero_vectors(vectors: DataFrame) -> DataFrame:
    return filter_finite_vectors(vectors).filter(exists("vector", lambda x: x != 0))
