"""An LSH forest over MinHash signatures that finds near-duplicate candidates.

Each tree is a trie over its own band of the signatures, stored as a sorted list. Texts are first
matched with their neighbours in sort order, with which they share the longest prefix. If texts
remain unconnected, the prefix is shortened, down to the length at which two texts at the similarity
threshold collide in some tree with the target recall. The tries are partitioned by that prefix.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, explode, lit, sequence, substring, xxhash64

from fareline.llm.arrays import to_bytes_and_offsets, find_run_offsets
from fareline.llm.tiles import in_tiles, rebatch_by_tile, with_cores
from fareline.operators.joins import look_up
from fareline.sources.scratch import materialize

_HASH_BYTES = 2


@dataclass(frozen=True)
class ForestConfig:
    """Size and recall settings for the LSH forest.

    Attributes:
        threshold: The minimum Jaccard similarity of linked texts.
        target_recall: The probability of finding a pair exactly at the threshold; higher above it.
        trees: The number of tries.
        depth: The number of hashes per trie.
        block_rows: A prefix bucket with more texts than this is split across tasks.
        seed: The random seed for the hash functions.
    """

    threshold: float = 0.8
    target_recall: float = 0.99999
    trees: int = 24
    depth: int = 8
    block_rows: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.recall(1) < self.target_recall:
            raise ValueError(f"{self} cannot reach its target recall")

    @property
    def hashes(self) -> int:
        """The number of hashes in a signature."""
        return self.trees * self.depth

    @property
    def shortest_prefix(self) -> int:
        """The shortest prefix length searched, i.e. the longest that meets the target recall."""
        return next(
            n for n in range(self.depth, 0, -1) if self.recall(n) >= self.target_recall
        )

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching hashes for two texts to be a candidate pair.

        This filters out pairs that merely share a passage. The recall it loses is at most the
        margin by which the shortest prefix exceeds the target.
        """
        n, p = self.hashes, self.threshold
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        recall_margin = self.recall(self.shortest_prefix) - self.target_recall
        return sum(probability <= recall_margin for probability in binomial_cdf)

    def recall(self, prefix: int) -> float:
        """Return the probability that a pair at the threshold collides at this prefix length."""
        return 1 - (1 - self.threshold**prefix) ** self.trees

    def prefix(self, tree: Column, length: int) -> Column:
        """Return the first ``length`` hashes of a tree's band of ``signature``."""
        start = tree * self.depth * _HASH_BYTES + 1
        return substring("signature", start, length * _HASH_BYTES)


def find_candidate_edges(texts: DataFrame, forest: ForestConfig) -> DataFrame:
    """Return edges connecting the candidates among materialised ``node`` and ``signature`` rows.

    Each prefix bucket emits at most one edge per text and tile, rather than one per pair.
    """
    tree = col("tree")
    leaves = texts.withColumn("tree", explode(sequence(lit(0), lit(forest.trees - 1))))
    bucket_key = xxhash64(tree, forest.prefix(tree, forest.shortest_prefix))
    leaves = leaves.select(bucket_key.alias("group"), "tree", "node")
    # Most texts are in singleton buckets; drop those first to avoid shuffling their signatures.
    bucket_sizes = materialize(leaves.groupBy("group").count().filter(col("count") > 1))
    members = look_up(leaves, bucket_sizes, ["group"]).join(
        texts.select("node", "signature"), "node"
    )

    def is_core(block: pa.RecordBatch, sample_mask: np.ndarray) -> np.ndarray:
        signatures = _signature_matrix(block)
        # If a majority of the sample agrees on a hash, that value is also the median.
        consensus = np.median(signatures[sample_mask], axis=0)
        return (signatures == consensus).sum(axis=1) >= forest.least_agreement

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_tile(batches):
            labels = _label_components(
                _signature_matrix(batch), batch["tree"].to_numpy(), offsets, forest
            )
            nodes = batch["node"].to_numpy()
            min_nodes = nodes.copy()
            np.minimum.at(min_nodes, labels, nodes)
            yield pa.record_batch({"source": nodes, "target": min_nodes[labels]})

    load = lit(1 / forest.block_rows)
    size_cols = {"load": load, "blocks": ceil(col("count") * load)}
    members = with_cores(members.withColumns(size_cols).drop("count"), is_core)
    tiles = in_tiles(members, forest.prefix(tree, forest.depth))
    edges = tiles.mapInArrow(build_edges, "source long, target long").union(
        members.select("node", "hub")
    )
    return edges.filter(col("source") != col("target")).distinct()


def _signature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return (
        to_bytes_and_offsets(batch["signature"])[0]
        .view(np.uint16)
        .reshape(len(batch), -1)
    )


def _label_components(
    signatures: np.ndarray, trees: np.ndarray, offsets: np.ndarray, forest: ForestConfig
) -> np.ndarray:
    """Label the connected components of matching signatures within each sorted tile."""
    min_matches = forest.least_agreement
    min_prefix = forest.shortest_prefix
    matches_prev = np.append(
        False, (signatures[1:] == signatures[:-1]).sum(axis=1) >= min_matches
    )
    matches_prev[offsets[:-1]] = False
    labels = np.maximum.accumulate(
        np.where(matches_prev, 0, np.arange(len(matches_prev)))
    )

    is_unresolved = (np.diff(offsets) > 2) & (labels[offsets[1:] - 1] != offsets[:-1])
    for start, end in zip(offsets[:-1][is_unresolved], offsets[1:][is_unresolved]):
        tile_signatures = signatures[start:end]
        tile_labels = labels[start:end]
        band_start = trees[start] * forest.depth
        for length in range(forest.depth, min_prefix - 1, -1):
            bucket_offsets = find_run_offsets(
                tile_signatures[:, band_start : band_start + length]
            )
            for low, high in zip(bucket_offsets[:-1], bucket_offsets[1:]):
                if high - low > 2:
                    _connect_prefix_bucket(
                        tile_signatures, tile_labels, low, high, min_matches
                    )
            if (tile_labels == tile_labels[0]).all():
                break
    return labels


def _connect_prefix_bucket(
    signatures: np.ndarray, labels: np.ndarray, low: int, high: int, min_matches: int
) -> None:
    """Compare a prefix bucket's unconnected signatures and merge the labels of matches in place."""
    for i in range(low, high - 1):
        unconnected = i + 1 + np.flatnonzero(labels[i + 1 : high] != labels[i])
        if not len(unconnected):
            return
        matched = unconnected[
            (signatures[unconnected] == signatures[i]).sum(axis=1) >= min_matches
        ]
        if len(matched):
            labels[np.isin(labels, labels[matched])] = labels[i]
