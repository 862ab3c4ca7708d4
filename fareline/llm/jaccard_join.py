"""A self-join of documents by the Jaccard similarity of their word shingles.

1. Identical texts are deduplicated, so duplicates add no cost to the later steps.
2. The MinHash LSH forest connects potentially similar texts into candidate groups.
3. Within each group, shingles are compared exactly, tile by tile. A tile returns a link count and
   one edge per text, so the output scales with the number of texts rather than links. In a large
   group, near-duplicates of one text are linked by an exact bound and counted, not compared.
4. The classes (near-duplicate clusters) are the connected components of the verified links.

There are no false positives. A pair exactly at the threshold is found with the forest's target
recall.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
)

from fareline.graphs.components import connected_components
from fareline.llm.arrays import to_binary_column, split_batches
from fareline.llm.inputs import select_id_and_text, text_or_empty
from fareline.llm.minhash_forest import ForestConfig, find_candidate_edges
from fareline.llm.shingles import (
    minhash,
    count_shared_shingles,
    guaranteed_similar_mask,
)
from fareline.llm.tiles import in_tiles, rebatch_by_tile, with_cores
from fareline.operators.joins import broadcast_if_small, look_up
from fareline.sources.scratch import materialize


class JaccardJoin:
    """Clusters a corpus into classes of near-duplicate documents. Reads the input more than once.

    A shingle is ``width`` lower-cased, whitespace-delimited words. A shorter text is one shingle,
    so it is linked only to texts with the same words; null, empty and blank texts form one class.
    Texts are not truncated. Every row is a document, including duplicates and rows with a null id.
    A verification block holds up to about ``block_rows`` texts and ``block_shingles`` shingles.
    """

    def __init__(
        self,
        docs: DataFrame,
        *,
        width: int = 5,
        forest: ForestConfig = ForestConfig(),
        block_rows: int = 1024,
        block_shingles: int = 500_000,
    ) -> None:
        self._docs = docs
        texts = materialize(_deduplicate_texts(docs, width, forest))
        groups = _with_roots(connected_components(find_candidate_edges(texts, forest)))
        members = _build_group_members(docs, texts, groups, block_rows, block_shingles)
        verified = materialize(_verify_candidates(members, width, forest.threshold))
        link_counts = verified.groupBy("node").agg(F.sum("links").alias("links"))
        components = connected_components(
            verified.select("node", "root").toDF("source", "target")
        )
        self._texts = materialize(
            texts.join(link_counts, "node", "left")
            .join(components, "node", "left")
            .select(
                "digest",
                "first_id",
                coalesce("component", "node").alias("component"),
                (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
            )
        )

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``class_id`` and ``n_links`` for each row, ignoring other columns.

        ``class_id`` is the smallest id in the class, or null if all its ids are null. ``n_links``
        counts the other rows whose similarity meets the threshold, including exact duplicates.
        """
        linked = self._texts.filter(col("n_links") > 0)
        class_ids = materialize(
            linked.groupBy("component").agg(F.min("first_id").alias("class_id"))
        )
        linked = look_up(linked, class_ids, ["component"]).select(
            "digest", "class_id", "n_links"
        )
        rows = select_id_and_text(self._docs).select(
            "doc_id", _text_digest().alias("digest")
        )
        return look_up(
            materialize(rows), materialize(linked), ["digest"], "left"
        ).select(
            "doc_id",
            coalesce("class_id", "doc_id").alias("class_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )

    def one_per_class(self) -> DataFrame:
        """Deduplicate to one row per class, keeping the smallest id and all original columns."""
        key = _row_key(col("first_id"), col("digest"))
        min_key = min_by(key, struct(isnull("first_id"), key))
        canonical_keys = self._texts.groupBy("component").agg(min_key.alias("key"))
        rows = self._docs.select(
            _row_key(col("doc_id"), _text_digest()).alias("key"),
            struct("*").alias("row"),
        )
        return (
            rows.join(canonical_keys, "key", "left_semi")
            .dropDuplicates(["key"])
            .select("row.*")
        )


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _row_key(doc_id: Column, digest: Column) -> Column:
    """Build a composite join key that two rows share only if both their id and text are equal."""
    return struct(doc_id.cast("long").alias("doc_id"), digest.alias("digest"))


def _deduplicate_texts(docs: DataFrame, width: int, forest: ForestConfig) -> DataFrame:
    """Return each distinct text's digest, min id, row and shingle counts, signature and node id."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            signatures, counts = minhash(
                batch["text"], width, forest.hashes, forest.seed
            )
            column = to_binary_column(
                signatures.ravel(), np.arange(len(batch) + 1) * forest.hashes
            )
            rows = batch.select(["doc_id", "digest"]).append_column(
                "shingles", pa.array(counts)
            )
            yield rows.append_column("signature", column)

    return (
        select_id_and_text(docs)
        .withColumn("digest", _text_digest())
        .mapInArrow(
            compute_signatures,
            "doc_id long, digest binary, shingles long, signature binary",
        )
        .groupBy("digest", "shingles", "signature")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )


def _with_roots(components: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``group``, adding a row for each component's root (lowest node)."""
    roots = components.select("component", "component").distinct()
    return components.union(roots).toDF("node", "group")


def _build_group_members(
    docs: DataFrame,
    texts: DataFrame,
    groups: DataFrame,
    block_rows: int,
    block_shingles: int,
) -> DataFrame:
    """Join the grouped nodes to their text and duplicate count, as input for ``with_cores``."""
    key = _row_key(col("first_id"), col("digest")).alias("key")
    shingle_load = least(col("shingles") / block_shingles, lit(1.0))
    load = greatest(shingle_load, lit(1 / block_rows)).alias("load")
    members = materialize(
        texts.select("node", "copies", load, key).join(groups, "node")
    )
    block_counts = materialize(
        members.groupBy("group").agg(ceil(F.sum("load")).alias("blocks"))
    )
    members = materialize(look_up(members, block_counts, ["group"]))
    rows = select_id_and_text(docs).select(
        _row_key(col("doc_id"), _text_digest()).alias("key"), "text"
    )
    return (
        rows.join(broadcast_if_small(members), "key")
        .dropDuplicates(["key"])
        .drop("key")
    )


def _verify_candidates(members: DataFrame, width: int, threshold: float) -> DataFrame:
    """Return each linked ``node`` with its link count and lowest connected node per tile or core."""

    def is_core(block: pa.RecordBatch, sample_mask: np.ndarray) -> np.ndarray:
        return guaranteed_similar_mask(block["text"], width, sample_mask, threshold)

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_tile(batches):
            nodes, copies, blocks = (
                batch[name].to_numpy() for name in ("node", "copies", "block")
            )
            is_diagonal = (
                batch["low_block"].to_numpy() == batch["high_block"].to_numpy()
            )
            link_counts = np.zeros_like(nodes)
            roots = nodes.copy()
            for tile in map(slice, offsets[:-1], offsets[1:]):
                intersections = count_shared_shingles(batch["text"][tile], width)
                sizes = intersections.diagonal()
                adjacency = (
                    intersections / (sizes[:, None] + sizes - intersections)
                    >= threshold
                )
                # Count links within a block only in its diagonal tile, to avoid double counting.
                sides = nodes[tile] if is_diagonal[tile.start] else blocks[tile]
                adjacency &= sides[:, None] != sides
                link_counts[tile], roots[tile] = (
                    adjacency @ copies[tile],
                    nodes[tile][_roots(adjacency)],
                )
            result = pa.record_batch(
                {"node": nodes, "links": link_counts, "root": roots}
            )
            yield result.filter(link_counts > 0)

    members = with_cores(members, is_core, summed=["copies"])
    core_links = members.select(
        "node", col("core_copies") - col("copies"), "hub"
    ).dropna()
    tiles = in_tiles(members, col("node"))
    return tiles.mapInArrow(verify_tiles, "node long, links long, root long").union(
        core_links
    )


def _roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each row's component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        root = unvisited.argmax()
        frontier = np.array([root])
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
