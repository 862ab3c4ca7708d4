"""Tests for the Jaccard similarity join, compared with a brute-force all-pairs reference."""

import random

import numpy as np
import pyarrow as pa
import pytest

from fareline.llm import jaccard_join, minhash_forest, tiles
from fareline.llm.jaccard_join import JaccardJoin
from fareline.llm.minhash_forest import ForestConfig
from fareline.llm.queries import similar_document_classes
from fareline.llm.shingles import (
    minhash,
    count_shared_shingles,
    guaranteed_similar_mask,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    generate_text,
    read_sample_rows,
)


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}


def is_similar(left, right):
    intersection_size = len(left & right)
    return 5 * intersection_size >= 4 * (len(left) + len(right) - intersection_size)


def brute_force_jaccard_join(rows):
    """Return each row's id, class id (minimum id in its connected component) and neighbour count."""
    shingle_sets = [shingles(text) for _, text in rows]
    neighbours = [
        [
            b
            for b, right in enumerate(shingle_sets)
            if b != a and is_similar(left, right)
        ]
        for a, left in enumerate(shingle_sets)
    ]
    results = []
    for start, (doc_id, _) in enumerate(rows):
        component, stack = {start}, [start]
        while stack:
            unvisited = set(neighbours[stack.pop()]) - component
            component |= unvisited
            stack += unvisited
        ids = [rows[member][0] for member in component if rows[member][0] is not None]
        results.append((doc_id, min(ids, default=None), len(neighbours[start])))
    return results


def apply_random_edits(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


NUMBERED_WORDS = [f"w{n}" for n in range(400)]
TEXTS = [
    *(apply_random_edits(generate_text(10, 200), n % 6, n) for n in range(120)),
    *(f"{generate_text(11, 70)} {generate_text(n, 25)}" for n in range(100, 160)),
    *(" ".join(NUMBERED_WORDS[start : start + 100]) for start in range(100, 300, 10)),
    *(" ".join(NUMBERED_WORDS[:num_words]) for num_words in (44, 54)),
    *(" ".join(reversed(NUMBERED_WORDS[:num_words])) for num_words in (43, 53)),
    apply_random_edits(generate_text(1, 30_000), 100, 0),
    "THE  same\ntext",
    *[generate_text(12, 30)] * 100,
]
ROWS = [*enumerate(TEXTS, start=1000), *EDGE_CASE_ROWS]


def test_shared_shingle_counts_are_exact():
    texts = [text or "" for text in TEXTS[:200] + EDGE_CASE_TEXTS]
    shingle_sets = list(map(shingles, texts))
    assert count_shared_shingles(pa.array(texts), 5).tolist() == [
        [len(a & b) for b in shingle_sets] for a in shingle_sets
    ]


def test_guaranteed_similar_mask_selects_only_pairwise_similar_texts():
    texts = [*TEXTS[:120], generate_text(10, 181), generate_text(10, 175)]
    mask = guaranteed_similar_mask(pa.array(texts), 5, np.arange(len(texts)) < 9, 0.8)
    clique = [shingles(text) for text, selected in zip(texts, mask) if selected]
    assert 60 <= len(clique) < 100 and all(
        is_similar(a, b) for a in clique for b in clique
    )


def test_minhash_agreement_has_binomial_mean_and_std():
    word_lists = [[f"{n}-{word}" for word in range(104)] for n in range(400)]
    texts = [" ".join(words[:length]) for words in word_lists for length in (84, 104)]
    signatures, _ = minhash(pa.array(texts), 5, 192, seed=0)
    agreement = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert agreement.mean() == pytest.approx(192 * 0.8, rel=0.01)
    assert agreement.std() == pytest.approx(np.sqrt(192 * 0.8 * 0.2), rel=0.15)
    assert agreement.min() >= ForestConfig().least_agreement


def test_higher_recall_requires_shorter_prefixes():
    assert [
        ForestConfig(target_recall=r).shortest_prefix for r in (0.9, 0.999, 0.99999)
    ] == [8, 6, 4]
    with pytest.raises(ValueError, match="cannot reach"):
        ForestConfig(threshold=0.1, trees=2)


def test_classes_and_neighbour_counts_match_brute_force(spark):
    docs = documents(spark, ROWS)
    expected = brute_force_jaccard_join(ROWS)
    join = JaccardJoin(docs)
    assert to_multiset(join.classes()) == to_multiset(expected)

    deduplicated = join.one_per_class()
    assert deduplicated.dtypes == docs.dtypes and not to_multiset(
        deduplicated
    ) - to_multiset(docs)
    # Two unrelated texts share the id 502, and each represents its own class.
    assert to_multiset(deduplicated.select("doc_id")) == to_multiset(
        [*{(row[1],) for row in expected}, (502,)]
    )


def test_splitting_large_groups_preserves_all_similar_pairs(
    spark, as_if_large, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "23"})
    join = JaccardJoin(
        documents(spark, ROWS),
        forest=ForestConfig(block_rows=16),
        block_rows=20,
        block_shingles=10_000,
    )
    assert to_multiset(join.classes()) == to_multiset(brute_force_jaccard_join(ROWS))


def test_large_near_duplicate_cluster_takes_linear_work(spark, monkeypatch):
    def spy_in_tiles(members, order):
        tiled = tiles.in_tiles(members, order)
        replication_factors.append(tiled.count() / members.count())
        return tiled

    replication_factors = []
    monkeypatch.setattr(minhash_forest, "in_tiles", spy_in_tiles)
    monkeypatch.setattr(jaccard_join, "in_tiles", spy_in_tiles)
    rows = [
        (n, apply_random_edits(generate_text(10, 120), 1, n)) for n in range(3_000)
    ] + [(-1, generate_text(10, 95))]
    join = JaccardJoin(
        documents(spark, rows), forest=ForestConfig(block_rows=100), block_rows=100
    )
    assert to_multiset(join.classes()) == to_multiset(
        [(-1, -1, 0), *((n, 0, 2_999) for n in range(3_000))]
    )
    assert max(replication_factors) < 1.1


def test_empty_input(no_docs):
    join = JaccardJoin(no_docs)
    assert join.classes().collect() == join.one_per_class().collect() == []


def test_job_matches_brute_force(spark, city):
    rows = read_sample_rows(city, "documents", "doc_id", "text")
    assert to_multiset(similar_document_classes(spark, city)) == to_multiset(
        brute_force_jaccard_join(rows)
    )
