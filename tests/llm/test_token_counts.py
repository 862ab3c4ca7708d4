"""Tests for per-word tokenization and token counts, compared with `tokenizers` on full texts."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fareline.llm.inputs import resolve_tokenizer_path
from fareline.llm.merging import merge_pairs
from fareline.llm.queries import document_token_counts
from fareline.llm.token_counts import count_tokens
from fareline.llm.words import DocumentEncoder, WordCache, load_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    get_reference_token_ids,
    get_physical_plan,
    read_sample_rows,
)

TOKENIZERS = ["byte_bpe_50k.json", "word_bpe_49k.json"]
FRAGMENTS = [
    *"aZ7é.,!'\"<  \n\t\u00a0\u3000\u0301東",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_per_word_encoding_matches_full_text_encoding(name):
    encoder = DocumentEncoder(resolve_tokenizer_path(name), end_id=2)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_matches_reference()


def test_word_cache_stays_correct_after_eviction():
    cache = WordCache(np.int32, max_bytes=200)
    cache_misses = []

    def compute_values(words):
        cache_misses.extend(words)
        return [[int(word)] * (int(word) % 3) for word in words]

    for numbers in (range(40), range(0, 80, 2), [0, 1, 1, 0]):
        values, offsets = cache.look_up(
            pa.array(map(str, numbers), pa.large_string()), compute_values
        )
        assert values.tolist() == [n for n in numbers for _ in range(n % 3)]
        assert np.diff(offsets).tolist() == [n % 3 for n in numbers]
    assert cache_misses.count("0") == 1 and cache_misses.count("38") == 2


@pytest.mark.parametrize(
    ("text", "merges", "expected"),
    [
        ("abc", ["b c", "a b"], ["a", "bc"]),
        ("aaa", ["a a"], ["aa", "a"]),
        ("aaaaa", ["a a", "aa aa"], ["aaaa", "a"]),
        ("abcd", ["a bc", "b c", "c d"], ["abc", "d"]),
        ("a", [], ["a"]),
    ],
)
def test_merges_lowest_rank_first_and_leftmost_on_ties(text, merges, expected):
    symbols = list(text)
    num_merges = merge_pairs(
        symbols, {pair: rank for rank, pair in enumerate(merges)}, " "
    )
    assert [symbol for symbol in symbols if symbol] == expected
    assert len(text) - num_merges == len(expected)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_counts_bytes_and_tokens_of_edge_case_rows(awkward_docs, name):
    expected = [
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), (_, ids) in zip(
            EDGE_CASE_ROWS, get_reference_token_ids(name, EDGE_CASE_ROWS)
        )
    ]
    assert to_multiset(
        count_tokens(awkward_docs, resolve_tokenizer_path(name))
    ) == to_multiset(expected)


def test_empty_input(no_docs):
    assert count_tokens(no_docs, resolve_tokenizer_path(TOKENIZERS[0])).collect() == []


def test_job_counts_tokens_without_shuffle(spark, small_city):
    rows = read_sample_rows(small_city, "documents", "doc_id", "text")
    counts = document_token_counts(spark, small_city)
    expected = [
        (doc_id, len(ids), len(ids) > 1024)
        for doc_id, ids in get_reference_token_ids(TOKENIZERS[0], rows)
    ]
    assert to_multiset(counts.drop("n_bytes")) == to_multiset(expected)
    assert "Exchange" not in get_physical_plan(counts)


def test_rejects_tokenizer_with_cross_word_context(tmp_path):
    spec = json.loads(
        Path(resolve_tokenizer_path(TOKENIZERS[0])).read_text(encoding="utf-8")
    )
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="across words"):
        load_tokenizer(str(tmp_path / "prefixed.json"))
