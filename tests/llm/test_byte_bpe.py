"""Tests for byte-level BPE encoding in overlapping chunks, compared with tiktoken on full texts."""

import base64
import random
import sys
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken

from fareline.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from fareline.llm.inputs import resolve_tokenizer_path
from fareline.llm.queries import byte_bpe_round_trip
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    make_df,
    read_sample_rows,
)

RANKS_FILE = "byte_bpe_50k.tiktoken"


def load_reference_encoding(name=RANKS_FILE, pattern=SPLIT_PATTERN):
    lines = map(
        bytes.split, Path(resolve_tokenizer_path(name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def expected_round_trips(rows, encoding):
    return to_multiset(
        (doc_id, encoding.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    )


@pytest.fixture(scope="module")
def codec(spark):
    return ByteBpe(spark, resolve_tokenizer_path(RANKS_FILE))


@pytest.mark.parametrize("sizes", [{}, {"chunk_chars": 500, "overlap_chars": 40}])
def test_edge_case_rows_round_trip(codec, awkward_docs, sizes):
    actual = codec.decode(codec.encode(awkward_docs, **sizes))
    assert to_multiset(actual) == expected_round_trips(
        EDGE_CASE_ROWS, load_reference_encoding()
    )


@pytest.mark.parametrize(("chunk_chars", "overlap_chars"), [(3, 1), (13, 13), (31, 20)])
def test_encoding_is_independent_of_chunk_boundaries(
    spark, codec, chunk_chars, overlap_chars
):
    rng = random.Random(chunk_chars)
    fragments = [*"asl7'!  \n\té東😀", "'ll", "'re", "word", "    ", "x" * 25]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 60)))) for n in range(60)
    ]
    docs = documents(spark, rows)
    encoded = codec.encode(docs, chunk_chars=chunk_chars, overlap_chars=overlap_chars)
    assert to_multiset(codec.decode(encoded)) == expected_round_trips(
        rows, load_reference_encoding()
    )


def test_pretokenization_matches_tiktoken_for_all_assigned_code_points(spark, codec):
    assigned = regex.findall(
        r"[^\p{Cn}\p{Cs}\p{Co}]", "".join(map(chr, range(sys.maxunicode)))
    )
    # After a letter or digit, 's is one token; otherwise the apostrophe is split from the s.
    rows = [
        (n, "'s".join(assigned[n : n + 8000]) + "'s")
        for n in range(0, len(assigned), 8000)
    ]
    assert to_multiset(
        codec.decode(codec.encode(documents(spark, rows)))
    ) == expected_round_trips(rows, load_reference_encoding())


def test_rescans_chunks_whose_splits_never_align(spark):
    three_digit_pattern = r"\p{N}{1,3}|\P{N}"
    name = "byte_bpe_multi_50k.tiktoken"
    rows = [(1, "ab " * 30 + "1234567890" * 50 + " cd" * 30)]
    codec = ByteBpe(spark, resolve_tokenizer_path(name), three_digit_pattern)
    encoded = codec.encode(documents(spark, rows), chunk_chars=40, overlap_chars=30)
    assert to_multiset(codec.decode(encoded)) == expected_round_trips(
        rows, load_reference_encoding(name, three_digit_pattern)
    )


def test_decode_returns_raw_bytes_and_preserves_other_columns(spark, codec):
    partial_char_ids = load_reference_encoding().encode_ordinary("東")[:1]
    rows = [(partial_char_ids, 1), (None, 2), ([], 3), ([64, None, 65], 4)]
    decoded = codec.decode(
        make_df(spark, rows, ids=pa.list_(pa.int32()), decoded=pa.int32())
    )
    expected = [
        load_reference_encoding().decode_bytes(partial_char_ids),
        b"",
        b"",
        b"ab",
    ]
    assert to_multiset(decoded.select("decoded", "key")) == to_multiset(
        (data, "extra") for data in expected
    )


def test_empty_input(codec, no_docs):
    assert codec.decode(codec.encode(no_docs)).collect() == []


def test_rejects_overlap_larger_than_chunk(codec, no_docs):
    with pytest.raises(ValueError, match="overlap"):
        codec.encode(no_docs, chunk_chars=10, overlap_chars=11)


def test_job_reports_digests(spark, small_city):
    rows = read_sample_rows(small_city, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            sha256(raw).hexdigest(),
        )
        for doc_id, ids, raw in expected_round_trips(rows, load_reference_encoding())
    ]
    assert to_multiset(byte_bpe_round_trip(spark, small_city)) == to_multiset(expected)
