"""Tests for directly addressable codes (DACs) and the token store built on them."""

import shutil
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fareline.llm.addressable_codes import encode, decode_at, decode_range
from fareline.llm.inputs import resolve_tokenizer_path
from fareline.llm.queries import token_file_export
from fareline.llm.token_files import Shard, TokenStore
from fareline.sources.files import Folder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_df,
    get_reference_token_ids,
    read_sample_rows,
)

TOKENIZER = "word_bpe_49k.json"


def test_encode_produces_expected_levels():
    first, second, third = encode(np.array([5, 0x0102, 0, 0x030405, 0xFF], np.uint32))
    assert (first.chunks.tolist(), first.bitmap[0]) == ([5, 2, 0, 5, 0xFF], 0b01010)
    assert (second.chunks.tolist(), second.bitmap[0]) == ([1, 4], 0b10)
    assert (third.chunks.tolist(), len(third.bitmap)) == ([3], 0)


@settings(deadline=None, database=None)
@given(size=st.sampled_from([0, 1, 255, 256, 257, 2000]), seed=st.integers(0, 1000))
def test_decodes_arbitrary_positions_and_ranges(size, seed):
    rng = np.random.default_rng(seed)
    numbers = rng.integers(1 << 32, size=size, dtype=np.uint32) >> rng.integers(
        32, size=size
    )
    levels = encode(numbers)
    positions = rng.permutation(size)
    start, end = sorted(rng.integers(size + 1, size=2))
    assert decode_at(levels, positions).tolist() == numbers[positions].tolist()
    assert decode_range(levels, start, end).tolist() == numbers[start:end].tolist()


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("store") / "naïve tokens"


@pytest.fixture(scope="module")
def store(spark, awkward_docs, folder):
    token_store = TokenStore(Folder(spark, str(folder)))
    token_store.write(
        awkward_docs, resolve_tokenizer_path(TOKENIZER), end_id=2, shard_tokens=50
    )
    return token_store


@pytest.fixture(scope="module")
def stored(store):
    return store.documents().orderBy("start").collect()


def test_edge_case_rows_round_trip_in_order_without_gaps(store, stored):
    expected = [
        (doc_id, [*ids, 2])
        for doc_id, ids in get_reference_token_ids(TOKENIZER, EDGE_CASE_ROWS)
    ]
    assert to_multiset(
        (d.doc_id, np.frombuffer(d.ids, "<u4").tolist()) for d in stored
    ) == to_multiset(expected)
    non_null_ids = sorted(doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id is not None)
    assert [doc.doc_id for doc in stored] == [None, None, *non_null_ids]
    assert [doc.start for doc in stored] == [
        0,
        *accumulate(doc.n_tokens for doc in stored[:-1]),
    ]
    assert store.manifest().count() > 3


def test_looks_up_tokens_by_position(spark, store, stored):
    corpus = np.frombuffer(b"".join(doc.ids for doc in stored), "<u4")
    valid_positions = sorted(
        {*range(0, len(corpus), 97), *(doc.start for doc in stored), len(corpus) - 1}
    )
    lookup_rows = [
        (position,) for position in [*valid_positions, 0, -1, len(corpus), None]
    ]
    actual = store.tokens_at(make_df(spark, lookup_rows, position=pa.int64()))
    assert to_multiset(actual) == to_multiset(
        (position, corpus[position]) for position in valid_positions
    )


def test_ignores_orphan_shard_from_failed_task(store, stored, folder):
    shutil.copy(
        next(folder.glob("shards/*.dac")), folder / "shards" / "0000000-00000-lost.dac"
    )
    assert store.documents().orderBy("start").collect() == stored


def test_write_fails_if_store_exists(store, awkward_docs):
    with pytest.raises(FileExistsError):
        store.write(awkward_docs, resolve_tokenizer_path(TOKENIZER), end_id=2)


def test_rejects_truncated_shard(store, folder, tmp_path):
    (tmp_path / "cut.dac").write_bytes(
        next(folder.glob("shards/*.dac")).read_bytes()[:-8]
    )
    with pytest.raises(ValueError, match="bytes instead of"):
        Shard.open((tmp_path / "cut.dac").as_uri())


def test_empty_input(spark, no_docs, output_dir):
    store = TokenStore(Folder(spark, output_dir))
    store.write(no_docs, resolve_tokenizer_path(TOKENIZER), end_id=2)
    assert store.documents().collect() == []


def test_job_exports_corpus_in_under_two_bytes_per_token(
    spark, city, tmp_path, as_if_large
):
    actual = token_file_export(spark, city, output_dir=str(tmp_path))
    expected, start = [], 0
    for doc_id, ids in get_reference_token_ids(
        TOKENIZER, sorted(read_sample_rows(city, "documents", "doc_id", "text"))
    ):
        expected.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        )
        start += len(ids) + 1
    assert to_multiset(actual) == to_multiset(expected)
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.dac")) < 2 * start
