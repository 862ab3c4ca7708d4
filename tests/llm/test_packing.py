"""Tests for Hilbert curve keys and sequence packing in Hilbert order."""

import random
import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from fareline.llm.hilbert import hilbert_keys
from fareline.llm.inputs import resolve_tokenizer_path
from fareline.llm.packing import pack_documents, build_sequences
from fareline.llm.queries import packing_layout
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    get_reference_token_ids,
    read_sample_rows,
)

TOKENIZER = "byte_bpe_50k.json"


def pack_docs(docs, sequence_length):
    return pack_documents(
        docs,
        resolve_tokenizer_path(TOKENIZER),
        end_id=0,
        sequence_tokens=sequence_length,
    )


def assert_contiguous(segments, sequence_length):
    position = 0
    for segment in segments:
        assert (segment.sequence_id, segment.offset) == divmod(
            position, sequence_length
        )
        assert 0 < segment.length <= sequence_length - segment.offset
        position += segment.length


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 3), (2, 1), (2, 5), (3, 3), (4, 3)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_packs_each_token_of_edge_case_rows_exactly_once(awkward_docs, either_size):
    segments = pack_docs(awkward_docs, 100).orderBy("sequence_id", "offset").collect()
    assert_contiguous(segments, 100)
    assert [segment.curve_key for segment in segments] == sorted(
        segment.curve_key for segment in segments
    )
    rebuilt = []
    for segment in segments:
        if segment.start == 0:
            rebuilt.append((segment.doc_id, segment.doc_tokens, []))
        assert (segment.doc_id, segment.start) == (rebuilt[-1][0], len(rebuilt[-1][2]))
        rebuilt[-1][2].extend(np.frombuffer(segment.ids, "<u4").tolist())
    expected = [
        (doc_id, len(ids) + 1, [*ids, 0])
        for doc_id, ids in get_reference_token_ids(TOKENIZER, EDGE_CASE_ROWS)
    ]
    assert to_multiset(rebuilt) == to_multiset(expected)


def test_packing_groups_documents_by_topic(spark):
    topics = [
        "goal match team coach league score player season".split(),
        "oven flour sugar butter recipe bake dough salt".split(),
        "planet orbit star galaxy rocket moon gravity comet".split(),
        "court judge lawyer trial verdict appeal witness jury".split(),
    ]
    rows = [
        (n, " ".join(random.Random(n).choices(topics[n % 4], k=150)))
        for n in range(200)
    ]
    first_segments = pack_docs(documents(spark, rows), 1024).filter("start = 0")
    topic_ids = [
        segment.doc_id % 4
        for segment in first_segments.orderBy("sequence_id", "offset").collect()
    ]
    assert sum(a == b for a, b in zip(topic_ids, topic_ids[1:])) > 0.9 * len(topic_ids)


def test_duplicate_texts_do_not_skew_partitions(spark, as_if_large, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    segments = pack_docs(
        documents(spark, [(n, "the same text") for n in range(800)]), 1024
    )
    partition_counts = (
        segments.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_counts) < 300


@pytest.mark.parametrize(
    ("words", "last"), [(18, [257, 257, 0] + [9] * 5), (19, [257] * 3 + [0])]
)
def test_pads_last_sequence_unless_length_is_power_of_two(spark, words, last):
    segments = pack_docs(documents(spark, [(1, " a" * words)]), 8)
    rows = (
        build_sequences(segments, pad_id=9, sequence_tokens=8)
        .orderBy("sequence_id")
        .collect()
    )
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in rows]
    assert ids == [[257] * 8, [257] * 8, last]
    assert [row.offsets for row in rows] == [[0]] * 3


def test_empty_input(no_docs):
    assert build_sequences(pack_docs(no_docs, 8), pad_id=0).collect() == []


def test_job_reports_each_segment(spark, small_city):
    ids_by_doc = dict(
        get_reference_token_ids(
            TOKENIZER, read_sample_rows(small_city, "documents", "doc_id", "text")
        )
    )
    segments = (
        packing_layout(spark, small_city).orderBy("sequence_id", "offset").collect()
    )
    assert_contiguous(segments, 1024)
    token_counts = defaultdict(int)
    for segment in segments:
        expected_ids = [*ids_by_doc[segment.doc_id], 0][
            segment.start : segment.start + segment.length
        ]
        assert segment.ids_crc32 == zlib.crc32(np.array(expected_ids, "<u4"))
        token_counts[segment.doc_id] += segment.length
    assert token_counts == {
        doc_id: len(token_ids) + 1 for doc_id, token_ids in ids_by_doc.items()
    }
