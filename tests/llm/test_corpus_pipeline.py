"""Tests for the corpus pipeline. The toxic terms and credentials are synthetic."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from fareline.llm.inputs import resolve_tokenizer_path
from fareline.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    make_df,
    generate_text,
)

CLEAN_DOCS = {n: generate_text(n, 120) for n in range(1000, 1100)}
TOXIC_DOCS = {
    n: f"{generate_text(n, 60)} zorkax {generate_text(-n - 1, 20)} zorkax"
    for n in range(1100, 1130)
}
UNLABELLED_DOCS = {
    2000: f"{generate_text(2000, 60)} Z0RK4X",
    2001: CLEAN_DOCS[1000],
    2002: f"{CLEAN_DOCS[1001]} and a little more",
    2003: "sign in with password=madeupvalue today",
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    docs = documents(spark, (CLEAN_DOCS | TOXIC_DOCS | UNLABELLED_DOCS).items())
    docs.withColumn("n_chars", length("text")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    label_rows = [
        (doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in CLEAN_DOCS | TOXIC_DOCS
    ]
    labels = make_df(spark, label_rows, doc_id=pa.int64(), toxic=pa.int32())
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return data_dir


def test_packed_sequences_reflect_every_stage(spark, corpus):
    ids_by_doc = defaultdict(list)
    for segment in corpus_pipeline.run(spark, corpus).orderBy("start").collect():
        ids_by_doc[segment.doc_id] += np.frombuffer(segment.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    }
    assert texts == CLEAN_DOCS | {2003: "sign in with [REDACTED] today"}


def test_removes_only_duplicates_from_edge_case_rows(spark, awkward_docs, corpus):
    docs = awkward_docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus))
        assert docs.dtypes == awkward_docs.dtypes
    first_row_by_text = {}
    for row in EDGE_CASE_ROWS:
        first_row_by_text.setdefault((row[1] or "").strip(), row)
    assert to_multiset(docs.select("doc_id", "text")) == to_multiset(
        first_row_by_text.values()
    )
    assert corpus_pipeline.packed(spark, docs, corpus).filter(
        "start = 0"
    ).count() == len(first_row_by_text)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input(spark, no_docs, corpus, name):
    assert dict(corpus_pipeline.STAGES)[name](spark, no_docs, corpus).collect() == []
