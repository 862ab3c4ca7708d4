"""Build training sequences from raw documents: filter toxicity, deduplicate, redact and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last preserve the input columns.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fareline.cli import main
from fareline.llm.inputs import read_documents
from fareline.llm.jaccard_join import JaccardJoin
from fareline.llm.queries import build_corpus_lexicon, build_training_pieces
from fareline.llm.secret_scan import redact_secrets
from fareline.llm.toxicity import drop_toxic
from fareline.sources.scratch import advance


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the lexicon of common and learned toxic terms. Keep null texts."""
    return drop_toxic(docs, build_corpus_lexicon(docs, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per near-duplicate cluster. Null and empty texts form one cluster."""
    return JaccardJoin(docs).one_per_class()


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping rows, updating ``n_chars`` where the text changes."""
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return training sequence pieces with their ids. A null text yields only the end token id."""
    return build_training_pieces(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = advance(docs, partial(stage, spark, sf_dir=sf_dir))
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
