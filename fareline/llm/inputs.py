"""Input readers and helpers for the corpus operators."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from fareline.sources.tables import read_table


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document corpus."""
    return read_table(spark, data_dir, "documents", ["doc_id", "text"])


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings for vector search."""
    return read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled web pages."""
    return read_table(spark, data_dir, "pages", ["page_id", "url"])


def is_held_out(doc_id: Column) -> Column:
    """Return true for documents in the 20% holdout set, whose labels are for evaluation only."""
    return crc32(doc_id.cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels", ["doc_id", "toxic"])
    return labels.filter(~is_held_out(col("doc_id")))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Pass the folder that holds {name}, or set TOKENIZER_DIR to it"
        )
    return os.path.join(folder, name)
