"""Jobs that run each corpus operator over its full table with production settings.

For operators with large outputs, the job reports digests that are easy to compare
between runs. ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from fareline.llm import inputs, packing, secret_scan, toxicity, url_filter
from fareline.llm.byte_bpe import ByteBpe
from fareline.llm.hash_forest import NeighbourIndex
from fareline.llm.insults import COMMON_INSULTS
from fareline.llm.jaccard_join import JaccardJoin
from fareline.llm.lexicon import Lexicon
from fareline.llm.pivot_search import PivotIndex
from fareline.llm.token_counts import count_tokens
from fareline.llm.token_files import TokenStore
from fareline.llm.url_filter import ALLOW, BLOCK, SiteRule
from fareline.sources.outputs import OutputFolder

CONTEXT_TOKENS = 1024

SITE_RULES = (
    SiteRule(ALLOW, "org", "/"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
)


def build_corpus_lexicon(docs: DataFrame, data_dir: str) -> Lexicon:
    """Build a lexicon of common insults, corrected and extended using the training labels."""
    labels = inputs.read_training_labels(docs.sparkSession, data_dir)
    return toxicity.learn_lexicon(docs, labels, presumed=COMMON_INSULTS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with the corpus lexicon and flag those held out from training."""
    docs = inputs.read_documents(spark, data_dir)
    return toxicity.score_documents(docs, build_corpus_lexicon(docs, data_dir)).select(
        "doc_id",
        inputs.is_held_out(col("doc_id")).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of the pattern matches, plus all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    pattern_kinds = ("assign", "access", "hex")
    return secret_scan.find_secrets(inputs.read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the site rules, falling back to rules mined from their labels."""
    pages = inputs.read_pages(spark, data_dir)
    mined_rules = url_filter.mine_rules(url_filter.label_by_rules(pages, SITE_RULES))
    return url_filter.classify_urls(pages, SITE_RULES, mined_rules)


def token_file_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    store = TokenStore(OutputFolder(spark, output_dir) / "token_files")
    tokenizer_path = inputs.resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    store.write(inputs.read_documents(spark, data_dir), tokenizer_path, end_id=2)
    checksum = crc32("ids").alias("ids_crc32")
    return store.documents().select("doc_id", "start", "n_tokens", checksum)


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report digests of its ids and of the decoded bytes."""
    codec = ByteBpe(
        spark, inputs.resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return codec.decode(codec.encode(inputs.read_documents(spark, data_dir))).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 5 other vectors by inner product for every 50th vector."""
    vectors = inputs.read_embeddings(spark, data_dir)
    return PivotIndex(vectors, scale=256).search(
        vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def similar_document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return JaccardJoin(inputs.read_documents(spark, data_dir)).classes()


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 10 approximate nearest neighbours for every 100th vector using the hash forest."""
    vectors = inputs.read_embeddings(spark, data_dir)
    return NeighbourIndex(vectors).search(
        vectors.filter(col("vec_id") % 100 == 0), k=10
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag those exceeding the model's context window."""
    tokenizer_path = inputs.resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    counts = count_tokens(inputs.read_documents(spark, data_dir), tokenizer_path)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents to the context length and return each piece's position, checksum and ids."""
    tokenizer_path = inputs.resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    return packing.pack_documents(
        docs, tokenizer_path, end_id=0, sequence_tokens=CONTEXT_TOKENS
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
        "ids",
    )


def packing_layout(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into training sequences and report the position of each document piece."""
    return build_training_pieces(
        inputs.read_documents(spark, data_dir), tokenizer_dir
    ).drop("ids")
