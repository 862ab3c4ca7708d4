"""Toxicity scores from a weighted lexicon, which can be learnt from labelled documents."""

from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    floor,
    log2,
    pandas_udf,
    posexplode,
    sqrt,
    xxhash64,
)

from fareline.llm.arrays import split_batches, matrix_to_column
from fareline.llm.inputs import select_id_and_text, text_or_empty
from fareline.llm.lexicon import Lexicon, Matcher
from fareline.llm.sharing import broadcast_helper
from fareline.llm.shingles import minhash
from fareline.sources.scratch import materialize

STEM_LENGTHS = range(4, 9)

# A learnt term's weight is the lower bound of the 95% Wilson interval for the toxic fraction of
# documents containing it. Three toxic documents and no clean ones just reach the minimum weight.
_Z, _LEAST_WEIGHT = 1.96, 0.4

# Pseudo-count of toxic documents for each presumed term.
_PRIOR_EXAMPLES = 3

# A document supports the terms that have at least this fraction of its strongest term's evidence.
_MIN_SUPPORT_RATIO = 1 / 3

# Examples are near-duplicates if they match in any LSH band. Each band has two MinHash values.
_BANDS, _SHINGLE_WORDS = 16, 5

_EXAMPLES_PER_TASK = 1500
_STEPS_PER_DOUBLING = 4
_TERM_COUNTS_SCHEMA = "term string, some long, total long"


def score_documents(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each document's ``doc_id``, ``density`` (weight per word) and ``score`` from 0 to 1.

    The score increases with the density and is 0.5 at the lexicon's threshold. Texts are not
    truncated; null or empty text scores 0. Returns one row per input row, including duplicates and
    rows with a null id. Other columns are ignored.
    """
    density = _toxicity_density(docs.sparkSession, lexicon)
    densities = select_id_and_text(docs).select("doc_id", density.alias("density"))
    return densities.withColumn(
        "score", col("density") / (col("density") + lexicon.threshold)
    )


def drop_toxic(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Keep rows that score below 0.5, including those with null text. Columns are unchanged."""
    return docs.where(_toxicity_density(docs.sparkSession, lexicon) < lexicon.threshold)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base: Lexicon = Lexicon(),
    *,
    presumed: Collection[str] = (),
    max_examples: int = 50_000,
    max_terms: int = 20_000,
) -> Lexicon:
    """Extend ``base`` with words and stems that predict toxicity, and fit the threshold.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). At most ``max_examples`` labelled ids are
    sampled by hash, and at most ``max_terms`` terms are learnt. Null ids and labels are skipped,
    conflicting labels count as toxic, and exact and near-duplicates count roughly once.

    A ``presumed`` term needs no examples, but toxic examples containing it raise its weight and
    clean ones can exclude it. If either class has no examples, only the presumed terms are added.
    Weights in ``base`` always take precedence.
    """
    examples = materialize(_sample_examples(docs, labels, max_examples))
    class_counts = dict(examples.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        prior_weight = _PRIOR_EXAMPLES / (_PRIOR_EXAMPLES + _Z**2)
        return replace(
            base, weights=dict.fromkeys(presumed, prior_weight) | dict(base.weights)
        )
    examples = _drop_near_duplicates(examples)
    repartitioned = examples.repartition(
        1 + sum(class_counts.values()) // _EXAMPLES_PER_TASK
    )
    ranked_terms = _find_candidate_terms(repartitioned, base, presumed).orderBy(
        desc("evidence"), "term"
    )
    candidates = ranked_terms.take(max_terms)
    evidence = _drop_redundant_stems({c.term: c.evidence for c in candidates})
    supported_terms = _find_supported_terms(examples, replace(base, weights=evidence))
    learnt_weights = {
        c.term: c.weight
        for c in candidates
        if c.term in supported_terms or c.term in presumed
    }
    lexicon = replace(base, weights=learnt_weights | dict(base.weights))
    return replace(lexicon, threshold=_fit_threshold(examples, lexicon))


def _toxicity_density(spark: SparkSession, lexicon: Lexicon) -> Column:
    matcher = broadcast_helper(spark, Matcher(lexicon))

    @pandas_udf("double")
    def density(texts: pd.Series) -> pd.Series:
        return texts.map(matcher.value.density)

    return density(text_or_empty())


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return the distinct texts of at most ``limit`` labelled ids, with a boolean ``toxic``."""
    labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # Downsample first, so the single task that applies the limit receives few surplus rows.
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    downsampled = labels.where(sample_key * labels.count() <= 1.1 * limit + 100)
    sampled_labels = downsampled.orderBy(sample_key, "doc_id").limit(limit)
    texts = select_id_and_text(docs).join(broadcast(sampled_labels), "doc_id")
    return texts.groupBy("text").agg(F.max("toxic").alias("toxic"))


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Deduplicate per label, keeping examples that have the smallest key in all their LSH buckets.

    Otherwise every word of a heavily duplicated toxic text would look toxic.
    """

    def compute_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            signatures, _ = minhash(batch["text"], _SHINGLE_WORDS, 2 * _BANDS, seed=0)
            bands = matrix_to_column(signatures.view(np.int32))
            yield batch.select(["key", "toxic"]).append_column("bands", bands)

    examples = examples.withColumn("key", xxhash64("text"))
    bands = examples.mapInArrow(
        compute_bands, "key long, toxic boolean, bands array<int>"
    )
    bands = bands.select("key", "toxic", posexplode("bands").alias("band", "hashes"))
    min_keys = bands.groupBy("toxic", "band", "hashes").agg(F.min("key").alias("key"))
    canonical_keys = materialize(
        min_keys.groupBy("key").count().where(col("count") == _BANDS)
    )
    return examples.join(broadcast(canonical_keys), "key", "left_semi").drop("key")


def _find_candidate_terms(
    examples: DataFrame, base: Lexicon, presumed: Collection[str]
) -> DataFrame:
    """Return the terms that occur mostly in toxic examples, with their weight and evidence."""
    prior = Counter(dict.fromkeys(presumed, _PRIOR_EXAMPLES))

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(replace(base, weights=prior))
        for batch in split_batches(batches, "text"):
            total_counts, toxic_counts = Counter(), Counter()
            for example in batch.to_pylist():
                variants = matcher.readings(example["text"])
                words = set(" ".join(variants).split())
                stems = {
                    word[:n] for n in STEM_LENGTHS for word in words if len(word) > n
                }
                terms = words | {term for _, term in matcher.hits(variants)}
                terms.update(f"{stem}*" for stem in stems)
                total_counts.update(terms)
                toxic_counts.update(terms if example["toxic"] else ())
            yield _build_counts_batch(toxic_counts, total_counts)

    prior_counts = examples.sparkSession.createDataFrame(
        pa.table(_build_counts_batch(prior, prior))
    )
    counts = _sum_term_counts(
        examples.mapInArrow(count_terms, _TERM_COUNTS_SCHEMA).union(prior_counts)
    )
    toxic, total = col("some"), col("total")
    margin = _Z * sqrt(toxic * (total - toxic) / total + _Z**2 / 4)
    weight = (toxic + _Z**2 / 2 - margin) / (total + _Z**2)
    weighted_terms = counts.select(
        "term", weight.alias("weight"), (weight * toxic).alias("evidence")
    )
    return weighted_terms.where(col("weight") >= _LEAST_WEIGHT)


def _drop_redundant_stems(evidence: dict[str, float]) -> dict[str, float]:
    """Drop stems with no more evidence than a longer term, e.g. ``path*`` given ``pathetic``."""
    redundant_stems = {
        stem
        for term, score in evidence.items()
        for stem in (f"{term[:n]}*" for n in STEM_LENGTHS if n < len(term.rstrip("*")))
        if evidence.get(stem, 0) <= score
    }
    return {
        term: score for term, score in evidence.items() if term not in redundant_stems
    }


def _find_supported_terms(examples: DataFrame, evidence: Lexicon) -> set[str]:
    """Return the candidate terms supported by at least half of the toxic examples containing them.

    A rare word can look toxic by chance, or because toxic texts share a passage. Such texts also
    contain the term that explains their label, which has far more evidence, and support only that.
    """
    matcher = broadcast_helper(examples.sparkSession, Matcher(evidence))

    def count_support(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total_counts = Counter()
        support_counts = Counter()
        for text in (text for batch in batches for text in batch["text"]):
            terms = {
                term
                for _, term in matcher.value.hits(matcher.value.readings(text.as_py()))
            }
            min_evidence = _MIN_SUPPORT_RATIO * max(
                map(evidence.weights.get, terms), default=0
            )
            total_counts.update(terms)
            support_counts.update(
                term for term in terms if evidence.weights[term] >= min_evidence
            )
        yield _build_counts_batch(support_counts, total_counts)

    counts = _sum_term_counts(
        examples.where("toxic").mapInArrow(count_support, _TERM_COUNTS_SCHEMA)
    )
    return {row.term for row in counts.where(2 * col("some") >= col("total")).collect()}


def _build_counts_batch(
    subset_counts: Counter, total_counts: Counter
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "term": pa.array(list(total_counts), pa.string()),
            "some": pa.array(
                [subset_counts.get(term, 0) for term in total_counts], pa.int64()
            ),
            "total": pa.array(list(total_counts.values()), pa.int64()),
        }
    )


def _sum_term_counts(counts: DataFrame) -> DataFrame:
    """Sum the partial counts from each task by term."""
    return counts.groupBy("term").agg(
        F.sum("some").alias("some"), F.sum("total").alias("total")
    )


def _fit_threshold(examples: DataFrame, lexicon: Lexicon) -> float:
    """Return the lowest threshold, at or above the current one, that minimises training errors.

    The terms were selected to avoid these clean examples, so a lower threshold would overfit.
    """
    density = _toxicity_density(examples.sparkSession, lexicon)
    bucket = floor(_STEPS_PER_DOUBLING * log2(density / lexicon.threshold))
    # A density of 0 gives a null bucket; those examples pass at any threshold.
    histogram = [
        row
        for row in examples.groupBy(bucket, "toxic").count().collect()
        if row[0] is not None
    ]

    def count_errors(cutoff: int) -> int:
        return sum(
            count for bucket, toxic, count in histogram if toxic != (bucket >= cutoff)
        )

    cutoffs = sorted({0, *(bucket + 1 for bucket, _, _ in histogram if bucket >= 0)})
    return lexicon.threshold * 2 ** (
        min(cutoffs, key=count_errors) / _STEPS_PER_DOUBLING
    )
