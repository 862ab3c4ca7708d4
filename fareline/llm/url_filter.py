"""Allow or block URLs using hand-written site rules and association rules, without Python UDFs.

FP-growth finds the sets of URL tokens that co-occur with a verdict in labelled URLs. Those with
enough support and confidence become rules, which classify the URLs that match no site rule.
"""

from collections.abc import Sequence
from functools import partial, reduce
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    translate,
    when,
)

from fareline.operators.joins import broadcast_if_small
from fareline.sources.scratch import advance, materialize

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)\??([^#]*)"

# Longer baskets are mined with a pruned search. This affects performance only, not the rules.
_MAX_SHORT_BASKET_SIZE = 10


class SiteRule(NamedTuple):
    """A verdict for a host and its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def tokenize_url(url: Column) -> Column:
    """Split a URL into distinct lowercase tokens prefixed by ``host:``, ``path:`` or ``query:``."""

    def tokenize_part(part: str, group: int) -> Column:
        words = regexp_extract_all(
            lower(_extract_url_part(url, group)), lit(r"[\p{L}\p{N}]+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{part}:"), word))

    return array_distinct(
        concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def match_site_rule(host: Column, path: Column, rules: Sequence[SiteRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null if none matches.

    Ties go to the rule listed first.
    """

    def prepend_rule(fallback: Column, rule: SiteRule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        return when(
            is_match, struct(name.alias("name"), verdict.alias("verdict"))
        ).otherwise(fallback)

    shortest_first = sorted(
        reversed(rules), key=lambda rule: len(rule.host + rule.path)
    )
    no_match = lit(None).cast("struct<name: string, verdict: string>")
    return reduce(prepend_rule, shortest_first, no_match)


def label_by_rules(pages: DataFrame, rules: Sequence[SiteRule]) -> DataFrame:
    """Return each page's ``url`` and its site rule ``verdict``, null if no rule matches."""
    url = col("url")
    verdict = match_site_rule(extract_host(url), extract_path(url), rules)["verdict"]
    return pages.select(url, verdict.alias("verdict"))


def mine_rules(
    labelled_urls: DataFrame,
    *,
    min_support: float = 0.01,
    min_count: int = 5,
    min_confidence: float = 0.9,
) -> DataFrame:
    """Mine association rules from the ``url`` of rows whose ``verdict`` is allow or block.

    A rule has ``tokens``, a ``verdict``, ``support`` (the number of labelled rows with both),
    ``confidence`` and ``key`` (its rarest token). Its support must reach both ``min_count`` and
    the ``min_support`` fraction of rows. A rule is dropped if it is at least as confident with one
    token removed.

    The search is exhaustive. A URL's basket holds all its frequent tokens, and a heavily duplicated
    long basket makes all its subsets frequent. Itemsets that occur in long baskets are therefore
    extended only while they can still become rules. Any other itemset has all its support in short
    baskets, where FP-growth finds it. Support and confidence use all tokens of all rows.
    """
    examples = labelled_urls.filter(col("verdict").isin(ALLOW, BLOCK))
    examples = examples.select("verdict", tokenize_url(col("url")).alias("url_tokens"))
    examples = materialize(examples.withColumn("row", monotonically_increasing_id()))
    min_support_count = max(min_support * examples.count(), min_count)

    postings = examples.select("row", "verdict", explode("url_tokens").alias("key"))
    token_counts = postings.groupBy("key").agg(count("*").alias("rows"))
    token_counts = broadcast_if_small(
        materialize(token_counts.filter(col("rows") >= min_support_count))
    )
    basket = sort_array(collect_list("key")).alias("basket")
    baskets = (
        postings.join(token_counts, "key")
        .groupBy("row", "verdict")
        .agg(basket)
        .drop("row")
    )
    baskets = materialize(
        baskets.withColumn("is_long", size("basket") > _MAX_SHORT_BASKET_SIZE)
    )

    candidates = _mine_frequent_itemsets(
        baskets.filter(~col("is_long")), min_support_count
    )
    if not baskets.filter("is_long").isEmpty():
        candidates = candidates.union(
            _mine_long_baskets(baskets, min_support_count, min_confidence)
        )
    candidates = materialize(_index_by_rarest_token(candidates, token_counts))
    label_matches = col("label") == col("verdict")
    rules = (
        _match_rules(
            examples.withColumnRenamed("verdict", "label"), candidates, "inner"
        )
        .groupBy("key", "tokens", "verdict")
        .agg(
            count_if(label_matches).alias("support"),
            avg(label_matches.cast("int")).alias("confidence"),
        )
        .filter(
            (col("support") >= min_support_count)
            & (col("confidence") >= min_confidence)
        )
    )
    return materialize(_drop_redundant_rules(materialize(rules)))


def classify_urls(
    pages: DataFrame, site_rules: Sequence[SiteRule], mined_rules: DataFrame
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, site ``rule``, ``verdict`` and mined match per page.

    A matching site rule takes precedence. Otherwise mined rules are ranked by confidence, then by
    support, then block before allow. Pages that match no rule are allowed. ``mined_tokens`` and
    ``confidence`` describe the mined rule that determined the verdict, if any.

    A null URL, or one without ``://``, has an empty host and path. Returns one row per input row,
    including duplicates and rows with a null id. Other columns are ignored.
    """
    urls = pages.select("page_id", "url", tokenize_url(col("url")).alias("url_tokens"))
    # Count duplicates per input partition, so that a heavily duplicated row does not cause skew.
    urls = urls.withColumn("lane", spark_partition_id())
    rule = struct(
        "confidence", "support", "verdict", array_join("tokens", " ").alias("tokens")
    )
    best_matches = (
        _match_rules(urls, mined_rules, "left")
        .groupBy("page_id", "url", "lane")
        .agg(
            F.max(when(isnotnull("key"), rule)).alias("mined"),
            count_if(isnull("token")).alias("copies"),
        )
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .withColumns(
            {"host": extract_host(col("url")), "path": extract_path(col("url"))}
        )
        .withColumn("written", match_site_rule(col("host"), col("path"), site_rules))
    )
    applied_mined_rule = when(isnull("written"), col("mined"))
    return best_matches.select(
        "page_id",
        "host",
        "path",
        col("written.name").alias("rule"),
        coalesce("written.verdict", "mined.verdict", lit(ALLOW)).alias("verdict"),
        applied_mined_rule["tokens"].alias("mined_tokens"),
        applied_mined_rule["confidence"].alias("confidence"),
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)


def _mine_frequent_itemsets(baskets: DataFrame, min_support_count: float) -> DataFrame:
    """Find sets of ``tokens`` that occur with a ``verdict`` in enough baskets, using FP-growth."""
    baskets = baskets.select(array_append("basket", col("verdict")).alias("items"))
    min_support = min(1.0, max(min_support_count - 0.5, 0.5) / max(baskets.count(), 1))
    itemsets = FPGrowth(minSupport=min_support).fit(baskets).freqItemsets
    verdicts = lit([ALLOW, BLOCK])
    return itemsets.select(
        sort_array(array_except("items", verdicts)).alias("tokens"),
        explode(array_intersect("items", verdicts)).alias("verdict"),
    )


def _mine_long_baskets(
    baskets: DataFrame, min_support_count: float, min_confidence: float
) -> DataFrame:
    """Find sets of ``tokens`` in long baskets that are candidate rules for their ``verdict``.

    A token raises confidence only by excluding a counterexample, a row with the other verdict. If
    it excludes none for an itemset, it excludes none for any superset, so all of those are
    redundant and are pruned.

    Itemsets grow one token per level. A path pairs an itemset with the remaining tokens (``rest``)
    of a basket containing it. It counts the rows with the verdict (``support``), those among them
    with long baskets (``long_support``) and the counterexamples (``against``).
    """
    label_matches = col("label") == col("verdict")
    paths = (
        baskets.withColumnsRenamed({"verdict": "label", "basket": "rest"})
        .withColumn("verdict", explode(lit([ALLOW, BLOCK])))
        .select(
            "verdict",
            array().cast("array<string>").alias("tokens"),
            "rest",
            label_matches.cast("long").alias("support"),
            (label_matches & col("is_long")).cast("long").alias("long_support"),
            (~label_matches).cast("long").alias("against"),
        )
    )
    paths = materialize(_sum_path_counts(paths, "rest"))
    levels: list[DataFrame] = []
    while not paths.isEmpty():
        sets = _sum_path_counts(_extend_paths(paths))
        sets = sets.filter(
            (col("support") >= min_support_count) & (col("long_support") > 0)
        )
        levels.append(
            materialize(_filter_minimal_itemsets(sets, levels[-1]) if levels else sets)
        )
        paths = advance(paths, partial(_extend_impure_paths, levels[-1]))
    confidence = col("support") / (col("support") + col("against"))
    candidates = reduce(DataFrame.union, levels).filter(confidence >= min_confidence)
    return candidates.select("tokens", "verdict")


def _sum_path_counts(paths: DataFrame, *keys: str) -> DataFrame:
    counts = (
        F.sum(name).alias(name) for name in ("support", "long_support", "against")
    )
    return paths.groupBy("verdict", "tokens", *keys).agg(*counts)


def _extend_paths(paths: DataFrame) -> DataFrame:
    """Extend each path once per token in ``rest``, keeping only the later tokens in ``rest``."""
    token = col("token")
    return (
        paths.withColumn("token", explode("rest"))
        .withColumn("tokens", array_append("tokens", token))
        .withColumn("rest", F.filter("rest", lambda other: other > token))
    )


def _filter_minimal_itemsets(sets: DataFrame, subsets: DataFrame) -> DataFrame:
    """Keep itemsets whose immediate subsets are all in ``subsets`` with more counterexamples."""
    subsets = subsets.select(
        "verdict", col("tokens").alias("fewer"), col("against").alias("against_fewer")
    )
    return (
        sets.withColumn("fewer", _explode_subsets())
        .join(broadcast_if_small(subsets), ["verdict", "fewer"])
        .groupBy(*sets.columns)
        .agg(count_if(col("against") < col("against_fewer")).alias("needed"))
        .filter(col("needed") == size("tokens"))
        .drop("needed")
    )


def _extend_impure_paths(sets: DataFrame, paths: DataFrame) -> DataFrame:
    """Extend paths only to the itemsets in ``sets`` that still have counterexamples."""
    extensions = (
        sets.filter(col("against") > 0)
        .withColumn("last", element_at("tokens", -1))
        .groupBy("verdict", array_remove("tokens", col("last")).alias("tokens"))
        .agg(collect_list("last").alias("followers"))
    )
    paths = paths.join(
        broadcast_if_small(materialize(extensions)), ["verdict", "tokens"]
    )
    paths = paths.withColumn("rest", array_intersect("rest", "followers"))
    return _sum_path_counts(_extend_paths(paths).filter(size("rest") > 0), "rest")


def _explode_subsets() -> Column:
    return explode(transform("tokens", lambda token: array_remove("tokens", token)))


def _index_by_rarest_token(rules: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Use each rule's rarest token as its join key, to minimise candidate matches."""
    return (
        rules.withColumn("key", explode("tokens"))
        .join(token_counts, "key")
        .groupBy("tokens", "verdict")
        .agg(F.min(struct("rows", "key"))["key"].alias("key"))
    )


def _match_rules(urls: DataFrame, rules: DataFrame, how: str) -> DataFrame:
    """Join each URL's tokens to the inverted index, keeping rules whose tokens all match.

    A null token is appended to each URL, so a left join has exactly one null-token row per URL.
    """
    postings = urls.withColumn("token", explode(array_append("url_tokens", lit(None))))
    has_all_tokens = size(array_except("tokens", "url_tokens")) == 0
    return postings.join(
        broadcast_if_small(rules), (col("token") == col("key")) & has_all_tokens, how
    )


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop rules that are at least as confident with one of their tokens removed."""
    subset_rules = rules.select(
        "verdict", col("tokens").alias("fewer"), col("confidence").alias("with_fewer")
    )
    return (
        rules.withColumn("fewer", _explode_subsets())
        .join(subset_rules, ["verdict", "fewer"], "left")
        .groupBy(*rules.columns)
        .agg(coalesce(F.max("with_fewer"), lit(0.0)).alias("with_fewer"))
        .filter(col("confidence") > col("with_fewer"))
        .drop("with_fewer")
    )
