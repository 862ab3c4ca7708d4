"""Tests for manual and mined URL rules. The URLs are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from fareline.llm.queries import SITE_RULES, url_verdicts
from fareline.llm.url_filter import classify_urls, label_by_rules, mine_rules
from tests.llm.corpus import to_multiset, make_df, get_physical_plan, read_sample_rows


def make_pages_df(spark, rows):
    return make_df(spark, rows, page_id=pa.int64(), url=pa.string())


def make_labelled_urls_df(spark, rows):
    return make_df(spark, rows, url=pa.string(), verdict=pa.string())


def example(seed):
    """Return a random (tokens, URL, verdict). Only free.test/bets and casino.test are blocked."""
    rng = random.Random(seed)
    site = rng.choice(["free", "daily", "casino", "city"])
    topic = rng.choice(["bets", "news", "maps"])
    verdict = (
        "block" if site == "casino" or (site, topic) == ("free", "bets") else "allow"
    )
    tokens = {f"host:{site}", "host:test", f"path:{topic}", f"path:{seed}"}
    return tokens, f"https://{site}.test/{topic}/{seed}", verdict


@pytest.fixture(scope="module")
def mined(spark):
    invalid_rows = [
        (None, "block"),
        ("https://casino.test/", None),
        ("https://casino.test/", "maybe"),
    ]
    return mine_rules(
        make_labelled_urls_df(
            spark, [example(n)[1:] for n in range(400)] + invalid_rows
        )
    )


def make_url_example(site, words, verdict):
    tokens = {f"host:{site}", "host:test", *(f"path:{word}" for word in words)}
    return tokens, f"https://{site}.test/{'/'.join(words)}", verdict


def mine_rules_from_examples(spark, examples):
    return mine_rules(make_labelled_urls_df(spark, [row[1:] for row in examples]))


def brute_force_rules(examples):
    itemset_counts = Counter()
    support_counts = Counter()
    for tokens, _, verdict in examples:
        sizes = range(1, len(tokens) + 1)
        itemsets = [
            itemset for size in sizes for itemset in combinations(sorted(tokens), size)
        ]
        itemset_counts.update(itemsets)
        support_counts.update((itemset, verdict) for itemset in itemsets)
    confidence_by_rule = {
        (itemset, verdict): count / itemset_counts[itemset]
        for (itemset, verdict), count in support_counts.items()
        if count >= 5 and count / itemset_counts[itemset] >= 0.9
    }
    return [
        (itemset, verdict, support_counts[itemset, verdict], confidence)
        for (itemset, verdict), confidence in confidence_by_rule.items()
        if all(
            confidence > confidence_by_rule.get((subset, verdict), 0)
            for subset in combinations(itemset, len(itemset) - 1)
        )
    ]


def test_mined_rules_match_brute_force(mined):
    expected = brute_force_rules(map(example, range(400)))
    assert (("host:free", "path:bets"), "block") in [rule[:2] for rule in expected]
    assert to_multiset(
        mined.select("tokens", "verdict", "support", "confidence")
    ) == to_multiset(expected)


def test_classifies_held_out_urls_correctly(spark, mined, either_size):
    rows = [(n, example(n)[1]) for n in range(1000, 1200)]
    verdicts_df = classify_urls(make_pages_df(spark, rows), [], mined).select(
        "page_id", "verdict"
    )
    assert to_multiset(verdicts_df) == to_multiset((n, example(n)[2]) for n, _ in rows)


def test_manual_rules_and_edge_case_urls(spark, mined):
    cases = [
        (
            "https://A.Example.ORG/es/1?x#y",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/123",
            "example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://casino.org/", "casino.org", "/", "org/", "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("http://example.org?to=/es/", "example.org", "", None, "allow"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        ("x://com/de/a\nb#http://org/", "com", "/de/a\nb", "com/de/", "block"),
        ("http://ÉCOLE.telecom/de/", "École.telecom", "/de/", None, "allow"),
        (
            "http://casino.net/" + "a/" * 20_000,
            "casino.net",
            "/" + "a/" * 20_000,
            None,
            "block",
        ),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rows = [
        *enumerate(cases),
        (0, cases[0]),
        (0, cases[1]),
        (None, cases[4]),
        (None, cases[-1]),
    ]
    verdicts_df = classify_urls(
        make_pages_df(spark, [(n, case[0]) for n, case in rows]), SITE_RULES, mined
    )
    assert to_multiset(verdicts_df.drop("mined_tokens", "confidence")) == to_multiset(
        (n, *case[1:]) for n, case in rows
    )


def test_duplicated_long_url_yields_few_rules(spark):
    long_url = "https://spam.test/" + "/".join(f"word{n}" for n in range(60))
    rows = [(long_url, "block")] * 30 + [
        (f"https://city.test/{n}", "allow") for n in range(60)
    ]
    rules_df = mine_rules(make_labelled_urls_df(spark, rows))
    assert rules_df.count() == 62
    assert (
        classify_urls(make_pages_df(spark, [(1, long_url)]), [], rules_df)
        .first()
        .verdict
        == "block"
    )


def test_rules_from_long_and_short_urls_match_brute_force(spark, either_size):
    rng = random.Random(0)
    examples = [example(n) for n in range(100)]
    for _ in range(150):
        words = rng.sample("abcdef", rng.randint(1, 5))
        is_blocked = {"a", "b", "c"} <= set(words) or rng.random() < 0.1
        words += [f"track{n}" for n in range(rng.choice([0, 6, 7]))]
        site = rng.choice(["city", "shop"])
        examples.append(
            make_url_example(site, words, "block" if is_blocked else "allow")
        )
    rules_df = mine_rules_from_examples(spark, examples).select(
        "tokens", "verdict", "support", "confidence"
    )
    assert to_multiset(rules_df) == to_multiset(brute_force_rules(examples))


def test_long_url_of_individually_allowed_tokens_yields_all_pair_rules(spark):
    words = [f"word{n:02}" for n in range(60)]
    examples = [make_url_example("city", words, "block")] * 10 + [
        make_url_example("city", words, "allow")
    ]
    rules_df = mine_rules_from_examples(
        spark, examples + [make_url_example("city", [word], "allow") for word in words]
    )
    pairs = combinations((f"path:{word}" for word in words), 2)
    expected = [(pair, "block", 10, 10 / 11) for pair in pairs]
    assert to_multiset(
        rules_df.select("tokens", "verdict", "support", "confidence")
    ) == to_multiset(expected)
    unseen_rows = [
        (1, "https://new.test/word00/word01"),
        (2, "https://new.test/word00"),
    ]
    verdicts_df = classify_urls(make_pages_df(spark, unseen_rows), [], rules_df).select(
        "page_id", "verdict"
    )
    assert to_multiset(verdicts_df) == to_multiset([(1, "block"), (2, "allow")])


def test_duplicate_rows_do_not_cause_partition_skew(spark, mined, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    constant_columns = {"page_id": lit(7), "url": lit("https://casino.test/")}
    verdicts_df = classify_urls(
        spark.range(8000, numPartitions=16).withColumns(constant_columns), [], mined
    )
    partition_sizes = to_multiset(
        verdicts_df.filter("verdict = 'block'").select(spark_partition_id())
    )
    assert partition_sizes.total() == 8000 and max(partition_sizes.values()) <= 4000


def test_handles_empty_pages_and_labels(spark):
    empty_rules_df = mine_rules(label_by_rules(make_pages_df(spark, []), SITE_RULES))
    assert (
        classify_urls(make_pages_df(spark, []), SITE_RULES, empty_rules_df).collect()
        == []
    )
    assert (
        classify_urls(make_pages_df(spark, [(1, "http://a.test/")]), [], empty_rules_df)
        .first()
        .verdict
        == "allow"
    )


def test_job_classifies_every_page_without_python_udfs(spark, city):
    verdicts_df = url_verdicts(spark, city)
    assert to_multiset(verdicts_df.select("page_id")) == to_multiset(
        read_sample_rows(city, "pages", "page_id")
    )
    assert not verdicts_df.filter("rule IS NULL AND verdict = 'block'").isEmpty()
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|html", get_physical_plan(verdicts_df)
    )
