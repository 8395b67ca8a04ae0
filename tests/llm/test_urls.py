"""Test listed rules on edge-case URLs and mined rules on held-out URLs. All URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from layered_mart.llm.jobs import URL_RULES
from layered_mart.llm.urls import (
    MiningThresholds,
    classify_urls,
    create_listed_rules,
    mine_rules,
)

LABELLED_URL_SCHEMA = "url string, unwanted boolean"


def generate_labelled_urls(seed, count, noise_rate=0.0):
    """Generate URLs, labelled unwanted if the host has "pills", or the host has "free" and the path has "casino"."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        site = rng.choice(["free", "free", "news", "shop", "pills", "wiki"])
        topic = rng.choice(["casino", "books", "sport", "code"])
        is_unwanted = site == "pills" or (site, topic) == ("free", "casino")
        url = (
            f"https://{site}-{rng.randrange(10**6)}.test/{topic}/{rng.randrange(10**6)}"
        )
        rows.append((url, is_unwanted != (rng.random() < noise_rate)))
    return rows


def test_mined_rules_classify_held_out_urls_and_listed_rules_take_precedence(
    spark_at_scale,
):
    spark = spark_at_scale
    mined_rules = mine_rules(
        spark.createDataFrame(
            [*generate_labelled_urls(1, 1500, 0.03), (None, True), ("x", None)],
            LABELLED_URL_SCHEMA,
        )
    )
    assert sorted(row.combination for row in mined_rules.collect()) == [
        ["host:free", "path:casino"],
        ["host:pills"],
    ]
    held_out = [
        *generate_labelled_urls(2, 400),
        *[("http://pills.test/", True)] * 200,
        ("http://pills.test/leaflet", False),
    ]
    listed_rules = create_listed_rules(spark, [("pills.test", "/leaflet", "allow")])
    classified = classify_urls(
        spark.createDataFrame(held_out, LABELLED_URL_SCHEMA), listed_rules, mined_rules
    ).collect()
    assert len(classified) == len(held_out)
    assert all((row.verdict == "block") == row.unwanted for row in classified)


def test_repeated_long_url_yields_only_single_token_rules(spark):
    url = "http://spam.test/" + "/".join(f"word{number}" for number in range(60))
    mined_rules = mine_rules(
        spark.createDataFrame([(url, True)] * 50, LABELLED_URL_SCHEMA),
        MiningThresholds(basket_tokens=6),
    )
    tokens = ["host:spam", "host:test", *(f"path:word{number}" for number in range(60))]
    assert sorted(row.combination for row in mined_rules.collect()) == [
        [token] for token in sorted(tokens)
    ]


def test_finds_rule_among_individually_more_predictive_tokens(spark):
    filler = "/".join(f"word{number}" for number in range(60))
    rows = [(f"http://free.test/casino/{filler}", True)] * 20
    rows += [
        (f"http://free.test/{filler}", False),
        (f"http://news.test/casino/{filler}", False),
    ] * 10
    rows += [("http://free.test/", False), ("http://news.test/casino", False)] * 100
    mined_rules = mine_rules(spark.createDataFrame(rows, LABELLED_URL_SCHEMA))
    assert [(row.combination, row.support) for row in mined_rules.collect()] == [
        (["host:free", "path:casino"], 20)
    ]


@pytest.mark.parametrize("basket_tokens", [3, 6])
def test_mined_rules_match_exhaustive_search(spark, basket_tokens):
    rng = random.Random(3)
    rows = []
    match_counts = Counter()
    unwanted_counts = Counter()
    for _ in range(300):
        words = sorted(rng.sample("abcdef", rng.randrange(6)))
        label = ({*"abc"} <= {*words} or {*"de"} <= {*words}) != (rng.random() < 0.05)
        rows.append(("http:///" + "/".join(words), label))
        subsets = [
            frozenset(subset)
            for size in range(len(words))
            for subset in combinations(words, size + 1)
        ]
        match_counts.update(subsets)
        unwanted_counts.update(subsets * label)
    rules = [
        words
        for words, support in unwanted_counts.items()
        if support >= 5 and support / match_counts[words] >= 0.8
    ]
    expected = [
        (
            sorted(f"path:{word}" for word in words),
            unwanted_counts[words],
            unwanted_counts[words] / match_counts[words],
        )
        for words in rules
        if not any(other < words for other in rules)
    ]
    assert {len(combination) for combination, *_ in expected} >= {2, 3}
    mined_rules = mine_rules(
        spark.createDataFrame(rows, LABELLED_URL_SCHEMA),
        MiningThresholds(basket_tokens=basket_tokens),
    )
    assert sorted(
        (row.combination, row.support, row.confidence) for row in mined_rules.collect()
    ) == sorted(expected)


def test_longest_matching_listed_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.NET/en/a?b#c": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://a.net?to=http://b.net/": ("a.net", "", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "http://É.example.com/de/\n#": (
            "É.example.com",
            "/de/\n",
            "example.com/de/",
            "block",
        ),
        f"://{'a.' * 50_000}org/fr/": (
            f"{'a.' * 50_000}org",
            "/fr/",
            "org/fr/",
            "allow",
        ),
        "http://tie.test/": ("tie.test", "/", "tie.test/", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(zip([*cases, *cases]), "url string")
    pages = pages.withColumns({"host": lit(1), "listed": lit(2)})
    edge_case_rules = [
        ("tie.test", "/", "allow"),
        ("tie.test", "/", "block"),
        (None, "", "block"),
    ]
    listed_rules = create_listed_rules(spark, [*URL_RULES, *edge_case_rules])
    classified = classify_urls(
        pages, listed_rules, mine_rules(spark.createDataFrame([], LABELLED_URL_SCHEMA))
    ).collect()
    assert len(classified) == 2 * len(cases)
    assert all(
        (row.host, row.path, row.rule, row.verdict, row.listed) == (*cases[row.url], 2)
        for row in classified
    )
