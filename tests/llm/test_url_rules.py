"""URL rules on made-up addresses: parts, listed sites, learned rules."""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import functions as F

from handover.llm import url_rules
from handover.llm.queries import SITE_RULES

CASES = [
    ("https://A.Example.NET/en/1?x=http://b.org/fr/", "a.example.net", "/en/1", "example.net/en/", "allow"),
    ("http://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://planet", "planet", "", None, "allow"),
    ("http://notexample.com/de/", "notexample.com", "/de/", None, "allow"),
    ("x://m.example.com/de/2#top", "m.example.com", "/de/2", "example.com/de/", "block"),
    ("http://shop.org/fr/?q", "shop.org", "/fr/", "org/fr/", "allow"),
    ("http://a.net?b", "a.net", "", None, "allow"),
    ("http:///net/", "", "/net/", None, "allow"),
    ("a.net/x", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    ("http://long.org/" + "fr/" * 50_000, "long.org", "/" + "fr/" * 50_000, "org/fr/", "allow"),
]


def test_listed_sites_decide(spark):
    rows = [(i, c[0], "clash", "clash") for i, c in enumerate(CASES)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, tokens string")
    got = sorted(map(tuple, url_rules.judge_urls(pages, SITE_RULES, {}).collect()), key=lambda r: r[0])
    assert got == [(i, *c[1:]) for i, c in enumerate(CASES) for _ in range(2)]


def labelled(rows: int, seed: int) -> list[tuple[str, bool]]:
    """Unwanted: casino pages with a `bonus` in their path. Both words alone are harmless."""
    random.seed(seed)
    found = []
    for i in range(rows):
        site, path = random.choice(["casino", "museum", "news"]), random.choice(["bonus", "history", "today"])
        url = f"https://{random.choice(['www', 'm'])}.{site}.example/{path}/{i}?utm_source=a&utm_medium=b&utm_term=c"
        found.append((url, (site, path) == ("casino", "bonus") and random.random() < 0.95))
    return found


def test_learned_rules_find_unseen_urls(spark):
    rules = url_rules.learn_url_rules(spark.createDataFrame(labelled(2000, 1) + [(None, True), ("http://x", None)], "url string, unwanted boolean"))
    assert rules == {min(rules): [["host:casino", "path:bonus"]]}
    held_out = [(i, *row) for i, row in enumerate(labelled(500, 2))]
    pages = spark.createDataFrame(held_out, "page_id long, url string, unwanted boolean")
    verdicts = {r.page_id: r.verdict for r in url_rules.judge_urls(pages, (), rules).collect()}
    assert all((verdicts[i] == "block") == ("casino" in url and "bonus" in url) for i, url, _ in held_out)


def test_rules_match_a_count_of_all_combinations(spark):
    data = labelled(300, 3)
    df = spark.createDataFrame(data, "url string, unwanted boolean")
    tokens = [set(r[0]) for r in df.select(url_rules.url_tokens(F.col("url"))).collect()]
    names = url_rules.telling_tokens(df.select(url_rules.url_tokens(F.col("url")).alias("tokens"), F.monotonically_increasing_id().alias("id")), 10)
    sure = []
    for size in range(1, len(names) + 1):
        for combo in map(set, combinations(names, size)):
            bad = [unwanted for (_, unwanted), have in zip(data, tokens) if combo <= have]
            if sum(bad) >= 10 and sum(bad) >= 0.5 * len(bad) and not any(rule <= combo for rule in sure):
                sure.append(combo)
    learned = url_rules.learn_url_rules(df, least=10, confidence=0.5)
    assert sorted(map(sorted, sure)) == sorted(rule for rules in learned.values() for rule in rules)


def test_without_labels_nothing_is_learned(spark):
    assert url_rules.learn_url_rules(spark.createDataFrame([], "url string, unwanted boolean")) == {}
    assert url_rules.learn_url_rules(spark.createDataFrame([("http://a/b", False)] * 50, "url string, unwanted boolean")) == {}
