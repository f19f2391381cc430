"""Filtering URLs: listed sites first, then rules learned from labelled URLs.

A URL's tokens are the words of its host, path and query. Spark's FP-growth finds the
combinations of tokens that are common among labelled URLs, together with the mark of the
unwanted ones. A combination becomes a rule if it is common enough and if enough of the URLs
that have it are unwanted; one that only adds tokens to another rule is dropped. Rules are
found through an index from their rarest token, so a URL is compared with few of them.

How many tokens and rules there can be depends on the least share of URLs that they must be
found in, not on the number of URLs, so both pass through the driver.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from handover.sources.storage import cut_lineage

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
UNWANTED = "unwanted"
INDEX = "map<string,array<array<string>>>"


@dataclass(frozen=True)
class SiteRule:
    """A verdict for a host, its subdomains and all paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty without a `://`."""
    known, pattern = F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(known, pattern, 1), CAPITALS, SMALL), F.regexp_extract(known, pattern, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[SiteRule]) -> Column:
    """Name of the longest rule that fits, else null."""
    fits = [
        F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), F.lit(r.name))
        for r in sorted(rules, key=lambda r: -len(r.name))
    ]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def url_tokens(url: Column) -> Column:
    """Distinct words of a URL, marked by the part that they stand in."""
    host, path = url_parts(url)
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^[^?#]*\?([^#]*)", 1)

    def words(text: Column, part: str) -> Column:
        found = F.split(F.translate(text, CAPITALS, SMALL), r"[^\p{L}\p{N}]+")
        return F.transform(F.filter(found, lambda w: w != ""), lambda w: F.concat(F.lit(part + ":"), w))

    return F.array_distinct(F.concat(words(host, "host"), words(path, "path"), words(query, "query")))


def telling_tokens(labelled: DataFrame, least: int) -> list[str]:
    """Tokens of at least `least` URLs. Of tokens that occur in just the same URLs, like the
    fixed parts of one site's addresses, one stands for all; their combinations, whose number
    doubles with each of them, say nothing more."""
    each = labelled.select("id", F.explode("tokens").alias("token"))
    counted = each.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("id")).alias("where"))
    found = counted.where(F.col("n") >= least).groupBy("n", "where").agg(F.min("token").alias("token"))
    return sorted(r.token for r in found.select("token").collect())


def shortest_rules(rules: Sequence[tuple[str, ...]], count: dict[str, int]) -> dict[str, list[list[str]]]:
    """The rules that contain no other, listed under the rarest of their tokens."""
    index: dict[str, list[list[str]]] = defaultdict(list)
    for rule in sorted(rules, key=lambda r: (len(r), sorted(r))):
        if not any(set(other) <= set(rule) for token in rule for other in index.get(token, ())):
            index[min(rule, key=lambda t: (count.get(t, 0), t))].append(sorted(rule))
    return dict(index)


def learn_url_rules(
    labelled: DataFrame, share: float = 0.001, least: int = 20, confidence: float = 0.8
) -> dict[str, list[list[str]]]:
    """Token combinations of unwanted URLs, as an index from a token to its rules.

    `labelled` has url and a boolean `unwanted`; rows where either is null are ignored. A rule
    is found in at least `share` of the URLs and in `least` of them while unwanted, and at
    least `confidence` of the URLs that have it are unwanted. No labels give no rules."""
    known = labelled.where("url is not null and unwanted is not null")
    rows = known.select(url_tokens(F.col("url")).alias("tokens"), "unwanted", F.monotonically_increasing_id().alias("id"))
    rows = cut_lineage(rows, labelled.sparkSession, "labelled-urls")
    n = rows.count()
    support = max(share * n, least)
    tokens = telling_tokens(rows, int(support)) if n >= support else []
    if not tokens:
        return {}
    mark = F.when(F.col(UNWANTED), F.array(F.lit(UNWANTED))).otherwise(F.array().cast("array<string>"))
    baskets = rows.select(F.concat(F.array_intersect("tokens", F.array(*map(F.lit, tokens))), mark).alias("items"))
    model = FPGrowth(minSupport=support / n, minConfidence=confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent") == F.array(F.lit(UNWANTED))).select("antecedent").collect()
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq").collect()
    return shortest_rules([tuple(r.antecedent) for r in rules], {r.token: r.freq for r in single})


def has_learned_rule(tokens: Column, index: dict[str, list[list[str]]]) -> Column:
    """Whether all tokens of some rule are among a URL's."""
    if not index:
        return F.lit(False)
    rules = F.from_json(F.lit(json.dumps(index)), INDEX)

    def complete(rule: Column) -> Column:
        return F.size(F.array_except(rule, tokens)) == 0

    return F.exists(tokens, lambda t: F.coalesce(F.exists(F.try_element_at(rules, t), complete), F.lit(False)))


def judge_urls(pages: DataFrame, site_rules: Sequence[SiteRule], learned: dict[str, list[list[str]]]) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) of every page.

    The longest site rule that fits decides. Other URLs are blocked if a learned rule fits,
    else allowed, and so is a null URL or one without a host."""
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), url_tokens(F.col("url")).alias("tokens"))
    ruled = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), site_rules))
    listed = reduce(lambda e, r: e.when(F.col("rule") == r.name, F.lit(r.verdict)), site_rules, F.when(F.lit(False), F.lit("")))
    guessed = F.when(has_learned_rule(F.col("tokens"), learned), F.lit("block")).otherwise(F.lit("allow"))
    return ruled.select("page_id", "host", "path", "rule", F.coalesce(listed, guessed).alias("verdict"))
