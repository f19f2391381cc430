"""Enriching switches with the leaving device's audience attributes.

Every enrichment is a left outer equi-join on the old device's advertising ID
(`old_ifa = ifa`), within the market. The new device is never looked up.

* compat: feeds are stacked over their periods without a month, so an ID present
  in three months matches three times and the factors of all feeds multiply; the
  carrier array is then exploded from the multiplied table and joined back on
  old_ifa, which squares the duplicates. `compat_key_counts` gives the exact row
  counts of that process per old ID from small aggregates; the enrichment uses them
  both to size salts and to produce the carrier repetition without re-running the
  multiplied plan.
* aligned: monthly feeds are joined on (old_ifa, month), month being the position
  of a row's period in its own feed's list, and carriers are exploded in place.

All joins of one phase share the keys (market, old_ifa[, month], salt), so the
wide left side is shuffled once and every later join reuses that partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from handover.config import DEFAULT_SKEW, MarketConfig, SkewPolicy
from handover.functions.columns import geohash_prefix, null_safe_size
from handover.operators.skew import ROWS, SALT, WEIGHT, HotKeys, hot_keys, key_counts, replicate, salted_join, spread

TELCO_COLUMNS = ("gender", "age_cat", "cellular_carriers", "connection_type")
AREA_COLUMNS = ("admin1", "admin2", "admin3")


def area_column(configs: Mapping[str, MarketConfig], index: int) -> Column:
    """admin1/2/3 for each market's own home-area columns (e.g. home_state for MY)."""
    expr = None
    for code, cfg in configs.items():
        src = F.col(cfg.area_columns[index])
        expr = F.when(F.col("market") == code, src) if expr is None else expr.when(F.col("market") == code, src)
    return expr if expr is not None else F.lit(None).cast("string")


def telco_projection(telco: DataFrame, month: bool = False) -> DataFrame:
    extra = ["month"] if month else []
    return telco.select("market", F.col("ifa").alias("old_ifa"), *TELCO_COLUMNS, *extra)


def affluence_projection(affluence: DataFrame, month: bool = False) -> DataFrame:
    extra = ["month"] if month else []
    return affluence.select("market", F.col("ifa").alias("old_ifa"), F.col("final_affluence").alias("affluence"), *extra)


def lifestage_projection(lifestage: DataFrame, label: bool = False, month: bool = False) -> DataFrame:
    extra = ([F.col("segment").alias("life_stage")] if label else []) + (["month"] if month else [])
    return lifestage.select("market", F.col("ifa").alias("old_ifa"), *extra)


def home_area_projection(home: DataFrame, configs: Mapping[str, MarketConfig]) -> DataFrame:
    """ID, six-character home cell and the market's three area columns; exact
    coordinates and visit counts are left out of every output."""
    return home.select(
        "market",
        "ifa",
        geohash_prefix("home_geohash", 6).alias("home_geohash6"),
        *[area_column(configs, i).alias(AREA_COLUMNS[i]) for i in range(3)],
    )


def explode_carriers(df: DataFrame, column: str = "cellular_carriers", name: str = "carrier") -> DataFrame:
    """One row per array element; null and empty arrays give no row, null elements
    and repeats are kept."""
    return df.select(*[c for c in df.columns if c != column], F.explode(column).alias(name))


# ---------------------------------------------------------------------------
# compat mode

LARGEST_COUNT = 2**63 - 1


def saturating_product(*factors: Column) -> Column:
    """Product of non-negative bigints, LARGEST_COUNT where it would exceed a bigint."""
    exact = reduce(lambda a, b: a * b, factors)
    size = reduce(lambda a, b: a * b, [f.cast("double") for f in factors])
    return F.when(size < LARGEST_COUNT * (1 - 1e-15), exact).otherwise(F.lit(LARGEST_COUNT))


def with_feed_counts(
    counts: DataFrame, telco: DataFrame, affluence: DataFrame | None, lifestage: DataFrame, home: DataFrame
) -> DataFrame:
    """Add each old ID's rows in every feed to `counts` (market, old_ifa, ...): T, A, L, H,
    and C, the carrier elements over its telco rows; null where a feed has none."""
    keys = ["market", "old_ifa"]

    def per_ifa(df: DataFrame, name: str, extra: dict[str, Column] | None = None) -> DataFrame:
        aggs = [F.count(F.lit(1)).alias(name)] + [v.alias(k) for k, v in (extra or {}).items()]
        return df.groupBy("market", F.col("ifa").alias("old_ifa")).agg(*aggs)

    counts = counts.join(
        per_ifa(telco, "T", {"C": F.sum(null_safe_size("cellular_carriers"))}), keys, "left"
    )
    if affluence is not None:
        counts = counts.join(per_ifa(affluence, "A"), keys, "left")
    else:
        counts = counts.withColumn("A", F.lit(None).cast("bigint"))
    return counts.join(per_ifa(lifestage, "L"), keys, "left").join(per_ifa(home, "H"), keys, "left")


def compat_key_counts(
    switches: DataFrame,
    telco: DataFrame,
    affluence: DataFrame | None,
    lifestage: DataFrame,
    home: DataFrame,
    policy: SkewPolicy = DEFAULT_SKEW,
) -> DataFrame:
    """Exact row counts of the legacy-layout joins, per (market, old_ifa).

    For an old ID o: P = sum over its switch rows of a(o) * b(n) (a null new ID
    counts 1); T, A, L, H = its telco, affluence, life-stage and home rows, each at
    least 1; C = carrier elements over its telco rows; W = P*A*L*H.
    pre_carrier_rows = W*T and output_rows = W*T*max(1, W*C). Switch rows with a null
    null old ID form one group in which P = sum of b(n) and nothing matches. A count
    beyond a bigint is given as LARGEST_COUNT. sum_b is the old ID's rows in the pair
    table once that is joined to its new side. Feeds are
    (market, ifa, ...) frames. Only aggregates are joined, one row per key each.
    """
    keys = ["market", "old_ifa"]
    pairs = switches.select("market", "old_ifa", "new_ifa")
    b = key_counts(pairs, ["market", "new_ifa"], "b")
    with_b = salted_join(
        pairs, b, ["market", "new_ifa"], "left", b.withColumnRenamed("b", WEIGHT), policy
    )
    per_old = with_b.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("switch_rows"),
        F.sum(F.coalesce(F.col("b"), F.lit(1))).alias("sum_b"),
    )
    p = F.when(F.col("old_ifa").isNull(), F.col("sum_b")).otherwise(saturating_product(F.col("switch_rows"), F.col("sum_b")))
    counts = per_old.select(*keys, "switch_rows", "sum_b", p.alias("P"))

    counts = with_feed_counts(counts, telco, affluence, lifestage, home)

    def at_least_one(c: str) -> Column:
        return F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(1)).cast("bigint")

    w = saturating_product(F.col("P"), at_least_one("A"), at_least_one("L"), at_least_one("H"))
    counts = counts.select(
        *keys,
        "switch_rows",
        "sum_b",
        "P",
        at_least_one("T").alias("T"),
        F.coalesce(F.col("C"), F.lit(0)).cast("bigint").alias("C"),
        w.alias("W"),
    )
    pre = saturating_product(F.col("W"), F.col("T"))
    out = saturating_product(pre, F.greatest(F.lit(1), saturating_product(F.col("W"), F.col("C"))))
    return counts.withColumns({"pre_carrier_rows": pre, "output_rows": out})


def compat_enrich(
    pairs_with_new: DataFrame,
    old_side: DataFrame,
    telco: DataFrame,
    affluence: DataFrame | None,
    lifestage: DataFrame,
    home: DataFrame,
    counts: DataFrame,
    policy: SkewPolicy = DEFAULT_SKEW,
) -> DataFrame:
    """Every join of the legacy layout that is keyed on old_ifa, in one phase.

    `pairs_with_new` is the pair table already joined to its new-side rows. It is
    left-joined to the old-side rows (the squaring self-join), then to the telco,
    affluence, life-stage and home rows of the old ID, months ignored, and finally
    every row gets one copy per carrier element of all rows that share its old_ifa
    (once with a null carrier when there are none).

    All these joins share the keys (market, old_ifa, salt), so only the small pair
    table and the feeds are shuffled; the multiplied rows are produced inside the
    join stage and never move. The carrier multiset of all wide rows of an old ID
    is each of its telco rows' elements repeated W times (W from
    `compat_key_counts`), so rows are repeated by count instead of re-joining a
    second copy of the multiplied table. Feeds are projections keyed (market,
    old_ifa); salts are sized by the forecast output rows per old ID.
    """
    keys = ["market", "old_ifa"]
    weights = counts.select(*keys, F.col("output_rows").alias(WEIGHT), F.col("sum_b").alias(ROWS))
    hot = hot_keys(weights.where(F.col("old_ifa").isNotNull()), keys, policy)
    wide = spread(pairs_with_new, keys, hot, multiplies=True)
    for feed in (old_side, telco, affluence, lifestage, home):
        if feed is not None:
            wide = wide.join(replicate(feed, keys, hot), [*keys, SALT], "left")

    elements = explode_carriers(telco.select(*keys, "cellular_carriers")).join(
        counts.select(*keys, F.col("W").alias("_repeat")), keys, "inner"
    )
    wide = wide.drop("cellular_carriers").join(replicate(elements, keys, hot), [*keys, SALT], "left")
    repeat = F.explode(F.sequence(F.lit(1).cast("bigint"), F.coalesce(F.col("_repeat"), F.lit(1).cast("bigint"))))
    return (
        wide.withColumn("_copy", repeat)
        .drop("_copy", "_repeat", SALT)
        .withColumnRenamed("carrier", "cellular_carriers")
    )


# ---------------------------------------------------------------------------
# aligned mode


def months_of_market(months_by_market: Mapping[str, int]) -> Column:
    """The number of months of each row's market."""
    n_months = None
    for code, n in months_by_market.items():
        cond = F.col("market") == code
        n_months = F.when(cond, F.lit(n)) if n_months is None else n_months.when(cond, F.lit(n))
    return n_months


def aligned_enrich(
    flat: DataFrame,
    telco: DataFrame,
    affluence: DataFrame | None,
    lifestage: DataFrame,
    home: DataFrame,
    months_by_market: Mapping[str, int],
    weights: DataFrame | None = None,
    policy: SkewPolicy = DEFAULT_SKEW,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left-join monthly feeds on (market, old_ifa, month) and home on (market,
    old_ifa), then explode carriers in place (a null or empty list keeps the row
    with a null carrier).

    Home rows carry no month; they are copied to each of the market's months so
    that every join of the phase uses the same keys and the wide side is shuffled
    once. `weights` (market, old_ifa, month, weight) defaults to the flat table's
    rows per key; a precomputed `hot` list (any superset of the hot keys gives the
    same rows) skips that step.
    """
    keys = ["market", "old_ifa", "month"]
    if hot is None:
        if weights is None:
            weights = key_counts(flat, keys)
        hot = hot_keys(weights, keys, policy)
    wide = spread(flat, keys, hot)

    home_by_month = home.withColumn("month", F.explode(F.sequence(F.lit(1), months_of_market(months_by_market))))

    for feed in (telco, affluence, lifestage, home_by_month):
        if feed is not None:
            wide = wide.join(replicate(feed, keys, hot), [*keys, SALT], "left")
    return wide.drop(SALT).withColumn("cellular_carriers", F.explode_outer("cellular_carriers"))
