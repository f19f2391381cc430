"""What the legacy layout's multiplied rows do to each adopted vendor's share.

The legacy wide table repeats a switch for every combination of feed rows of its old ID and
for every switch that shares one of its IDs. How often is known from counts per ID, so the
table is never built. All rows of an old ID repeat alike in the feeds; only the device
adopted differs, so a vendor's rows are that factor times the ID's new-side rows of it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from handover.config import DEFAULT_SKEW, MY, QUARTER, TH, MarketConfig, SkewPolicy
from handover.operators.enrich import with_feed_counts
from handover.operators.skew import key_counts, salted_join
from handover.sources.tables import AFFLUENCE, HOME, LIFESTAGE, SWITCHES, TELCO, read_feed

EXACT = "decimal(38,0)"
OLD = ["market", "old_ifa"]


def _exact(c: Column | str) -> Column:
    """A row count as a decimal; a feed without rows for an ID leaves its rows once."""
    return F.greatest(F.coalesce(c, F.lit(0)), F.lit(1)).cast(EXACT)


def _product(*factors: Column) -> Column:
    return reduce(lambda a, b: (a * b).cast(EXACT), factors)


def adopted_rows(switches: DataFrame, policy: SkewPolicy = DEFAULT_SKEW) -> DataFrame:
    """(market, old_ifa, new_vendor, n): rows per old ID once its ID pairs are joined to
    every new-side row with the same new ID, by that row's vendor."""
    new_id = ["market", "new_ifa"]
    pairs = switches.groupBy(*OLD, "new_ifa").agg(F.count(F.lit(1)).alias("pairs"))
    new_side = switches.where("new_ifa is not null").groupBy(*new_id, F.col("device_new.device_vendor").alias("new_vendor")).agg(
        F.count(F.lit(1)).alias("b")
    )
    joined = salted_join(pairs, new_side, new_id, "left", key_counts(pairs, new_id), policy)
    return joined.groupBy(*OLD, "new_vendor").agg(F.sum(F.col("pairs").cast(EXACT) * F.coalesce("b", F.lit(1))).cast(EXACT).alias("n"))


def wide_rows_by_vendor(spark: SparkSession, root: str, market: MarketConfig, policy: SkewPolicy = DEFAULT_SKEW) -> DataFrame:
    """(market, new_vendor, wide_rows) of one market's legacy three-month table."""
    code = market.market
    switches = read_feed(spark, root, SWITCHES, {code: market.switch_periods})
    affluence = read_feed(spark, root, AFFLUENCE, {code: market.affluence_periods}) if market.has_affluence else None
    per_vendor = adopted_rows(switches, policy)
    # One row per old ID and vendor: even the all-zero ID is a handful of rows from here on.
    per_id = per_vendor.groupBy(*OLD).agg(F.sum("n").cast(EXACT).alias("all"), F.collect_list(F.struct("new_vendor", "n")).alias("vendors"))
    old_rows = switches.groupBy(*OLD).agg(F.count(F.lit(1)).alias("old_rows")).where("old_ifa is not null")
    counted = with_feed_counts(
        per_id.join(old_rows, OLD, "left"),
        read_feed(spark, root, TELCO, {code: market.telco_periods}),
        affluence,
        read_feed(spark, root, LIFESTAGE, {code: market.lifestage_periods}),
        read_feed(spark, root, HOME, markets=[code]),
    )
    per_row = _product(*[_exact(c) for c in ("old_rows", "A", "L", "H")])
    # Every row meets each carrier element of all rows that share its old ID.
    elements = F.coalesce("C", F.lit(0)).cast(EXACT)
    repeated = F.greatest(_product(F.col("all"), per_row, elements), F.lit(1).cast(EXACT))
    factor = _product(per_row, _exact("T"), repeated)
    each = counted.select("market", factor.alias("factor"), F.inline("vendors"))
    return each.groupBy("market", "new_vendor").agg(F.sum(_product(F.col("n"), F.col("factor"))).cast(EXACT).alias("wide_rows"))


def wide_table_overcount(spark: SparkSession, root: str) -> DataFrame:
    """Per market and adopted vendor, its switch rows, its rows in the legacy wide table,
    the share each count gives it and how many times too large the second share is.

    A null vendor is a vendor of its own. The counts of wide rows are exact up to 38 digits."""
    wide = wide_rows_by_vendor(spark, root, MY).unionByName(wide_rows_by_vendor(spark, root, TH))
    switches = read_feed(spark, root, SWITCHES, {m.market: QUARTER for m in (MY, TH)})
    true = switches.groupBy("market", F.col("device_new.device_vendor").alias("new_vendor")).agg(F.count(F.lit(1)).alias("switches"))
    both = true.unionByName(wide, allowMissingColumns=True).groupBy("market", "new_vendor").agg(
        F.coalesce(F.sum("switches"), F.lit(0)).cast("bigint").alias("switches"),
        F.coalesce(F.sum("wide_rows"), F.lit(0)).cast(EXACT).alias("wide_rows"),
    )
    totals = both.groupBy("market").agg(F.sum("switches").alias("s"), F.sum("wide_rows").cast(EXACT).alias("w"))
    shares = both.join(totals, "market").select(
        *both.columns,
        F.try_divide("switches", "s").alias("switch_share"),
        F.try_divide(F.col("wide_rows").cast("double"), F.col("w").cast("double")).alias("wide_share"),
    )
    return shares.withColumn("overstatement", F.try_divide("wide_share", "switch_share"))
