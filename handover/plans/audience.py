"""Switch counts by attributes of the leaving device's owner.

A switch row's audience attributes come from the feed rows whose ifa equals its
old_ifa exactly (case and white space matter), in the same market and, for monthly
feeds, the same period. A row counts once for every distinct attribute value found
and once with a null value when there is none.

Every report first aggregates the switch rows to (market, period, old_ifa, the
report's device columns) with a row count, so the opted-out placeholder ID, which
sits on a tenth of all rows, arrives at the join as a handful of pre-summed rows
instead of a hot group. The attribute side is de-duplicated to one row per ID and
value. Both sides are then joined on the ID and summed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from handover.config import MARKETS
from handover.functions.columns import geohash_prefix, month_position_by_market
from handover.operators.enrich import area_column
from handover.sources.tables import AFFLUENCE, HOME, HOUSEHOLDS, LIFESTAGE, SWITCHES, TELCO, read_table

SWITCH_MONTHS = {m: c.switch_periods for m, c in MARKETS.items()}
LIFESTAGE_MONTHS = {m: c.lifestage_periods for m, c in MARKETS.items()}


def _switch_counts(switches: DataFrame, keys: Sequence[str], dims: dict[str, Column]) -> DataFrame:
    """Switch rows per keys and device dimensions, as `n`."""
    return switches.groupBy(*keys, *[v.alias(k) for k, v in dims.items()]).agg(F.count(F.lit(1)).alias("n"))


def _count_by(
    counted: DataFrame,
    attrs: DataFrame,
    join_keys: Sequence[str],
    out_keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join pre-counted switch rows to distinct attribute rows and sum the counts."""
    joined = counted.join(attrs, list(join_keys), how)
    return joined.groupBy(*out_keys).agg(F.sum("n").cast("bigint").alias("switches"))


def _telco(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TELCO).withColumnRenamed("ifa", "old_ifa")


def _carriers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-null carriers per (market, period, old_ifa)."""
    return (
        _telco(spark, root)
        .select("market", "period", "old_ifa", F.explode("cellular_carriers").alias("carrier"))
        .where(F.col("carrier").isNotNull())
        .distinct()
    )


def switchers_by_gender_age(spark: SparkSession, root: str) -> DataFrame:
    """Switches per market and month by the leaver's gender and age band and the
    platforms left and adopted."""
    sw = read_table(spark, root, SWITCHES)
    counted = _switch_counts(
        sw,
        ["market", "period", "old_ifa"],
        {"old_platform": F.col("device_old.platform"), "new_platform": F.col("device_new.platform")},
    )
    attrs = _telco(spark, root).select("market", "period", "old_ifa", "gender", "age_cat").distinct()
    out = ["market", "period", "gender", "age_cat", "old_platform", "new_platform"]
    return _count_by(counted, attrs, ["market", "period", "old_ifa"], out)


def switchers_by_carrier(spark: SparkSession, root: str) -> DataFrame:
    """Switches per market and month by the leaver's carrier and the vendor adopted."""
    sw = read_table(spark, root, SWITCHES)
    counted = _switch_counts(sw, ["market", "period", "old_ifa"], {"new_vendor": F.col("device_new.device_vendor")})
    out = ["market", "period", "carrier", "new_vendor"]
    return _count_by(counted, _carriers(spark, root), ["market", "period", "old_ifa"], out)


def switchers_by_connection_type(spark: SparkSession, root: str) -> DataFrame:
    """Switches per market and month by the leaver's connection type and the
    platform adopted."""
    sw = read_table(spark, root, SWITCHES)
    counted = _switch_counts(sw, ["market", "period", "old_ifa"], {"new_platform": F.col("device_new.platform")})
    attrs = _telco(spark, root).select("market", "period", "old_ifa", "connection_type").distinct()
    out = ["market", "period", "connection_type", "new_platform"]
    return _count_by(counted, attrs, ["market", "period", "old_ifa"], out)


def _affluence_classes(spark: SparkSession, root: str) -> DataFrame:
    return (
        read_table(spark, root, AFFLUENCE)
        .select("period", F.col("ifa").alias("old_ifa"), F.col("final_affluence").alias("affluence"))
        .distinct()
    )


def switchers_by_affluence(spark: SparkSession, root: str) -> DataFrame:
    """Malaysian switches per month by the leaver's affluence class and the price
    grades left and adopted."""
    sw = read_table(spark, root, SWITCHES).where(F.col("market") == "MY")
    counted = _switch_counts(
        sw,
        ["period", "old_ifa"],
        {"old_pricegrade": F.col("device_old.pricegrade"), "new_pricegrade": F.col("device_new.pricegrade")},
    )
    out = ["period", "affluence", "old_pricegrade", "new_pricegrade"]
    return _count_by(counted, _affluence_classes(spark, root), ["period", "old_ifa"], out)


def switchers_by_lifestage(spark: SparkSession, root: str) -> DataFrame:
    """Switches per market and month position by the leaver's life-stage segment
    (lists matched by position in each market's period list) and the vendor adopted."""
    sw = read_table(spark, root, SWITCHES).withColumn(
        "month", month_position_by_market("market", "period", SWITCH_MONTHS)
    )
    counted = _switch_counts(sw, ["market", "month", "old_ifa"], {"new_vendor": F.col("device_new.device_vendor")})
    ls = read_table(spark, root, LIFESTAGE)
    attrs = (
        ls.select(
            "market",
            month_position_by_market("market", "period", LIFESTAGE_MONTHS).alias("month"),
            F.col("ifa").alias("old_ifa"),
            F.col("segment").alias("life_stage"),
        )
        .where(F.col("month").isNotNull())
        .distinct()
    )
    out = ["market", "month", "life_stage", "new_vendor"]
    return _count_by(counted, attrs, ["market", "month", "old_ifa"], out)


def _home(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, HOME).withColumnRenamed("ifa", "old_ifa")


def switchers_by_home_area(spark: SparkSession, root: str) -> DataFrame:
    """Switches and distinct leavers per market by home state/province and district."""
    sw = read_table(spark, root, SWITCHES)
    counted = _switch_counts(sw, ["market", "old_ifa"], {})
    areas = (
        _home(spark, root)
        .select("market", "old_ifa", area_column(MARKETS, 0).alias("admin1"), area_column(MARKETS, 1).alias("admin2"))
        .distinct()
    )
    joined = counted.join(areas, ["market", "old_ifa"], "left")
    return joined.groupBy("market", "admin1", "admin2").agg(
        F.sum("n").cast("bigint").alias("switches"), F.count("old_ifa").alias("switchers")
    )


def switchers_by_home_cell(spark: SparkSession, root: str) -> DataFrame:
    """Switches per market by the leaver's six-character home geohash cell."""
    sw = read_table(spark, root, SWITCHES)
    counted = _switch_counts(sw, ["market", "old_ifa"], {})
    cells = _home(spark, root).select("market", "old_ifa", geohash_prefix("home_geohash", 6).alias("home_geohash6")).distinct()
    return _count_by(counted, cells, ["market", "old_ifa"], ["market", "home_geohash6"])


def _switching_ids(spark: SparkSession, root: str, per_market: bool = True) -> DataFrame:
    """Distinct non-null old IDs of the switch feed, as (market, ifa) or (ifa)."""
    cols = ["market", "old_ifa"] if per_market else ["old_ifa"]
    return (
        read_table(spark, root, SWITCHES)
        .where(F.col("old_ifa").isNotNull())
        .select(*cols)
        .distinct()
        .withColumnRenamed("old_ifa", "ifa")
        .withColumn("switched", F.lit(1))
    )


def home_area_switch_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per market and home state/province: resident devices, those that switched
    device in the quarter, and the share."""
    residents = (
        read_table(spark, root, HOME)
        .select("market", "ifa", area_column(MARKETS, 0).alias("admin1"))
        .where(F.col("admin1").isNotNull())
        .distinct()
    )
    joined = residents.join(_switching_ids(spark, root), ["market", "ifa"], "left")
    return (
        joined.groupBy("market", "admin1")
        .agg(F.count(F.lit(1)).alias("residents"), F.count("switched").alias("switchers"))
        .withColumn("rate", F.col("switchers") / F.col("residents"))
    )


def household_switchers(spark: SparkSession, root: str) -> DataFrame:
    """Per household: distinct member devices, how many of them switched device (in
    any market or period), and the share."""
    members = (
        read_table(spark, root, HOUSEHOLDS)
        .select("household_id", "market", F.explode("household_members").alias("ifa"))
        .where(F.col("ifa").isNotNull())
        .distinct()
    )
    joined = members.join(_switching_ids(spark, root, per_market=False), ["ifa"], "left")
    return (
        joined.groupBy("household_id", "market")
        .agg(F.count(F.lit(1)).alias("members"), F.count("switched").alias("switched"))
        .withColumn("share", F.col("switched") / F.col("members"))
    )


def carrier_platform_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per market and carrier of the leaver, distinct switching devices and switch
    rows by the platform adopted."""
    sw = read_table(spark, root, SWITCHES)
    counted = _switch_counts(sw, ["market", "period", "old_ifa"], {"new_platform": F.col("device_new.platform")})
    linked = counted.join(_carriers(spark, root), ["market", "period", "old_ifa"], "inner")
    return linked.groupBy("market", "carrier", "new_platform").agg(
        F.countDistinct("old_ifa").alias("switchers"), F.sum("n").cast("bigint").alias("switches")
    )


def price_paid_by_affluence(spark: SparkSession, root: str) -> DataFrame:
    """Average price of devices left and adopted by Malaysian switchers per
    affluence class and month."""
    sw = read_table(spark, root, SWITCHES).where(F.col("market") == "MY")
    old_p, new_p = F.col("device_old.price"), F.col("device_new.price")
    counted = sw.groupBy("period", "old_ifa").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(old_p.cast("double")).alias("so"),
        F.count(old_p).alias("co"),
        F.sum(new_p.cast("double")).alias("sn"),
        F.count(new_p).alias("cn"),
    )
    joined = counted.join(_affluence_classes(spark, root), ["period", "old_ifa"], "left")
    return joined.groupBy("period", "affluence").agg(
        F.sum("n").cast("bigint").alias("switches"),
        (F.sum("so") / F.sum("co")).alias("avg_old_price"),
        (F.sum("sn") / F.sum("cn")).alias("avg_new_price"),
    )


def top_vendor_by_home_area(spark: SparkSession, root: str) -> DataFrame:
    """The most adopted new vendor per market and home state/province, ties kept,
    with its share of the area's switch rows."""
    sw = read_table(spark, root, SWITCHES)
    counted = _switch_counts(sw, ["market", "old_ifa"], {"new_vendor": F.col("device_new.device_vendor")})
    areas = (
        _home(spark, root)
        .select("market", "old_ifa", area_column(MARKETS, 0).alias("admin1"))
        .where(F.col("admin1").isNotNull())
        .distinct()
    )
    per_vendor = (
        counted.join(areas, ["market", "old_ifa"], "inner")
        .groupBy("market", "admin1", "new_vendor")
        .agg(F.sum("n").cast("bigint").alias("switches"))
    )
    area = Window.partitionBy("market", "admin1")
    ranked = per_vendor.withColumns(
        {
            "area_rows": F.sum("switches").over(area),
            "best": F.max(F.when(F.col("new_vendor").isNotNull(), F.col("switches"))).over(area),
        }
    )
    return ranked.where(F.col("new_vendor").isNotNull() & (F.col("switches") == F.col("best"))).select(
        "market", "admin1", "new_vendor", "switches", (F.col("switches") / F.col("area_rows")).alias("share")
    )


def enrichment_match_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per market, switch period and enrichment feed the market uses, the share of
    switch rows whose old ID finds a row in that feed."""
    sw = read_table(spark, root, SWITCHES).where(F.col("market").isin(list(MARKETS)))
    sw = sw.withColumn("month", month_position_by_market("market", "period", SWITCH_MONTHS))
    counted = _switch_counts(sw, ["market", "period", "month", "old_ifa"], {})

    def keys_of(name: str, cols: list[Column]) -> DataFrame:
        return read_table(spark, root, name).select("market", *cols, F.col("ifa").alias("old_ifa")).distinct()

    feeds = {
        "telco": (keys_of(TELCO, [F.col("period")]), ["market", "period", "old_ifa"], list(MARKETS)),
        "affluence": (
            keys_of(AFFLUENCE, [F.col("period")]),
            ["market", "period", "old_ifa"],
            [m for m, c in MARKETS.items() if c.has_affluence],
        ),
        "lifestage": (
            keys_of(LIFESTAGE, [month_position_by_market("market", "period", LIFESTAGE_MONTHS).alias("month")]),
            ["market", "month", "old_ifa"],
            list(MARKETS),
        ),
        "home": (keys_of(HOME, []), ["market", "old_ifa"], list(MARKETS)),
    }
    parts = []
    for feed, (ids, keys, markets) in feeds.items():
        joined = counted.where(F.col("market").isin(markets)).join(ids.withColumn("hit", F.lit(1)), keys, "left")
        parts.append(
            joined.groupBy("market", "period").agg(
                F.sum("n").cast("bigint").alias("switch_rows"),
                F.sum(F.when(F.col("hit").isNotNull(), F.col("n")).otherwise(0)).cast("bigint").alias("matched"),
            ).withColumn("feed", F.lit(feed))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "market", "period", "feed", "switch_rows", "matched", (F.col("matched") / F.col("switch_rows")).alias("match_rate")
    )
