"""Views of single feeds: stacked months, labelled life stages, home areas,
carrier rows, de-duplicated profiles, and month-to-month movements.

Per-key reductions (latest profile, primary home) use min_by over an ordering
struct instead of a window, so they are ordinary aggregations with map-side
partial aggregation and a hot key never gathers its raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from handover.config import MARKETS, QUARTER
from handover.functions.columns import month_position, null_safe_size
from handover.operators.enrich import AREA_COLUMNS, area_column, explode_carriers, home_area_projection as _home_areas
from handover.operators.households import enrich_household_geo, explode_household_members
from handover.sources.sinks import write_parquet
from handover.sources.tables import AFFLUENCE, GEOHASH_AREAS, HOME, HOUSEHOLDS, LIFESTAGE, TELCO, read_feed, read_table

STACKED_COLUMNS = ["feed", "market", "month", "ifa", "gender", "age_cat", "cellular_carriers", "connection_type", "affluence"]


def stack_feed_months(
    spark: SparkSession, root: str, feed: str, market: str, periods: Sequence[str] = QUARTER
) -> DataFrame:
    """One monthly feed ('telco' or 'affluence') of one market over an ordered period
    list, in one scan, tagged with the 1-based month position; columns by name."""
    name = {"telco": TELCO, "affluence": AFFLUENCE}[feed]
    df = read_feed(spark, root, name, {market: list(periods)})
    month = month_position("period", periods).alias("month")
    null = F.lit(None)
    if feed == "telco":
        cols = [
            F.col("ifa"), F.col("gender"), F.col("age_cat"), F.col("cellular_carriers"), F.col("connection_type"),
            null.cast("string").alias("affluence"),
        ]
    else:
        cols = [
            F.col("ifa"), null.cast("string").alias("gender"), null.cast("string").alias("age_cat"),
            null.cast("array<string>").alias("cellular_carriers"), null.cast("string").alias("connection_type"),
            F.col("final_affluence").alias("affluence"),
        ]
    return df.select(F.lit(feed).alias("feed"), "market", month, *cols).select(*STACKED_COLUMNS)


def feed_months_stacked(spark: SparkSession, root: str) -> DataFrame:
    """Telco and affluence months stacked per configured market (202101-202103)."""
    parts = [stack_feed_months(spark, root, feed, market) for feed in ("telco", "affluence") for market in MARKETS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def label_segments(spark: SparkSession, root: str, periods_by_market: Mapping[str, Sequence[str]]) -> DataFrame:
    """Life-stage lists of the given markets and periods as one table with the
    segment label and the month position of the period in its market's list."""
    ls = read_feed(spark, root, LIFESTAGE, periods_by_market, month=True)
    return ls.select("market", "month", "period", F.col("segment").alias("life_stage"), "ifa")


def lifestage_segments_labelled(spark: SparkSession, root: str) -> DataFrame:
    """All eight segments of every configured market over its own period list."""
    return label_segments(spark, root, {m: c.lifestage_periods for m, c in MARKETS.items()})


def home_area_projection(spark: SparkSession, root: str) -> DataFrame:
    """Every home row as ID, six-character cell and the market's three area columns."""
    return _home_areas(read_table(spark, root, HOME), MARKETS)


def carriers_exploded(spark: SparkSession, root: str) -> DataFrame:
    """One row per carrier element of each telco profile row."""
    telco = read_table(spark, root, TELCO).select("market", "period", "ifa", "cellular_carriers")
    return explode_carriers(telco)


def lifestage_segment_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct devices and rows per market, period and segment."""
    return read_table(spark, root, LIFESTAGE).groupBy("market", "period", "segment").agg(
        F.countDistinct("ifa").alias("devices"), F.count(F.lit(1)).alias("rows")
    )


def lifestage_segment_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Devices in two segments at once, per market, period and segment pair a < b.

    Each device's segment set (at most eight values) is gathered by one aggregation
    and its pairs are generated inside that row, which avoids a self-join shuffle.
    """
    sets = (
        read_table(spark, root, LIFESTAGE)
        .groupBy("market", "period", "ifa")
        .agg(F.array_sort(F.collect_set("segment")).alias("s"))
    )
    pairs = F.flatten(
        F.transform("s", lambda a: F.transform(F.filter("s", lambda b: b > a), lambda b: F.struct(a.alias("segment_a"), b.alias("segment_b"))))
    )
    exploded = sets.select("market", "period", "ifa", F.explode(pairs).alias("p")).select("market", "period", "ifa", "p.*")
    return exploded.groupBy("market", "period", "segment_a", "segment_b").agg(F.count(F.lit(1)).alias("shared"))


def _consecutive(periods: Sequence[str]) -> Column:
    """The period that follows each listed period (null for the last)."""
    expr = None
    for a, b in zip(periods, periods[1:]):
        expr = F.when(F.col("period") == a, F.lit(b)) if expr is None else expr.when(F.col("period") == a, F.lit(b))
    return expr


def carrier_moves_between_months(spark: SparkSession, root: str, periods: Sequence[str] = QUARTER) -> DataFrame:
    """Devices whose carrier set changed from one month to the next, by carrier left
    and carrier joined (every such pair a device has)."""
    sets = (
        read_table(spark, root, TELCO)
        .where(F.col("period").isin(list(periods)))
        .select("market", "period", "ifa", F.explode("cellular_carriers").alias("c"))
        .where(F.col("c").isNotNull())
        .groupBy("market", "period", "ifa")
        .agg(F.collect_set("c").alias("s"))
    )
    first = sets.select("market", "ifa", F.col("period").alias("from_period"), _consecutive(periods).alias("to_period"), F.col("s").alias("s1"))
    second = sets.select("market", "ifa", F.col("period").alias("to_period"), F.col("s").alias("s2"))
    both = first.join(second, ["market", "ifa", "to_period"], "inner")
    moves = both.select(
        "market",
        "from_period",
        "ifa",
        F.explode(F.array_except("s1", "s2")).alias("carrier_left"),
        F.array_except("s2", "s1").alias("joined"),
    ).select("market", "from_period", "ifa", "carrier_left", F.explode("joined").alias("carrier_joined"))
    return moves.groupBy("market", "from_period", "carrier_left", "carrier_joined").agg(
        F.countDistinct("ifa").alias("devices")
    )


def affluence_class_moves(spark: SparkSession, root: str, periods: Sequence[str] = QUARTER) -> DataFrame:
    """Malaysian devices by affluence class in one month and the class the next
    month, every pair of the two class sets counted, equal classes included."""
    classes = (
        read_table(spark, root, AFFLUENCE)
        .where((F.col("market") == "MY") & F.col("period").isin(list(periods)) & F.col("final_affluence").isNotNull())
        .select("period", "ifa", "final_affluence")
        .distinct()
    )
    first = classes.select("ifa", F.col("period").alias("from_period"), _consecutive(periods).alias("to_period"), F.col("final_affluence").alias("from_class"))
    second = classes.select("ifa", F.col("period").alias("to_period"), F.col("final_affluence").alias("to_class"))
    return (
        first.join(second, ["ifa", "to_period"], "inner")
        .groupBy("from_period", "from_class", "to_class")
        .agg(F.countDistinct("ifa").alias("devices"))
    )


def _asc_nulls_last(c: Column) -> list[Column]:
    return [c.isNull(), c]


def _desc_nulls_last(c: Column, micros: bool = False) -> list[Column]:
    v = F.unix_micros(c) if micros else c
    return [c.isNull(), -v]


TELCO_LATEST_COLUMNS = ["market", "period", "ifa", "gender", "age_cat", "cellular_carriers", "connection_type", "active_days", "updated_at"]


def latest_profile_first() -> Column:
    """Order of telco rows: most recently updated first (null updated_at loses), then the
    smallest gender, age band, connection type and active days, nulls last."""
    return F.struct(
        *_desc_nulls_last(F.col("updated_at"), micros=True),
        *_asc_nulls_last(F.col("gender")),
        *_asc_nulls_last(F.col("age_cat")),
        *_asc_nulls_last(F.col("connection_type")),
        *_asc_nulls_last(F.col("active_days")),
    )


def highest_affluence_first() -> Column:
    """Order of affluence rows: greatest score first, then the smallest class, nulls last."""
    return F.struct(*_desc_nulls_last(F.col("affluence_score")), *_asc_nulls_last(F.col("final_affluence")))


def primary_home_first(*ties: Column) -> Column:
    """Order of home rows: most days, most hours, smallest geohash, then the smallest
    `ties`, nulls last in each."""
    return F.struct(
        *_desc_nulls_last(F.col("home_total_days")),
        *_desc_nulls_last(F.col("home_total_hour")),
        *_asc_nulls_last(F.col("home_geohash")),
        *[c for tie in ties for c in _asc_nulls_last(tie)],
    )


def telco_profiles_latest(spark: SparkSession, root: str) -> DataFrame:
    """One telco profile per market, period and ID: the first by latest_profile_first."""
    telco = read_table(spark, root, TELCO)
    order = latest_profile_first()
    rest = [c for c in TELCO_LATEST_COLUMNS if c not in ("market", "period", "ifa")]
    chosen = telco.groupBy("market", "period", "ifa").agg(F.min_by(F.struct(*rest), order).alias("r"))
    return chosen.select("market", "period", "ifa", "r.*")


def write_telco_profiles_latest(spark: SparkSession, root: str, path: str, overwrite: bool = False) -> None:
    """Write the one-row-per-key telco feed as Snappy Parquet."""
    write_parquet(telco_profiles_latest(spark, root), path, overwrite)


def home_location_primary(spark: SparkSession, root: str) -> DataFrame:
    """One home per market and ID: the first by primary_home_first."""
    home = read_table(spark, root, HOME)
    order = primary_home_first()
    value = F.struct(
        "home_geohash", "home_total_days", "home_total_hour",
        *[area_column(MARKETS, i).alias(AREA_COLUMNS[i]) for i in range(3)],
    )
    chosen = home.groupBy("market", "ifa").agg(F.min_by(value, order).alias("r"))
    return chosen.select("market", "ifa", "r.*")


def _household_areas(spark: SparkSession, root: str, households: DataFrame) -> DataFrame:
    """Households with the areas of their six-character home cell."""
    areas = read_table(spark, root, GEOHASH_AREAS).select("geohash6", "admin1", "admin2", "admin3", "geo_area")
    return enrich_household_geo(households, areas)


def household_members_geo(spark: SparkSession, root: str) -> DataFrame:
    """One row per household member element with the household's cell areas."""
    hh = explode_household_members(read_table(spark, root, HOUSEHOLDS))
    return _household_areas(spark, root, hh).select(
        "household_id", "market", "home_geohash", "household_size", "ifa", "admin1", "admin2", "admin3", "geo_area"
    )


def household_geo_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Households, member elements and stated sizes per market and cell district."""
    hh = read_table(spark, root, HOUSEHOLDS)
    return (
        _household_areas(spark, root, hh)
        .groupBy("market", "admin1", "admin2")
        .agg(
            F.count(F.lit(1)).alias("households"),
            F.sum(null_safe_size("household_members")).cast("bigint").alias("members"),
            F.sum("household_size").cast("bigint").alias("stated"),
        )
    )
