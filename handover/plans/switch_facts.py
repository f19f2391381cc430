"""The switch fact table, in which counting rows counts switches, and its totals.

An owner may have several carriers, life stages and feed rows, and a join per feed would
repeat the switch for each. Here every feed is first folded to one value or one sorted
array per ID and month, and then to one row per ID. A single join attaches that row to the
ID's switches, so the wide switch rows are shuffled once and never multiply.

Totals over every subset of the filters need distinct leavers, which do not add up from
one subset to another. They are made additive: an ID's distinct combinations of filter
values are put in order, and each gets a mask of the subsets in which no earlier one looks
the same. Combinations with equal masks are counted together, and only those counts are
copied to the subsets.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from handover.config import DEFAULT_SKEW, MARKETS, QUARTER, ZERO_ID, SkewPolicy
from handover.functions.columns import geohash_prefix, month_position
from handover.operators.enrich import AREA_COLUMNS, area_column
from handover.operators.flatten import NEW_COLUMNS, OLD_COLUMNS, YEAR_COLUMNS, flatten_aligned
from handover.operators.skew import SALT, hot_keys, key_counts, replicate, spread
from handover.plans.feeds import highest_affluence_first, latest_profile_first, primary_home_first
from handover.sources.sinks import write_parquet
from handover.sources.storage import cut_lineage
from handover.sources.tables import AFFLUENCE, HOME, LIFESTAGE, SWITCHES, TELCO, read_feed

OWNER = ["market", "old_ifa"]
OWNER_FEEDS = (TELCO, AFFLUENCE, LIFESTAGE, HOME)
PROFILE = ("gender", "age_cat", "connection_type")
NO_VALUES = "cast(array() as array<string>)"


def _profiles(spark: SparkSession, root: str) -> DataFrame:
    """Latest profile and all carriers of each ID and period."""
    carriers = F.array_sort(F.array_distinct(F.array_compact("cellular_carriers")))
    telco = read_feed(spark, root, TELCO).groupBy("market", "ifa", "period").agg(
        F.min_by(F.struct(*PROFILE), latest_profile_first()).alias("p"), F.collect_set(carriers).alias("c")
    )
    merged = F.array_sort(F.array_distinct(F.flatten("c"))).alias("cellular_carriers")
    return telco.select("market", "ifa", F.struct("period", *[f"p.{c}" for c in PROFILE], merged).alias("v"))


def _affluence(spark: SparkSession, root: str) -> DataFrame:
    scored = read_feed(spark, root, AFFLUENCE, markets=[m for m, c in MARKETS.items() if c.has_affluence])
    chosen = F.min_by("final_affluence", highest_affluence_first()).alias("affluence")
    return scored.groupBy("market", "ifa", "period").agg(chosen).select(
        "market", "ifa", F.struct("period", "affluence").alias("v")
    )


def _life_stages(spark: SparkSession, root: str) -> DataFrame:
    """Segments of each ID, under the switch period at the same position as the list's."""
    lists = {m: c.lifestage_periods for m, c in MARKETS.items()}
    members = read_feed(spark, root, LIFESTAGE, lists, month=True)
    switch_period = reduce(
        lambda e, mc: e.when(F.col("market") == mc[0], F.element_at(F.array(*map(F.lit, mc[1].switch_periods)), F.col("month"))),
        MARKETS.items(),
        F.when(F.lit(False), F.lit(None).cast("string")),
    )
    return (
        members.groupBy("market", "ifa", switch_period.alias("period"))
        .agg(F.array_sort(F.collect_set("segment")).alias("life_stages"))
        .select("market", "ifa", F.struct("period", "life_stages").alias("v"))
    )


def _homes(spark: SparkSession, root: str) -> DataFrame:
    areas = [area_column(MARKETS, i) for i in range(3)]
    value = F.struct(
        geohash_prefix("home_geohash").alias("home_geohash6"), *[a.alias(n) for a, n in zip(areas, AREA_COLUMNS)]
    )
    home = read_feed(spark, root, HOME)
    return home.groupBy("market", "ifa").agg(F.min_by(value, primary_home_first(*areas)).alias("v"))


def owner_profiles(spark: SparkSession, root: str, feeds: Collection[str] = OWNER_FEEDS) -> DataFrame:
    """One row per market and ID with a column for each feed: an array with one entry per
    period, or for homes a struct. Rows without an ID are left out."""
    fold = {TELCO: _profiles, AFFLUENCE: _affluence, LIFESTAGE: _life_stages, HOME: _homes}
    parts = [fold[f](spark, root).where("ifa is not null").withColumnRenamed("v", f) for f in feeds]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    gathered = [F.first(f, ignorenulls=True).alias(f) if f == HOME else F.collect_list(f).alias(f) for f in feeds]
    return stacked.groupBy("market", F.col("ifa").alias("old_ifa")).agg(*gathered)


def switch_facts(
    spark: SparkSession, root: str, feeds: Collection[str] = OWNER_FEEDS, policy: SkewPolicy = DEFAULT_SKEW
) -> DataFrame:
    """One flat row per distinct switch row, with what `feeds` say of the ID that was left.

    Copies of a switch row hash alike, so they meet in the partition in which the join
    takes place, and removing them needs no shuffle of its own."""
    switches = read_feed(spark, root, SWITCHES)
    hot = hot_keys(key_counts(switches, OWNER), OWNER, policy)
    once = spread(switches, OWNER, hot).repartition(*OWNER, SALT).distinct()
    flat = flatten_aligned(once, lead=("market", SALT))
    owners = replicate(owner_profiles(spark, root, feeds), OWNER, hot)
    facts = flat.join(owners, [*OWNER, SALT], "left")

    def this_period(feed: str, field: str) -> Column:
        return F.get(F.filter(feed, lambda v: v["period"] == F.col("period")), F.lit(0))[field]

    attached = {
        TELCO: {**{c: this_period(TELCO, c) for c in PROFILE},
                "cellular_carriers": F.coalesce(this_period(TELCO, "cellular_carriers"), F.expr(NO_VALUES))},
        AFFLUENCE: {"affluence": this_period(AFFLUENCE, "affluence")},
        LIFESTAGE: {"life_stages": F.coalesce(this_period(LIFESTAGE, "life_stages"), F.expr(NO_VALUES))},
        HOME: {c: F.col(f"{HOME}.{c}") for c in ("home_geohash6", *AREA_COLUMNS)},
    }
    return facts.select(
        "market",
        month_position("period", QUARTER).alias("month"),
        "old_ifa",
        "new_ifa",
        *OLD_COLUMNS,
        *NEW_COLUMNS,
        *YEAR_COLUMNS,
        *[column.alias(name) for feed in OWNER_FEEDS if feed in feeds for name, column in attached[feed].items()],
    )


def switch_fact_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per observed change of device with the leaver's profile, carriers,
    affluence, life stages and home.

    Exact copies of a switch row count once. Profile, carriers and affluence are those of
    the switch's period, life stages those of the list at the same month position, homes
    those of the one snapshot. IDs match exactly and within the market. Arrays are sorted,
    without nulls or repeats, and empty where nothing matches; other columns are null."""
    return switch_facts(spark, root)


def write_switch_fact_table(spark: SparkSession, root: str, path: str, overwrite: bool = False) -> None:
    """Write the fact table as Snappy Parquet; an existing path is refused by default."""
    write_parquet(switch_fact_table(spark, root), path, overwrite)


# ---------------------------------------------------------------------------
# totals

FILTERS = ("month", "old_vendor", "new_vendor", "gender", "age_cat", "affluence")
# An ID with more combinations than this is counted subset by subset: comparing them with
# each other takes time that grows with their square.
COMPARED = 64


def _levels(filters: Sequence[str]) -> list[tuple[int, str]]:
    """Each subset of the filters as a bit mask, with its name."""
    return [(s, ",".join(f for i, f in enumerate(filters) if s >> i & 1)) for s in range(1 << len(filters))]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _subsets_of_each(n: int) -> Column:
    """At position 1 + s, a 64-bit mask of all subsets of the subset s."""
    return F.array(*[F.lit(_signed(sum(1 << t for t in range(1 << n) if t & s == t))).cast("long") for s in range(1 << n)])


def _first_seen(filters: Sequence[str]) -> Column:
    """For the array `seen` of combinations: each with a mask of the subsets of filters in
    which it differs from every earlier combination."""
    covers = _subsets_of_each(len(filters))

    def mask(x: Column, i: Column) -> Column:
        def agreeing(y: Column) -> Column:
            equal = [F.when(x[f].eqNullSafe(y[f]), F.lit(1 << k)).otherwise(F.lit(0)) for k, f in enumerate(filters)]
            return F.element_at(covers, reduce(lambda a, b: a + b, equal) + 1)

        earlier = F.slice("seen", F.lit(1), i)
        repeated = F.aggregate(earlier, F.lit(0).cast("long"), lambda acc, y: acc.bitwiseOR(agreeing(y)))
        return F.struct(x.alias("c"), F.bitwise_not(repeated).alias("first_in"))

    return F.transform("seen", mask)


def count_levels(
    rows: DataFrame, within: str, filters: Sequence[str], who: str, compared: int = COMPARED
) -> DataFrame:
    """For every subset of at most six `filters` and every combination of their values
    within `within`: rows as `switches`, distinct non-null `who` as `leavers`.

    `level` names the subset; filters outside it are null. A null filter value is a value
    of its own. The rows are aggregated to one row per `who` and combination first, and
    only totals over all of `who` are copied to the subsets."""
    if len(filters) > 6:
        raise ValueError("at most six filters")
    names = _levels(filters)
    counted = rows.groupBy(within, who, *filters).agg(F.count(F.lit(1)).alias("n"))
    counted = cut_lineage(counted, rows.sparkSession, "counted-combinations")  # read twice
    # Rows of nobody need no comparison; each combination of them is a group of its own.
    apart = F.when(F.col(who).isNull(), F.xxhash64(*filters))
    gathered = counted.groupBy(within, who, apart.alias("apart")).agg(F.collect_list(F.struct(*filters, "n")).alias("seen"))
    everywhere = F.transform("seen", lambda x: F.struct(x.alias("c"), F.lit(-1).cast("long").alias("first_in")))
    nowhere = F.transform("seen", lambda x: F.struct(x.alias("c"), F.lit(0).cast("long").alias("first_in")))
    marked = (
        F.when(F.col(who).isNull() | (F.size("seen") > compared), nowhere)
        .when(F.size("seen") == 1, everywhere)
        .otherwise(_first_seen(filters))
    )
    combos = gathered.select(within, F.explode(marked).alias("m")).groupBy(within, *[F.col(f"m.c.{f}").alias(f) for f in filters], "m.first_in")
    totals = combos.agg(F.sum("m.c.n").alias("switches"), F.count(F.lit(1)).alias("ids"))

    def at_level(df: DataFrame, *more: Column | str) -> DataFrame:
        subsets = F.array(*[F.struct(F.lit(s).alias("s"), F.lit(name).alias("level")) for s, name in names])
        copied = df.withColumn("l", F.explode(subsets))
        inside = [F.when(F.col("l.s").bitwiseAND(F.lit(1 << k)) != 0, F.col(f)).alias(f) for k, f in enumerate(filters)]
        return copied.select(within, "l.level", *inside, *more)

    counts_here = F.expr("(shiftright(first_in, l.s) & 1L) * ids").alias("leavers")
    busy = gathered.where(F.col(who).isNotNull() & (F.size("seen") > compared))
    busy = at_level(busy.select(within, who, F.inline("seen")), who).distinct()
    both = at_level(totals, "switches", counts_here).unionByName(
        busy.drop(who).withColumns({"switches": F.lit(0).cast("long"), "leavers": F.lit(1).cast("long")})
    )
    return both.groupBy(within, "level", *filters).agg(F.sum("switches").alias("switches"), F.sum("leavers").alias("leavers"))


def dashboard_totals(spark: SparkSession, root: str) -> DataFrame:
    """Switches and distinct leavers per market for every subset of the dashboard's filters.

    Counts the rows of the fact table. The all-zero ID of devices that opted out of
    tracking counts among the switches but not among the leavers."""
    facts = switch_facts(spark, root, (TELCO, AFFLUENCE)).select(
        "market",
        F.when(F.col("old_ifa") != ZERO_ID, F.col("old_ifa")).alias("leaver"),
        "month",
        F.col("old_device_vendor").alias("old_vendor"),
        F.col("new_device_vendor").alias("new_vendor"),
        "gender",
        "age_cat",
        "affluence",
    )
    return count_levels(facts, "market", FILTERS, "leaver")
