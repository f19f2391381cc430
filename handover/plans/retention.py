"""How long switchers keep the device they adopted.

The log of changes links each person's devices into a chain. A chain's newest devices are
those adopted on its latest day so far; a later change replaces them. A month's switchers
are retained for as long as the device they adopted is among the newest of its chain.

A chain changes its newest devices a few times, so each device is newest in a few spans of
months. Switchers are counted per device and cohort before they meet those spans, and spans
are opened to months only after they have been summed over all devices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from handover.config import ZERO_ID
from handover.operators.components import connected_components
from handover.operators.skew import key_counts, salted_join
from handover.sources.storage import cut_lineage
from handover.sources.tables import SWITCH_HISTORY, read_feed

DEVICE = ["market", "new_ifa"]
CHAIN = ["market", "component"]


def observed_changes(history: DataFrame) -> DataFrame:
    """Rows that name two different devices, neither of them opted out of tracking."""
    usable = (F.col("old_ifa") != F.col("new_ifa")) & (F.col("old_ifa") != ZERO_ID) & (F.col("new_ifa") != ZERO_ID)
    return history.where(usable)


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def _month_name(number: Column) -> Column:
    return F.format_string("%04d%02d", (number / 12).cast("int"), number % 12 + 1)


def newest_spans(changes: DataFrame) -> DataFrame:
    """(market, new_ifa, since, until): the months, numbered, at whose end a device is among
    the newest of its chain; `until` is excluded, and null while nothing has replaced it."""
    spark = changes.sparkSession
    chains = connected_components(changes.select("market", F.col("old_ifa").alias("u"), F.col("new_ifa").alias("v")), ["market"])
    adoptions = changes.select(*DEVICE, "switched_on").distinct()
    placed = cut_lineage(adoptions.join(chains.withColumnRenamed("node", "new_ifa"), DEVICE), spark, "placed-adoptions")
    # A chain has one row a month here, however many devices it links.
    months = placed.groupBy(*CHAIN, _month_number(F.col("switched_on")).alias("since")).agg(F.max("switched_on").alias("switched_on"))
    replaced = F.lead("since").over(Window.partitionBy(*CHAIN).orderBy("since"))
    last_days = months.withColumn("until", replaced)
    day = [*CHAIN, "switched_on"]
    return salted_join(placed, last_days, day, "inner", key_counts(placed, day)).select(*DEVICE, "since", "until")


def cohort_retention(history: DataFrame) -> DataFrame:
    """market, cohort, month, switchers, retained, retention for every month after a
    cohort's own, up to the latest month with a change in any market.

    Repeated rows, and a change repeated within its month, count once. A table without
    usable rows gives no rows."""
    spark = history.sparkSession
    changes = cut_lineage(observed_changes(history).select("market", "switched_on", "old_ifa", "new_ifa").distinct(), spark, "changes")
    last = changes.agg(_month_number(F.max("switched_on"))).first()[0]
    pairs = changes.select(*DEVICE, "old_ifa", _month_number(F.col("switched_on")).alias("cohort")).distinct()
    adopters = pairs.groupBy(*DEVICE, "cohort").agg(F.count(F.lit(1)).alias("n"))
    later = F.lit(last)

    cohorts = adopters.groupBy("market", "cohort").agg(F.sum("n").alias("switchers")).where(F.col("cohort") < later)
    grid = cohorts.withColumn("month", F.explode(F.sequence(F.col("cohort") + 1, later)))

    first = F.greatest("since", F.col("cohort") + 1)
    end = F.coalesce(F.col("until") - 1, later)
    spans = adopters.join(newest_spans(changes), DEVICE).select("market", "cohort", first.alias("first"), end.alias("end"), "n")
    held = spans.where("first <= end").groupBy("market", "cohort", "first", "end").agg(F.sum("n").alias("n"))
    retained = (
        held.withColumn("month", F.explode(F.sequence("first", "end")))
        .groupBy("market", "cohort", "month")
        .agg(F.sum("n").alias("retained"))
    )
    retained_or_none = F.coalesce("retained", F.lit(0)).cast("bigint")
    return grid.join(retained, ["market", "cohort", "month"], "left").select(
        "market",
        _month_name(F.col("cohort")).alias("cohort"),
        _month_name(F.col("month")).alias("month"),
        "switchers",
        retained_or_none.alias("retained"),
        (retained_or_none / F.col("switchers")).alias("retention"),
    )


def switcher_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per market and month of switching, the share of switchers whose adopted device is
    still the newest of its chain at the end of each later month."""
    return cohort_retention(read_feed(spark, root, SWITCH_HISTORY))
