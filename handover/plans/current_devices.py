"""Carrying what is known of an owner's earlier devices over to the device held now.

Every adoption of a device points to the adoption, on an earlier day, of the device that it
replaced. Following these pointers from the device in use gives its line of earlier devices.
All lines are followed at once by doubling: in each round an adoption takes over what the one
it points to has gathered, and its pointer, so a line of n devices needs log2(n) rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from handover.functions.columns import geohash_prefix
from handover.plans.feeds import highest_affluence_first, home_location_primary, telco_profiles_latest
from handover.plans.retention import observed_changes
from handover.sources.storage import cut_lineage
from handover.sources.tables import AFFLUENCE, SWITCH_HISTORY, read_feed

ATTRIBUTES = ("gender", "age_cat", "affluence", "home_geohash6")
ADOPTION = ["market", "ifa", "day"]


def adoptions(history: DataFrame) -> DataFrame:
    """(market, ifa, day, left): who was replaced on each day that a device was adopted; of
    several devices on one day the smallest."""
    changes = observed_changes(history)
    return changes.groupBy("market", F.col("new_ifa").alias("ifa"), F.col("switched_on").alias("day")).agg(F.min("old_ifa").alias("left"))


def with_earlier_adoption(adopted: DataFrame) -> DataFrame:
    """Add `earlier`, the latest day before `day` on which the device in `left` was itself
    adopted, else null."""
    looked_up = adopted.select("market", F.col("left").alias("device"), "day", F.struct("ifa", "left").alias("asks"))
    known = adopted.select("market", F.col("ifa").alias("device"), "day", F.lit(None).cast(looked_up.schema["asks"].dataType).alias("asks"))
    before = Window.partitionBy("market", "device").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    adopted_on = F.max(F.when(F.col("asks").isNull(), F.col("day"))).over(before)
    return looked_up.unionByName(known).withColumn("earlier", adopted_on).where("asks is not null").select("market", "asks.*", "day", "earlier")


def device_attributes(spark: SparkSession, root: str) -> DataFrame:
    """(market, ifa, known): each attribute's latest non-null value of every device."""

    def latest(name: str) -> Column:
        return F.max_by(name, F.when(F.col(name).isNotNull(), F.col("period"))).alias(name)

    device = ["market", "ifa"]
    scored = read_feed(spark, root, AFFLUENCE).groupBy(*device, "period").agg(F.min_by("final_affluence", highest_affluence_first()).alias("affluence"))
    parts = [
        telco_profiles_latest(spark, root).groupBy(*device).agg(latest("gender"), latest("age_cat")),
        scored.groupBy(*device).agg(latest("affluence")),
        home_location_primary(spark, root).select(*device, geohash_prefix("home_geohash").alias("home_geohash6")),
    ]
    stacked = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return stacked.groupBy(*device).agg(F.struct(*[F.max(a).alias(a) for a in ATTRIBUTES]).alias("known"))


def nearest(first: str, second: str) -> Column:
    """Every attribute from `first`, or where that has none from `second`."""
    return F.struct(*[F.coalesce(f"{first}.{a}", f"{second}.{a}").alias(a) for a in ATTRIBUTES])


def follow_lines(adopted: DataFrame, attributes: DataFrame) -> DataFrame:
    """(market, ifa, day, changes, known): for every adoption, the adoptions in its line and
    each attribute of the nearest device in the line that has one."""
    spark = adopted.sparkSession
    own = attributes.select("market", "ifa", F.col("known").alias("own"))
    replaced = attributes.select("market", F.col("ifa").alias("left"), F.col("known").alias("last"))
    linked = with_earlier_adoption(adopted).join(own, ["market", "ifa"], "left").join(replaced, ["market", "left"], "left")
    # The last device of a line was never adopted; what is known of it comes with the adoption before.
    known = F.when(F.col("earlier").isNull(), nearest("own", "last")).otherwise(nearest("own", "own"))
    lines = linked.select(*ADOPTION, F.when(F.col("earlier").isNotNull(), F.struct(F.col("left").alias("ifa"), F.col("earlier").alias("day"))).alias("next"),
                          F.lit(1).cast("bigint").alias("changes"), known.alias("known"))
    lines = cut_lineage(lines, spark, "device-lines")
    while not lines.where("next is not null").isEmpty():
        onward = lines.select("market", F.col("ifa").alias("next_ifa"), F.col("day").alias("next_day"), F.col("next").alias("after"),
                              F.col("changes").alias("more"), F.col("known").alias("further"))
        at = lines.select("*", F.col("next.ifa").alias("next_ifa"), F.col("next.day").alias("next_day"))
        joined = at.join(onward, ["market", "next_ifa", "next_day"], "left")
        lines = cut_lineage(joined.select(*ADOPTION, F.col("after").alias("next"), (F.col("changes") + F.coalesce("more", F.lit(0))).alias("changes"),
                                          nearest("known", "further").alias("known")), spark, "device-lines")
    return lines.drop("next")


def current_device_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One row per device in use: adopted, and not left on that day or later; with the day,
    the number of changes in its line and the owner's attributes."""
    history = read_feed(spark, root, SWITCH_HISTORY)
    adopted = cut_lineage(adoptions(history), spark, "adoptions")
    device = ["market", "ifa"]
    left = observed_changes(history).groupBy("market", F.col("old_ifa").alias("ifa")).agg(F.max("switched_on").alias("left_on"))
    held = adopted.groupBy(*device).agg(F.max("day").alias("day")).join(left, device, "left").where("left_on is null or left_on < day").drop("left_on")
    lines = follow_lines(adopted, device_attributes(spark, root))
    return held.join(lines, ADOPTION).select(*device, F.col("day").alias("held_since"), "changes", *[f"known.{a}" for a in ATTRIBUTES])
