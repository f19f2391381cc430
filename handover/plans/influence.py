"""Whether people follow their household in the vendor they adopt.

An adoption is exposed to a vendor when another member adopted that vendor in an earlier
month. Whether it is can be told from two facts per household and vendor: the member who
adopted it first, and the first month in which anyone else did. Everybody but that member is
exposed from the first fact on, the member from the second. So adoptions are counted per
household and month, and only the first adopters are looked at one by one; members are
never paired, however many share an address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from handover.sources.tables import HOUSEHOLDS, SWITCHES, read_feed

HOUSEHOLD = ["market", "household_id"]


def household_adoptions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (market, household_id, member, period, vendor); the market is the household's."""
    members = (
        read_feed(spark, root, HOUSEHOLDS)
        .select(*HOUSEHOLD, F.explode("household_members").alias("member"))
        .where("member is not null")
        .distinct()
    )
    adopted = (
        read_feed(spark, root, SWITCHES)
        .select(F.col("old_ifa").alias("member"), "period", F.col("device_new.device_vendor").alias("vendor"))
        .where("member is not null and vendor is not null")
        .distinct()
    )
    return members.join(adopted, "member").select(*HOUSEHOLD, "member", "period", "vendor").distinct()


def first_adopters(adoptions: DataFrame) -> DataFrame:
    """(market, household_id, v, member, since, others_since): who adopted vendor v first, when,
    and when another member first did. Ties go to the smallest member."""
    firsts = adoptions.groupBy(*HOUSEHOLD, F.col("vendor").alias("v"), "member").agg(F.min("period").alias("since"))
    # The two smallest (since, member) of a vendor, found by two aggregations.
    vendor = [*HOUSEHOLD, "v"]
    best = firsts.groupBy(*vendor).agg(F.min(F.struct("since", "member")).alias("first"))
    others = firsts.join(best, vendor).where("member != first.member")
    second = others.groupBy(*vendor).agg(F.min("since").alias("others_since"))
    return best.join(second, vendor, "left").select(*vendor, "first.member", "first.since", "others_since")


def vendor_influence(adoptions: DataFrame) -> DataFrame:
    """Per market and vendor: adoptions exposed to it and not, and how many of each are of it."""
    monthly = adoptions.groupBy(*HOUSEHOLD, "period", "vendor").agg(F.count(F.lit(1)).alias("n"))
    first = first_adopters(adoptions)
    of_v = F.when(F.col("vendor") == F.col("v"), F.col("n")).otherwise(0).alias("same")
    # All adoptions after the vendor's first one, its first adopter's included ...
    after = monthly.join(first.drop("member"), HOUSEHOLD).where("period > since").select("market", "v", "n", of_v)
    # ... less the first adopter's own that no other member preceded.
    own = (
        adoptions.withColumn("n", F.lit(-1))
        .join(first, [*HOUSEHOLD, "member"])
        .where("period > since and (others_since is null or period <= others_since)")
        .select("market", "v", "n", of_v)
    )
    exposed = after.unionByName(own).groupBy("market", F.col("v").alias("vendor")).agg(
        F.sum("n").alias("exposed"), F.sum("same").alias("exposed_same")
    )
    per_vendor = monthly.groupBy("market", "vendor").agg(F.sum("n").alias("of_vendor"))
    totals = per_vendor.groupBy("market").agg(F.sum("of_vendor").alias("all"))
    known = per_vendor.join(totals, "market").join(exposed, ["market", "vendor"], "left").fillna(0, ["exposed", "exposed_same"])
    return known.select(
        "market",
        "vendor",
        "exposed",
        "exposed_same",
        (F.col("all") - F.col("exposed")).alias("others"),
        (F.col("of_vendor") - F.col("exposed_same")).alias("others_same"),
    ).withColumns(
        {"exposed_share": F.try_divide("exposed_same", "exposed"), "others_share": F.try_divide("others_same", "others")}
    )


def household_vendor_influence(spark: SparkSession, root: str) -> DataFrame:
    """How often a vendor is adopted after another household member adopted it, against how
    often otherwise."""
    return vendor_influence(household_adoptions(spark, root))
