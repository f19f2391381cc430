"""Approximate counts and quantiles for dashboard tiles.

Exact distinct counts and quantiles need every value of a group in one place;
HyperLogLog++ sketches (approx_count_distinct) and Greenwald-Khanna summaries
(percentile_approx) merge partial results map-side instead, so a group of any size
costs a fixed amount of memory per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from handover.sources.tables import SWITCHES, TELCO, read_table

# Relative standard deviation of the HyperLogLog++ sketches; the reports promise
# estimates within 5% of the exact count, five standard deviations.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_switchers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct leaving devices per market, month and adopted vendor."""
    return (
        read_table(spark, root, SWITCHES)
        .groupBy("market", "period", F.col("device_new.device_vendor").alias("new_vendor"))
        .agg(F.approx_count_distinct("old_ifa", DISTINCT_RSD).cast("double").alias("estimate"))
    )


def approx_price_change_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of new minus old device price per market, month and
    platform move, with the exact number of values."""
    sw = read_table(spark, root, SWITCHES).where(
        F.col("device_old.price").isNotNull() & F.col("device_new.price").isNotNull()
    )
    change = (F.col("device_new.price") - F.col("device_old.price")).cast("double")
    q = F.percentile_approx(change, [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        sw.groupBy(
            "market", "period", F.col("device_old.platform").alias("old_platform"), F.col("device_new.platform").alias("new_platform")
        )
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "market", "period", "old_platform", "new_platform", "n",
            F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"),
        )
    )


def approx_carrier_reach(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct switching devices per market and carrier they were on."""
    switchers = (
        read_table(spark, root, SWITCHES)
        .where(F.col("old_ifa").isNotNull())
        .select("market", F.col("old_ifa").alias("ifa"))
        .distinct()
    )
    on_carrier = (
        read_table(spark, root, TELCO)
        .select("market", "ifa", F.explode("cellular_carriers").alias("carrier"))
        .where(F.col("carrier").isNotNull())
    )
    reached = on_carrier.join(switchers, ["market", "ifa"], "left_semi")
    return reached.groupBy("market", "carrier").agg(
        F.approx_count_distinct("ifa", DISTINCT_RSD).cast("double").alias("estimate")
    )
