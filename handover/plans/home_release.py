"""Publishing leavers per home area without singling anyone out.

A figure is published only for an area with enough people. People of smaller areas are
pooled upwards, level by level, until a pool is large enough. Everyone is counted first per
home cell, so the levels are decided on one row per cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from handover.config import ZERO_ID
from handover.functions.columns import geohash_prefix
from handover.plans.feeds import home_location_primary
from handover.sources.tables import GEOHASH_AREAS, SWITCHES, read_feed

AREAS = ("admin1", "admin2", "home_geohash6")
# From the finest level to the coarsest, with the number of area columns each shows.
LEVELS = (("cell", 3), ("admin2", 2), ("admin1", 1), ("market", 0))


def leavers_by_cell(spark: SparkSession, root: str) -> DataFrame:
    """(market, admin1, admin2, home_geohash6, leavers): distinct leavers per listed home
    cell, those without one under nulls."""
    leavers = read_feed(spark, root, SWITCHES).where(F.col("old_ifa") != ZERO_ID).select("market", F.col("old_ifa").alias("ifa")).distinct()
    homes = home_location_primary(spark, root).select("market", "ifa", geohash_prefix("home_geohash").alias("geohash6"))
    per_cell = leavers.join(homes, ["market", "ifa"], "left").groupBy("market", "geohash6").agg(F.count(F.lit(1)).alias("n"))
    areas = read_feed(spark, root, GEOHASH_AREAS).select("geohash6", "admin1", "admin2", F.col("geohash6").alias("home_geohash6"))
    return per_cell.join(areas, "geohash6", "left").groupBy("market", *AREAS).agg(F.sum("n").alias("leavers"))


def pool_small_areas(cells: DataFrame, k: int) -> DataFrame:
    """market, level, admin1, admin2, home_geohash6, leavers: each leaver counted once, at
    the finest level whose area holds at least `k` of those not counted at a finer one.

    Leavers of a market that are still left are withheld if they are fewer than `k`."""
    pooled = cells.withColumn("level", F.lit(None).cast("string"))
    for level, shown in LEVELS:
        area = Window.partitionBy("market", *AREAS[:shown])
        # Leavers without a listed cell belong to the market alone.
        open_here = F.col("level").isNull() & (F.col("home_geohash6").isNotNull() if shown else F.lit(True))
        pool = F.sum(F.when(open_here, F.col("leavers"))).over(area)
        pooled = pooled.withColumn("pool", pool)
        pooled = pooled.withColumn("level", F.when(open_here & (F.col("pool") >= k), F.lit(level)).otherwise(F.col("level")))
    shown = F.create_map(*[F.lit(x) for entry in LEVELS for x in entry])[F.col("level")]
    areas = [F.when(shown > i, F.col(a)).alias(a) for i, a in enumerate(AREAS)]
    return pooled.where("level is not null").groupBy("market", "level", *areas).agg(F.sum("leavers").alias("leavers"))


def home_area_release(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Leavers per home area of each market, at the finest level with at least `k` of them."""
    return pool_small_areas(leavers_by_cell(spark, root), k)
