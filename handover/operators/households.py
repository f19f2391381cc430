"""Household members and the areas of their household's home cell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from handover.functions.columns import geohash_prefix


def explode_household_members(households: DataFrame) -> DataFrame:
    """One row per element of household_members (null elements and repeats kept);
    households with a null or empty list give no rows."""
    return households.select(
        "household_id", "market", "home_geohash", "household_size", F.explode("household_members").alias("ifa")
    )


def enrich_household_geo(members: DataFrame, lookup: DataFrame, key: str = "geohash6") -> DataFrame:
    """Left-join household rows to a geohash lookup.

    By default the household's home cell (first six characters of home_geohash) is
    matched to the lookup's `geohash6`; pass another `key` to join on a column the
    two frames share instead. The lookup is fixed reference data, so Spark's
    size-based planning broadcasts it when its statistics are small."""
    if key == "geohash6":
        members = members.withColumn("geohash6", geohash_prefix("home_geohash", 6))
    return members.join(lookup, [key], "left")
