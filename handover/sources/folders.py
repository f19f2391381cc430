"""Feeds delivered as plain folders, with market, month and segment only in the path.

A feed's folder holds `{market}/{period}/...` or `{market}/{segment}/{period}/...` with
Parquet files at any depth below. `read_folders` gives such a feed the columns of its
stored table, and `import_feeds` writes it where the jobs read it.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from handover.sources.layouts import (
    AFFLUENCE,
    EXPECTED_LAYOUTS,
    GEOHASH_AREAS,
    HOME,
    HOUSEHOLDS,
    LIFESTAGE,
    SWITCHES,
    TELCO,
    require_layout,
)
from handover.sources.tables import read_table, table_path

# The columns that each feed's folder levels stand for, outermost first.
FOLDER_COLUMNS: dict[str, tuple[str, ...]] = {
    SWITCHES: ("market", "period"),
    TELCO: ("market", "period"),
    AFFLUENCE: ("market", "period"),
    LIFESTAGE: ("market", "segment", "period"),
    HOME: ("market", "snapshot_period"),
    HOUSEHOLDS: ("market",),
    GEOHASH_AREAS: ("market",),
}

# The column that identifies what a row of each feed is about.
ID_COLUMNS = {SWITCHES: "old_ifa", HOUSEHOLDS: "household_id", GEOHASH_AREAS: "geohash6"}


def folder_levels(folder: str) -> Column:
    """The folder names between `folder` (an absolute path or URI) and each row's file."""
    base = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", folder).rstrip("/") + "/"
    # File paths come percent-encoded; a plus sign in them is a plus sign.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.split(F.substr(path, F.instr(path, base) + F.lit(len(base))), "/")


def read_folders(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """A feed from its folder, the path's values as strings exactly as spelled. Filters on
    them leave out whole files. Another layout of the files raises SchemaMismatch."""
    files = spark.read.option("recursiveFileLookup", "true").parquet(folder)
    levels = folder_levels(folder)
    named = files.withColumns({c: levels[i] for i, c in enumerate(FOLDER_COLUMNS[feed])})
    return require_layout(named, feed).select(*EXPECTED_LAYOUTS[feed])


def import_feeds(spark: SparkSession, folders: Mapping[str, str], root: str) -> None:
    """Write feeds (name -> folder) as the tables under `root` that every job reads; a
    table that exists already is refused."""
    for feed, folder in folders.items():
        read_folders(spark, folder, feed).write.parquet(table_path(root, feed))


def imported_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct IDs of every feed under `root` per market, period and segment."""
    parts = []
    for feed, levels in FOLDER_COLUMNS.items():
        missing = F.lit(None).cast("string")
        period = next((F.col(c) for c in levels if c.endswith("period")), missing)
        keys = {"market": F.col("market"), "period": period, "segment": F.col("segment") if "segment" in levels else missing}
        rows = read_table(spark, root, feed).select(
            F.lit(feed).alias("feed"),
            *[c.alias(n) for n, c in keys.items()],
            F.col(ID_COLUMNS.get(feed, "ifa")).cast("string").alias("id"),
        )
        parts.append(rows)
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    # One row per ID first, so that no task holds all IDs of a large feed.
    per_id = every.groupBy("feed", "market", "period", "segment", "id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.groupBy("feed", "market", "period", "segment").agg(
        F.sum("n").alias("rows"), F.count("id").alias("ids")
    )
