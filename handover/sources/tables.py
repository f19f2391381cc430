"""Reading the raw feeds.

Each feed is one Parquet dataset under a root folder, `{root}/{name}.parquet`, with
market and period held as columns. Market and period selections are expressed as
filters so that Catalyst pushes them into the Parquet scan (row-group skipping by
min/max statistics) and prunes every column a job does not use.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from handover.functions.columns import month_position, month_position_by_market
from handover.sources.layouts import (
    AFFLUENCE,
    GEOHASH_AREAS,
    HOME,
    HOUSEHOLDS,
    LIFESTAGE,
    SWITCH_HISTORY,
    SWITCHES,
    TELCO,
    require_layout,
)

DOMAIN_TABLES = (SWITCHES, TELCO, AFFLUENCE, LIFESTAGE, HOME, HOUSEHOLDS, GEOHASH_AREAS)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One feed with the schema from its Parquet footers."""
    return spark.read.parquet(table_path(root, name))


def scan_paths(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read several Parquet folders or globs as one table in a single scan."""
    return spark.read.parquet(*paths)


def scan_glob(spark: SparkSession, pattern: str, with_path: bool = False) -> DataFrame:
    """Every Parquet file matching a wildcard as one table. Folder names are not
    columns; with_path=True keeps each row's file path so they can be recovered."""
    df = spark.read.parquet(pattern)
    return df.withColumn("source_file", F.col("_metadata.file_path")) if with_path else df


def market_period_filter(periods_by_market: Mapping[str, Sequence[str]], period_col: str = "period") -> Column:
    """(market = m1 AND period IN (...)) OR (market = m2 AND ...): pushed to Parquet."""
    conds = [
        (F.col("market") == m) & F.col(period_col).isin(list(ps))
        for m, ps in periods_by_market.items()
        if ps
    ]
    if not conds:
        return F.lit(False)
    return reduce(lambda a, b: a | b, conds)


def read_feed(
    spark: SparkSession,
    root: str,
    name: str,
    periods_by_market: Mapping[str, Sequence[str]] | None = None,
    markets: Iterable[str] | None = None,
    month: bool = False,
) -> DataFrame:
    """A feed restricted to some markets and, per market, an ordered period list.

    With month=True a `month` column holds the 1-based position of each row's period
    in its market's list, which is how monthly feeds are aligned with each other.
    A feed that does not have its expected layout raises SchemaMismatch.
    """
    df = require_layout(read_table(spark, root, name), name)
    if periods_by_market is not None:
        df = df.where(market_period_filter(periods_by_market))
        if month:
            df = df.withColumn("month", month_position_by_market("market", "period", periods_by_market))
    elif markets is not None:
        df = df.where(F.col("market").isin(list(markets)))
    return df


def scan_snapshot(spark: SparkSession, root: str, name: str, market: str, period: str) -> DataFrame:
    """One market's snapshot of one period of a feed."""
    return read_feed(spark, root, name, {market: [period]})


def tag_period(df: DataFrame, n: int, name: str = "month") -> DataFrame:
    """Add a constant month number to a single-period snapshot."""
    return df.withColumn(name, F.lit(n).cast("int"))


def union_periods(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL of monthly snapshots, matched by column name, repeats kept.

    Matching by name (not position) means a month whose columns or struct fields are
    stored in another order cannot silently swap values. A month that lacks a column, or
    names it otherwise, is an error.
    """
    return reduce(DataFrame.unionByName, frames)


def tag_month(df: DataFrame, periods: Sequence[str], period_col: str = "period") -> DataFrame:
    """Add `month`, the 1-based position of the row's period in `periods`."""
    return df.withColumn("month", month_position(period_col, periods))
