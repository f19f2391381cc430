"""Releasing months to the dashboard once their feeds are complete and plausible.

A published folder holds the fact rows of every release under `releases/`, one folder per
market and month, and a list of which release each month is read from under `current/`. The
list grows by one file when a release is written in full, so readers see the old month or the
new one, never a part, and months that are held back stay as they are.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from handover.config import MARKETS, QUARTER
from handover.functions.columns import month_position
from handover.plans.drift import feed_month_drift
from handover.plans.switch_facts import switch_fact_table
from handover.sources.sinks import write_partitioned
from handover.sources.storage import cut_lineage
from handover.sources.tables import AFFLUENCE, LIFESTAGE, SWITCHES, TELCO, read_feed

# The life-stage lists that every month needs, named as they are stored.
LIFE_STAGE_LISTS = (
    "working_adult",
    "single",
    "parents_with_teens_(13-17)",
    "parents_with_kids_(7-12)",
    "parents_with_kids_(0-6)",
    "in_a_relationship_married",
    "expecting_parents",
    "college_university_student",
)
MONTH = ["market", "month"]


def expected_parts(spark: SparkSession) -> DataFrame:
    """(market, month, feed, period, part): what each month is made of. `part` is a life-stage
    list or, for other feeds, the feed itself."""
    rows = []
    for market, c in MARKETS.items():
        feeds = {SWITCHES: c.switch_periods, TELCO: c.telco_periods, AFFLUENCE: c.affluence_periods, LIFESTAGE: c.lifestage_periods}
        for feed, periods in feeds.items():
            parts = LIFE_STAGE_LISTS if feed == LIFESTAGE else (feed,)
            rows += [(market, n + 1, feed, period, part) for n, period in enumerate(periods) for part in parts]
    return spark.createDataFrame(rows, "market string, month int, feed string, period string, part string")


def month_reports(spark: SparkSession, root: str, limit: float = 0.1) -> DataFrame:
    """market, month, released, reasons, switches for every market and month.

    A month is held back by a missing part (`missing:NAME`) and by a column whose values are
    spread otherwise than in the month before by more than `limit` (`drift:FEED.COLUMN`)."""
    expected = expected_parts(spark)
    found = [
        read_feed(spark, root, feed).select("market", "period", F.lit(feed).alias("feed"), (F.col("segment") if feed == LIFESTAGE else F.lit(feed)).alias("part")).distinct()
        for feed in (SWITCHES, TELCO, AFFLUENCE, LIFESTAGE)
    ]
    present = reduce(DataFrame.unionByName, found)
    missing = expected.join(present, ["market", "period", "feed", "part"], "left_anti").select(*MONTH, F.concat(F.lit("missing:"), "part").alias("reason"))
    moved = feed_month_drift(spark, root).where(F.col("distance") > limit)
    months = expected.select(*MONTH, "feed", "period").distinct()
    drifted = months.join(moved, ["market", "feed", "period"]).select(*MONTH, F.concat(F.lit("drift:"), "feed", F.lit("."), "column_name").alias("reason"))
    reasons = missing.unionByName(drifted).groupBy(*MONTH).agg(F.array_sort(F.collect_set("reason")).alias("reasons"))
    switches = read_feed(spark, root, SWITCHES, dict.fromkeys(MARKETS, QUARTER)).distinct()
    counts = switches.groupBy("market", month_position("period", QUARTER).alias("month")).agg(F.count(F.lit(1)).alias("switches"))
    listed = expected.select(*MONTH).distinct().join(reasons, MONTH, "left").join(counts, MONTH, "left")
    held_by = F.coalesce("reasons", F.expr("cast(array() as array<string>)"))
    return listed.select(*MONTH, (F.size(held_by) == 0).alias("released"), held_by.alias("reasons"), F.coalesce("switches", F.lit(0)).cast("bigint").alias("switches"))


def dashboard_month_release(spark: SparkSession, root: str) -> DataFrame:
    """Whether each month may be released to the dashboard, and what holds it back."""
    return month_reports(spark, root)


def _current(spark: SparkSession, path: str) -> DataFrame | None:
    """(market, month, release, version): where each published month is read from."""
    try:
        listed = spark.read.parquet(f"{path}/current")
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return None
    newest = Window.partitionBy(*MONTH).orderBy(F.desc("version"))
    return listed.withColumn("n", F.row_number().over(newest)).where("n = 1").drop("n")


def publish_released_months(spark: SparkSession, root: str, path: str, limit: float = 0.1) -> DataFrame:
    """Publish the fact rows of every released month under `path`; returns the report."""
    report = cut_lineage(month_reports(spark, root, limit), spark, "month-reports")
    released = report.where("released").select(*MONTH)
    if released.isEmpty():
        return report
    before, release = _current(spark, path), uuid.uuid4().hex
    version = 1 + (before.agg(F.max("version")).first()[0] if before is not None else 0)
    write_partitioned(switch_fact_table(spark, root).join(F.broadcast(released), MONTH), f"{path}/releases/{release}", MONTH)
    listed = released.select(*MONTH, F.lit(release).alias("release"), F.lit(version).cast("long").alias("version"))
    listed.coalesce(1).write.mode("append").parquet(f"{path}/current")
    return report


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The fact rows of all published months, each from its latest release."""
    months = _current(spark, path)
    if months is None:
        raise FileNotFoundError(f"nothing has been published under {path}")
    releases: dict[str, list] = {}
    for r in months.collect():
        releases.setdefault(r.release, []).append((F.col("market") == r.market) & (F.col("month") == r.month))
    parts = [spark.read.parquet(f"{path}/releases/{name}").where(reduce(lambda a, b: a | b, own)) for name, own in sorted(releases.items())]
    return reduce(DataFrame.unionByName, parts)
