"""How far each feed's make-up has moved from one month to the next.

Every compared column is reduced to rows per value in one pass over its feed; distances are
then computed on those counts, exactly, in whole numbers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from handover.sources.tables import AFFLUENCE, LIFESTAGE, SWITCHES, TELCO, read_feed

_DEVICE_FIELDS = ("device_vendor", "platform", "device_category", "pricegrade")

# Feed -> name of each compared column -> where it is stored.
COMPARED_COLUMNS: dict[str, dict[str, str]] = {
    TELCO: {c: c for c in ("gender", "age_cat", "connection_type")},
    AFFLUENCE: {"final_affluence": "final_affluence"},
    LIFESTAGE: {"segment": "segment"},
    SWITCHES: {f"{side}_{f}": f"device_{side}.{f}" for side in ("old", "new") for f in _DEVICE_FIELDS},
}

COUNT = "decimal(38,0)"


def value_counts(feed: DataFrame, columns: dict[str, str]) -> DataFrame:
    """(market, period, column_name, value, n): rows per value, null being a value."""
    each = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(c).alias("value")) for name, c in columns.items()])
    return feed.select("market", "period", F.inline(each)).groupBy("market", "period", "column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )


def distances(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Distance of every period from the one before it, per `keys` (which include
    column_name): half the sum of absolute differences in share, 0 to 1.

    A value of only one of the two periods counts with its whole share. The first period of
    a feed and market has nothing before it and gives no row."""
    sizes = counts.groupBy(*keys, "period").agg(F.sum("n").alias("rows"))
    before = Window.partitionBy(*keys).orderBy("period")
    pairs = sizes.withColumns(
        {"previous_period": F.lag("period").over(before), "previous_rows": F.lag("rows").over(before)}
    ).where("previous_period is not null")

    def scaled(n: str, other_total: str) -> Column:
        return F.col(n).cast(COUNT) * F.col(other_total).cast(COUNT)

    now = counts.join(pairs, [*keys, "period"]).withColumn("share", scaled("n", "previous_rows"))
    past = counts.withColumnRenamed("period", "previous_period").join(pairs, [*keys, "previous_period"])
    both = now.unionByName(past.withColumn("share", -scaled("n", "rows")))
    group = [*keys, "period", "previous_period", "rows", "previous_rows"]
    moved = both.groupBy(*group, "value").agg(F.abs(F.sum("share")).alias("moved"))
    whole = 2 * F.col("rows").cast("double") * F.col("previous_rows")
    return moved.groupBy(*group).agg(F.round(F.sum("moved").cast("double") / F.first(whole), 6).alias("distance"))


def feed_month_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per feed, market, compared column and month, the distance between the month's value
    shares and those of the latest month before it in the same feed and market."""
    counted = [
        value_counts(read_feed(spark, root, feed), columns).withColumn("feed", F.lit(feed))
        for feed, columns in COMPARED_COLUMNS.items()
    ]
    found = distances(reduce(DataFrame.unionByName, counted), ["feed", "market", "column_name"])
    return found.select("feed", "market", "column_name", "period", "previous_period", "rows", "previous_rows", "distance")
