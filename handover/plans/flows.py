"""Device-flow reports over the switch feed alone.

All of them count switch rows (exact repeats included) by attributes of the device
left and the device adopted. Grouping keys that can be null form their own group,
as in SQL GROUP BY. Every report aggregates first (map-side partial aggregation), so
hot IDs or hot models never concentrate raw rows in one task; windows only run over
the already aggregated, catalogue-sized results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from handover.config import DEFAULT_SKEW, ZERO_ID, SkewPolicy
from handover.functions.columns import DEVICE_FIELDS, clean_release_year
from handover.operators.skew import salted_join
from handover.sources.tables import SWITCHES, read_table


def switches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SWITCHES)


def _old(field: str):
    return F.col(f"device_old.{field}")


def _new(field: str):
    return F.col(f"device_new.{field}")


def vendor_flow_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Switches from each old vendor to each new vendor per market and month, with
    the flow's share of all rows leaving that old vendor."""
    flows = (
        switches(spark, root)
        .groupBy("market", "period", _old("device_vendor").alias("old_vendor"), _new("device_vendor").alias("new_vendor"))
        .agg(F.count(F.lit(1)).alias("switches"))
    )
    w = Window.partitionBy("market", "period", "old_vendor")
    return flows.withColumn("share_of_old", F.col("switches") / F.sum("switches").over(w))


def platform_flow(spark: SparkSession, root: str) -> DataFrame:
    """Moves between platforms per market and month, staying included, with the
    share of the month's switches."""
    flows = (
        switches(spark, root)
        .groupBy("market", "period", _old("platform").alias("old_platform"), _new("platform").alias("new_platform"))
        .agg(F.count(F.lit(1)).alias("switches"))
    )
    w = Window.partitionBy("market", "period")
    return flows.withColumn("share", F.col("switches") / F.sum("switches").over(w))


def vendor_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per market, month and old vendor: leavers and how many bought the same vendor."""
    df = switches(spark, root).where(_old("device_vendor").isNotNull())
    stayed = F.when(_new("device_vendor") == _old("device_vendor"), 1).otherwise(0)
    return (
        df.groupBy("market", "period", _old("device_vendor").alias("vendor"))
        .agg(F.count(F.lit(1)).alias("leavers"), F.sum(stayed).cast("bigint").alias("stayed"))
        .withColumn("retention", F.col("stayed") / F.col("leavers"))
    )


def vendor_net_gain(spark: SparkSession, root: str) -> DataFrame:
    """Per market, month and vendor: owners gained from other vendors (or an unknown
    one), owners lost to them, and the difference."""
    flows = (
        switches(spark, root)
        .groupBy("market", "period", _old("device_vendor").alias("ov"), _new("device_vendor").alias("nv"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    moved = ~F.col("ov").eqNullSafe(F.col("nv"))
    sides = flows.select(
        "market",
        "period",
        F.explode(
            F.array(
                F.struct(F.col("nv").alias("vendor"), F.when(moved, F.col("n")).otherwise(0).alias("g"), F.lit(0).cast("bigint").alias("l")),
                F.struct(F.col("ov").alias("vendor"), F.lit(0).cast("bigint").alias("g"), F.when(moved, F.col("n")).otherwise(0).alias("l")),
            )
        ).alias("s"),
    ).select("market", "period", "s.*")
    return (
        sides.where(F.col("vendor").isNotNull())
        .groupBy("market", "period", "vendor")
        .agg(F.sum("g").cast("bigint").alias("gained"), F.sum("l").cast("bigint").alias("lost"))
        .withColumn("net", F.col("gained") - F.col("lost"))
    )


def pricegrade_migration(spark: SparkSession, root: str) -> DataFrame:
    """Moves between price grades ('1' dearest .. '5' cheapest), labelled up, down or
    same when both grades are one of '1'..'5'."""
    flows = (
        switches(spark, root)
        .groupBy("market", "period", _old("pricegrade").alias("old_pricegrade"), _new("pricegrade").alias("new_pricegrade"))
        .agg(F.count(F.lit(1)).alias("switches"))
    )
    grades = ["1", "2", "3", "4", "5"]
    o, n = F.col("old_pricegrade"), F.col("new_pricegrade")
    valid = o.isin(grades) & n.isin(grades)
    direction = (
        F.when(~valid | o.isNull() | n.isNull(), F.lit(None).cast("string"))
        .when(n < o, "up")
        .when(n > o, "down")
        .otherwise("same")
    )
    return flows.select("market", "period", "old_pricegrade", "new_pricegrade", direction.alias("direction"), "switches")


def category_shift(spark: SparkSession, root: str) -> DataFrame:
    """Moves between device categories per market over all months."""
    return switches(spark, root).groupBy(
        "market", _old("device_category").alias("old_category"), _new("device_category").alias("new_category")
    ).agg(F.count(F.lit(1)).alias("switches"), F.countDistinct("old_ifa").alias("distinct_old_ids"))


def os_version_moves(spark: SparkSession, root: str) -> DataFrame:
    """Moves between OS versions for switches that stay on one platform."""
    df = switches(spark, root).where(_old("platform").isNotNull() & (_old("platform") == _new("platform")))
    return df.groupBy(
        "market", _old("platform").alias("platform"), _old("major_os").alias("old_major_os"), _new("major_os").alias("new_major_os")
    ).agg(F.count(F.lit(1)).alias("switches"))


def top_destinations_per_old_model(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For each old model (vendor, name) per market, the new models adopted most
    often; rank = 1 + models with strictly more switches, ties kept, rank <= k."""
    df = switches(spark, root).where(
        _old("device_vendor").isNotNull() & _old("device_name").isNotNull()
        & _new("device_vendor").isNotNull() & _new("device_name").isNotNull()
    )
    pairs = df.groupBy(
        "market",
        _old("device_vendor").alias("old_vendor"),
        _old("device_name").alias("old_name"),
        _new("device_vendor").alias("new_vendor"),
        _new("device_name").alias("new_name"),
    ).agg(F.count(F.lit(1)).alias("switches"))
    w = Window.partitionBy("market", "old_vendor", "old_name").orderBy(F.col("switches").desc())
    return pairs.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= k)


def top_adopted_models(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most adopted new models per market and month, ties at the cut kept."""
    df = switches(spark, root).where(_new("device_vendor").isNotNull() & _new("device_name").isNotNull())
    models = df.groupBy(
        "market", "period", _new("device_vendor").alias("new_vendor"), _new("device_name").alias("new_name")
    ).agg(F.count(F.lit(1)).alias("adoptions"))
    w = Window.partitionBy("market", "period").orderBy(F.col("adoptions").desc())
    return models.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= k)


def monthly_switch_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per market and month: rows, distinct IDs per side, null and placeholder old
    IDs, and rows that exactly repeat another row."""
    df = switches(spark, root)
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("c"))
    c = F.col("c")
    return distinct_rows.groupBy("market", "period").agg(
        F.sum(c).cast("bigint").alias("rows"),
        F.countDistinct("old_ifa").alias("distinct_old"),
        F.countDistinct("new_ifa").alias("distinct_new"),
        F.sum(F.when(F.col("old_ifa").isNull(), c).otherwise(0)).cast("bigint").alias("null_old"),
        F.sum(F.when(F.col("old_ifa") == ZERO_ID, c).otherwise(0)).cast("bigint").alias("zero_old"),
        F.sum(c - 1).cast("bigint").alias("repeated_rows"),
    )


def price_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Average price left and paid per market and vendor pair, where both prices are
    known, with the mean change."""
    df = switches(spark, root).where(_old("price").isNotNull() & _new("price").isNotNull())
    return (
        df.groupBy("market", _old("device_vendor").alias("old_vendor"), _new("device_vendor").alias("new_vendor"))
        .agg(
            F.count(F.lit(1)).alias("switches"),
            F.avg(_old("price")).alias("avg_old_price"),
            F.avg(_new("price")).alias("avg_new_price"),
        )
        .withColumn("avg_change", F.col("avg_new_price") - F.col("avg_old_price"))
    )


def device_age_at_switch(spark: SparkSession, root: str) -> DataFrame:
    """Switches by market, old platform and the abandoned device's age in years
    (switch year minus cleaned release year, when that is four digits)."""
    cleaned = clean_release_year(_old("device_year_of_release"))
    age = F.when(
        cleaned.rlike("^[0-9]{4}$"),
        F.substring("period", 1, 4).cast("int") - cleaned.cast("int"),
    )
    return switches(spark, root).groupBy(
        "market", _old("platform").alias("old_platform"), age.alias("age_years")
    ).agg(F.count(F.lit(1)).alias("switches"))


def reswitch_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of switches whose adopted device is itself replaced in a later month of
    the same market."""
    df = switches(spark, root)
    latest_as_old = (
        df.where(F.col("old_ifa").isNotNull())
        .groupBy("market", F.col("old_ifa").alias("new_ifa"))
        .agg(F.max("period").alias("last_old_period"))
    )
    adopted = df.groupBy("market", "period", "new_ifa").agg(F.count(F.lit(1)).alias("n"))
    joined = adopted.join(latest_as_old, ["market", "new_ifa"], "left")
    again = F.when(F.col("new_ifa").isNotNull() & (F.col("last_old_period") > F.col("period")), F.col("n")).otherwise(0)
    return (
        joined.groupBy("market", "period")
        .agg(F.sum("n").cast("bigint").alias("switches"), F.sum(again).cast("bigint").alias("reswitched"))
        .withColumn("rate", F.col("reswitched") / F.col("switches"))
    )


def switch_id_links(spark: SparkSession, root: str, policy: SkewPolicy = DEFAULT_SKEW) -> DataFrame:
    """Pairs of switches in one market where the first one's new device is the
    second one's old device, no earlier in time; distinct value tuples."""
    df = switches(spark, root)
    first = (
        df.where(F.col("new_ifa").isNotNull())
        .select("market", F.col("old_ifa").alias("first_old_ifa"), F.col("new_ifa").alias("link_ifa"), F.col("period").alias("first_period"))
        .distinct()
    )
    second = (
        df.where(F.col("old_ifa").isNotNull())
        .select("market", F.col("old_ifa").alias("link_ifa"), F.col("new_ifa").alias("second_new_ifa"), F.col("period").alias("second_period"))
        .distinct()
    )
    keys = ["market", "link_ifa"]
    links = salted_join(first, second, keys, "inner", policy=policy, multiplies=True).where(F.col("first_period") <= F.col("second_period"))
    return links.select("market", "first_old_ifa", "link_ifa", "second_new_ifa", "first_period", "second_period").distinct()


def release_year_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Every raw release-year text on either side with its cleaned year and count."""
    df = switches(spark, root)
    raw = df.where(F.col("device_old").isNotNull()).select(_old("device_year_of_release").alias("raw_year")).unionAll(
        df.where(F.col("device_new").isNotNull()).select(_new("device_year_of_release").alias("raw_year"))
    )
    return raw.groupBy("raw_year").agg(F.count(F.lit(1)).alias("occurrences")).select(
        "raw_year", clean_release_year("raw_year").alias("year_of_mfg"), "occurrences"
    )


CATALOGUE_FIELDS = [f for f in DEVICE_FIELDS if f not in ("device_year_of_release", "price", "pricegrade")]


def device_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """A device dimension from both sides of the feed: each distinct device
    (vendor, name, manufacturer, model, platform, OS, category), how many structs
    carry it and its price range. model_key is the device's fields as JSON, nulls
    written out, so equal devices share a key and different ones never do."""
    df = switches(spark, root)
    sides = df.where(F.col("device_old").isNotNull()).select(*[_old(f).alias(f) for f in [*CATALOGUE_FIELDS, "price"]]).unionAll(
        df.where(F.col("device_new").isNotNull()).select(*[_new(f).alias(f) for f in [*CATALOGUE_FIELDS, "price"]])
    )
    devices = sides.groupBy(*CATALOGUE_FIELDS).agg(
        F.count(F.lit(1)).alias("sides"), F.min("price").alias("min_price"), F.max("price").alias("max_price")
    )
    key = F.to_json(F.struct(*CATALOGUE_FIELDS), {"ignoreNullFields": "false"})
    return devices.select(key.alias("model_key"), *CATALOGUE_FIELDS, "sides", "min_price", "max_price")
