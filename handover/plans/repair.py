"""Mending the switch feed instead of discarding its bad rows.

IDs get one spelling, missing facts of a device are taken from other rows that name the same
device, and rows that no longer differ become one. What the feed says of each device name is
reduced to one row per name, the commonest value of every field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from handover.functions.columns import DEVICE_FIELDS
from handover.operators.flatten import NEW_STRUCT, OLD_STRUCT, side_columns
from handover.sources.sinks import write_parquet
from handover.sources.storage import cut_lineage
from handover.sources.tables import SWITCHES, read_feed

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SIDES = {"old_": OLD_STRUCT, "new_": NEW_STRUCT}
FILLED = tuple(f for f in DEVICE_FIELDS if f != "device_name")
FLAT = [*[f"old_{f}" for f in DEVICE_FIELDS], *[f"new_{f}" for f in DEVICE_FIELDS]]


def one_spelling(ifa: Column) -> Column:
    """An ID without spaces at its ends and with A-Z in lower case."""
    return F.translate(F.trim(ifa), CAPITALS, SMALL)


def device_facts(switches: DataFrame) -> DataFrame:
    """device_name and, as `facts`, the value of each other field that rows naming the device
    give most often; ties go to the smallest value, and null where no row gives one."""
    devices = switches.select(F.inline(F.array(OLD_STRUCT, NEW_STRUCT))).where("device_name is not null")

    def entry(field: str) -> Column:
        text, number = (F.lit(None).cast("string"), F.col(field)) if field == "price" else (F.col(field), F.lit(None).cast("float"))
        return F.struct(F.lit(field).alias("field"), text.alias("text"), number.alias("number"))

    each = devices.select("device_name", F.inline(F.array(*map(entry, FILLED)))).where("text is not null or number is not null")
    counted = each.groupBy("device_name", "field", "text", "number").agg(F.count(F.lit(1)).alias("n"))

    def commonest(field: str) -> Column:
        order = F.when(F.col("field") == field, F.struct(-F.col("n"), F.col("text"), F.col("number")))
        return F.min_by("number" if field == "price" else "text", order).alias(field)

    return counted.groupBy("device_name").agg(*map(commonest, FILLED)).select("device_name", F.struct(*FILLED).alias("facts"))


def with_facts(switches: DataFrame) -> DataFrame:
    """Flat switch rows with IDs in one spelling and missing fields filled in, copies kept;
    `filled` counts the fields that were null and now are not."""
    facts = cut_lineage(device_facts(switches), switches.sparkSession, "device-facts")
    flat = switches.select(
        "market", "period", one_spelling(F.col("old_ifa")).alias("old_ifa"), one_spelling(F.col("new_ifa")).alias("new_ifa"),
        *[c for prefix, struct in SIDES.items() for c in side_columns(struct, prefix)], "ingested_at",
    )
    added = F.lit(0)
    for prefix in SIDES:
        flat = flat.join(facts.select(F.col("device_name").alias(f"{prefix}device_name"), F.col("facts").alias(f"{prefix}facts")), f"{prefix}device_name", "left")
        added = added + sum((F.col(prefix + f).isNull() & F.col(f"{prefix}facts.{f}").isNotNull()).cast("int") for f in FILLED)
    filled = flat.withColumn("filled", added)
    return filled.withColumns({p + f: F.coalesce(p + f, f"{p}facts.{f}") for p in SIDES for f in FILLED}).select(
        "market", "period", "old_ifa", "new_ifa", *FLAT, "ingested_at", "filled"
    )


def switch_feed_repaired(spark: SparkSession, root: str) -> DataFrame:
    """The mended switch feed, flat, each row once.

    Values that are there never change; a null struct and fields beside a null device name
    stay null. Repairing the result again changes nothing."""
    return with_facts(read_feed(spark, root, SWITCHES)).drop("filled").distinct()


def write_repaired_feed(spark: SparkSession, root: str, path: str, overwrite: bool = False) -> DataFrame:
    """Write the mended feed in the layout of the switch feed; returns one row with the rows
    read, the fields filled and the rows merged into others."""
    switches = read_feed(spark, root, SWITCHES)
    mended = cut_lineage(with_facts(switches), spark, "mended-switches")

    def device(prefix: str) -> Column:
        known = F.coalesce(*[F.col(prefix + f).cast("string") for f in DEVICE_FIELDS]).isNotNull()
        return F.when(known, F.struct(*[F.col(prefix + f).alias(f) for f in DEVICE_FIELDS]))

    once = mended.drop("filled").distinct()
    layout = {p: device(prefix).alias(p) for prefix, p in SIDES.items()}
    write_parquet(once.select(*[layout.get(c, F.col(c)) for c in switches.columns]), path, overwrite)
    kept = spark.read.parquet(path).count()
    return mended.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("filled"), F.lit(0)).alias("fields_filled")).withColumn(
        "rows_merged", F.col("rows") - F.lit(kept)
    )
