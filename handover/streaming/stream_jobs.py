"""Structured Streaming versions of the jobs.

The switch feed is read as a stream of Parquet files (a landing folder, or the
stored table through a glob); the other feeds are static. Results are written with
foreachBatch into a table partitioned by the micro-batch id with dynamic partition
overwrite, so a micro-batch that is re-run after a failure replaces its own output
instead of adding to it. With the checkpoint, a restarted query resumes after the
last committed batch: no output row is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from handover.config import MARKETS
from handover.plans.wide_table import ALL_MARKETS_COLUMNS, JobFeeds, aligned_wide_table, touched_months
from handover.sources.storage import fresh_dir
from handover.sources.tables import SWITCHES, table_path

BATCH = "batch_id"


def table_glob(root: str, name: str) -> str:
    """A glob matching a stored table, usable as a file-stream source path."""
    path = table_path(root, name)
    return path[:-1] + f"[{path[-1]}]"


def read_switch_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Switch rows as a stream of Parquet files, oldest file first; the schema is
    taken from the files present now."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def start_wide_table_stream(
    spark: SparkSession,
    root: str,
    source: str,
    out: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Enrich every micro-batch of switch rows with the static feeds under `root`
    into the all-markets wide table at `out`."""

    def enrich(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        # At most one row per market and period of the feed.
        months = touched_months(batch.select("market", "period").distinct().collect())
        feeds = JobFeeds(batch.sparkSession, root, MARKETS, batch).for_batch(batch, months)
        wide = aligned_wide_table(batch.sparkSession, root, MARKETS, feeds=feeds)
        _write_batch(wide, out, batch_id)
        batch.unpersist()

    writer = (
        read_switch_stream(spark, source, files_per_trigger)
        .writeStream.foreachBatch(enrich)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_stream_table(spark: SparkSession, out: str) -> DataFrame:
    """The rows a stream has appended so far."""
    return spark.read.parquet(out).select(*ALL_MARKETS_COLUMNS)


def switches_stream_to_wide_table(spark: SparkSession, root: str) -> DataFrame:
    """Build the all-markets wide table from the switch feed read as a stream, until
    the feed present now is consumed, and return the table written."""
    job = fresh_dir(spark, "switch-stream")
    query = start_wide_table_stream(spark, root, table_glob(root, SWITCHES), f"{job}/table", f"{job}/checkpoint")
    query.awaitTermination()
    return read_stream_table(spark, f"{job}/table")


FLOW_KEYS = ("market", "period", "old_vendor", "new_vendor")


def start_vendor_flow_counts(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Running switch counts per market, period and vendor pair.

    The counts are kept in the query's state store (recovered from the checkpoint on
    restart), and each micro-batch writes the complete count table as a new version.
    No watermark drops rows, so switches landing months late still count; the state
    is one row per market, period and vendor pair, bounded by the device catalogue
    rather than by the number of switches.
    """
    stream = read_switch_stream(spark, source, files_per_trigger)
    counts = stream.groupBy(
        "market",
        "period",
        F.col("device_old.device_vendor").alias("old_vendor"),
        F.col("device_new.device_vendor").alias("new_vendor"),
    ).agg(F.count(F.lit(1)).alias("switches"))
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(lambda batch, batch_id: _write_batch(batch, out, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_latest_counts(spark: SparkSession, out: str) -> DataFrame:
    """The newest complete version of the running counts."""
    versions = spark.read.parquet(out)
    latest = versions.agg(F.max(BATCH).alias(BATCH))
    return versions.join(latest, [BATCH]).select(*FLOW_KEYS, "switches")


def vendor_flow_stream_counts(spark: SparkSession, root: str) -> DataFrame:
    """Vendor-to-vendor switch counts kept by a streaming query over the switch
    feed; returns the counts once the feed present now is consumed."""
    job = fresh_dir(spark, "vendor-flow-stream")
    query = start_vendor_flow_counts(spark, table_glob(root, SWITCHES), f"{job}/counts", f"{job}/checkpoint")
    query.awaitTermination()
    return read_latest_counts(spark, f"{job}/counts")
