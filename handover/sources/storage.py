"""Shared working folders for checkpoints, stream state and lineage cuts.

Jobs that must survive executor loss keep their state under the cluster's
checkpoint folder (`spark.checkpoint.dir`), which on a cluster is shared storage.
The setting is read from the session. Where it is unset, a local run uses a folder under
the SQL warehouse directory, and a run on a cluster is refused.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_handover_checkpoints"
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root (not created yet)."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, spark: SparkSession, name: str = "stage") -> DataFrame:
    """Write `df` once as Parquet in a fresh folder on shared storage and return a
    frame that reads it back, so that a lost executor recomputes nothing before it."""
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
