"""Feeds that name market, month and segment only in their folders."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from handover.plans import feeds
from handover.sources.folders import FOLDER_COLUMNS, read_folders
from handover.sources.layouts import SchemaMismatch

from builder import affluence, telco

KIDS = "parents_with_kids_(0-6)"


def as_folders(spark, root, target):
    """The feeds of `root` as folders without the columns that the path holds."""
    for feed, levels in FOLDER_COLUMNS.items():
        table = spark.read.parquet(f"{root}/{feed}.parquet")
        for values in table.select(*levels).distinct().collect():
            rows = table
            for level, value in zip(levels, values):
                rows = rows.where(F.col(level) == value)
            rows.drop(*levels).write.parquet(f"{target}/{feed}/{'/'.join(values)}/part+1 of 2")
    return {feed: f"{target}/{feed}" for feed in FOLDER_COLUMNS}


def test_a_folder_with_other_files_is_refused(spark, tmp_root):
    spark.range(1).write.parquet(f"{tmp_root}/telco/MY/202101")
    with pytest.raises(SchemaMismatch):
        read_folders(spark, f"{tmp_root}/telco", "telco_profiles")
