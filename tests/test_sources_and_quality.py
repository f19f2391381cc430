"""Sources, sinks and quality gates."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from handover.plans import flows
from handover.sources.layouts import EXPECTED_LAYOUTS
from handover.sources.tables import read_feed, scan_glob

from builder import device, switch, write_feeds

GOOD = "0123abcd-0000-4000-8000-00000000abcd"
ZERO = "00000000-0000-0000-0000-000000000000"


def test_glob_scan_keeps_file_paths(spark, tmp_root):
    for seg in ("single", "parents_with_kids_(0-6)"):
        spark.createDataFrame([(GOOD,)], "ifa string").write.parquet(f"{tmp_root}/MY/{seg}/202101")
    df = scan_glob(spark, f"{tmp_root}/MY/*/202101", with_path=True)
    paths = sorted(r.source_file for r in df.collect())
    assert len(paths) == 2 and any("parents_with_kids_(0-6)" in p for p in paths)


def test_feed_filters_are_pushed_to_the_scan(spark, sf01):
    df = read_feed(spark, sf01, "telco_profiles", {"MY": ["202101"]})
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "EqualTo(market,MY)" in plan


def retyped(spark, source, target, table, column, dtype):
    """A copy of the feeds in which one column of one table has another type."""
    for name in EXPECTED_LAYOUTS:
        df = spark.read.parquet(f"{source}/{name}.parquet")
        if name == table:
            df = df.withColumn(column, F.col(column).cast(dtype))
        df.write.parquet(f"{target}/{name}.parquet")
    return target


def test_device_catalogue_keys_are_injective(spark, tmp_root):
    write_feeds(spark, tmp_root, switches=[
        switch(GOOD, GOOD, old_device=device(vendor="A", name=None), new_device=device(vendor="A", name="")),
        switch(GOOD, GOOD, old_device=device(vendor="A", name=None, price=5.0), new_device=device(vendor=None, name="A")),
    ])
    rows = flows.device_catalogue(spark, tmp_root).collect()
    keys = [r.model_key for r in rows]
    assert len(keys) == len(set(keys)) == 3
    by_name = {(r.device_vendor, r.device_name): r for r in rows}
    assert by_name[("A", None)].sides == 2 and by_name[("A", None)].min_price == 5.0
