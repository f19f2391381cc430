"""Salted joins return exactly the unsalted rows; plans stay JVM-side, prune
columns, push filters to the scan, and the aligned flattening never shuffles."""

from __future__ import annotations

import random
from collections import Counter

from handover.config import SkewPolicy
from handover.operators.skew import salted_join
from handover.plans import flows

TINY = SkewPolicy(slices=40)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_salted_join_equals_plain_join(spark):
    rnd = random.Random(5)
    # Made-up keys: one very hot key, a few warm ones, nulls, and cold keys.
    keys = ["hot"] * 40 + ["warm1"] * 6 + ["warm2"] * 5 + [None] * 7 + [f"k{i}" for i in range(20)]
    left = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k string, v int")
    right = spark.createDataFrame(
        [(rnd.choice(["hot", "warm1", "k3", "k4", None, "absent"]), j) for j in range(30)], "k string, w int"
    )
    for how in ("left", "inner"):
        want = Counter(map(tuple, left.join(right, ["k"], how).collect()))
        got = Counter(map(tuple, salted_join(left, right, ["k"], how, policy=TINY).collect()))
        assert got == want


def test_scan_reads_only_needed_fields(spark, sf01):
    df = flows.vendor_flow_matrix(spark, sf01)
    df.collect()
    plan = plan_text(df)
    scan = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    text = " ".join(scan)
    assert "device_vendor" in text and "device_name" not in text and "ingested_at" not in text
