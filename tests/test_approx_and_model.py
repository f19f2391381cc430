"""Approximate answers stay within their stated error; the affluence model beats
the majority class on held-out IDs."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from builder import affluence, household, lifestage, switch, telco, write_feeds
from handover.plans import affluence_model, approx


def test_distinct_switchers_within_five_percent(spark, sf01):
    sw = spark.read.parquet(f"{sf01}/device_switches.parquet")
    exact = sw.groupBy("market", "period", F.col("device_new.device_vendor").alias("new_vendor")).agg(
        F.countDistinct("old_ifa").alias("exact")
    )
    est = approx.approx_distinct_switchers(spark, sf01).withColumnsRenamed(
        {"market": "m", "period": "p", "new_vendor": "v"}
    )
    cond = (exact.market == est.m) & (exact.period == est.p) & exact.new_vendor.eqNullSafe(est.v)
    both = exact.join(est, cond, "full_outer")
    for r in both.collect():
        assert r.exact is not None and r.estimate is not None
        assert abs(r.estimate - r.exact) <= 0.05 * r.exact


def test_price_change_quartiles_within_one_percent_of_rank(spark, sf01):
    sw = spark.read.parquet(f"{sf01}/device_switches.parquet").where(
        F.col("device_old.price").isNotNull() & F.col("device_new.price").isNotNull()
    )
    values = {}
    for r in sw.select("market", "period", "device_old.platform", "device_new.platform",
                       (F.col("device_new.price") - F.col("device_old.price")).cast("double").alias("d")).collect():
        values.setdefault(tuple(r[:4]), []).append(r.d)
    rows = approx.approx_price_change_quantiles(spark, sf01).collect()
    assert len(rows) == len(values)
    for r in rows:
        xs = sorted(values[(r.market, r.period, r.old_platform, r.new_platform)])
        assert r.n == len(xs)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            below, upto = sum(x < v for x in xs), sum(x <= v for x in xs)
            assert below - 0.01 * len(xs) <= q * len(xs) <= upto + 0.01 * len(xs)


def test_carrier_reach_within_five_percent(spark, sf01):
    telco = spark.read.parquet(f"{sf01}/telco_profiles.parquet")
    sw = spark.read.parquet(f"{sf01}/device_switches.parquet")
    ids = sw.select("market", F.col("old_ifa").alias("ifa")).distinct()
    exact = (
        telco.select("market", "ifa", F.explode("cellular_carriers").alias("carrier"))
        .where(F.col("carrier").isNotNull())
        .join(ids, ["market", "ifa"], "left_semi")
        .groupBy("market", "carrier").agg(F.countDistinct("ifa").alias("exact"))
    )
    both = exact.join(approx.approx_carrier_reach(spark, sf01), ["market", "carrier"], "full_outer").collect()
    assert both
    for r in both:
        assert abs(r.estimate - r.exact) <= 0.05 * r.exact


def test_training_rows_are_joined_once(spark, sf01):
    _, held_out = affluence_model.train_affluence_model(spark, sf01)
    assert all("affluence-training" in path for path in held_out.inputFiles())


def test_device_features_are_moved_once_before_training(spark, tmp_root, capsys):
    root = write_feeds(
        spark, tmp_root,
        switches=[switch("a", "b"), switch("a", "c"), switch("t", "u", market="TH")],
        telco=[telco("a"), telco("p", carriers=("c1", "c2"))],
        lifestage=[lifestage(i, segment=s) for i, s in (("a", "single"), ("a", "student"), ("p", "single"), ("x", "single"))],
        households=[household(1, ["a", "x"], size=3), household(2, ["a"], size=4)],
        affluence=[affluence("a"), affluence("a", cls="low"), affluence("p"), affluence("x", cls="high"), affluence("a", "202102")],
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = affluence_model.labelled_features(spark, root)
        rows.explain("formatted")
        found = rows.select("period", "ifa", "label", "switch_rows", "carriers", "segments", "household_size").collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert {tuple(r) for r in found} == {
        ("202101", "a", "mid", 2, 1, 2, 4), ("202101", "a", "low", 2, 1, 2, 4), ("202101", "p", "mid", -1, 2, 1, -1),
        ("202101", "x", "high", -1, -1, -1, -1), ("202102", "a", "mid", -1, -1, -1, -1),
    }
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert moved and not any("old_price#" in columns for columns in moved)


def test_affluence_model_beats_majority_class(spark, sf01):
    (q,) = affluence_model.affluence_model_quality(spark, sf01).collect()
    assert q.accuracy >= q.majority_share + 0.05


def test_predictions_cover_every_unscored_switcher(spark, sf01):
    pred = affluence_model.affluence_model_for_unscored(spark, sf01)
    sw = spark.read.parquet(f"{sf01}/device_switches.parquet").where(F.col("old_ifa").isNotNull())
    labelled = spark.read.parquet(f"{sf01}/affluence_scores.parquet").where(F.col("final_affluence").isNotNull())
    want = (
        sw.select("market", "period", F.col("old_ifa").alias("ifa")).distinct()
        .join(labelled.select("period", "ifa"), ["period", "ifa"], "left_anti")
        .select("market", "period", "ifa")
    )
    got = pred.select("market", "period", "ifa")
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
    assert {r[0] for r in pred.select("predicted").distinct().collect()} <= set(affluence_model.CLASSES)
