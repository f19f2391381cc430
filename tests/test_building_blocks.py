"""Small building blocks used by the jobs."""

from __future__ import annotations

from handover.functions.columns import id_class, month_position, month_position_by_market
from handover.operators.flatten import expand_struct, id_pairs, prefix_columns
from handover.operators.households import enrich_household_geo, explode_household_members
from handover.sources.tables import scan_snapshot, tag_month, tag_period

from builder import area, device, household, switch, write_feeds

A = "0123abcd-0000-4000-8000-00000000abcd"
B = "4567abcd-0000-4000-8000-00000000abcd"


def test_expand_and_prefix_a_device_struct(spark, tmp_root):
    write_feeds(spark, tmp_root, switches=[switch(A, B, old_device=device(vendor="P", price=3.5))])
    sw = spark.read.parquet(f"{tmp_root}/device_switches.parquet")
    old = prefix_columns(expand_struct(sw, "device_old", ["old_ifa"]), "old_", skip=["old_ifa"])
    assert old.columns[0] == "old_device_vendor" and old.columns[-1] == "old_ifa"
    (row,) = old.collect()
    assert row.old_device_vendor == "P" and row.old_price == 3.5
    assert id_pairs(sw).columns == ["market", "old_ifa", "new_ifa"]


def test_snapshot_and_month_tags(spark, tmp_root):
    write_feeds(spark, tmp_root, switches=[switch(A, B, "202101"), switch(A, B, "202102"), switch(A, B, "202101", market="TH")])
    snap = scan_snapshot(spark, tmp_root, "device_switches", "MY", "202102")
    assert [(r.market, r.period) for r in snap.collect()] == [("MY", "202102")]
    assert [r.month for r in tag_period(snap, 2).collect()] == [2]
    sw = spark.read.parquet(f"{tmp_root}/device_switches.parquet")
    months = sorted(r.month for r in tag_month(sw, ["202101", "202102"]).collect())
    assert months == [1, 1, 2]
    per_market = sw.select(month_position_by_market("market", "period", {"MY": ["202102"], "TH": ["202012", "202101"]}).alias("m"))
    assert sorted((r.m for r in per_market.collect()), key=lambda x: (x is None, x)) == [1, 2, None]
    assert [r[0] for r in sw.select(month_position("period", ["202103"])).collect()] == [None, None, None]


def test_id_classes(spark):
    ids = [None, "00000000-0000-0000-0000-000000000000", A + " ", A.upper(), "abc", A]
    df = spark.createDataFrame([(i,) for i in ids], "v string")
    assert [r[0] for r in df.select(id_class("v")).collect()] == ["null", "zero", "padded", "upper", "malformed", "ok"]


def test_household_geo_join_by_cell_or_other_key(spark, tmp_root):
    write_feeds(spark, tmp_root, households=[household(1, [A, B], geohash="w2g09tabc"), household(2, [A], geohash=None)],
                areas=[area("w2g09t")])
    members = explode_household_members(spark.read.parquet(f"{tmp_root}/households.parquet"))
    lookup = spark.read.parquet(f"{tmp_root}/geohash_areas.parquet")
    by_cell = {(r.household_id, r.ifa): r.admin1 for r in enrich_household_geo(members, lookup).collect()}
    assert by_cell == {(1, A): "A1", (1, B): "A1", (2, A): None}
    by_market = enrich_household_geo(members, lookup.select("market", "geo_area"), key="market").collect()
    assert len(by_market) == 3 and all(r.geo_area == "A2 district" for r in by_market)
