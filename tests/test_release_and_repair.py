"""Releasing months to the dashboard and mending the switch feed, on made-up feeds."""

from __future__ import annotations

import pytest

from handover.plans import release, repair
from handover.sources.tables import SWITCHES, table_path

from builder import affluence, device, lifestage, schema, switch, telco, write_feeds

MONTHS = ("202101", "202102", "202103")


def complete_feeds(ids: str = "ab") -> dict[str, list[dict]]:
    """Malaysian feeds with every part of every month; Thailand has none."""
    return {
        "switches": [switch(i, f"x{i}", p) for p in MONTHS for i in ids],
        "telco": [telco(i, p) for p in MONTHS for i in ids],
        "affluence": [affluence(i, p) for p in MONTHS for i in ids],
        "lifestage": [lifestage(i, p, segment) for p in MONTHS for i in ids for segment in release.LIFE_STAGE_LISTS],
    }


def reports(df) -> dict:
    return {(r.market, r.month): (r.released, r.reasons, r.switches) for r in df.collect()}


def test_months_are_held_back_for_missing_and_drifting_feeds(spark, tmp_root):
    feeds = complete_feeds()
    feeds["lifestage"] = [r for r in feeds["lifestage"] if (r["period"], r["segment"]) != ("202103", "single")]
    feeds["telco"] = [r | ({"gender": "M"} if r["period"] == "202102" else {}) for r in feeds["telco"]]
    feeds["switches"].append(feeds["switches"][0])  # an exact copy counts once
    write_feeds(spark, tmp_root, **feeds)
    got = reports(release.dashboard_month_release(spark, tmp_root))
    assert got["MY", 1] == (True, [], 2)
    assert got["MY", 2] == (False, ["drift:telco_profiles.gender"], 2)
    assert got["MY", 3] == (False, ["drift:lifestage_members.segment", "drift:telco_profiles.gender", "missing:single"], 2)
    lists = sorted(f"missing:{name}" for name in (*release.LIFE_STAGE_LISTS, "device_switches", "telco_profiles"))
    assert [got["TH", m] for m in (1, 2, 3)] == [(False, lists, 0)] * 3
    assert reports(release.month_reports(spark, tmp_root, limit=1.0))["MY", 2] == (True, [], 2)


def test_published_months_are_replaced_whole_or_left(spark, tmp_root):
    path = f"{tmp_root}/published"
    with pytest.raises(FileNotFoundError):
        release.read_published(spark, path)
    write_feeds(spark, f"{tmp_root}/first", **complete_feeds())
    release.publish_released_months(spark, f"{tmp_root}/first", path)
    later = complete_feeds("abc")
    later["affluence"] = [r for r in later["affluence"] if r["period"] != "202102"]
    write_feeds(spark, f"{tmp_root}/later", **later)
    held = reports(release.publish_released_months(spark, f"{tmp_root}/later", path))
    assert held["MY", 2][:2] == (False, ["missing:affluence_scores"])
    published = release.read_published(spark, path)
    assert {r.month: r["count"] for r in published.groupBy("month").count().collect()} == {1: 3, 2: 2, 3: 3}


def test_missing_facts_come_from_rows_with_the_same_device(spark, tmp_root):
    blank = dict.fromkeys(device())
    known, rare = device(vendor="V", price=90.0), device(vendor="A", price=80.0)
    gap = blank | {"device_name": "V One"}
    rows = [
        switch(" AB ", "x", old_device=gap, new_device=known), switch("ab", "X", old_device=gap, new_device=known),
        switch("c", "y", old_device=known, new_device=rare), switch("d", "y", old_device=blank, new_device=blank | {"device_name": "unheard of"}),
    ]
    rows.append(rows[2] | {"device_old": None, "old_ifa": "e"})
    write_feeds(spark, tmp_root, switches=rows)
    got = {r.old_ifa: r for r in repair.switch_feed_repaired(spark, tmp_root).collect()}
    assert len(got) == 4 == repair.switch_feed_repaired(spark, tmp_root).count()
    assert (got["ab"].old_device_vendor, got["ab"].old_price, got["ab"].new_ifa) == ("V", 90.0, "x")
    assert (got["c"].new_device_vendor, got["c"].new_price) == ("A", 80.0)
    assert got["d"].old_platform is None and got["d"].new_platform is None and got["e"].old_device_name is None

    # The written feed has the layout that jobs read, and mending it again changes nothing.
    again = f"{tmp_root}/again"
    report = repair.write_repaired_feed(spark, tmp_root, table_path(again, SWITCHES))
    assert tuple(report.first()) == (5, 18, 1)
    assert [(f.name, f.dataType.simpleString()) for f in spark.read.parquet(table_path(again, SWITCHES)).schema] == [
        (f.name, f.dataType.simpleString()) for f in schema(SWITCHES)]
    assert set(repair.switch_feed_repaired(spark, again).collect()) == set(got.values())
