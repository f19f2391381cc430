"""Hand-worked cases of the switch fact table, its totals and the reports beside it.

All IDs, vendors and areas are made up for the tests."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from handover.config import ZERO_ID
from handover.plans import current_devices, drift, home_release, influence, overcount, retention, switch_facts, vendor_model

from builder import affluence, device, home, household, lifestage, switch, telco, write_feeds

JAN, FEB, MAR = "202101", "202102", "202103"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


# --- fact table ------------------------------------------------------------


def test_a_switch_stays_one_row_whatever_its_feeds_hold(spark, tmp_root):
    late = dt.datetime(2021, 5, 1, tzinfo=dt.timezone.utc)
    write_feeds(
        spark, tmp_root,
        switches=[switch("a", "x"), switch("a", "x"), switch("a", "y", FEB), switch(None, "x"), switch("a", "z", "202104")],
        telco=[telco("a", carriers=("c2", None, "c1")), telco("a", carriers=("c3", "c1"), gender="M") | {"updated_at": late},
               telco("a", FEB, carriers=None), telco("a", market="TH")],
        affluence=[affluence("a", cls="low"), affluence("a", cls="high") | {"affluence_score": None},
                   affluence("a", FEB, "mid"), affluence("a", FEB, "high")],
        lifestage=[lifestage("a", segment="single"), lifestage("a", segment="expecting"), lifestage("a", segment="single")],
        home=[home("a", area=("S2", None, "P")), home("a", area=("S1", "D", "P")), home("a", geohash=None)],
    )
    facts = switch_facts.switch_fact_table(spark, tmp_root)
    got = {(r.month, r.old_ifa, r.new_ifa): r for r in facts.collect()}
    assert len(got) == facts.count() == 4
    january = got[(1, "a", "x")]
    assert (january.gender, january.cellular_carriers, january.affluence) == ("M", ["c1", "c2", "c3"], "low")
    assert january.life_stages == ["expecting", "single"]
    assert (january.home_geohash6, january.admin1, january.admin2) == ("w2g09t", "S1", "D")
    february = got[(2, "a", "y")]
    assert (february.gender, february.cellular_carriers, february.affluence, february.life_stages) == ("F", [], "high", [])
    unlisted = got[(None, "a", "z")]
    assert (unlisted.gender, unlisted.cellular_carriers, unlisted.admin1) == (None, [], "S1")
    nobody = got[(1, None, "x")]
    assert (nobody.gender, nobody.cellular_carriers, nobody.life_stages, nobody.admin1) == (None, [], [], None)


def test_thai_life_stages_follow_the_list_two_months_behind(spark, tmp_root):
    write_feeds(spark, tmp_root, switches=[switch("a", "x", FEB, market="TH")],
                lifestage=[lifestage("a", "202012", "kept", "TH"), lifestage("a", FEB, "ignored", "TH")])
    (row,) = switch_facts.switch_fact_table(spark, tmp_root).collect()
    assert (row.month, row.life_stages, row.affluence) == (2, ["kept"], None)


def test_fact_table_of_empty_feeds_is_empty(spark, tmp_root):
    write_feeds(spark, tmp_root)
    assert switch_facts.switch_fact_table(spark, tmp_root).count() == 0
    assert switch_facts.dashboard_totals(spark, tmp_root).count() == 0


# --- totals ----------------------------------------------------------------


@pytest.mark.parametrize("compared", [1, 3, 64])
def test_levels_count_distinct_leavers(spark, compared):
    """Leavers with one, several and many combinations, one null, against brute force."""
    filters = ("f1", "f2", "f3")
    data = [("m", None if i % 11 == 0 else f"id{i * i % 7}", i % 3 or None, f"v{i % 2}", None if i % 5 else i) for i in range(60)]
    df = spark.createDataFrame(data, "market string, who string, f1 int, f2 string, f3 int")
    want: dict = {}
    for market, who, *values in data:
        for size in range(4):
            for subset in combinations(range(3), size):
                key = (market, ",".join(filters[i] for i in subset), *[values[i] if i in subset else None for i in range(3)])
                n, ids = want.setdefault(key, (0, set()))
                want[key] = (n + 1, ids | ({who} - {None}))
    got = switch_facts.count_levels(df, "market", filters, "who", compared)
    assert rows(got) == sorted([(*k, n, len(ids)) for k, (n, ids) in want.items()], key=str)


def test_opted_out_switches_count_without_leavers(spark, tmp_root):
    write_feeds(spark, tmp_root, switches=[switch(ZERO_ID, "x"), switch(ZERO_ID, "y"), switch("a", "x"), switch("a", "y", FEB)])
    totals = switch_facts.dashboard_totals(spark, tmp_root)
    assert {(r.month, r.switches, r.leavers) for r in totals.where("level in ('', 'month')").collect()} == {
        (None, 4, 1), (1, 3, 1), (2, 1, 1)}


# --- retention -------------------------------------------------------------


def history(spark, changes):
    data = [("MY", dt.date.fromisoformat(day), old, new) for day, old, new in changes]
    return spark.createDataFrame(data, "market string, switched_on date, old_ifa string, new_ifa string")


def test_a_device_is_retained_until_its_chain_moves_on(spark):
    log = history(spark, [
        ("2021-01-05", "a", "b"), ("2021-01-05", "a", "b"), ("2021-03-31", "b", "c"),
        ("2021-01-07", "p", "q"), ("2021-01-07", "p", "r"),  # two devices on one day: both stay newest
        ("2021-02-01", ZERO_ID, "q"), ("2021-02-01", None, "q"), ("2021-02-02", "q", "q"),  # none of these counts
        ("2021-04-01", "s", "t"),
    ])
    got = {(r.cohort, r.month): (r.switchers, r.retained) for r in retention.cohort_retention(log).collect()}
    assert got == {(JAN, FEB): (3, 3), (JAN, MAR): (3, 2), (JAN, "202104"): (3, 2), (MAR, "202104"): (1, 1)}


def test_months_are_counted_across_new_year(spark):
    log = history(spark, [("2020-12-31", "a", "b"), ("2021-01-01", "b", "a")])
    assert rows(retention.cohort_retention(log)) == [("MY", "202012", "202101", 1, 0, 0.0)]


def test_a_log_without_usable_rows_has_no_cohorts(spark):
    assert retention.cohort_retention(history(spark, [("2021-01-01", "a", "a")])).count() == 0


# --- devices held now -------------------------------------------------------


def test_attributes_come_from_the_nearest_device_of_the_line(spark, tmp_root):
    """c replaced b, which had replaced a; b was adopted once more later, which is no part of
    c's line. Five changes back and forth end with p in use."""
    log = history(spark, [
        ("2021-01-01", "a", "b"), ("2021-02-01", "b", "c"), ("2021-02-01", "b", "c"), ("2021-03-01", "z", "b"),
        *[(f"2021-0{m}-10", *(("p", "q") if m % 2 else ("q", "p"))) for m in range(1, 7)],
        ("2021-05-05", "k", "m"), ("2021-05-05", "j", "m"), ("2021-05-05", "m", "n"), ("2021-05-06", ZERO_ID, "o"),
    ])
    write_feeds(
        spark, tmp_root,
        telco=[telco("a", gender="F", age="18-24"), telco("b", JAN, gender="M", age=None), telco("b", FEB, gender=None, age=None), telco("c", gender=None, age=None)],
        affluence=[affluence("a", JAN, "low"), affluence("a", FEB, "mid"), affluence("j", cls="high"), affluence("k", cls="low")],
        home=[home("a"), home("c", geohash="w2g0")],
    )
    log.write.parquet(f"{tmp_root}/switch_history.parquet")
    got = {r.ifa: tuple(r)[2:] for r in current_devices.current_device_profiles(spark, tmp_root).collect()}
    day = dt.date.fromisoformat
    assert got == {
        "c": (day("2021-02-01"), 2, "M", "18-24", "mid", "w2g0"),
        "b": (day("2021-03-01"), 1, "M", None, None, None),
        "p": (day("2021-06-10"), 6, None, None, None, None),
        "n": (day("2021-05-05"), 1, None, None, None, None),
    }


# --- home areas ------------------------------------------------------------


def test_small_areas_are_pooled_upwards(spark):
    cells = [("S1", "D1", "c1", 5), ("S1", "D1", "c2", 2), ("S1", "D1", "c3", 1), ("S1", "D2", "c4", 2),
             ("S2", "D3", "c5", 1), ("S3", "D4", "c6", 2), ("S3", "D5", "c7", 1), (None, None, None, 2)]
    df = spark.createDataFrame([("MY", *c) for c in cells] + [("TH", None, None, None, 2)],
                               "market string, admin1 string, admin2 string, home_geohash6 string, leavers long")
    assert rows(home_release.pool_small_areas(df, 3)) == sorted([
        ("MY", "cell", "S1", "D1", "c1", 5), ("MY", "admin2", "S1", "D1", None, 3), ("MY", "admin1", "S3", None, None, 3),
        ("MY", "market", None, None, None, 5)], key=str)


# --- drift -----------------------------------------------------------------


def test_distance_between_months(spark):
    data = [("MY", JAN, "a")] * 3 + [("MY", JAN, None)] + [("MY", FEB, "a")] * 6 + [("MY", FEB, None)] * 2 + [("MY", "202105", "b")]
    counts = drift.value_counts(spark.createDataFrame(data, "market string, period string, c string"), {"c": "c"})
    got = drift.distances(counts, ["market", "column_name"]).select("period", "previous_period", "rows", "previous_rows", "distance")
    assert rows(got) == [(FEB, JAN, 8, 4, 0.0), ("202105", FEB, 1, 8, 1.0)]


# --- household influence ---------------------------------------------------


def test_exposure_needs_another_member_and_an_earlier_month(spark, tmp_root):
    def adopts(member, period, vendor):
        return switch(member, "n", period, new_device=device(vendor=vendor))

    write_feeds(
        spark, tmp_root,
        households=[household(1, ["a", "b", "b", None]), household(2, ["c"]), household(3, None)],
        switches=[adopts("a", JAN, "V"), adopts("a", JAN, "V"), adopts("a", FEB, "V"), adopts("b", FEB, "V"),
                  adopts("a", MAR, "W"), adopts("c", JAN, "V"), adopts("c", FEB, "V"), adopts("d", FEB, "V")],
    )
    got = {r.vendor: tuple(r)[2:] for r in influence.household_vendor_influence(spark, tmp_root).collect()}
    # Exposed to V: b in February, and a in March, after b. Nobody else's W came before anything.
    assert got == {"V": (2, 1, 4, 4, 0.5, 1.0), "W": (0, 0, 6, 1, None, 1 / 6)}


# --- overcount -------------------------------------------------------------


def test_counts_beyond_a_bigint_are_exact(spark, tmp_root):
    write_feeds(
        spark, tmp_root,
        switches=[switch("a", "x", new_device=device(vendor="V"))] * 299 + [switch("a", "x", new_device=device(vendor="W"))],
        lifestage=[lifestage("a")] * 100,
        telco=[telco("a", carriers=("c1", "c2"))] * 10,
    )
    got = {r.new_vendor: r for r in overcount.wide_table_overcount(spark, tmp_root).collect()}
    # 300 old-side rows x 300 pairs x new-side rows x 100 life stages, and per row 10 profiles and all carriers.
    repeated = 300**3 * 100 * 20
    assert int(got["V"].wide_rows) == 300 * 300 * 299 * 100 * 10 * repeated > 2**63
    assert got["W"].switches == 1 and got["W"].overstatement == pytest.approx(1)


# --- next vendor -----------------------------------------------------------


def test_predictions_beat_the_most_common_vendor(spark, sf01):
    facts = vendor_model.leaver_facts(spark, sf01)
    predictions = vendor_model.predict(vendor_model.train(facts), facts)
    quality = vendor_model.share_right(predictions, facts).first()
    assert quality.right > quality.most_common + 0.05
    leavers = facts.where((F.col("month") == 3) & (F.col("old_ifa") != ZERO_ID)).select("market", "old_ifa").distinct()
    assert predictions.count() == leavers.count() == predictions.where("predicted is not null").count()


def test_predictions_ignore_what_was_adopted_in_the_predicted_month(spark, sf01):
    facts = vendor_model.leaver_facts(spark, sf01)
    hidden = facts.withColumn("new_device_vendor", F.when(F.col("month") < 3, F.col("new_device_vendor")))
    model = vendor_model.train(hidden)
    assert rows(vendor_model.predict(model, facts)) == rows(vendor_model.predict(model, hidden))
