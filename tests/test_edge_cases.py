"""Hand-written cases for the row-multiplication, null, cleaning and I/O rules."""

from __future__ import annotations

import pytest
from handover.functions.columns import clean_release_year, geohash_prefix
from handover.plans import feeds
from handover.sources.tables import union_periods

from builder import affluence, household, write_feeds

A, B, X, Y = ("a" * 8 + "-aaaa-aaaa-aaaa-" + "a" * 12, "b" * 8 + "-bbbb-bbbb-bbbb-" + "b" * 12,
              "c" * 8 + "-cccc-cccc-cccc-" + "c" * 12, "d" * 8 + "-dddd-dddd-dddd-" + "d" * 12)


def test_release_year_cleaning(spark):
    df = spark.createDataFrame([("2019",), ("2019_june",), ("2020_Q3",), ("2020_q3",), ("unknown",), (None,), (" 2018",),
                                ("2018-Sept",)], "y string")
    got = [r[0] for r in df.select(clean_release_year("y")).collect()]
    assert got == ["2019", "2019", "2020Q3", "20203", "", None, " 2018", "2018-S"]


def test_geohash_prefix(spark):
    df = spark.createDataFrame([("abcdefghi",), ("abc",), ("",), (None,)], "g string")
    assert [r[0] for r in df.select(geohash_prefix("g")).collect()] == ["abcdef", "abc", "", None]


def test_union_by_name_survives_column_order_drift(spark):
    m1 = spark.createDataFrame([("A", "X")], "old_ifa string, new_ifa string")
    m2 = spark.createDataFrame([("Y", "B")], "new_ifa string, old_ifa string")
    assert sorted(map(tuple, union_periods([m1, m2]).collect())) == [("A", "X"), ("B", "Y")]
    assert sorted(map(tuple, m1.union(m2).collect())) == [("A", "X"), ("Y", "B")]


def test_awkward_names_survive_a_parquet_round_trip(spark, tmp_root):
    df = spark.createDataFrame([("parents_with_kids_(0-6)", "x")], "segment string, `home_sub-district` string")
    path = f"{tmp_root}/seg"
    df.write.partitionBy("segment").parquet(path)
    back = spark.read.parquet(path).collect()
    assert back[0]["segment"] == "parents_with_kids_(0-6)" and back[0]["home_sub-district"] == "x"


def test_households_without_members_give_no_rows(spark, tmp_root):
    write_feeds(spark, tmp_root, households=[household(1, None), household(2, []), household(3, [A, None, A])])
    rows = feeds.household_members_geo(spark, tmp_root).collect()
    assert sorted((r.household_id, r.ifa) for r in rows if r.ifa) == [(3, A), (3, A)]
    assert len(rows) == 3


def test_union_by_name_matches_struct_fields_too(spark):
    m1 = spark.createDataFrame([("A", ("V", 1.0))], "old_ifa string, device_old struct<device_vendor:string, price:double>")
    m2 = spark.createDataFrame([("B", (2.0, "W"))], "old_ifa string, device_old struct<price:double, device_vendor:string>")
    rows = union_periods([m1, m2]).select("old_ifa", "device_old.device_vendor", "device_old.price").collect()
    assert sorted(map(tuple, rows)) == [("A", "V", 1.0), ("B", "W", 2.0)]
