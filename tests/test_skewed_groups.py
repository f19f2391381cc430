"""Hot keys, components, month selection and counts beyond a bigint, on made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builder import  switch, write_feeds
from handover.config import  SkewPolicy
from handover.operators import components
from handover.operators.components import component_sizes, connected_components, pack_text, unpack_text
from handover.operators.enrich import LARGEST_COUNT, saturating_product
from handover.operators.skew import ROW_HASH, SALT, hot_keys, key_counts, replicate, row_hash, salted_join, spread
from handover.plans import chains

FINE = SkewPolicy(slices=8)


def test_every_hot_key_is_split_and_equal_projections_spread(spark):
    rows = spark.range(4000).select(F.when(F.col("id") % 2 == 0, "a").when(F.col("id") % 4 == 1, "b").otherwise(F.col("id").cast("string")).alias("k"), "id")
    left = rows.withColumn(ROW_HASH, row_hash(rows)).select("k", ROW_HASH)
    hot = hot_keys(key_counts(left, ["k"]), ["k"], FINE)
    salts = {r.k: r.n for r in spread(left, ["k"], hot).groupBy("k").agg(F.countDistinct(SALT).alias("n")).collect()}
    assert {k for k, n in salts.items() if n > 1} == {"a", "b"} and hot.count == 2


def test_copies_never_outnumber_input_and_output(spark):
    left = spark.createDataFrame([("a", 1)], "k string, v int")
    right = spark.range(1000).select(F.lit("a").alias("k"), "id")
    hot = hot_keys(key_counts(left, ["k"]), ["k"], FINE)
    assert replicate(right, ["k"], hot).count() <= 2000
    assert salted_join(left, right, ["k"], "inner", policy=FINE).count() == 1000


def test_components_of_a_star_a_path_and_a_loop(spark):
    edges = [(0, i) for i in range(1, 300)] + [(i, i + 1) for i in range(1000, 1050)] + [(5000, 5000), (7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert found == {i: 0 for i in range(300)} | {i: 1000 for i in range(1000, 1051)} | {5000: 5000}


def test_rounds_move_numbers_instead_of_names(spark, monkeypatch):
    stored = {}
    real = components.cut_lineage
    monkeypatch.setattr(components, "cut_lineage", lambda df, spark, name: stored.setdefault(name, df) and real(df, spark, name))
    edges = [("x", "b", "a"), ("x", "b", "c"), ("y", "c", "d"), ("y", "e", "e"), ("y", "e", None)]
    found = connected_components(spark.createDataFrame(edges, "g string, u string, v string"), ["g"])
    assert {tuple(r) for r in found.collect()} == {("x", n, "a") for n in "abc"} | {("y", "c", "c"), ("y", "d", "c"), ("y", "e", "e")}
    assert [t for _, t in stored["component-round"].dtypes] == ["bigint", "bigint"]


def test_packed_texts_are_short_and_come_back(spark):
    uuid = "0a1b2c3d-0000-4fff-8abc-0123456789ef"
    texts = [uuid, uuid.upper(), uuid + "\n", uuid.replace("-", ""), " " + uuid, "", "a", "é", "0123456789abcde", "0123456789abcdef"]
    packed = spark.createDataFrame([(t,) for t in texts], "t string").select("t", pack_text(F.col("t")).alias("p"))
    rows = packed.select("t", "p", unpack_text(F.col("p")).alias("back")).collect()
    assert [r.back for r in rows] == texts and len({bytes(r.p) for r in rows}) == len(texts)
    assert len(rows[0].p) == 17


def test_pairs_are_left_out_of_the_rounds_and_ids_travel_packed(spark, monkeypatch):
    stored = {}
    real = components.cut_lineage
    monkeypatch.setattr(components, "cut_lineage", lambda df, spark, name: stored.setdefault(name, real(df, spark, name)))
    a, b, c, d, e = (f"{i}0000000-0000-4000-8000-00000000000{i}" for i in range(1, 6))
    edges = spark.createDataFrame([(b, a), (a, b), (c, d), (d, "z"), (e, e), ("y", "x"), ("x", "x")], "u string, v string")
    found = {tuple(r) for r in connected_components(edges).collect()}
    assert found == {(a, a), (b, a), (c, c), (d, c), ("z", c), (e, e), ("x", "x"), ("y", "x")}
    assert dict(stored["component-edges"].dtypes)["u"] == "binary"
    assert stored["component-links"].where("pair").count() == 1 and stored["component-round"].count() == 3
    monkeypatch.undo()
    assert sorted(r.nodes for r in component_sizes(edges).collect()) == [1, 2, 2, 3]


def test_switches_naming_one_device_twice_stay_in_the_chains(spark, tmp_root):
    root = write_feeds(spark, tmp_root, switches=[switch("s", "s"), switch("a", "b"), switch("b", "b"), switch("b", "c")])
    got = {tuple(r)[1:] for r in chains.switch_chain_lineage(spark, root).collect()}
    assert got == {("s", "s", 1, 1), ("a", "a", 3, 3), ("b", "a", 3, 3), ("c", "a", 3, 3)}


def test_products_beyond_a_bigint_are_capped(spark):
    rows = spark.createDataFrame([(60000, 60000), (3_600_000_000, 7_200_000_000)], "a long, b long")
    found = [r[0] for r in rows.select(saturating_product(F.col("a"), F.col("b"))).collect()]
    assert found == [3_600_000_000, LARGEST_COUNT]


def test_chain_links_are_counted_by_id_before_they_are_joined(spark, tmp_root, capsys):
    pairs = [("a", "b"), ("b", "a"), ("a", "b"), ("b", "c"), ("a", "c"), ("d", "d")]
    root = write_feeds(spark, tmp_root, switches=[switch(old, new) for old, new in pairs])
    found = chains.switch_chain_lineage(spark, root)
    found.explain()
    assert capsys.readouterr().out.count("Join") <= 4
    assert {(r.ifa, r.chain_id, r.chain_ids, r.chain_edges) for r in found.collect()} == {
        ("a", "a", 3, 3), ("b", "a", 3, 3), ("c", "a", 3, 3), ("d", "d", 1, 1)
    }
