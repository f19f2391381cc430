"""Connected components of a graph given as a table of edges.

The alternating large-star / small-star rounds of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014), converge in O(log^2 n) rounds on any
graph, however long its chains. After convergence every node hangs on the smallest
node of its component, so that node's group may hold a large share of all edges; the
joins therefore split hot nodes. Every round is written to shared storage, so a lost
executor costs one round.

Every round shuffles all edges several times. Nodes that are texts, or that belong to
separate graphs, are therefore numbered first: the rounds then move two integers an edge,
and the names are looked up again at the end. Two nodes that are linked to each other only
are a component as they stand and take no part in the rounds. While texts are still moved,
those in the form of a UUID, as advertising IDs are, travel as their 16 bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from handover.operators.skew import WEIGHT, salted_join
from handover.sources.storage import cut_lineage

UUID = r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"


def pack_text(text: Column) -> Column:
    """Bytes that stand for a text: 1 and the 16 bytes of a lower-case UUID, or 0 and any
    other text as it is."""
    packed = F.unhex(F.concat(F.lit("01"), F.translate(text, "-", "")))
    return F.when(text.rlike(UUID), packed).otherwise(F.concat(F.unhex(F.lit("00")), text.cast("binary")))


def unpack_text(packed: Column) -> Column:
    """The text that `pack_text` was given."""
    rest = F.substring(packed, 2, 2**31 - 1)
    uuid = F.regexp_replace(F.lower(F.hex(rest)), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    return F.when(F.substring(packed, 1, 1) == F.unhex(F.lit("01")), uuid).otherwise(rest.cast("string"))


def _with_smallest(edges: DataFrame, key: str, other: str) -> DataFrame:
    m = edges.groupBy(key).agg(F.min(other).alias("m"), F.count(F.lit(1)).alias(WEIGHT))
    return salted_join(edges, m.drop(WEIGHT), [key], "inner", m.select(key, WEIGHT))


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every strictly larger neighbour of x to the smallest node of x's
    closed neighbourhood."""
    flipped = e.select(F.col("v").alias("x"), F.col("u").alias("y"))
    both = e.select(F.col("u").alias("x"), F.col("v").alias("y")).unionAll(flipped)
    linked = _with_smallest(both, "x", "y").where(F.col("y") > F.col("x"))
    return linked.select(F.least("m", "x").alias("u"), F.col("y").alias("v")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of those."""
    linked = _with_smallest(e, "v", "u")
    pairs = linked.select(F.col("m").alias("a"), F.explode(F.array("u", "v")).alias("b"))
    return pairs.where("a != b").select(F.col("a").alias("u"), F.col("b").alias("v")).distinct()


def _signature(e: DataFrame) -> tuple:
    """Equal for equal sets of distinct edges; differs for others but for a clash of
    both a sum and an exclusive-or of 64-bit hashes."""
    h = F.xxhash64(*e.columns)
    return tuple(e.agg(F.count(F.lit(1)), F.sum(h.cast("decimal(38,0)")), F.bit_xor(h)).first())


def _stars(e: DataFrame) -> DataFrame:
    """Edges (u, v) from the smallest node of each component to all its others, for
    distinct edges with u < v."""
    before, now = None, _signature(e)
    while now != before:
        e = cut_lineage(_small_star(_large_star(e)), e.sparkSession, "component-round")
        before, now = now, _signature(e)
    return e


def _members(stars: DataFrame) -> DataFrame:
    roots = stars.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct()
    return stars.select(F.col("v").alias("node"), F.col("u").alias("component")).unionAll(roots)


def _numbered_components(given: DataFrame, within: list[str]) -> DataFrame:
    """(within..., node, c) of distinct edges between nodes of any type, c being a number
    that the nodes of a component share."""
    spark, node = given.sparkSession, [*within, "node"]
    ends = given.select(*within, F.explode(F.array("u", "v")).alias("node"), (F.col("u") == F.col("v")).alias("loop"))
    nodes = ends.groupBy(*node).agg(F.count(F.lit(1)).alias(WEIGHT), F.max("loop").alias("loop"))
    # Stored, so that every use sees the same numbers.
    nodes = cut_lineage(nodes.withColumn("n", F.monotonically_increasing_id()), spark, "component-nodes")

    e = given.where("u != v")
    for end in ("u", "v"):
        keys = [*within, end]
        named = nodes.withColumnRenamed("node", end)
        numbers = named.select(*keys, F.col("n").alias(f"n_{end}"), (F.col(WEIGHT) == 1).alias(f"once_{end}"))
        e = salted_join(e, numbers, keys, "inner", named.select(*keys, WEIGHT)).drop(end)
    e = e.select(F.least("n_u", "n_v").alias("u"), F.greatest("n_u", "n_v").alias("v"), F.expr("once_u and once_v").alias("pair"))
    e = cut_lineage(e, spark, "component-links")

    pairs = e.where("pair").select(F.explode(F.array("u", "v")).alias("node"), F.col("u").alias("component"))
    found = _members(_stars(e.where("not pair").select("u", "v"))).unionAll(pairs).withColumnRenamed("node", "n")
    placed = nodes.drop(WEIGHT).join(found, "n", "left").where("component is not null or loop")
    return placed.select(*node, F.coalesce("component", "n").alias("c"))


def _distinct_edges(edges: DataFrame, within: list[str]) -> DataFrame:
    """Every edge once, u <= v, without null ends; texts are packed."""
    packed = [pack_text(F.col(x)).alias(x) if isinstance(edges.schema[x].dataType, StringType) else F.col(x) for x in ("u", "v")]
    ends = edges.where("u is not null and v is not null").select(*within, *packed)
    ends = ends.select(*within, F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
    return cut_lineage(ends.distinct(), edges.sparkSession, "component-edges")


def component_sizes(edges: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """(within..., nodes): how many nodes each component has, one row a component.

    Takes what `connected_components` takes. No names are looked up."""
    within = list(within)
    placed = _numbered_components(_distinct_edges(edges, within), within)
    return placed.groupBy(*within, "c").agg(F.count(F.lit(1)).alias("nodes")).drop("c")


def connected_components(edges: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """(within..., node, component), component being the smallest node of the group.

    `edges` has columns u and v of one orderable type, in any order and with repeats;
    `within` columns keep graphs apart. An edge from a node to itself makes it a node.
    Edges with a null end are ignored.
    """
    within = list(within)
    given = _distinct_edges(edges, within)
    if not within and isinstance(given.schema["u"].dataType, IntegralType):
        alone = given.where("u = v").select(F.col("u").alias("node"), F.col("u").alias("component"))
        return _members(_stars(given.where("u != v"))).unionAll(alone).groupBy("node").agg(F.min("component").alias("component"))
    placed = cut_lineage(_numbered_components(given, within), edges.sparkSession, "component-members")
    if isinstance(edges.schema["u"].dataType, StringType):
        placed = placed.withColumn("node", unpack_text(F.col("node")))
    smallest = placed.groupBy("c").agg(F.min("node").alias("component"), F.count(F.lit(1)).alias(WEIGHT))
    return salted_join(placed, smallest.drop(WEIGHT), ["c"], "inner", smallest.select("c", WEIGHT)).drop("c")
