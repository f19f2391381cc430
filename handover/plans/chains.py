"""Chains of successive devices: connected components of the switch graph.

A switch links its old and new advertising IDs. IDs linked directly or through
other switches of the same market form one chain: one person moving from device to
device (or several devices sharing an owner). Edges with a null or the all-zero ID
are left out, since the placeholder would glue unrelated people together. A switch
that names one device on both sides makes that ID a chain of its own, or adds a link
to the chain it belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from handover.config import ZERO_ID
from handover.operators.components import component_sizes, connected_components
from handover.operators.skew import WEIGHT, salted_join
from handover.sources.storage import cut_lineage
from handover.sources.tables import SWITCHES, read_table

PART = "market"


def switch_edges(spark: SparkSession, root: str) -> DataFrame:
    """The undirected ID pair (market, u, v) of every usable switch, u <= v by byte order."""
    sw = read_table(spark, root, SWITCHES)
    ok = (
        F.col("old_ifa").isNotNull() & F.col("new_ifa").isNotNull()
        & (F.col("old_ifa") != ZERO_ID) & (F.col("new_ifa") != ZERO_ID)
    )
    return sw.where(ok).select(PART, F.least("old_ifa", "new_ifa").alias("u"), F.greatest("old_ifa", "new_ifa").alias("v"))


def switch_chain_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Each ID on a usable switch edge with its chain (the chain's smallest ID), the
    number of IDs in the chain and the number of distinct ID pairs linking them."""
    edges = switch_edges(spark, root)
    comp = cut_lineage(connected_components(edges, [PART]), spark, "chains")
    # Pairs are counted by their smaller ID first, so that each ID is joined once.
    pairs = edges.distinct().groupBy(PART, F.col("u").alias("node")).agg(F.count(F.lit(1)).alias("pairs"))
    chains = comp.join(pairs, [PART, "node"], "left").groupBy(PART, "component").agg(
        F.count(F.lit(1)).alias("chain_ids"), F.sum("pairs").alias("chain_edges")
    )
    weights = chains.select(PART, "component", F.col("chain_ids").alias(WEIGHT))
    return salted_join(comp, chains, [PART, "component"], "left", weights).select(
        PART, F.col("node").alias("ifa"), F.col("component").alias("chain_id"), "chain_ids", "chain_edges"
    )


def switch_chain_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Number of chains per market and chain size (IDs in the chain)."""
    sizes = component_sizes(switch_edges(spark, root), [PART])
    return sizes.groupBy(PART, F.col("nodes").alias("chain_ids")).agg(F.count(F.lit(1)).alias("chains"))
