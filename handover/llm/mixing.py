"""Mixing sources to target weights.

Every source gets a budget of tokens. Its documents are put in a random order that
depends only on their content and a seed, and the mix takes them from the start until
the budget is used: whole passes over the source first, then the part of one more pass.

The order is a hash, cut into equal ranges. Token counts are summed per source and range,
and a running sum over the ranges finds the range in which a source's budget ends. Only
that range is sorted and summed document by document to find the exact cut. Every other
document needs nothing but its source's row of the table of cuts. Write that table before
joining documents to it: Spark then knows its size, and sends it to all tasks while it is
small, so that documents are not gathered by source. With more sources than that the join
shuffles, and adaptive execution splits a source that holds a large share of the documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE_BITS = 12
WORD_BREAKS = "[ \\t-\\r]+"


def word_count(text: str = "text") -> Column:
    """Words of a text, runs of characters other than ASCII white space; null has 0."""
    return F.size(F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), WORD_BREAKS), "")).cast("long")


def source_budgets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """source, source_size and target of every source.

    `sizes` has source and size. Sources in code-point order, null last, take the weights
    in turn and divide `share` of all tokens by them. No source gives more than `most`
    times its own tokens; what it cannot give goes to the others by weight. That is one
    common factor f with target = min(most * source_size, f * weight), found by a running
    sum over the sources ordered by how soon they reach their limit."""
    totals = sizes.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    limited = totals.select("*", F.get(cycle, turn % len(weights)).alias("weight")).select(
        "*", (F.col("source_size") * F.lit(float(most))).alias("limit")
    )
    whole = Window.partitionBy()
    before = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    factor = (
        F.sum("source_size").over(whole) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    ) / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    reached = limited.select("*", factor.alias("factor"))
    # The first source that the factor does not take to its limit settles the factor.
    fits = F.when(F.col("factor") * F.col("weight") <= F.col("limit"), F.col("factor"))
    settled = F.min_by(fits, F.when(fits.isNotNull(), F.col("limit") / F.col("weight"))).over(whole)
    target = F.coalesce(F.least("limit", settled * F.col("weight")), F.col("limit"))
    return reached.select("source", "source_size", target.alias("target"))


def random_key(seed: int) -> Column:
    """Random order of documents that any rerun repeats; equal rows share a key."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.crc32(F.coalesce(F.col("text"), F.lit(""))))


def source_cuts(keyed: DataFrame, budgets: DataFrame) -> DataFrame:
    """`budgets` with `passes`, the whole passes over a source, and `cut`, the last key
    taken once more (null: none). `keyed` has source, size and key.

    The cut is where the running sum comes nearest to the budget, so the error is at most
    half a document."""
    part = F.shiftright("key", 64 - RANGE_BITS)
    sums = keyed.groupBy("source", part.alias("part")).agg(F.sum("size").alias("part_size"))
    order = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("*", F.coalesce(F.sum("part_size").over(order), F.lit(0)).alias("start"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    wanted = budgets.select("*", passes.cast("int").alias("passes")).select(
        "*", (F.col("target") - F.col("passes") * F.col("source_size")).alias("rest")
    )
    same = starts["source"].eqNullSafe(wanted["source"])
    ends = starts.join(wanted, same).where("start < rest and rest <= start + part_size")
    ends = ends.select(starts["source"].alias("at_source"), F.col("part").alias("at_part"), "start", "rest")
    last = keyed.join(ends, keyed["source"].eqNullSafe(ends["at_source"]) & (part == ends["at_part"]))
    running = Window.partitionBy("source").orderBy("key").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    summed = last.select("source", "key", "size", "start", "rest", F.sum("size").over(running).alias("sum"))
    taken = F.col("start") + F.col("sum") - F.col("size") / 2 <= F.col("rest")
    # Without a document taken from this range the cut lies at the end of the one before.
    floor = F.shiftleft(F.shiftright(F.min("key"), 64 - RANGE_BITS), 64 - RANGE_BITS) - 1
    cuts = summed.groupBy("source").agg(F.coalesce(F.max(F.when(taken, F.col("key"))), floor).alias("cut"))
    cuts = cuts.withColumnRenamed("source", "cut_source")
    return wanted.join(cuts, wanted["source"].eqNullSafe(cuts["cut_source"]), "left").drop("cut_source", "rest")


def copies(key: Column) -> Column:
    """How often the mix takes a document, from its key and its source's cut."""
    return F.col("passes") + F.when(key <= F.col("cut"), 1).otherwise(0)


def keyed_sizes(docs: DataFrame, seed: int) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", word_count().alias("size"), random_key(seed).alias("key"))


def mix(docs: DataFrame, cuts: DataFrame, seed: int) -> DataFrame:
    """The documents of the mix with all their columns, one row for each time taken."""
    own = cuts.select(F.col("source").alias("_cut_source"), "passes", "cut")
    joined = docs.select(F.struct(*docs.columns).alias("_document"), "source", random_key(seed).alias("_key")).join(
        own, F.col("source").eqNullSafe(F.col("_cut_source"))
    )
    times = F.explode(F.array_repeat(F.lit(0), copies(F.col("_key"))))
    return joined.select("_document", times.alias("_copy")).select("_document.*")
