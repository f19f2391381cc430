"""Mining hard negatives: for an anchor and each of its best positives, the rows of other
labels that score highest among those clearly below the positive.

Scores are inner products. Each vector is summarised by segments, runs of its components,
with their mean and their deviation from it. Over a segment of length l the inner product of
two vectors lies within l * (product of means) plus or minus l * (product of deviations), so
the summaries bound every score from both sides. Rows that no anchor can need are left out
under coarse segments, then under finer ones, and only the rest are scored exactly.

Anchors and rows are dealt out in bounded blocks, and every block of anchors meets every
block of rows once. The first pass finds the positives, whose scores then limit the
negatives of the second.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from handover.operators.skew import shuffle_partitions
from handover.sources.storage import cut_lineage

SEGMENTS = (8, 32)
# Rows and anchors in a block, and anchors that are scored together.
ROWS, ANCHORS, TOGETHER = 32_768, 4_096, 32
ANYTHING = 2**62
FOUND = pa.schema([("anchor_id", pa.int64()), ("place", pa.int32()), ("other_id", pa.int64()), ("score", pa.int64())])


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an ID, a label and a vector of finite components only."""
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where("vec_id is not null and label is not null and embedding is not null").where(~broken)


def whole_numbers(column: pa.ChunkedArray, scale: int) -> np.ndarray:
    """A matrix of floor(scale * x), shorter vectors filled with zeros."""
    lists = column.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    values = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    matrix = np.zeros((len(lengths), lengths.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


class Summaries:
    """Means and deviations of the segments of some vectors, coarse segments first. Both are
    scaled by the root of the segment's length, so that their products need no further factor."""

    def __init__(self, vectors: np.ndarray):
        self.levels = []
        for n in SEGMENTS:
            bounds = np.unique(np.linspace(0, vectors.shape[1], n + 1).astype(int))
            starts, lengths = bounds[:-1], np.diff(bounds)
            sums = np.add.reduceat(vectors, starts, axis=1) if len(starts) else vectors
            squares = np.add.reduceat(vectors**2, starts, axis=1) if len(starts) else vectors
            self.levels.append((sums / np.sqrt(lengths), np.sqrt(np.maximum(squares - sums**2 / lengths, 0))))

    def bounds(self, level: int, mine: slice, others: Summaries, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible score of my vectors with some rows of the others'."""
        means, spreads = self.levels[level]
        their_means, their_spreads = others.levels[level]
        middle = means[mine] @ their_means[rows].T
        reach = spreads[mine] @ their_spreads[rows].T
        # Scores are whole; the margin covers rounding in the products.
        margin = 0.5 + 1e-9 * (np.abs(middle) + reach)
        return middle - reach - margin, middle + reach + margin


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties by smaller ID."""
    kept = np.arange(len(scores))
    if len(kept) > k:
        kept = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return kept[np.lexsort((ids[kept], -scores[kept]))][:k]


def _needed(wanted: np.ndarray, lower: np.ndarray, upper: np.ndarray, windows: list[np.ndarray], k: int) -> np.ndarray:
    """Which rows some anchor may need, by the bounds of their scores.

    A row is of no use below all of an anchor's windows or above them, or if k others that
    surely lie in or below every window score higher."""
    lowest, least_high, highest = (np.array(v)[:, None] for v in zip(*[(w[:, 1].min(), w[:, 2].min(), w[:, 2].max()) for w in windows]))
    floor = lowest
    if lower.shape[1] > k:
        sure = np.where(wanted & (upper <= least_high), lower, -np.inf)
        floor = np.maximum(lowest, np.partition(sure, -k, axis=1)[:, -k, None])
    return (wanted & (upper >= floor) & (lower <= highest)).any(axis=0)


def score_blocks(anchors: pa.Table, rows: pa.Table, scale: int, k: int, same_label: bool) -> pa.Table:
    """For every anchor and window (place, low, high), the k rows of its own label, or of
    others, that score highest within the window; all of them if there are fewer."""
    if not anchors.num_rows or not rows.num_rows:
        return FOUND.empty_table()
    anchors = anchors.sort_by("label")  # neighbours need the same rows
    mine, vectors = whole_numbers(anchors["embedding"], scale), whole_numbers(rows["embedding"], scale)
    width = max(mine.shape[1], vectors.shape[1])
    mine, vectors = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (mine, vectors))
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    my_ids, my_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    windows = [np.array([(w["place"], w["low"], w["high"]) for w in ws]) for ws in anchors["windows"].to_pylist()]
    my_summaries, summaries = Summaries(mine), Summaries(vectors)
    found: list[tuple] = []
    for start in range(0, len(mine), TOGETHER):
        some = slice(start, min(start + TOGETHER, len(mine)))

        def wanted(alive: np.ndarray) -> np.ndarray:
            return ((my_labels[some, None] == labels[alive]) == same_label) & (my_ids[some, None] != ids[alive])

        alive = np.flatnonzero(wanted(np.arange(len(ids))).any(axis=0))
        for level in range(len(SEGMENTS)):
            lower, upper = my_summaries.bounds(level, some, summaries, alive)
            alive = alive[_needed(wanted(alive), lower, upper, windows[some], k)]
        scores = np.rint(mine[some] @ vectors[alive].T).astype(np.int64)
        for i, line, mask in zip(range(some.start, some.stop), scores, wanted(alive)):
            for place, low, high in windows[i]:
                inside = np.flatnonzero(mask & (line >= low) & (line <= high))
                best = inside[_best(line[inside], ids[alive[inside]], k)]
                found.extend((my_ids[i], place, ids[alive[j]], line[j]) for j in best)
    columns = list(zip(*found)) or [[]] * len(FOUND)
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, FOUND)], schema=FOUND)


def best_rows(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool, scale: int) -> DataFrame:
    """(anchor_id, place, other_id, score, rank): the k best rows of every window of every anchor."""
    spark = rows.sparkSession
    row_blocks = max(shuffle_partitions(spark), -(-rows.count() // ROWS))
    anchor_blocks = -(-anchors.count() // ANCHORS)
    # One block of anchors and one of rows to a group.
    every_row_block = F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1)))
    every_anchor_block = F.explode(F.sequence(F.lit(0), F.lit(max(anchor_blocks, 1) - 1)))
    own = F.pmod(F.xxhash64("vec_id"), F.lit(max(anchor_blocks, 1))).cast("int")
    left = anchors.select("vec_id", "label", "embedding", "windows", own.alias("a"), every_row_block.alias("r"))
    right = rows.select("vec_id", "label", "embedding", every_anchor_block.alias("a"), F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(row_blocks)).cast("int").alias("r"))

    def meet(some: pa.Table, others: pa.Table) -> pa.Table:
        return score_blocks(some, others, scale, k, same_label)

    found = left.groupBy("a", "r").cogroup(right.groupBy("a", "r")).applyInArrow(meet, "anchor_id long, place int, other_id long, score long")
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    `vectors` has vec_id, label and embedding; other columns are ignored. Components count as
    floor(scale * x), so scores are whole numbers, exact up to 2**53. An anchor's positives are
    its best rows of the same label; negatives have another label and score from `low` to
    `high` percent of the positive. Fewer rows than asked for are all returned, ties go to
    smaller IDs, and a repeated row counts as often as it occurs. Rows without an ID, a label
    or a vector, or with a component that is null or not finite, take no part. Shorter vectors
    are filled with zeros. An empty table gives no rows."""
    rows = usable(vectors).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding")
    anchors = (
        usable(vectors).where(is_anchor)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "embedding")).alias("v"))
        .select("vec_id", "v.*")
    )

    def window(place: Column, lowest: Column, highest: Column) -> Column:
        return F.struct(place.cast("int").alias("place"), lowest.cast("long").alias("low"), highest.cast("long").alias("high"))

    unlimited = F.array(window(F.lit(0), F.lit(-ANYTHING), F.lit(ANYTHING)))
    best = cut_lineage(best_rows(anchors.withColumn("windows", unlimited), rows, positives, True, scale), rows.sparkSession, "positives")
    limits = window(F.col("rank"), F.ceil(F.expr(f"{low} * cast(score as decimal(20,0)) / 100")), F.floor(F.expr(f"{high} * cast(score as decimal(20,0)) / 100")))
    # A negative positive has an empty window.
    windows = best.where("score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(limits).alias("windows"))
    found = best_rows(anchors.join(windows, "vec_id"), rows, negatives, False, scale)
    of = best.select("anchor_id", F.col("rank").alias("place"), F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(of, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
