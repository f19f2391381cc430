"""Grouping spelling variants: words one inserted, deleted or replaced letter apart.

Two such words agree before the letter in question or after it, so they share at least half
of the shorter one, at its start or at its end. Words are dealt out by these halves. Within
a half's group, an index holds one bit set over the group's words for every position and
letter. A word is looked up by walking its letters once: the set of words that match so far
without an error and the sets with one error so far are updated together, for all words of
the group at a time, by the index of this position, the one before and the one after.

A word points to its commonest near word if that is at least twice as common. Following these
pointers leads to the group's root; counts double at every step, so paths are short.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from handover.sources.storage import cut_lineage

LETTERS = "A-Za-zÀ-ÿ"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORTEST, FEWEST = 5, 3
# Words of a group that one index holds. Larger groups get several indexes.
INDEXED = 8192
NEAR = "word string, near long, best_n long, best string"


def runs_of_letters(text: Column) -> Column:
    """All maximal runs of letters of a text, A-Z in lower case."""
    return F.split(F.translate(text, CAPITALS, SMALL), f"[^{LETTERS}]+")


def vocabulary(words: DataFrame, shortest: int = SHORTEST, fewest: int = FEWEST) -> DataFrame:
    """(word, n) of all words with enough letters and occurrences, from a column `word`."""
    long_enough = words.where(F.length("word") >= shortest)
    return long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= fewest)


def dealt_out(words: DataFrame, shortest: int = SHORTEST, indexed: int = INDEXED) -> DataFrame:
    """Every word under each half that a near word may share with it.

    A group (side, shorter, half, part) has words of `shorter` letters and one more. Words
    of a group with more than `indexed` are looked up in all of its parts and stored in one."""
    length = F.length("word")
    groups = []
    for shorter in (length, length - 1):
        half = F.floor(shorter / 2).cast("int")
        for side, text in ((0, F.substring(F.col("word"), F.lit(1), half)), (1, F.substring(F.col("word"), length - half + 1, half))):
            groups.append(F.struct(F.lit(side).alias("side"), shorter.alias("shorter"), text.alias("half")))
    dealt = words.select("word", "n", F.inline(F.array(*groups))).where(F.col("shorter") >= shortest)
    group = ["side", "shorter", "half"]
    large = dealt.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / indexed).cast("int").alias("parts")).where("parts > 1")
    parts = F.coalesce("parts", F.lit(1))
    spread = dealt.join(large, group, "left").select(
        *group, "word", "n", F.pmod(F.xxhash64("word"), parts).cast("int").alias("home"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part")
    )
    return spread.select(*group, "part", "word", "n", (F.col("home") == F.col("part")).alias("stored"))


class PositionIndex:
    """For every position and letter, the set of words that have it, as the bits of an
    integer; bit j stands for the j-th word."""

    def __init__(self, words: list[str]):
        at: dict[tuple[int, str], list[int]] = defaultdict(list)
        lengths: dict[int, list[int]] = defaultdict(list)
        for j, word in enumerate(words):
            lengths[len(word)].append(j)
            for i, letter in enumerate(word):
                at[i, letter].append(j)
        self.size = len(words)
        self.all = (1 << self.size) - 1
        self.at = {key: self._bits(js) for key, js in at.items()}
        self.lengths = {length: self._bits(js) for length, js in lengths.items()}

    def _bits(self, members: list[int]) -> int:
        found = bytearray(self.size // 8 + 1)
        for j in members:
            found[j >> 3] |= 1 << (j & 7)
        return int.from_bytes(found, "little")

    def near(self, word: str, half: int | None = None) -> int:
        """The set of words at exactly one error from `word`; with `half`, without those that
        share its first `half` letters."""
        at, size, same_start = self.at, len(word), 0
        exact, replaced, inserted, dropped = self.all, 0, 0, 0
        for i, letter in enumerate(word):
            here = at.get((i, letter), 0)
            # The other word has a letter more, so its letters lie one position further on.
            dropped = (dropped | exact) & at.get((i + 1, letter), 0)
            # The other word has a letter less: this one has no partner in it, or an earlier one.
            inserted = (inserted & at.get((i - 1, letter), 0)) | exact
            replaced = (replaced & here) | (exact & ~here)
            exact &= here
            if i + 1 == half:
                same_start = exact
            if not exact | replaced | inserted | dropped:
                return 0
        lengths = self.lengths
        found = replaced & lengths.get(size, 0) | inserted & lengths.get(size - 1, 0) | (dropped | exact) & lengths.get(size + 1, 0)
        return found & ~same_start


def members(found: int) -> Iterator[int]:
    """Positions of the set bits."""
    while found:
        low = found & -found
        yield low.bit_length() - 1
        found ^= low


def _search(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The near words of every word of one group, summed up per word. Words that the group
    stores come first; the others are only looked up, so they need not be held."""
    held = []
    for row in rows:
        if not row[-1]:
            rows = chain([row], rows)
            break
        held.append(row)
    side, shorter = (held or [row])[0][:2]
    index = PositionIndex([word for *_, word, _, _ in held])
    longer = index.lengths.get(shorter + 1, 0)
    # Words that share both halves are found by their starts alone.
    half = shorter // 2 if side else None
    for *_, word, _, _ in chain(held, rows):
        found = index.near(word, half)
        if len(word) > shorter:
            found &= ~longer  # two longer words meet in another group
        if found:
            n, best = min((-held[j][-2], held[j][-3]) for j in members(found))
            yield word, found.bit_count(), -n, best


def _search_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("word", pa.string()), ("near", pa.int64()), ("best_n", pa.int64()), ("best", pa.string())])
    rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
    found = chain.from_iterable(_search(group) for _, group in groupby(rows, key=lambda row: row[:4]))
    for some in batched(found, 10_000):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


def near_words(words: DataFrame, shortest: int = SHORTEST, indexed: int = INDEXED) -> DataFrame:
    """(word, n_near, best): for each word of (word, n) with a near word, how many it has and
    the commonest of them as (minus its count, word); ties go to the smallest in code-point
    order."""
    group = ["side", "shorter", "half", "part"]
    together = dealt_out(words, shortest, indexed).repartition(*group).sortWithinPartitions(*group, F.desc("stored"))
    found = together.mapInArrow(_search_sorted, NEAR)
    best = F.min(F.struct(-F.col("best_n"), F.col("best"))).alias("best")
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best)


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for every word of (word, form): the last word when forms are followed.

    Each round doubles the number of steps taken, and counts double with every step, so a
    handful of rounds suffices at any size."""
    spark = forms.sparkSession
    reached = cut_lineage(forms.select("word", F.col("form").alias("root")), spark, "variant-roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = cut_lineage(reached.join(onward, "root", "left"), spark, "variant-roots")
        if step.where("next is not null").isEmpty():
            return reached
        reached = step.select("word", F.coalesce("next", "root").alias("root"))


def variants(words: DataFrame, shortest: int = SHORTEST, ratio: int = 2, indexed: int = INDEXED) -> DataFrame:
    """word, form, root, n, n_near, form_n for every word of (word, n).

    form is the near word with the largest count if that is at least `ratio` (2 or more)
    times the word's own, else null. An empty table gives no rows."""
    spark = words.sparkSession
    words = cut_lineage(words.select("word", "n"), spark, "vocabulary")
    near = near_words(words, shortest, indexed)
    common = F.when(-F.col("best.col1") >= ratio * F.col("n"), F.col("best"))
    judged = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), common.alias("f")
    )
    judged = cut_lineage(
        judged.select("word", F.col("f.best").alias("form"), "n", "n_near", (-F.col("f.col1")).alias("form_n")), spark, "variants"
    )
    last = roots(judged.where("form is not null").select("word", "form"))
    return judged.join(last, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
