"""Near duplicates by SimHash, compared in bit slices.

A fingerprint has 64 bits, each set if more than half of the text's shingle hashes have it
set. Fingerprints that differ in few bits are linked, and links join documents into
components.

Fingerprints are cut into blocks, two more than the bits they may differ in, so that two
linked ones agree on at least two blocks. Each pair of blocks makes a bucket key, and only
fingerprints with a common bucket are compared. There they lie vertically: plane b holds
bit b of 64 fingerprints in one machine word. Shifting the planes by s rows and comparing
them with themselves gives the differences of all pairs s rows apart, which carry-save
counters add up for 64 pairs at once. Words in which every pair is over the radius are
abandoned.

Equal fingerprints count as one. Within a bucket only links that join two groups are
emitted, so a group of n near copies gives less than n of them, and a bucket that is one
group is done. Buckets that hold a large share of all fingerprints are cut into tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from handover.llm.arrow import slices, texts
from handover.operators.components import connected_components
from handover.operators.skew import NSALT, WEIGHT, hot_keys, salted_join
from handover.sources.storage import cut_lineage

SEED = 42
BITS = 64


def fingerprint(text: bytes, shingle: int = 4) -> bytes:
    """Eight bytes, most significant first. Words are lower-cased (A-Z); a text of fewer
    words than a shingle is one shingle, and a text without words gives zeros."""
    words = text.lower().split()
    if not words:
        return bytes(8)
    joined = b" ".join(words)
    ends = [e + i for i, e in enumerate(accumulate(map(len, words)))]
    starts = [0, *(e + 1 for e in ends)]
    hashed = xxhash.xxh64_digest
    if len(words) <= shingle:
        return hashed(joined, SEED)
    hashes = b"".join([hashed(joined[a:b], SEED) for a, b in zip(starts, ends[shingle - 1 :])])
    rows = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    set_bits = np.zeros(BITS, np.int64)
    for at in range(0, len(rows), 1 << 15):
        set_bits += np.unpackbits(rows[at : at + (1 << 15)], axis=1).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * set_bits > len(rows)).tobytes()


def fingerprints(docs: DataFrame, shingle: int = 4, text: str = "text") -> DataFrame:
    """doc_id and fp, the fingerprint as a signed 64-bit integer; null text is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            found = np.frombuffer(b"".join(fingerprint(t, shingle) for t in texts(piece.column(1))), ">i8")
            yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(found.astype(np.int64))], ["doc_id", "fp"])

    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    return narrow.mapInArrow(run, "doc_id long, fp long")


def close_pairs(planes: np.ndarray, shift: int, wanted: np.ndarray, radius: int) -> np.ndarray:
    """Which of the pairs (i, i + shift) marked in `wanted` differ in at most `radius` bits.

    `planes` has one row per bit, packed along the fingerprints; `wanted` is packed alike.
    Counters hold the number of differences of each pair in binary, capped at `radius` + 1."""
    words = np.flatnonzero(wanted)
    result = np.zeros_like(wanted)
    whole, part = divmod(shift, 64)
    left, right = np.uint64(part), np.uint64(64 - part)
    digits = (radius + 1).bit_length()
    start = np.uint64((1 << digits) - (radius + 1))  # so that radius + 1 differences overflow
    counters = [np.full(len(words), ~np.uint64(0) if int(start) >> d & 1 else np.uint64(0)) for d in range(digits)]
    over = ~wanted[words]
    for b in range(BITS):
        plane = planes[b]
        other = plane[words + whole] >> left
        if part:
            other |= plane[words + whole + 1] << right
        carry = plane[words] ^ other
        for d in range(digits):
            counters[d], carry = counters[d] ^ carry, counters[d] & carry
        over |= carry
        if b % 8 == 7:
            live = over != ~np.uint64(0)
            if not live.all():
                words, over, counters = words[live], over[live], [c[live] for c in counters]
                if not len(words):
                    return result
    result[words] = ~over
    return result


def _packed(bits: np.ndarray, words: int) -> np.ndarray:
    """Rows of booleans packed 64 to a word, first in the lowest bit, and filled up."""
    packed = np.packbits(bits, axis=-1, bitorder="little")
    out = np.zeros((*bits.shape[:-1], words * 8), np.uint8)
    out[..., : packed.shape[-1]] = packed
    return out.view("<u8")


def _planes(fp: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(fp.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return _packed(np.ascontiguousarray(bits.T), len(fp) // 64 + 3)


def links(bucket: np.ndarray, fp: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked fingerprints, enough of them to join each bucket's groups.

    `bucket` is sorted; rows of one bucket are compared at growing distance."""
    parent, found = np.arange(len(fp)), []
    rows, shift, planes = np.arange(len(fp)), 0, None
    while True:
        shift += 1
        if shift >= len(rows):
            break
        same = bucket[rows[:-shift]] == bucket[rows[shift:]]
        if not same.any():
            break
        if planes is None or shift & (shift - 1) == 0:
            # Leave out buckets that are too small by now or already one group.
            _, first, size = np.unique(bucket[rows], return_index=True, return_counts=True)
            root = parent[rows]
            split = np.logical_or.reduceat(root != np.repeat(root[first], size), first)
            rows = rows[np.repeat((size > shift) & split, size)] if shift > 1 else rows[np.repeat(size > 1, size)]
            if len(rows) <= shift:
                break
            planes = _planes(fp[rows])
            same = bucket[rows[:-shift]] == bucket[rows[shift:]]
        close = close_pairs(planes, shift, _packed(same, len(rows) // 64 + 1), radius)
        at = np.flatnonzero(np.unpackbits(close.view(np.uint8), bitorder="little"))
        a, b = rows[at], rows[at + shift]
        apart = parent[a] != parent[b]
        for i, j in zip(a[apart].tolist(), b[apart].tolist()):
            x, y = i, j
            while parent[x] != x:
                x = parent[x]
            while parent[y] != y:
                y = parent[y]
            if x != y:
                parent[max(x, y)] = min(x, y)
                found.append((i, j))
        if apart.any():
            while (parent[parent] != parent).any():
                parent = parent[parent]
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def linked_fingerprints(distinct: DataFrame, radius: int = 4) -> DataFrame:
    """Edges (u, v) between the `node` values of fingerprints at most `radius` bits apart.

    `distinct` has one row per fingerprint: fp and node."""
    cuts = [BITS * i // (radius + 2) for i in range(radius + 3)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(cuts, cuts[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in (x | y for x, y in combinations(masks, 2))]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])
    rows = distinct.select("fp", "node", F.explode(keys).alias("bucket"))
    counts = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias(WEIGHT))
    hot = hot_keys(counts, ["bucket"])
    # A large bucket is dealt into n parts, and each tile compares two of them.
    own = F.pmod(F.xxhash64("fp"), F.col(NSALT)).cast("int")
    tiles = F.transform(F.sequence(F.lit(0), F.col(NSALT) - 1), lambda other: F.least(own, other) * F.col(NSALT) + F.greatest(own, other))
    placed = rows.join(F.broadcast(hot.frame), "bucket", "left").select(
        "bucket", "fp", "node", F.explode(F.when(F.col(NSALT).isNull(), F.array(F.lit(0))).otherwise(tiles)).alias("tile")
    )
    grouped = placed.select(F.xxhash64("bucket", "tile").alias("bucket"), "fp", "node")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edges(part: np.ndarray) -> pa.RecordBatch:
            a, b = links(part[0], part[1], radius)
            return pa.RecordBatch.from_arrays([pa.array(part[2][a]), pa.array(part[2][b])], ["u", "v"])

        held = np.zeros((3, 0), np.int64)
        for batch in batches:
            held = np.hstack([held, np.array([c.to_numpy() for c in batch.columns]).reshape(3, -1)])
            if held.shape[1] > 1 << 18 and held[0, 0] != held[0, -1]:  # the last bucket may go on
                end = np.searchsorted(held[0], held[0, -1])
                yield edges(held[:, :end])
                held = held[:, end:]
        yield edges(held)

    return grouped.repartition("bucket").sortWithinPartitions("bucket", "fp").mapInArrow(compare, "u long, v long")


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4, text: str = "text") -> DataFrame:
    """doc_id, fp and component_id of every document.

    component_id is the smallest doc_id that links reach from a document, itself included.
    Texts without words have fingerprint zero and are linked like any other."""
    found = cut_lineage(fingerprints(docs, shingle, text), docs.sparkSession, "fingerprints")
    distinct = found.groupBy("fp").agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias(WEIGHT))
    nodes = distinct.where("node is not null")
    groups = connected_components(linked_fingerprints(nodes.select("fp", "node"), radius))
    classes = nodes.join(groups, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"), WEIGHT)
    return salted_join(found, classes.drop(WEIGHT), ["fp"], "left", classes.select("fp", WEIGHT)).select("doc_id", "fp", "component_id")
