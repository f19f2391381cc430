"""Passages repeated across documents, found in a sorted collection of suffixes.

A byte is removed if it lies in a string of `length` bytes that also starts in a document
with a smaller ID. The suffixes of the whole corpus are sorted in parts:

* Texts are cut into short strings around their anchors. The anchor of a window of
  `length` bytes is its piece of `ANCHOR` bytes with the smallest hash, so equal windows
  have equal anchors, wherever they stand. Successive windows with one anchor form one
  string, and strings are dealt out by their anchors. Each window is in one string only.
* Each part is sorted column by column, from the last symbol to the first. A round puts
  one more symbol of every string before its suffix and finds the longer suffixes' places
  with the Burrows-Wheeler transform of those sorted so far, which then takes them in.
* Neighbours in the final order that share `length` bytes are copies of one window. Of
  these, all windows of documents other than the first are removed.

Strings that are equal as a whole are settled before the sort, within each task's texts
and once more in each part. At both edges of a passage, strings share its anchor but reach
into each document's own text, so they all differ. Where a sample shows that an anchor has
more than `MOST_STRINGS` strings, its windows are dealt out one by one by a 128-bit hash of
their bytes. Of those equal within a task's texts only the first document's go on, so
a passage that is in a third of all documents does not pile up in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from handover.llm.arrow import slices, texts
from handover.sources.storage import cut_lineage

ANCHOR = 12
MOST_WINDOWS = 64  # in one string, which bounds the rounds
PART_BYTES = 12 << 20
SORTED_AT_ONCE = 2_000
SLICE = 4 << 20
AT_ONCE = 1 << 18  # positions whose hashes are computed together
MOST_STRINGS = 10_000  # of one anchor that are sorted together
SAMPLE_BYTES = 64 << 20  # of text in which anchors are counted
# The columns of a table of strings besides their bytes.
DOC, CHECK, START, SIZE, ANCHOR_HASH = range(5)


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one integer, a view of `data`, which ends in padding."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def piece_hashes(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """32-bit hash of pieces of ANCHOR bytes, each given by its first and its last eight."""
    lowest = first * np.uint64(0x9E3779B97F4A7C15)
    lowest ^= last * np.uint64(0xC2B2AE3D27D4EB4F)
    lowest ^= lowest >> np.uint64(29)
    lowest *= np.uint64(0xBF58476D1CE4E5B9)
    return (lowest ^ lowest >> np.uint64(32)).astype(np.uint32)


def anchor_hashes(lowest: np.ndarray, length: int) -> np.ndarray:
    """For each window start, the smallest of the `piece_hashes` in the window."""
    pieces, reach = length - ANCHOR + 1, 1
    while 2 * reach <= pieces:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    return np.minimum(lowest[: len(lowest) - pieces + reach], lowest[pieces - reach :]) if reach < pieces else lowest


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every run, one run after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def _runs(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Successive items whose sizes add up to about `limit`, which bounds the work on each run."""
    edges = np.flatnonzero(np.diff(np.cumsum(sizes) // limit, prepend=-1))
    yield from map(slice, edges.tolist(), [*edges[1:].tolist(), len(sizes)])


def cut_strings(words: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, text number, start and size of every string of the joined texts."""
    begins = np.cumsum(sizes) - sizes
    ends = begins + np.maximum(sizes - length + 1, 0)  # of the windows' starts
    one, other = words[: 8 - ANCHOR], words[ANCHOR - 8 :]
    pieces = np.empty(len(one), np.uint32)
    for i in range(0, len(pieces), AT_ONCE):
        pieces[i : i + AT_ONCE] = piece_hashes(one[i : i + AT_ONCE], other[i : i + AT_ONCE])
    anchors = anchor_hashes(pieces, length)
    new = np.ones(len(anchors), bool)
    new[1:] = anchors[1:] != anchors[:-1]
    new[begins] = True
    first = np.flatnonzero(new)
    text = np.searchsorted(begins, first, side="right") - 1
    count = np.minimum(np.append(first[1:], len(anchors)), ends[text]) - first
    first, text, count = (a[count > 0] for a in (first, text, count))
    strings = -(-count // MOST_WINDOWS)
    before = MOST_WINDOWS * _ragged(np.zeros_like(strings), strings)
    at, left = np.repeat(first, strings) + before, np.repeat(count, strings) - before
    return anchors[at], np.repeat(text, strings), at, np.minimum(left, MOST_WINDOWS) + length - 1


def _content_hash(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """64-bit hash of each whole string, eight bytes at a time, the last eight aligned to its end."""
    found = sizes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for offset in range(0, int(sizes.max(initial=0)), 8):
        live = np.flatnonzero(sizes > offset)
        word = words[starts[live] + np.minimum(offset, sizes[live] - 8)]
        mixed = (found[live] ^ word) * np.uint64(0xBF58476D1CE4E5B9)
        found[live] = mixed ^ (mixed >> np.uint64(31))
    return found


def settle_equal(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which strings equal a string of a document with a smaller ID."""
    order = np.lexsort((docs, hashes))
    new = np.ones(len(order), bool)
    new[1:] = hashes[order[1:]] != hashes[order[:-1]]
    first = np.flatnonzero(new)
    least = np.repeat(docs[order[first]], np.diff(np.append(first, len(order))))
    later = np.zeros(len(order), bool)
    later[order] = docs[order] > least
    return later


def shared_anchors(anchors: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Positions of strings whose anchor is in more than one document, ordered by anchor."""
    order = np.lexsort((docs, anchors))
    new = np.ones(len(order), bool)
    new[1:] = anchors[order[1:]] != anchors[order[:-1]]
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(order)))
    several = docs[order[first]] != docs[order[first + size - 1]]
    return order[np.repeat(several, size)]


def equal_to_earlier(
    words: np.ndarray, anchors: np.ndarray, starts: np.ndarray, sizes: np.ndarray, docs: np.ndarray
) -> np.ndarray:
    """Marks strings that equal a string of a document with a smaller ID. Equal strings have
    equal anchors, so only those whose anchor is in several documents are compared."""
    settled = np.zeros(len(anchors), bool)
    several = shared_anchors(anchors, docs)
    settled[several] = settle_equal(_content_hash(words, starts[several], sizes[several]), docs[several])
    return settled


def shared_surroundings(
    words: np.ndarray, anchors: np.ndarray, starts: np.ndarray, sizes: np.ndarray, docs: np.ndarray, length: int
) -> np.ndarray:
    """Marks strings that can share a window with another document.

    A shared window has its anchor and `length` - ANCHOR more bytes, at least half of them
    on one side. So the anchor and that many bytes before or after it, at any of its
    places in the string, must occur in both documents."""
    side = (length - ANCHOR) // 2
    places, strings = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for own in _runs(sizes - ANCHOR + 1, AT_ONCE):
        count = sizes[own] - ANCHOR + 1
        at, string = _ragged(starts[own], count), np.repeat(np.arange(own.start, own.stop), count)
        here = piece_hashes(words[at], words[at + ANCHOR - 8]) == anchors[string]
        places.append(at[here])
        strings.append(string[here])
    at, string = np.concatenate(places), np.concatenate(strings)
    keys, owners = [], []
    for sign, first in ((1, ANCHOR), (2, -side)):
        inside = at + first + side <= starts[string] + sizes[string] if first > 0 else at + first >= starts[string]
        place, owner = at[inside] + first, string[inside]
        key = anchors[owner] * np.uint64(2 * sign + 1)
        for o in [*range(0, side - 8, 8), side - 8]:
            key = (key ^ words[place + o]) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        keys.append(key)
        owners.append(owner)
    key, owner = np.concatenate(keys), np.concatenate(owners)
    likely = np.zeros(len(starts), bool)
    likely[owner[shared_anchors(key, docs[owner])]] = True
    return likely


def window_hashes(words: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of the `length` bytes from each position on."""
    one, two = np.full(len(at), length, np.uint64), np.full(len(at), ~length & 0xFFFF, np.uint64)
    for o in [*range(0, length - 8, 8), length - 8]:
        word = words[at + o]
        one = (one ^ word) * np.uint64(0xBF58476D1CE4E5B9)
        one ^= one >> np.uint64(31)
        two = (two + word) * np.uint64(0x9E3779B97F4A7C15)
        two ^= two >> np.uint64(29)
    return one, two


def windows_of_earlier(one: np.ndarray, two: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which windows equal one of a document with a smaller ID."""
    order = np.lexsort((docs, two, one))
    new = np.ones(len(order), bool)
    new[1:] = (one[order[1:]] != one[order[:-1]]) | (two[order[1:]] != two[order[:-1]])
    first = np.flatnonzero(new)
    later = np.zeros(len(order), bool)
    later[order] = docs[order] > np.repeat(docs[order[first]], np.diff(np.append(first, len(order))))
    return later


def suffix_places(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """String number and offset of all suffixes of the strings, in their sorted order.

    Starts from the empty suffixes, one for each string. In every round each string that
    has symbols left writes the next one beside its last suffix. A stable sort of all
    symbols written so far maps each to the place of the suffix that it begins."""
    count = len(starts)
    transform, place = np.zeros(count, np.uint8), np.arange(count, dtype=np.int32)
    for step in range(1, int(sizes.max(initial=0)) + 1):
        live = np.flatnonzero(sizes >= step)
        transform[place[live]] = data[starts[live] + sizes[live] - step] + 1  # 0 stands for no symbol; no UTF-8 byte is 255
        moved = np.empty(len(transform), np.int32)
        moved[np.argsort(transform, kind="stable")] = np.arange(len(transform), dtype=np.int32)
        fresh = moved[place[live]] + len(live)
        old = np.ones(len(transform) + len(live), bool)
        old[fresh] = False
        longer = np.zeros(len(old), np.uint8)
        longer[old] = transform
        transform, place[live] = longer, fresh
    # Walk through the finished transform once more to name every suffix.
    step_to = np.empty(len(transform), np.int64)
    step_to[np.argsort(transform, kind="stable")] = np.arange(len(transform))
    string, offset = np.empty(len(transform), np.int32), np.empty(len(transform), np.int32)
    at, live = np.arange(count), np.arange(count)
    string[at], offset[at] = live, sizes
    for step in range(1, int(sizes.max(initial=0)) + 1):
        keep = sizes[live] >= step
        live, at = live[keep], step_to[at[keep]]
        string[at], offset[at] = live, sizes[live] - step
    return string, offset


def repeated_windows(
    data: np.ndarray, words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, docs: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """String number and offset of each window that a document with a smaller ID has too."""
    string, offset = suffix_places(data, starts, sizes)
    whole = sizes[string] - offset >= length
    string, offset = string[whole], offset[whole]
    at = starts[string] + offset
    same = np.zeros(len(at), bool)
    pair = np.arange(1, len(at))
    for o in [*range(0, length - 8, 8), length - 8]:  # common prefix with the suffix before, up to `length`
        pair = pair[words[at[pair] + o] == words[at[pair - 1] + o]]
    same[pair] = True
    first = np.flatnonzero(~same)
    if not len(first):
        return string, offset
    least = np.repeat(np.minimum.reduceat(docs[string], first), np.diff(np.append(first, len(at))))
    again = docs[string] > least
    return string[again], offset[again]


def _pack(*arrays: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(b"".join(a.tobytes() for a in arrays))


STRINGS = "part long, strings long, meta binary, body binary"
SPANS = "doc_id long, check long, start long, stop long"


def _spans(meta: np.ndarray, chosen: np.ndarray) -> pa.RecordBatch:
    doc, check, start, size = (meta[i][chosen] for i in range(4))
    return pa.RecordBatch.from_arrays([pa.array(a) for a in (doc, check, start, start + size)], ["doc_id", "check", "start", "stop"])


def _cut_slices(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Bytes, words, places and meta columns of the strings of each slice, and which of them
    equal a string of an earlier document there."""
    for piece in slices(batches, SLICE):
        raw = list(texts(piece.column(2)))
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        data = np.frombuffer(b"".join([*raw, bytes(length + 16)]), np.uint8)
        words = _words(data)
        anchors, text, at, size = cut_strings(words, sizes, length)
        if len(anchors):
            ids, checks = (piece.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            begins = np.cumsum(sizes) - sizes
            meta = np.array([ids[text], checks[text], at - begins[text], size, anchors], np.int64)
            yield data, words, at, meta, equal_to_earlier(words, anchors, at, size, meta[DOC])


def common_anchors(docs: DataFrame, length: int, total: int, most_strings: int) -> np.ndarray:
    """Anchors with more than `most_strings` strings to compare, as estimated from a sample.
    They decide how strings are dealt out, not what is found."""
    every = max(1, total // SAMPLE_BYTES)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, meta, settled in _cut_slices(batches, length):
            found = np.unique(meta[ANCHOR_HASH][~settled], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(a.astype(np.int64)) for a in found], ["anchor", "strings"])

    sample = docs.where(F.pmod(F.xxhash64("doc_id", "check"), F.lit(every)) == 0).select("doc_id", "check", "text")
    counted = sample.mapInArrow(count, "anchor long, strings long").groupBy("anchor").agg(F.sum("strings").alias("strings"))
    return np.array(sorted(r.anchor for r in counted.where(F.col("strings") * every > most_strings).collect()), np.int64)


def deal_strings(docs: DataFrame, length: int, parts: int, common: np.ndarray) -> DataFrame:
    """The strings to compare, packed by part. Parts from `parts` on hold windows of the
    `common` anchors by their hashes, negative ones what is settled already."""

    def by_part(part: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        order = np.argsort(part, kind="stable")
        first = np.flatnonzero(np.diff(part[order], prepend=-1))
        for a, b in zip(first, np.append(first[1:], len(part))):
            yield int(part[order[a]]), order[a:b]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, words, at, meta, settled in _cut_slices(batches, length):
            rows = [(-1 - meta.shape[1] % parts, int(settled.sum()), _pack(meta[:, settled]), b"")]
            single = ~settled & np.isin(meta[ANCHOR_HASH], common)
            left = np.flatnonzero(~settled & ~single)
            for part, own in by_part(meta[ANCHOR_HASH][left] % parts):
                own = left[own]
                rows.append((part, len(own), _pack(meta[:, own]), _pack(data[_ragged(at[own], meta[SIZE][own])])))
            singles = np.flatnonzero(single)
            singles = singles[np.argsort(meta[ANCHOR_HASH][singles], kind="stable")]
            for run in _runs(meta[SIZE][singles] - length + 1, AT_ONCE):
                strings = singles[run]
                windows = meta[SIZE][strings] - length + 1
                string = np.repeat(strings, windows)
                place = _ragged(at[strings], windows)
                one, two = window_hashes(words, place, length)
                doc, check, start = meta[DOC][string], meta[CHECK][string], meta[START][string] + place - at[string]
                later = windows_of_earlier(one, two, doc)
                new = later.copy()
                new[1:] &= ~later[:-1] | (string[1:] != string[:-1])
                first, count = np.flatnonzero(new), np.bincount(np.cumsum(new)[later] - 1)
                spans = np.array([doc[first], check[first], start[first], count + length - 1, count], np.int64)
                rows.append((rows[0][0], len(first), _pack(spans), b""))
                left = np.flatnonzero(~later)
                table = np.array([doc, check, start, one.view(np.int64), two.view(np.int64)])
                for part, own in by_part((one[left] % np.uint64(parts)).astype(np.int64)):
                    rows.append((parts + part, len(own), _pack(table[:, left[own]]), b""))
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary(), pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, ["part", "strings", "meta", "body"])

    return docs.select("doc_id", "check", "text").mapInArrow(cut, STRINGS)


def removed_spans(docs: DataFrame, length: int, most_strings: int = MOST_STRINGS) -> DataFrame:
    """Spans to remove (doc_id, check, start, stop) in bytes; they may overlap.

    `docs` has doc_id, check (a checksum that tells rows of equal ID apart) and text."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(3 * total / PART_BYTES))
    common = common_anchors(docs, length, total, most_strings)

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        meta = np.hstack([np.frombuffer(unpack(m), np.int64).reshape(5, -1) for m in table["meta"].to_pylist()])
        if key[0].as_py() < 0:
            return pa.Table.from_batches([_spans(meta, np.arange(meta.shape[1]))])
        if key[0].as_py() >= parts:
            later = np.flatnonzero(windows_of_earlier(meta[3], meta[4], meta[DOC]))
            meta = np.array([*meta[:3, later], np.full(len(later), length)])
            return pa.Table.from_batches([_spans(meta, np.arange(len(later)))])
        data = np.frombuffer(b"".join([*map(unpack, table["body"].to_pylist()), bytes(length + 16)]), np.uint8)
        words, size, doc, anchors = _words(data), meta[SIZE], meta[DOC], meta[ANCHOR_HASH].astype(np.uint64)
        at = np.cumsum(size) - size
        settled = equal_to_earlier(words, anchors, at, size, doc)
        found = [_spans(meta, settled)]
        left = np.flatnonzero(~settled)
        left = left[shared_anchors(anchors[left], doc[left])]
        anchors = anchors[left]
        likely = shared_surroundings(words, anchors, at[left], size[left], doc[left], length)
        left, anchors = left[likely], anchors[likely]
        begin = 0
        while begin < len(left):
            end = int(np.searchsorted(anchors, anchors[min(begin + SORTED_AT_ONCE, len(left)) - 1], side="right"))
            own = left[begin:end]
            string, offset = repeated_windows(data, words, at[own], size[own], doc[own], length)
            order = np.lexsort((offset, string))
            string, offset = own[string[order]], offset[order].astype(np.int64)
            new = np.ones(len(string), bool)
            new[1:] = (string[1:] != string[:-1]) | (offset[1:] != offset[:-1] + 1)
            first = np.flatnonzero(new)
            run = np.diff(np.append(first, len(string)))
            spans = meta[:, string[first]].copy()
            spans[START] += offset[first]
            spans[SIZE] = run + length - 1
            found.append(_spans(spans, np.arange(len(first))))
            begin = end
        return pa.Table.from_batches(found)

    return deal_strings(docs, length, parts, common).groupBy("part").applyInArrow(compare, SPANS)


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Maximal runs covered by spans that overlap or touch."""
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Every document with what is left of it: doc_id, n_bytes, spans (start, stop in bytes,
    apart and in order) and kept, the remaining bytes.

    A null text is empty. A null doc_id counts as larger than any other. Rows with equal
    IDs do not remove anything from each other."""
    narrow = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc_id"),
        F.col("doc_id").isNull().alias("unnamed"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
    ).withColumn("check", F.crc32("text"))
    spans = cut_lineage(removed_spans(narrow, length), docs.sparkSession, "repeated-spans")
    by_doc = spans.groupBy("doc_id", "check").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            rows = []
            for text, found in zip(texts(piece.column(1)), piece.column(2).to_pylist()):
                merged = merge_spans([(s["start"], s["stop"]) for s in found or ()])
                edges = [0, *(e for span in merged for e in span), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((len(text), [{"start": a, "stop": b} for a, b in merged], kept))
            kinds = (pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])), pa.binary())
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([piece.column(0), *columns], ["doc_id", "n_bytes", "spans", "kept"])

    joined = narrow.join(by_doc, ["doc_id", "check"], "left")
    given = joined.select(F.when(~F.col("unnamed"), F.col("doc_id")).alias("doc_id"), "text", "spans")
    return given.mapInArrow(remove, "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary")
