"""Exact duplicates, found with two passes over a Bloom filter.

The first pass enters every text's hash into a pair of bit arrays: `once` has the bits
of hashes seen, `twice` those of hashes seen again. Arrays of different tasks merge by
OR, and bits that both have in `once` are set in `twice`. The second pass looks every
text up in `twice`: a text that is missing there has no copy and passes straight
through; only the others are shuffled and compared by their full SHA-256.

The filter has 16 bits for each row, `max_bits` at most, so its broadcast is bounded. A
fuller filter lets more rows through to the exact comparison and loses none.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from handover.llm.arrow import slices, texts
from handover.operators.skew import WEIGHT, salted_join
from handover.sources.storage import cut_lineage

BLOCK = 1 << 16  # bits in one row of a filter under construction
PROBES = 2
MERGED_AT_ONCE = 256


def normalised_hash(text: bytes) -> bytes:
    """SHA-256 of the text with A-Z lower-cased (bytes.lower changes no other byte)."""
    return hashlib.sha256(text.lower()).digest()


def _positions(hashes: list[bytes], bits: int) -> np.ndarray:
    words = np.frombuffer(b"".join(hashes), dtype="<u8").reshape(-1, 4)[:, :PROBES]
    return words & np.uint64(bits - 1)


def _merge(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    once, twice = np.zeros(BLOCK // 8, np.uint8), np.zeros(BLOCK // 8, np.uint8)
    for o, t in zip(rows["once"], rows["twice"]):
        o, t = np.frombuffer(o.as_py(), np.uint8), np.frombuffer(t.as_py(), np.uint8)
        twice |= t | (once & o)
        once |= o
    return once, twice


def repeat_filter(hashes: DataFrame, max_bits: int = 1 << 28, merged_at_once: int = MERGED_AT_ONCE) -> bytes:
    """Bits of `hashes.hash` values that may occur more than once. A value that does
    occur twice has all its bits set."""
    rows = hashes.count()
    bits = min(max_bits, max(BLOCK, 1 << (16 * rows).bit_length()))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, again = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            if not batch.num_rows:
                continue
            at = _positions(batch.column(0).to_pylist(), bits)
            # Equal values within the batch, then values whose bits were all set before.
            _, first, count = np.unique(at, axis=0, return_index=True, return_counts=True)
            known = np.all(seen[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1, axis=1)
            known[first[count > 1]] = True
            for target, chosen in ((again, at[known]), (seen, at)):
                flat = chosen.ravel()
                np.bitwise_or.at(target, flat >> np.uint64(3), np.left_shift(1, flat & np.uint64(7)).astype(np.uint8))
        task = TaskContext.get().partitionId() // merged_at_once
        used = np.flatnonzero(seen.reshape(-1, BLOCK // 8).any(axis=1))
        step = BLOCK // 8
        for block in used.tolist():
            cut = slice(block * step, (block + 1) * step)
            yield pa.RecordBatch.from_pydict(
                {"block": [block], "part": [task], "once": [seen[cut].tobytes()], "twice": [again[cut].tobytes()]}
            )

    def merge(key: tuple, rows: pa.Table) -> pa.Table:
        once, twice = _merge(rows)
        part = key[1].as_py() // merged_at_once
        return pa.table({"block": [key[0].as_py()], "part": [part], "once": [once.tobytes()], "twice": [twice.tobytes()]})

    schema = "block long, part long, once binary, twice binary"
    merged = hashes.mapInArrow(fill, schema)
    for _ in range(2):  # leaves one row of a block for every merged_at_once ** 2 tasks
        merged = merged.groupBy("block", "part").applyInArrow(merge, schema)
    seen, again = np.zeros((2, bits // BLOCK, BLOCK // 8), np.uint8)
    for row in merged.select("block", "once", "twice").toLocalIterator():
        once = np.frombuffer(row.once, np.uint8)
        again[row.block] |= np.frombuffer(row.twice, np.uint8) | (seen[row.block] & once)
        seen[row.block] |= once
    return again.tobytes()


def _may_repeat(hashes: list[bytes], twice: np.ndarray) -> np.ndarray:
    if not hashes:
        return np.zeros(0, bool)
    at = _positions(hashes, twice.size * 8)
    return np.all(twice[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1, axis=1)


def _hashes(docs: DataFrame, text: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            yield pa.RecordBatch.from_pydict(
                {"id": piece.column(0), "hash": pa.array([normalised_hash(t) for t in texts(piece.column(1))], pa.binary())}
            )

    narrow = docs.select(F.col("doc_id").cast("long").alias("id"), F.col(text).alias("text"))
    return narrow.mapInArrow(run, "id long, hash binary")


def duplicate_groups(docs: DataFrame, text: str = "text", max_bits: int = 1 << 28) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. Of equal
    texts the row with the largest doc_id stays. Rows that share that doc_id all count as
    kept. A null doc_id loses to any other; a group of null doc_ids only keeps them all.
    """
    spark = docs.sparkSession
    hashed = cut_lineage(_hashes(docs, text), spark, "text-hashes")
    twice = spark.sparkContext.broadcast(repeat_filter(hashed.select("hash"), max_bits))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(twice.value, np.uint8)
        for batch in batches:
            found = _may_repeat(batch.column(1).to_pylist(), bits)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], ["id", "hash", "maybe"])

    checked = hashed.mapInArrow(look_up, "id long, hash binary, maybe boolean")
    maybe = checked.where("maybe").drop("maybe")
    groups = maybe.groupBy("hash").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    sizes = groups.select("hash", F.col("group_size").alias(WEIGHT))
    repeated = salted_join(maybe, groups, ["hash"], "inner", sizes)
    single = checked.where("not maybe").select("hash", "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    return repeated.select(single.columns).unionAll(single).select(
        F.col("id").alias("doc_id"),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("hash")).alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame, text: str = "text", max_bits: int = 1 << 28) -> DataFrame:
    """The documents without exact copies, all their columns unchanged.

    Exactly one row of each group of equal texts stays, one with the largest doc_id.
    Rows without a copy are not shuffled, nor do they leave Spark: the filter holds hashes
    of the texts in lower case. `lower` changes more letters than A-Z, so equal texts have
    equal hashes; the few others that do are told apart by the exact comparison."""
    spark = docs.sparkSession
    rough = F.unhex(F.sha2(F.lower(F.coalesce(F.col(text), F.lit(""))), 256))
    hashed = cut_lineage(docs.select(rough.alias("hash")), spark, "text-hashes")
    twice = spark.sparkContext.broadcast(repeat_filter(hashed, max_bits))

    @F.arrow_udf("boolean")
    def may_repeat(hashes: pa.Array) -> pa.Array:
        return pa.array(_may_repeat(hashes.to_pylist(), np.frombuffer(twice.value, np.uint8)))

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            hashes = [normalised_hash(t) for t in texts(piece.column(1))]
            yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(hashes, pa.binary())], ["document", "hash"])

    whole = docs.where(may_repeat(rough)).select(F.struct(*docs.columns).alias("document"), F.col(text).alias("text"))
    repeated = whole.mapInArrow(exact, StructType([whole.schema["document"]]).add("hash", "binary"))
    order = F.struct(F.col("document.doc_id"), F.xxhash64("document"))
    first = repeated.groupBy("hash").agg(F.max_by("document", order).alias("document"))
    return docs.where(~may_repeat(rough)).unionAll(first.select("document.*"))
