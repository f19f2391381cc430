"""Sharding through fixed virtual slots.

Records hash by their ID into a fixed number of slots, thousands of them whatever the
number of shards. A small map says which shard holds each slot. Balancing looks only at
the bytes per slot and edits the map: each edit moves one slot from the fullest to the
emptiest shard, so most records stay where they are. Every edition of the map is stored
under its version number, and a reader of an old version still finds its records.

The map and the slot totals have one row per slot, so they may pass through the driver
at any size of corpus.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 4096


@dataclass(frozen=True)
class SlotMap:
    """shards[slot] is the shard that holds the slot."""

    version: int
    n_shards: int
    shards: tuple[int, ...]


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def record_size(text: Column) -> Column:
    """UTF-8 bytes of the text and 8 for the ID; a null text has none."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def slot_totals(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """slot, bytes, rows of every slot that has records."""
    sized = docs.select(slot_of(F.col("doc_id"), slots).alias("slot"), record_size(F.col("text")).alias("size"))
    return sized.groupBy("slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))


def even_map(n_shards: int, slots: int = SLOTS) -> SlotMap:
    """Version 0: equal runs of slots, before anything is known of their sizes."""
    return SlotMap(0, n_shards, tuple(s * n_shards // slots for s in range(slots)))


def rebalance(old: SlotMap, sizes: dict[int, int], n_shards: int | None = None) -> SlotMap:
    """The next version of a map, with shard sizes brought near each other.

    Moves the slot that best halves the gap between the fullest and the emptiest shard,
    until no move narrows the gap. `n_shards` may add shards, which start empty, or
    remove the last ones, whose slots go to the emptiest others."""
    n = n_shards or old.n_shards
    shards = list(old.shards)
    held: list[list[tuple[int, int]]] = [[] for _ in range(n)]
    load = [0] * n
    homeless = []
    for slot, shard in enumerate(shards):
        entry = (sizes.get(slot, 0), slot)
        if shard < n:
            held[shard].append(entry)
            load[shard] += entry[0]
        else:
            homeless.append(entry)
    for entries in held:
        entries.sort()

    def put(entry: tuple[int, int], shard: int) -> None:
        insort(held[shard], entry)
        load[shard] += entry[0]
        shards[entry[1]] = shard

    for entry in sorted(homeless, reverse=True):
        put(entry, load.index(min(load)))
    while True:
        full, empty = load.index(max(load)), load.index(min(load))
        gap = load[full] - load[empty]
        entries = held[full]
        at = bisect_left(entries, (gap / 2,))
        near = [e for e in entries[max(0, at - 1) : at + 1] if 0 < e[0] < gap]
        if not near:
            return SlotMap(old.version + 1, n, tuple(shards))
        moved = min(near, key=lambda e: abs(e[0] - gap / 2))
        entries.remove(moved)
        load[full] -= moved[0]
        put(moved, empty)


def store_map(spark: SparkSession, slot_map: SlotMap, path: str) -> None:
    """Add one version to the maps stored under `path`."""
    rows = [(slot_map.version, slot_map.n_shards, slot, shard) for slot, shard in enumerate(slot_map.shards)]
    table = spark.createDataFrame(rows, "version int, n_shards int, slot int, shard int")
    table.coalesce(1).write.mode("append").parquet(path)


def load_map(spark: SparkSession, path: str, version: int | None = None) -> SlotMap:
    """A stored version of the map, the newest by default."""
    maps = spark.read.parquet(path)
    if version is None:
        version = maps.agg(F.max("version")).first()[0]
    rows = maps.where(F.col("version") == version).orderBy("slot").collect()
    return SlotMap(version, rows[0].n_shards, tuple(r.shard for r in rows))


def place(docs: DataFrame, slot_map: SlotMap, totals: dict[int, int]) -> DataFrame:
    """doc_id, size, text_crc32, virtual_slot, shard and position of every record.

    position numbers the records of a shard from 0 without gaps, slot after slot and by
    doc_id within a slot; `totals` has the rows of each slot. A null text counts as
    empty; rows with equal IDs share a slot and are numbered by their checksum."""
    spark, first, reached = docs.sparkSession, [], [0] * slot_map.n_shards
    for slot, shard in enumerate(slot_map.shards):
        first.append((slot, shard, reached[shard]))
        reached[shard] += totals.get(slot, 0)
    starts = spark.createDataFrame(first, "virtual_slot int, shard int, first long")
    narrow = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        record_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit(""))).alias("text_crc32"),
        slot_of(F.col("doc_id"), len(slot_map.shards)).alias("virtual_slot"),
    )
    numbered = narrow.selectExpr(
        "*", "row_number() over (partition by virtual_slot order by doc_id, text_crc32, size) - 1 as within"
    )
    placed = numbered.join(F.broadcast(starts), "virtual_slot")
    return placed.select(
        "doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("first") + F.col("within")).alias("position")
    )
