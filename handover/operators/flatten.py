"""Flattening nested switch rows into one flat old/new device table.

A switch row holds two IDs (old_ifa -> new_ifa) and a device struct per side. The
flat table lifts the struct fields to prefixed columns and replaces the free-text
release year by a cleaned year of manufacture.

Two flavours exist:

* `flatten_aligned`: one projection, one output row per switch row, no shuffle.
* `flatten_compat`: the legacy layout splits both sides off and joins them back on
  one ID each, so a switch (o, n) becomes a(o) * b(n) rows, where a and b count the
  switch rows sharing that old or new ID, and device attributes mix across
  switches. It is reproduced exactly with salted joins so that the all-zero ID,
  whose group is squared, does not sink a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from handover.config import DEFAULT_SKEW, SkewPolicy
from handover.functions.columns import DEVICE_FIELDS, DEVICE_NON_YEAR_FIELDS, clean_release_year
from handover.operators.skew import ROW_HASH, ROWS, WEIGHT, key_counts, row_hash, salted_join

OLD_STRUCT = "device_old"
NEW_STRUCT = "device_new"
OLD_COLUMNS = tuple(f"old_{f}" for f in DEVICE_NON_YEAR_FIELDS)
NEW_COLUMNS = tuple(f"new_{f}" for f in DEVICE_NON_YEAR_FIELDS)
YEAR_COLUMNS = ("old_device_year_of_mfg", "new_device_year_of_mfg")


def expand_struct(df: DataFrame, struct: str, keep: Sequence[str] = ()) -> DataFrame:
    """All fields of `struct` as top-level columns, beside the `keep` columns.
    A null struct gives null fields; new struct fields flow through unchanged."""
    return df.select(F.col(f"{struct}.*"), *keep)


def prefix_columns(df: DataFrame, prefix: str, skip: Sequence[str] = ()) -> DataFrame:
    """Prefix every column not in `skip`."""
    return df.withColumnsRenamed({c: prefix + c for c in df.columns if c not in skip})


def id_pairs(switches: DataFrame, keep: Sequence[str] = ("market",)) -> DataFrame:
    """The (old_ifa, new_ifa) pairs of the switch rows, repeats kept."""
    return switches.select(*keep, "old_ifa", "new_ifa")


def side_columns(struct: str, prefix: str, fields: Sequence[str] = DEVICE_FIELDS) -> list[Column]:
    """Prefixed columns for the fields of one device struct."""
    return [F.col(f"{struct}.{f}").alias(prefix + f) for f in fields]


def side_columns_cleaned(struct: str, prefix: str) -> list[Column]:
    """The nine non-year fields of one device struct, prefixed, and its cleaned
    year of manufacture as {prefix}device_year_of_mfg."""
    return [
        *side_columns(struct, prefix, DEVICE_NON_YEAR_FIELDS),
        clean_release_year(F.col(f"{struct}.device_year_of_release")).alias(f"{prefix}device_year_of_mfg"),
    ]


def with_release_years(df: DataFrame) -> DataFrame:
    """Replace old_/new_device_year_of_release by cleaned old_/new_device_year_of_mfg."""
    return df.withColumns(
        {
            "old_device_year_of_mfg": clean_release_year("old_device_year_of_release"),
            "new_device_year_of_mfg": clean_release_year("new_device_year_of_release"),
        }
    ).drop("old_device_year_of_release", "new_device_year_of_release")


def flat_columns(lead: Sequence[str] = ("market",), middle: Sequence[str] = ("period",)) -> list[str]:
    """Column order of the flat table: lead, IDs, old side, middle, new side, years."""
    return [*lead, "old_ifa", "new_ifa", *OLD_COLUMNS, *middle, *NEW_COLUMNS, *YEAR_COLUMNS]


def flatten_aligned(
    switches: DataFrame, lead: Sequence[str] = ("market",), middle: Sequence[str] = ("period",)
) -> DataFrame:
    """One flat row per switch row, each side taken from that row's own struct."""
    flat = switches.select(
        *lead,
        "old_ifa",
        "new_ifa",
        *side_columns(OLD_STRUCT, "old_"),
        *middle,
        *side_columns(NEW_STRUCT, "new_"),
    )
    return with_release_years(flat).select(*flat_columns(lead, middle))


def squared_counts(switches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Weights of a self-join: a group of n rows on one key gives n * n rows."""
    counts = key_counts(switches, keys, ROWS)
    return counts.withColumn(WEIGHT, F.col(ROWS).cast("double") * F.col(ROWS))


def compat_new_side(
    switches: DataFrame, partition_keys: Sequence[str] = ("market",), policy: SkewPolicy = DEFAULT_SKEW
) -> DataFrame:
    """ID pairs left-joined to every new-side row sharing their new_ifa.

    This is the small half of the legacy flattening: it grows the pair table by
    b(n), not a(o) * b(n), so it is done first and shuffled while still small. The
    release year is cleaned here, once per new-side row, not once per output row.
    A hash of the whole switch row stays with each pair, so that equal pairs can be
    spread by the joins on the old ID that follow."""
    keys = list(partition_keys)
    pairs = id_pairs(switches.withColumn(ROW_HASH, row_hash(switches)), [*keys, ROW_HASH])
    new_side = switches.select(*keys, "new_ifa", *side_columns_cleaned(NEW_STRUCT, "new_"))
    new_w = squared_counts(switches, [*keys, "new_ifa"])
    return salted_join(pairs, new_side, [*keys, "new_ifa"], "left", new_w, policy, multiplies=True)


def compat_old_side(
    switches: DataFrame, partition_keys: Sequence[str] = ("market",), carry: Sequence[str] = ("period",)
) -> DataFrame:
    """Old-side rows keyed by old_ifa, with the cleaned release year and the `carry`
    columns of their switch row."""
    return switches.select(*partition_keys, "old_ifa", *side_columns_cleaned(OLD_STRUCT, "old_"), *carry)


def flatten_compat(
    switches: DataFrame,
    partition_keys: Sequence[str] = ("market",),
    carry: Sequence[str] = ("period",),
    policy: SkewPolicy = DEFAULT_SKEW,
) -> DataFrame:
    """The legacy flattening: ID pairs left-joined to every old-side row with
    the same old_ifa and every new-side row with the same new_ifa.

    `carry` columns (the period or month) come from the matched old-side row, so a
    null old_ifa also loses them. Joins are within `partition_keys` (the market).
    Both are left joins on columns of the pair, so their order does not change the
    rows; the squaring old-ID join comes last, so its output is never shuffled.
    """
    keys = list(partition_keys)
    with_new = compat_new_side(switches, keys, policy)
    old_w = squared_counts(switches, [*keys, "old_ifa"])
    old_side = compat_old_side(switches, keys, carry)
    joined = salted_join(with_new, old_side, [*keys, "old_ifa"], "left", old_w, policy, multiplies=True)
    return joined.select(*flat_columns(keys, carry))
