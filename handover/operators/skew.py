"""Skew-safe equi-joins by salting hot keys.

The switch feed is heavily skewed: the opted-out all-zero ID sits on about a tenth of
all rows, and any key may in principle hold a third of them. A plain shuffle join
sends every row of a key to one task, and the legacy-layout joins square such a
group, so one task would have to produce n^2 rows.

The remedy here is explicit salting:

* `hot_keys` turns pre-aggregated per-key weights (expected output rows) into the
  list of hot keys. A key is hot when it holds more than one share of the total
  weight, a share being 1 / (`SkewPolicy.slices` x shuffle partitions). No more keys
  than there are shares can exceed one, so the list is bounded by the cluster's own
  setting and can be collected and broadcast at any data size.
* a hot key gets one salt per share it holds, but never more than it has rows on the
  side that is split, so the copies of the other side never outnumber the output.
* `spread` gives each row of the split side a deterministic salt, a hash of the row,
  so a recomputed task assigns the same salts. Callers that project rows down to a
  few columns first keep a `row_hash` of the whole row, else equal projections would
  share one salt. Rows with a null key match nothing in an equi-join; they get a
  negative salt, which no row of the other side carries.
* `replicate` copies each row of the other side to every salt of its key.

Joining on keys + salt then yields exactly the rows of the unsalted join, with a hot
key's work divided over its salts. The plan has the same shape with and without hot
keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from handover.config import DEFAULT_SKEW, SkewPolicy

SALT = "_salt"
NSALT = "_nsalt"
WEIGHT = "weight"
ROWS = "_split_rows"
ROW_HASH = "_row_hash"
_OTHER = "_split_other"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def row_hash(df: DataFrame) -> Column:
    """Hash of the whole row, to be kept as ROW_HASH when the row is projected."""
    return F.xxhash64(*[F.col(c) for c in df.columns]).alias(ROW_HASH)


def _any_null(keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def key_counts(df: DataFrame, keys: Sequence[str], name: str = WEIGHT) -> DataFrame:
    """Rows per non-null key; map-side partial aggregation keeps this skew-proof."""
    return df.where(~_any_null(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


class HotKeys:
    """The salted keys of one join phase, materialised once as a local relation, so
    that every join of the phase sees the same keys and salt counts."""

    def __init__(self, frame: DataFrame, keys: Sequence[str], count: int):
        self.frame = frame
        self.keys = list(keys)
        self.count = count


def hot_keys(weights: DataFrame, keys: Sequence[str], policy: SkewPolicy = DEFAULT_SKEW) -> HotKeys:
    """Every key that holds more than one share of the total weight, with its salts.

    `weights` has the keys and `weight`, the rows a key is expected to produce. Where
    that is not the number of rows on the split side, a column ROWS gives the latter.
    """
    spark = weights.sparkSession
    shares = policy.slices * shuffle_partitions(spark)
    rows = F.col(ROWS) if ROWS in weights.columns else F.col(WEIGHT)
    other = F.col(_OTHER) if _OTHER in weights.columns else F.lit(False)
    total = Observation()
    heaviest = (
        weights.select(*keys, F.col(WEIGHT).cast("double").alias(WEIGHT), rows.cast("double").alias(ROWS), other.alias(_OTHER))
        .observe(total, F.sum(WEIGHT).alias("weight"))
        .orderBy(F.col(WEIGHT).desc(), *keys)
        .limit(shares)
    )
    found = heaviest.collect()
    share = (total.get["weight"] or 0.0) / shares if found else 0.0
    hot = []
    for r in found:
        salts = min(-(-r[WEIGHT] // share), r[ROWS]) if share else 1
        if r[WEIGHT] > share and salts > 1:
            hot.append((*[r[k] for k in keys], int(salts), r[_OTHER]))
    schema = heaviest.select(*keys, F.lit(1).alias(NSALT), _OTHER).schema
    return HotKeys(spark.createDataFrame(hot, schema), keys, len(hot))


def _salts(df: DataFrame, keys: Sequence[str], hot: HotKeys, splits: Column, null_salt: Column) -> DataFrame:
    """Explode SALT: one salt from the row's hash where `splits`, else every salt."""
    hashed = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.col(NSALT)).cast("int")
    salts = (
        F.when(_any_null(keys), F.array(null_salt.cast("int")))
        .when(F.col(NSALT).isNull(), F.array(F.lit(0)))
        .when(splits, F.array(hashed))
        .otherwise(F.sequence(F.lit(0), F.col(NSALT) - 1))
    )
    salted = df.join(F.broadcast(hot.frame), list(keys), "left")
    return salted.withColumn(SALT, F.explode(salts)).select(*df.columns, SALT)


def spread(df: DataFrame, keys: Sequence[str], hot: HotKeys, multiplies: bool = False) -> DataFrame:
    """Add SALT to the side that is split.

    `multiplies` says that the joins to come produce far more rows than they read.
    Adaptive execution cannot foresee that and would merge the small salted
    partitions into a few tasks; the session's partition count is then kept."""
    parts = shuffle_partitions(df.sparkSession)
    null_salt = F.lit(-1) - F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(parts))
    salted = _salts(df, keys, hot, ~F.col(_OTHER), null_salt)
    return salted.repartition(parts, *keys, SALT) if multiplies else salted


def replicate(df: DataFrame, keys: Sequence[str], hot: HotKeys) -> DataFrame:
    """Add SALT to the other side: every salt of its key, 0 for keys that are not hot."""
    return _salts(df, keys, hot, F.col(_OTHER), F.lit(0))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    weights: DataFrame | None = None,
    policy: SkewPolicy = DEFAULT_SKEW,
    multiplies: bool = False,
) -> DataFrame:
    """left.join(right, keys, how) with hot keys spread over several tasks.

    `weights` (keys..., weight) says how many rows each key is expected to produce.
    By default a left join counts the left side's rows; an inner join counts both
    sides and splits, key by key, the side with more rows. Supply weights from
    cheaper inputs when a side is itself an expensive plan. Only inner and left joins
    are supported, the two kinds whose rows do not depend on the right side's salt.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"salted_join supports left and inner joins, not {how!r}")
    if weights is None and how == "inner":
        sides = key_counts(left, keys, "_l").join(key_counts(right, keys, "_r"), list(keys))
        weights = sides.select(
            *keys,
            (F.col("_l").cast("double") * F.col("_r")).alias(WEIGHT),
            F.greatest("_l", "_r").alias(ROWS),
            (F.col("_r") > F.col("_l")).alias(_OTHER),
        )
    elif weights is None:
        weights = key_counts(left, keys)
    hot = hot_keys(weights, keys, policy)
    return spread(left, keys, hot, multiplies).join(replicate(right, keys, hot), [*keys, SALT], how).drop(SALT)
