"""Predicting the affluence class of switchers that have no affluence score.

Only Malaysian devices are scored, and not all of them. A Spark ML random forest
learns the class from what the other feeds say about a device in the same month:
the price, price grade, platform and vendor of the device it left and of the one it
adopted, its telco profile (gender, age band, connection type, active days, number
of carriers), how many life-stage segments hold it and its household size.

Training holds out a fifth of the labelled IDs, chosen by a hash of the ID so the
split is reproducible; `affluence_model_quality` reports accuracy on them next to
the share of their most common class.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from handover.functions.columns import null_safe_size
from handover.sources.storage import cut_lineage
from handover.sources.tables import AFFLUENCE, HOUSEHOLDS, LIFESTAGE, SWITCHES, TELCO, read_table

KEYS = ["market", "period", "ifa"]
CLASSES = ("low", "mid", "high", "affluent")
CATEGORICAL = ("old_platform", "old_vendor", "new_platform", "new_vendor", "gender", "age_cat", "connection_type")
NUMERIC = (
    "old_price", "new_price", "old_grade", "new_grade", "switch_rows", "active_days", "carriers",
    "segments", "household_size",
)


def _grade(c):
    g = F.col(c)
    return F.when(g.isin("1", "2", "3", "4", "5"), g.cast("double"))


def _feature_tables(spark: SparkSession, root: str, markets: DataFrame | None = None) -> tuple[DataFrame, ...]:
    """What each feed says about a device: switches, telco profiles and life-stage segments
    by market, period and ID, households by market and ID. Every aggregation is keyed by ID,
    so nothing is gathered whole. `markets` (market) leaves out the rows of all others."""

    def read(table: str) -> DataFrame:
        feed = read_table(spark, root, table)
        return feed if markets is None else feed.join(F.broadcast(markets), "market", "left_semi")

    sw = read(SWITCHES).where(F.col("old_ifa").isNotNull())
    switch_f = sw.groupBy("market", "period", F.col("old_ifa").alias("ifa")).agg(
        F.avg("device_old.price").alias("old_price"),
        F.avg("device_new.price").alias("new_price"),
        F.min(_grade("device_old.pricegrade")).alias("old_grade"),
        F.min(_grade("device_new.pricegrade")).alias("new_grade"),
        F.count(F.lit(1)).cast("double").alias("switch_rows"),
        F.min("device_old.platform").alias("old_platform"),
        F.min("device_old.device_vendor").alias("old_vendor"),
        F.min("device_new.platform").alias("new_platform"),
        F.min("device_new.device_vendor").alias("new_vendor"),
    )
    telco_f = read(TELCO).groupBy("market", "period", "ifa").agg(
        F.min("gender").alias("gender"),
        F.min("age_cat").alias("age_cat"),
        F.min("connection_type").alias("connection_type"),
        F.avg("active_days").alias("active_days"),
        F.max(null_safe_size("cellular_carriers")).cast("double").alias("carriers"),
    )
    seg_f = read(LIFESTAGE).groupBy("market", "period", "ifa").agg(
        F.countDistinct("segment").cast("double").alias("segments")
    )
    hh_f = (
        read(HOUSEHOLDS)
        .select("market", F.explode("household_members").alias("ifa"), "household_size")
        .where(F.col("ifa").isNotNull())
        .groupBy("market", "ifa")
        .agg(F.max("household_size").cast("double").alias("household_size"))
    )
    return switch_f, telco_f, seg_f, hh_f


def _filled(features: DataFrame) -> DataFrame:
    return features.fillna({c: "unknown" for c in CATEGORICAL}).fillna({c: -1.0 for c in NUMERIC})


def device_features(spark: SparkSession, root: str) -> DataFrame:
    """One feature row per (market, period, ifa) seen as a switch's old device or in
    the telco feed."""
    switch_f, telco_f, seg_f, hh_f = _feature_tables(spark, root)
    return _filled(switch_f.join(telco_f, KEYS, "full_outer").join(seg_f, KEYS, "left").join(hh_f, ["market", "ifa"], "left"))


def labelled_rows(spark: SparkSession, root: str) -> DataFrame:
    """(market, period, ifa, label) for every non-null affluence class; an ID with
    two classes in a period gives two rows."""
    return (
        read_table(spark, root, AFFLUENCE)
        .where(F.col("final_affluence").isin(*CLASSES))
        .select("market", "period", "ifa", F.col("final_affluence").alias("label"))
        .distinct()
    )


def labelled_features(spark: SparkSession, root: str) -> DataFrame:
    """`labelled_rows` with the columns of `device_features`.

    The short labelled rows look up their household first, as that goes by other keys than
    the rest; so no feature row is moved a second time, and none of a market without labels."""
    markets = read_table(spark, root, AFFLUENCE).select("market").distinct()
    switch_f, telco_f, seg_f, hh_f = _feature_tables(spark, root, markets)
    found = labelled_rows(spark, root).join(hh_f, ["market", "ifa"], "left")
    found = found.join(switch_f, KEYS, "left").join(telco_f.withColumn("profiled", F.lit(True)), KEYS, "left").join(seg_f, KEYS, "left")
    # Segments and households describe only devices that the first two feeds know.
    seen = F.col("switch_rows").isNotNull() | F.col("profiled").isNotNull()
    return _filled(found.withColumns({c: F.when(seen, F.col(c)) for c in ("segments", "household_size")}).drop("profiled"))


def _pipeline(seed: int) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    label = StringIndexer(inputCol="label", outputCol="label_ix", stringOrderType="alphabetAsc")
    assembler = VectorAssembler(inputCols=[f"{c}_ix" for c in CATEGORICAL] + list(NUMERIC), outputCol="features")
    forest = RandomForestClassifier(
        labelCol="label_ix", featuresCol="features", numTrees=60, maxDepth=8, maxBins=64, seed=seed
    )
    return Pipeline(stages=[*indexers, label, assembler, forest])


def _held_out(ifa_col) -> F.Column:
    """A reproducible fifth of IDs, chosen by hash."""
    return F.pmod(F.xxhash64(ifa_col), F.lit(5)) == 0


@dataclass
class AffluenceModel:
    model: PipelineModel
    labels: list[str]

    def predict(self, features: DataFrame) -> DataFrame:
        scored = self.model.transform(features)
        to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=self.labels)
        return to_label.transform(scored)


def train_affluence_model(
    spark: SparkSession, root: str, seed: int = 7, features: DataFrame | None = None
) -> tuple[AffluenceModel, DataFrame]:
    """Fit on four fifths of the labelled IDs; return the model and the held-out rows.

    `features` are those of `device_features`, when the caller has them stored."""
    if features is None:
        data = labelled_features(spark, root)
    else:
        data = _filled(labelled_rows(spark, root).join(features, KEYS, "left"))
    # Every indexer and the forest read the rows again; the joins are done once.
    data = cut_lineage(data, spark, "affluence-training")
    train = data.where(~_held_out(F.col("ifa")))
    test = data.where(_held_out(F.col("ifa")))
    model = _pipeline(seed).fit(train)
    labels = list(model.stages[len(CATEGORICAL)].labels)
    return AffluenceModel(model, labels), test


def affluence_model_quality(spark: SparkSession, root: str) -> DataFrame:
    """Held-out accuracy and the held-out share of the most common class."""
    model, test = train_affluence_model(spark, root)
    scored = model.predict(test)
    per_label = scored.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.sum((F.col("predicted") == F.col("label")).cast("long")).alias("hits")
    )
    return per_label.agg(
        (F.sum("hits") / F.sum("n")).alias("accuracy"), (F.max("n") / F.sum("n")).alias("majority_share")
    )


def affluence_model_for_unscored(spark: SparkSession, root: str) -> DataFrame:
    """Predicted affluence class for every (market, period, old ID) of the switch
    feed without a labelled affluence row for that period and ID."""
    features = cut_lineage(device_features(spark, root), spark, "device-features")
    model, _ = train_affluence_model(spark, root, features=features)
    targets = (
        read_table(spark, root, SWITCHES)
        .where(F.col("old_ifa").isNotNull())
        .select("market", "period", F.col("old_ifa").alias("ifa"))
        .distinct()
        .join(labelled_rows(spark, root).select("period", "ifa"), ["period", "ifa"], "left_anti")
    )
    feats = _filled(targets.join(features, KEYS, "left"))
    return model.predict(feats).select("market", "period", "ifa", "predicted")
