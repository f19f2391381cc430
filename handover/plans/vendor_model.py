"""Which vendor a leaver adopts next, learned from earlier months.

Training rows are the switches of the months before the predicted one; a leaver is described
by the device left and the owner's profile, never by what was adopted in the predicted month.
All features are categories, so equal rows are counted and the model is fitted on the counts:
its training set grows with the number of different leavers, not with the number of rows.
Features are hashed into a fixed number of columns, which needs no list of their values and
takes vendors that training has not seen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from handover.config import ZERO_ID
from handover.plans.switch_facts import switch_facts
from handover.sources.storage import cut_lineage
from handover.sources.tables import AFFLUENCE, TELCO

FEATURES = (
    "market", "old_device_vendor", "old_platform", "old_pricegrade", "gender", "age_cat", "connection_type", "affluence",
)
LEAVER = ["market", "old_ifa"]
TRAINED_ON = (1, 2)
PREDICTED = 3


def train(facts: DataFrame, months: Sequence[int] = TRAINED_ON) -> PipelineModel:
    """Fit a multinomial logistic regression on the facts of some months."""
    known = facts.where(F.col("month").isin(*months) & F.col("new_device_vendor").isNotNull())
    counted = known.fillna("none", list(FEATURES)).groupBy(*FEATURES, "new_device_vendor").agg(F.count(F.lit(1)).cast("double").alias("n"))
    vendor = StringIndexer(inputCol="new_device_vendor", outputCol="label")
    hashed = FeatureHasher(inputCols=list(FEATURES), outputCol="features", numFeatures=1024)
    model = LogisticRegression(weightCol="n", regParam=1e-4, maxIter=60, family="multinomial")
    return Pipeline(stages=[vendor, hashed, model]).fit(cut_lineage(counted, facts.sparkSession, "vendor-training"))


def predict(model: PipelineModel, facts: DataFrame, month: int = PREDICTED) -> DataFrame:
    """(market, ifa, predicted) for every leaver of a month.

    Of several switches in the month, the one whose features sort last describes the leaver."""
    leavers = facts.where((F.col("month") == month) & (F.col("old_ifa") != ZERO_ID))
    features = [f for f in FEATURES if f not in LEAVER]
    one_each = leavers.groupBy(*LEAVER).agg(F.max(F.struct(*features)).alias("f")).select(*LEAVER, "f.*").fillna("none", features)
    vendor, hashed, classifier = model.stages
    names = IndexToString(inputCol="prediction", outputCol="predicted", labels=vendor.labels)
    scored = names.transform(classifier.transform(hashed.transform(one_each)))
    return scored.select("market", F.col("old_ifa").alias("ifa"), "predicted")


def leaver_facts(spark: SparkSession, root: str) -> DataFrame:
    """The facts that training and prediction read, stored once for both."""
    facts = switch_facts(spark, root, (TELCO, AFFLUENCE)).select(*LEAVER, "month", *FEATURES[1:], "new_device_vendor")
    return cut_lineage(facts, spark, "leaver-facts")


def next_vendor_model(spark: SparkSession, root: str) -> DataFrame:
    """The vendor that each March leaver is expected to adopt, learned from January and February."""
    facts = leaver_facts(spark, root)
    return predict(train(facts), facts)


def share_right(predictions: DataFrame, facts: DataFrame, month: int = PREDICTED) -> DataFrame:
    """right: the share of leavers with an adopted vendor for whom it is the predicted one;
    most_common: the same if all were given the month's most adopted vendor."""
    adopted = facts.where((F.col("month") == month) & F.col("new_device_vendor").isNotNull() & (F.col("old_ifa") != ZERO_ID))
    ids = adopted.select("market", F.col("old_ifa").alias("ifa"), F.col("new_device_vendor").alias("vendor"))
    top = ids.groupBy("vendor").count().orderBy(F.desc("count"), "vendor").select("vendor").first()
    judged = ids.join(predictions, ["market", "ifa"]).groupBy("market", "ifa").agg(
        F.max((F.col("vendor") == F.col("predicted")).cast("int")).alias("right"),
        F.max((F.col("vendor") == F.lit(top.vendor if top else None)).cast("int")).alias("most_common"),
    )
    return judged.agg(F.avg("right").alias("right"), F.avg("most_common").alias("most_common"))


def next_vendor_model_quality(spark: SparkSession, root: str) -> DataFrame:
    """How often the March predictions are right, beside the most adopted vendor's share."""
    facts = leaver_facts(spark, root)
    return share_right(predict(train(facts), facts), facts)
