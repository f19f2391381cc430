"""From raw documents to token ids for training, in five stages.

Every stage takes the documents that the stage before kept and writes what it keeps, so a
run can be resumed after any of them and a lost executor costs one stage at most:

1. reject documents that learned quality rules find poor,
2. keep one of each group of equal texts,
3. keep one of each group of near duplicates,
4. mix the sources to their target weights, which repeats or leaves out documents,
5. encode the texts as token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from handover.llm import bpe, exact_dedup, mixing, quality_rules, simhash
from handover.llm.queries import DOCUMENTS, SEED, learned_quality, tokenizer_path
from handover.sources.storage import cut_lineage
from handover.sources.tables import read_table


def reject_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the quality rules, which are learned from the labels."""
    counted = cut_lineage(quality_rules.text_statistics(docs, with_document=True), spark, "text-statistics")
    rules = learned_quality(spark, sf_dir, counted)
    return counted.where(~quality_rules.base_failed() & quality_rules.verdict(rules)).select("document.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest ID of each group of near duplicates."""
    dropped = simhash.near_duplicates(docs).where("doc_id != component_id").select(F.col("doc_id").alias("_dropped"))
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, repeated as often as it takes them."""
    keyed = cut_lineage(mixing.keyed_sizes(docs, SEED), spark, "mixing-sizes")
    cuts = cut_lineage(mixing.source_cuts(keyed, mixing.source_budgets(keyed)), spark, "source-cuts")
    return mixing.mix(docs, cuts, SEED)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id and token ids of every text."""
    return bpe.encode_texts(docs, tokenizer_path())


STAGES = [
    ("quality rules", reject_poor),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is written and read back."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), spark, name.replace(" ", "-"))
    return docs
