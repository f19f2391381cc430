"""The operators applied to the tables of a folder, each a function of (spark, root).

Results that hold texts, spans or files elsewhere are reported here by their digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from handover.llm import bpe, exact_dedup, html_text, language_model, mixing, quality_rules, sharding, simhash, suffix_dedup, url_rules, warc
from handover.sources.storage import cut_lineage, fresh_dir
from handover.sources.tables import read_table

DOCUMENTS, PAGES, LABELS = "documents", "pages", "labels"
SEED = 20
SITE_RULES = (
    url_rules.SiteRule("block", "net"),
    url_rules.SiteRule("allow", "example.net", "/en/"),
    url_rules.SiteRule("block", "example.com", "/de/"),
    url_rules.SiteRule("allow", "org", "/fr/"),
)


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level BPE vocabulary in `folder`, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log10 probability under a recurrent and a unigram model."""
    return language_model.score_documents(read_table(spark, root, DOCUMENTS))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives and report the records read back from them."""
    index = warc.write_archives(read_table(spark, root, PAGES), fresh_dir(spark, "archives"))
    return warc.read_archives(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    return html_text.extract_text(read_table(spark, root, PAGES)).withColumn("n_chars", F.length("text").cast("long"))


def labelled_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """(url, unwanted) of pages whose URL ends in the number of a labelled document, which is
    unwanted if it is poor or toxic."""
    number = F.regexp_extract(url_rules.url_parts(F.col("url"))[1], r"/(\d{1,18})[^/]*/?$", 1)
    shown = pages.select("url", number.try_cast("long").alias("doc_id"))
    judged = labels.select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("unwanted"))
    return shown.join(judged, "doc_id").select("url", "unwanted")


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, by listed sites and by rules learned from labels."""
    pages = read_table(spark, root, PAGES)
    learned = url_rules.learn_url_rules(labelled_urls(pages, read_table(spark, root, LABELS)))
    return url_rules.judge_urls(pages, SITE_RULES, learned)


def shard_documents(spark: SparkSession, root: str, n_shards: int = 24) -> DataFrame:
    """Every document with its shard, shards holding nearly equal bytes."""
    docs = read_table(spark, root, DOCUMENTS)
    totals = sharding.slot_totals(docs).collect()
    maps = fresh_dir(spark, "slot-maps")
    start = sharding.even_map(n_shards)
    sharding.store_map(spark, start, maps)
    sharding.store_map(spark, sharding.rebalance(start, {r.slot: r["bytes"] for r in totals}), maps)
    placed = sharding.place(docs, sharding.load_map(spark, maps), {r.slot: r["rows"] for r in totals})
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def learned_quality(spark: SparkSession, root: str, statistics: DataFrame) -> list[quality_rules.Rule]:
    """Rules learned from the labelled ones among documents with known statistics."""
    statistics = statistics.drop("document")
    labels = read_table(spark, root, LABELS).select(F.col("doc_id").cast("long").alias("doc_id"), "quality")
    labelled = cut_lineage(statistics.where(~quality_rules.base_failed()).join(labels, "doc_id"), spark, "labelled")
    return quality_rules.learn_rules(labelled)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its text statistics and whether it is kept."""
    counted = cut_lineage(quality_rules.text_statistics(read_table(spark, root, DOCUMENTS)), spark, "text-statistics")
    rules = learned_quality(spark, root, counted)
    failed = quality_rules.base_failed()
    return counted.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & quality_rules.verdict(rules)).alias("kept"),
    )


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    return bpe.encoding_digests(read_table(spark, root, DOCUMENTS), tokenizer_path())


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's budget."""
    keyed = cut_lineage(mixing.keyed_sizes(read_table(spark, root, DOCUMENTS), SEED), spark, "mixing-sizes")
    cuts = cut_lineage(mixing.source_cuts(keyed, mixing.source_budgets(keyed)), spark, "source-cuts")
    cuts = cuts.withColumnRenamed("source", "cut_source")
    joined = keyed.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")))
    taken = (F.col("size") * mixing.copies(F.col("key"))).alias("taken")
    return joined.select("doc_id", "size", "source_size", "target", taken, "source")


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_dedup.duplicate_groups(read_table(spark, root, DOCUMENTS))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint and its component of near duplicates."""
    found = simhash.near_duplicates(read_table(spark, root, DOCUMENTS))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document with how much of it repeats passages of earlier documents."""
    left = suffix_dedup.remove_repeats(read_table(spark, root, DOCUMENTS))
    return left.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
