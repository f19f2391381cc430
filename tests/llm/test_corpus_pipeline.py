"""The pipeline from documents to token ids, on made-up texts whose fate is known."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from handover.llm.queries import tokenizer_path

SCHEMA = "doc_id long, text string, source string, _dropped string"


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_root):
    rng = np.random.default_rng(5)
    words = np.array([f"w{i}" for i in range(5000)])
    clean = {i: " ".join(rng.choice(words, 120)) for i in range(200)}
    rows = [(i, t, "large" if i % 4 else None, "x") for i, t in clean.items()]
    long = " ".join(rng.choice(words, 3000))
    rows += [(1000, clean[7].upper(), "large", None), (1001, long, "large", None), (1002, long + " end", "large", None)]
    rows += [(1003, None, "large", None), (1004, "too short", None, None), (1005, "again and again " * 50, "large", None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_root}/documents.parquet")
    labels = [(i, 1) for i in range(0, 200, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_root}/labels.parquet")

    docs, left = spark.read.parquet(f"{tmp_root}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        found = stage(spark, docs, tmp_root)
        assert number == len(corpus_pipeline.STAGES) - 1 or found.columns == docs.columns
        found.write.parquet(f"{tmp_root}/{number}.parquet")
        docs = spark.read.parquet(f"{tmp_root}/{number}.parquet")
        left.append(Counter(r.doc_id for r in docs.select("doc_id").collect()))
    assert set(left[0]) == {*clean, 1000, 1001, 1002}
    assert set(left[1]) == set(left[0]) - {7}  # of equal texts the largest ID stays
    assert left[2] == Counter(set(left[1]) - {1002})
    # Sources share one and a half times all words by weight, none more than twice its own.
    assert set(left[3]) <= set(left[2]) and max(left[3].values()) <= 2
    sizes = {i: len(t.split()) for i, t in clean.items()} | {1000: 120, 1001: 3000}
    assert abs(sum(n * sizes[i] for i, n in left[3].items()) / sum(sizes[i] for i in left[2]) - 1.5) < 0.15
    known = Tokenizer.from_file(tokenizer_path(os.environ["TOKENIZER_DIR"]))
    texts = {r[0]: r[1] for r in rows}
    assert left[4] == left[3]
    assert all(r.ids == known.encode(texts[r.doc_id], add_special_tokens=False).ids for r in docs.collect())


def test_an_empty_folder_gives_no_ids(spark, tmp_root):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_root}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_root}/labels.parquet")
    assert corpus_pipeline.run(spark, tmp_root).count() == 0
