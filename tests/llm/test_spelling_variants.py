"""Spelling variants against a comparison of every word with every other."""

from __future__ import annotations

import random

import pytest

from handover.llm import spelling_variants


def is_near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts: dict[str, int]) -> set[tuple]:
    form, near = {}, {w: [v for v in counts if is_near(v, w)] for w in counts}
    for w, vs in near.items():
        best = min(vs, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.fixture(scope="module")
def counts() -> dict[str, int]:
    """Words of few letters, so that many are near each other and counts tie."""
    random.seed(5)
    words = {"".join(random.choice("abé") for _ in range(random.randint(5, 9))) for _ in range(400)}
    return {w: random.choice([3, 3, 6, 12, 13, 30, 70]) for w in sorted(words)} | {"abé" * 700: 3, "abé" * 700 + "b": 9}


@pytest.mark.parametrize("indexed", [8192, 7])
def test_variants_match_brute_force(spark, counts, indexed):
    """In one index per group, and in several."""
    rows = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
    found = spelling_variants.variants(rows, indexed=indexed)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    got = list(map(tuple, found.collect()))
    assert len(got) == len(counts) and set(got) == expected(counts)


def test_words_are_runs_of_letters(spark):
    texts = [("Ça va, HÉLÉNE? hÉlÉne's",), (None,), ("",), ("12 -",), ("hÉlÉne abcd hÉlÉne",)]
    docs = spark.createDataFrame(texts, "text string")
    runs = docs.selectExpr("text").select(spelling_variants.runs_of_letters(docs.text).alias("w"))
    assert [w for r in runs.collect() for w in r.w or [] if w] == ["Ça", "va", "hÉlÉne", "hÉlÉne", "s", "hÉlÉne", "abcd", "hÉlÉne"]
    words = runs.selectExpr("explode(w) as word")
    assert list(map(tuple, spelling_variants.vocabulary(words).collect())) == [("hÉlÉne", 4)]


def test_no_words_give_no_rows(spark):
    assert spelling_variants.variants(spark.createDataFrame([], "word string, n long")).count() == 0
