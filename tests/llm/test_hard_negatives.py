"""Hard negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from handover.llm import hard_negatives
from handover.llm.hard_negatives import Summaries


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    """Clusters with ties and copies, and rows that take no part."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 12))
    rows = [(i, int(i % 4 if i % 5 else i % 3), [float(x) for x in np.round(centres[i % 4] + rng.normal(size=12) / 2, 1)]) for i in range(300)]
    rows += [(300 + i, i % 2, rows[40][2]) for i in range(30)] + [(900 + i, 1, [-x for x in rows[0][2]]) for i in range(3)]
    odd = [(1000, None, rows[0][2]), (1010, 1, None), (1020, 1, [1.0, None]), (1030, 1, [math.nan] * 12), (1040, 1, [math.inf]), (None, 1, rows[0][2])]
    return rows + odd + [(1050, 1, [2.0]), (1060, 2, [])]


def expected(vectors: list[tuple], every: int, positives: int, negatives: int) -> set[tuple]:
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in vectors
            if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for a, label, v in rows:
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in rows if i != a)
        for s, p, other in [x for x in scored if x[2] == label][:positives]:
            hard = [(t, n) for t, n, o in scored if o != label and 30 * -s <= 100 * -t <= 90 * -s][:negatives]
            found |= {(a, p, k + 1, n, -s, -t) for k, (t, n) in enumerate(hard)}
    return found


@pytest.mark.parametrize("rows_at_once, anchors_at_once", [(32_768, 4_096), (50, 7)])
def test_mined_rows_match_brute_force(spark, vectors, monkeypatch, rows_at_once, anchors_at_once):
    """In one block of each kind, and in many."""
    monkeypatch.setattr(hard_negatives, "ROWS", rows_at_once)
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors_at_once)
    df = spark.createDataFrame([(*v, "x") for v in vectors], "vec_id long, label int, embedding array<float>, windows string")
    as_stored = [tuple(r)[:3] for r in df.collect()]
    found = hard_negatives.hard_negatives(df, F.col("vec_id") % 10 == 0, negatives=6)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = list(map(tuple, found.collect()))
    want = expected(as_stored, 10, 5, 6)
    assert len(got) == len(want) > 300 and set(got) == want


def test_bounds_hold_and_narrow():
    rng = np.random.default_rng(4)
    a, b = np.floor(256 * rng.normal(size=(5, 50))), np.floor(256 * (rng.normal(size=(40, 50)) + 1))
    scores, rows = a @ b.T, np.arange(40)
    (low0, up0), (low1, up1) = (Summaries(a).bounds(level, slice(0, 5), Summaries(b), rows) for level in (0, 1))
    assert (low0 <= scores).all() and (scores <= up0).all() and (low1 <= scores).all() and (scores <= up1).all()
    assert (up1 - low1).mean() < (up0 - low0).mean()


def test_no_vectors_give_no_rows(spark):
    empty = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.hard_negatives(empty, F.col("vec_id") % 100 == 0).count() == 0
