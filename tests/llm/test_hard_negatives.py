"""Hard negatives against brute force, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesladder.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def made_up_vectors(n=700, size=24, seed=2):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, size))
    rows = []
    for i in range(n):
        v = centres[i % 6] + rng.normal(size=size)
        v = (v / np.linalg.norm(v)).astype(np.float32)
        if i % 9 == 0 and rows:
            v = np.array(rows[-1][1], np.float32)  # ties
        rows.append((i, v.tolist(), int(rng.integers(0, 4)), "x"))
    odd = [None, [], [None] * size, [float("nan")] * size, [float("inf")] + [0.0] * (size - 1), [0.0] * size, [0.5] * 3]
    rows += [(n + i, v, 1, "x") for i, v in enumerate(odd)] + [(n + 20, rows[5][1], None, "x"), (None, rows[5][1], 1, "x"), rows[10], rows[10]]
    return rows


def brute_force(rows, anchor_ids):
    usable = [(i, np.floor(256 * np.array(v, float)), label) for i, v, label, _ in rows
              if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    want = []
    for a, (anchor, mine, label) in enumerate(usable):
        if anchor not in anchor_ids:
            continue
        scored = sorted((-int(mine @ v), i, k != label) for j, (i, v, k) in enumerate(usable) if j != a and len(v) == len(mine))
        for p, positive, _ in [s for s in scored if not s[2]][:5]:
            fits = [s for s in scored if s[2] and 80 * -p <= 100 * -s[0] <= 100 * -p]
            want += [(anchor, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fits[:5], 1)]
    return sorted(want)


@pytest.mark.parametrize("part_rows", [hn.PART_ROWS, 100])
def test_hard_negatives(spark, monkeypatch, part_rows):
    monkeypatch.setattr(hn, "PART_ROWS", part_rows)
    monkeypatch.setattr(hn, "ROWS_AT_ONCE", 37)
    rows = made_up_vectors()
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    want = brute_force(rows, {i for i, *_ in rows if i is not None and i % 10 == 0})
    assert len(want) > 300
    assert sorted(map(tuple, found.collect())) == want


def test_no_vectors_and_no_anchors(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") > 0).count() == 0
    assert hn.hard_negatives(spark.createDataFrame(made_up_vectors(20), SCHEMA), F.lit(None).cast("boolean")).count() == 0


@pytest.mark.parametrize("size", [1, 3, 64, 100])
def test_intervals_hold_the_scores(size):
    rng = np.random.default_rng(size)
    whole = np.floor(rng.normal(size=(300, size)) * rng.choice([0, 1, 50, 1e6], (300, 1)))
    bits, lengths = hn.encode(whole)
    number = np.arange(300)
    rows = hn.Vectors(number, number, number, whole, bits, lengths)
    low, high = hn.score_intervals(rows[:50], rows)
    exact = whole[:50] @ whole.T
    assert (low <= exact).all() and (exact <= high).all()
    if size == 64:
        lengths = np.linalg.norm(whole[:50], axis=1)[:, None] * np.linalg.norm(whole, axis=1)
        assert np.median((high - low)[lengths > 0] / lengths[lengths > 0]) < 0.5


def test_scores_beyond_floating_point_are_exact():
    a = np.array([[2.0 ** 30, 1.0], [2.0 ** 40, 0.0]])
    assert hn.integer_scores(a, np.array([[2.0 ** 30, 1.0], [-2.0 ** 40, 0.0]])).tolist() == [2 ** 60 + 1, -hn.LARGEST]
