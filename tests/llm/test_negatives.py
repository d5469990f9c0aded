"""Hard negatives against exact scores of all pairs, on made-up vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from kestrel.llm.negatives import Codes, mine_hard_negatives


def expected(rows, positives=5, negatives=10):
    """The answer from all scores; rows are (id, label, vector)."""
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    whole = np.floor(256 * np.array([r[2] for r in rows], dtype=np.float64)).astype(np.int64)
    out = []
    for i in np.flatnonzero(ids % 100 == 0):
        score = whole @ whole[i]
        order = np.lexsort((ids, -score))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:positives]:
            band = [j for j in order if labels[j] != labels[i] and 30 * score[p] <= 100 * score[j] <= 90 * score[p]]
            out += [(ids[i], ids[p], k + 1, ids[j], score[p], score[j]) for k, j in enumerate(band[:negatives])]
    return sorted(tuple(map(int, r)) for r in out)


def test_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 24))
    vectors = (centres[rng.integers(0, 4, 1500)] + rng.normal(size=(1500, 24))).astype(np.float32)
    vectors[700:900] = vectors[700]  # one vector many times
    vectors[5] = 0
    rows = [(i, int(rng.integers(0, 3)), v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None, rows[1][2]), (2100, 1, None), (2200, 1, [float("nan")] * 24), (2300, 1, [None] * 24), (None, 1, rows[1][2])]
    df = spark.createDataFrame([(*r, "x", 1.0) for r in [*rows, *rows[:50], *odd]], "vec_id long, label int, embedding array<float>, id string, left double")
    found = mine_hard_negatives(df, F.col("vec_id") % 100 == 0).collect()
    assert len(found) > 100 and sorted(map(tuple, found)) == expected(rows)
    assert mine_hard_negatives(df, F.lit(False)).count() == mine_hard_negatives(df.where("false"), F.lit(True)).count() == 0


def test_intervals_hold_every_score():
    rng = np.random.default_rng(4)
    for width in (3, 64, 100):
        rows, anchors = np.floor(rng.normal(size=(500, width)) * 256), np.floor(rng.standard_cauchy(size=(20, width)) * 256)
        rows[0] = anchors[0] = 0
        low, high = Codes.of(rows).intervals(anchors)
        assert (low <= anchors @ rows.T).all() and (anchors @ rows.T <= high).all()
    low, high = Codes.of(rows).intervals(rows)
    assert (high - low)[1:, 1:].mean() < 0.4 * (rows**2).sum(axis=1).mean()
