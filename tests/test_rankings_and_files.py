"""Ranking, communities, model search and jobs over text files, against plain Python on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators import baskets, books
from kestrel.operators.graph import connected_components
from kestrel.plans import learning, ratings
from kestrel.sources.sinks import read_latest

LINKS = "vertex_id bigint, neighbors array<bigint>"
T0 = dt.datetime(2020, 1, 1)


def _exact_pagerank(rows):
    ids = sorted({v for v, _ in rows} | {n for _, near in rows for n in near if n is not None})
    place = {v: i for i, v in enumerate(ids)}
    step = np.zeros((len(ids), len(ids)))
    for v, near in rows:
        for n in near:
            if n is not None:
                step[place[n], place[v]] += 1
    entries = step.sum(axis=0)
    step = np.where(entries > 0, step / np.maximum(entries, 1), 1 / len(ids))
    return dict(zip(ids, np.linalg.solve(np.eye(len(ids)) - 0.85 * step, np.full(len(ids), 0.15 / len(ids)))))


def test_large_baskets_and_common_words_are_split_without_loss(spark):
    rng = random.Random(4)
    # Customer 7 holds most rows, all on one day.
    rows = [(7, p, 1.0, T0) for p in range(60)] + [(rng.randrange(5), rng.randrange(9), 1.0, T0 + dt.timedelta(rng.randrange(3))) for _ in range(60)]
    df = spark.createDataFrame([*rows, *rows[:9], (7, 500, -1.0, T0), (7, 501, None, T0)], "customer_id bigint, product_id bigint, amount double, purchased_at timestamp")
    own = defaultdict(set)
    for c, p, _, t in rows:
        own[c, t].add(p)
    pairs = Counter(x for b in own.values() for x in combinations(sorted(b), 2))
    held = Counter(p for b in own.values() for p in b)
    found = {(r["product_a"], r["product_b"]): r for r in baskets.products_bought_together(df, block_rows=7).collect()}
    assert {k: r["n_baskets"] for k, r in found.items()} == pairs
    assert all(r["lift"] == pytest.approx(pairs[a, b] * len(own) / (held[a] * held[b])) for (a, b), r in found.items())

    lines = [(b, f"common word{b % 3} every{b}") for b in range(40)] + [(99, "other")]
    df = spark.createDataFrame(lines, "book_id bigint, line string")
    whole, split = (sorted((r[0], r[1], round(r[2], 9), r[3]) for r in books.similar_books(df, n).collect()) for n in (1000, 7))
    assert len(whole) == 40 * 39 // 2 and whole == split


def test_rating_lines_are_loaded_or_quarantined(spark, tmp_path):
    # Made-up lines; the last ones are broken on purpose.
    good = ["1::10::4.0::1577836800.000001", "1::11::5.0::1577836800.000001", "1::11::5.0::1577836800.000002", "2::10::3::-1", "2::11::1::0"]
    bad = ["", "1::12::4.0::", "1::12::::5", "::12::4::5", "1::12::6::5", "1::12::3.5::5", "1::12::4::5::6", "x::12::4::5", "1::12::4::soon", "1::12"]
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines/a.txt").write_text("\n".join([*good, *bad, *good]) + "\n")
    found = ratings.similarities_from_files(spark, str(tmp_path / "lines"), str(tmp_path / "out")).collect()
    assert [(r["movie_a"], r["movie_b"], r["strength"]) for r in found] == [(10, 11, 3)]
    assert found[0]["score"] == pytest.approx((20 + 20 + 3) / ((16 + 16 + 9) * (25 + 25 + 1)) ** 0.5)
    clean = read_latest(spark, str(tmp_path / "out/clean"))
    assert clean.count() == len(good) and clean.select(F.max(F.unix_micros("rated_at"))).first()[0] == 1577836800000002
    rejected = read_latest(spark, str(tmp_path / "out/quarantine")).collect()
    assert sorted(r["line"] for r in rejected) == sorted(bad) and all(r["reason"] for r in rejected)


def test_charts_know_last_months_rank(spark, tmp_path):
    january, february, april = 1577836800, 1580515200, 1585699200  # first seconds of months in UTC
    lines = {january: [1] * 3 + [2] * 2 + [3], february: [3, 3, 3, 1, 1, 4], april: [1]}
    (tmp_path / "ratings.txt").write_text("".join(f"5::{m}::::{t}\n" for t, own in lines.items() for m in own) + "5::::3::9\n")
    (tmp_path / "titles.txt").write_text("1:: Émile\n3::\n4::É\n", encoding="utf-8")
    found = ratings.charts_from_files(spark, str(tmp_path / "ratings.txt"), str(tmp_path / "titles.txt"), k=2).collect()
    assert sorted(map(tuple, found)) == [
        (dt.date(2020, 1, 1), 1, 1, " mile", 3, None), (dt.date(2020, 1, 1), 2, 2, None, 2, None),
        (dt.date(2020, 2, 1), 1, 3, None, 3, 3), (dt.date(2020, 2, 1), 2, 1, " mile", 2, 1), (dt.date(2020, 4, 1), 1, 1, " mile", 1, None),
    ]


def test_equal_points_are_drawn_apart(spark, tmp_path, capsys):
    (tmp_path / "points").mkdir()
    (tmp_path / "points/a.txt").write_text("3.0,1.0\n" * 1000 + "5.0,2.0\n" * 1000 + ",1.0\n2.0,\n")
    rows = learning.regression_from_files(spark, str(tmp_path / "points")).collect()
    drawn = Counter((r["x"], r["split"]) for r in rows)
    assert len(rows) == 2000 and all(430 < n < 570 for n in drawn.values()) and len(drawn) == 4
    train = np.array([(r["x"], r["label"]) for r in rows if r["split"] == "train"])
    (mx, my), (sx, sy), r = train.mean(axis=0), train.std(axis=0), np.corrcoef(train.T)[0, 1]
    slope = max(r - 0.3 * 0.8 / sy, 0) / (1 + 0.3 * 0.2 / sy) * sy / sx
    assert all(abs(r["prediction"] - (my + slope * (r["x"] - mx))) < 1e-3 for r in rows)
    assert "Root-mean-square error" in capsys.readouterr().out
    (tmp_path / "none").mkdir()
    (tmp_path / "none/a.txt").write_text(",\n")
    assert learning.regression_from_files(spark, str(tmp_path / "none")).count() == 0
