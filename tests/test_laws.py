"""Properties the jobs must keep: splits, fits, sketches, models, ingest and merges."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from kestrel.operators import sketches, summaries, words
from kestrel.operators import warehouse as domestic
from kestrel.operators.upsert import LatestRatings
from kestrel.plans import learning, people, ratings, text, warehouse
from kestrel.session import run_dir
from kestrel.sources.sinks import VersionedTable, committed_snapshots, read_latest
from kestrel.sources.tables import read_table

from .conftest import assert_same_rows, duck_rows


def test_predictions_cover_test_rows_with_fitted_line(spark, sf001):
    preds = learning.linear_regression_predictions(spark, sf001, seed=42)
    split = learning.labeled_points_split(spark, sf001, seed=42)
    test_ids = split.where(F.col("split") == "test").select("point_id")
    assert preds.select("point_id").exceptAll(test_ids).count() == 0
    assert test_ids.exceptAll(preds.select("point_id")).count() == 0
    train = split.where(F.col("split") == "train")
    train.createOrReplaceTempView("train_points")
    s = train.agg(
        F.avg("x").alias("mx"), F.avg("label").alias("my"), F.stddev_pop("x").alias("sx"),
        F.stddev_pop("label").alias("sy"), F.corr("x", "label").alias("r"),
    ).first()
    lam, alpha = 0.3, 0.8
    slope = math.copysign(max(abs(s.r) - lam * alpha / s.sy, 0) / (1 + lam * (1 - alpha) / s.sy) * s.sy / s.sx, s.r)
    intercept = s.my - slope * s.mx
    row = preds.join(split.select("point_id", "x"), "point_id").first()
    assert row.prediction == pytest.approx(intercept + slope * row.x, rel=1e-6, abs=1e-9)


def test_approx_distinct_raters_within_bounds(spark, sf001):
    got = ratings.approx_distinct_raters_per_movie(spark, sf001)
    exact = {r[0]: (r[1], r[2]) for r in duck_rows(sf001, ratings.APPROX_DISTINCT_RATERS_EXACT_SQL)}
    rows = got.collect()
    assert len(rows) == len(exact)
    for movie, n_rows, approx in rows:
        e_rows, e_users = exact[movie]
        assert n_rows == e_rows
        tol = 2 if e_users < 40 else 0.05 * e_users
        assert abs(approx - e_users) <= tol


def _rank_ok(values, target_rank, n, value):
    values = sorted(values)
    slack = max(1, math.floor(0.01 * n))
    lo, hi = max(1, target_rank - slack), min(n, target_rank + slack)
    return value in values[lo - 1 : hi]


def test_approx_median_is_near_middle_rank(spark, sf001):
    got = {r.movie_id: (r.n, r.approx_median) for r in ratings.approx_rating_median_per_movie(spark, sf001).collect()}
    valid = summaries.valid_ratings(read_table(spark, sf001, "ratings"))
    by_movie = {r.movie_id: r.rs for r in valid.groupBy("movie_id").agg(F.collect_list("rating").alias("rs")).collect()}
    assert set(got) == set(by_movie)
    for movie, (n, med) in got.items():
        assert n == len(by_movie[movie])
        assert _rank_ok(by_movie[movie], math.ceil(n / 2), n, med)


def test_approx_percentiles_near_target_ranks(spark, sf001):
    got = people.approx_station_temperature_percentiles(spark, sf001).collect()
    obs = read_table(spark, sf001, "observations").where(
        (F.col("kind") == "TMAX") & F.col("value").isNotNull() & F.col("q_flag").isNull()
    )
    temps = obs.select("station_id", (F.col("value") * 0.1 * 1.8 + 32).alias("t"))
    by_station = {r.station_id: r.ts for r in temps.groupBy("station_id").agg(F.collect_list("t").alias("ts")).collect()}
    for row in got:
        values = by_station[row.station_id]
        assert row.n == len(values) and row.p05 <= row.p50 <= row.p95
        for q, v in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            target = max(1, math.ceil(q * row.n))
            assert any(math.isclose(v, x, abs_tol=1e-9) for x in sorted(values)[max(0, target - 1 - max(1, int(0.01 * row.n))) : target + max(1, int(0.01 * row.n))])


def test_approx_top_words_guarantees(spark, sf001):
    got = text.approx_top_words(spark, sf001).collect()
    lines = read_table(spark, sf001, "book_lines")
    exact = {r.word: r.n for r in words.word_count_normalized(lines, ascii_only=False).collect()}
    total = sum(exact.values())
    assert got
    for word, approx_n in got:
        assert exact[word] >= total / 1000
        assert abs(approx_n - exact[word]) <= total / 1000
    assert {w for w, n in exact.items() if n > total / 100} <= {w for w, _ in got}
    assert [n for _, n in got] == sorted([n for _, n in got], reverse=True)


def test_approx_top_words_small_counters(spark):
    # Few counters force many summary cuts; the error bound still holds.
    lines = spark.createDataFrame([(" ".join(["alpha"] * 50 + ["beta"] * 30 + [f"w{i}" for i in range(200)]),)] * 4, "line string")
    got = dict(sketches.approx_top_words(lines.repartition(3), k=5, counters=20).collect())
    total = 4 * 280
    assert abs(got["alpha"] - 200) <= total / 21 and abs(got["beta"] - 120) <= total / 21


def test_als_recommendations_laws(spark, sf001):
    recs = ratings.als_recommendations(spark, sf001, user_id=42).collect()
    valid_movies = {r.movie_id for r in summaries.valid_ratings(read_table(spark, sf001, "ratings")).select("movie_id").distinct().collect()}
    assert len(recs) == 10 and len({r.movie_id for r in recs}) == 10
    assert {r.movie_id for r in recs} <= valid_movies
    scores = [r.score for r in recs]
    assert scores == sorted(scores, reverse=True)


def test_als_all_users_laws(spark, sf001):
    recs = ratings.als_recommend_all_users(spark, sf001)
    users = summaries.valid_ratings(read_table(spark, sf001, "ratings")).select("user_id").distinct().count()
    assert recs.select("user_id").distinct().count() == users
    per_user = recs.groupBy("user_id").agg(F.count("*").alias("c"), F.countDistinct("movie_id").alias("d"), F.min("rank").alias("lo"), F.max("rank").alias("hi"))
    assert per_user.where((F.col("c") != 10) | (F.col("d") != 10) | (F.col("lo") != 1) | (F.col("hi") != 10)).count() == 0


def test_ingest_accounts_for_every_row_and_reruns(spark, odd):
    out = run_dir(spark, "test_ingest")
    first = ratings.ingest_ratings(spark, odd, out_dir=out).collect()
    quarantine = read_latest(spark, f"{out}/quarantine")
    raw = read_table(spark, odd, "ratings")
    valid_rows = summaries.valid_ratings(raw).count()
    assert quarantine.count() + valid_rows == raw.count()
    assert quarantine.where(F.col("reason").isNull()).count() == 0
    again = ratings.ingest_ratings(spark, odd, out_dir=out).collect()
    assert_same_rows(first, again)
    assert_same_rows(read_latest(spark, f"{out}/clean").collect(), first)
    assert len(committed_snapshots(spark, f"{out}/clean")) == 2


def test_upsert_is_idempotent_and_order_free(spark, odd):
    raw = read_table(spark, odd, "ratings")
    whole = LatestRatings(spark, run_dir(spark, "test_upsert_whole"))
    whole.merge(raw, 1)
    expected = whole.read().collect()
    whole.merge(raw, 2)
    assert_same_rows(whole.read().collect(), expected)
    halves = raw.randomSplit([0.5, 0.5], seed=3)
    parts = LatestRatings(spark, run_dir(spark, "test_upsert_parts"))
    parts.merge(halves[1], 1)
    parts.merge(halves[0], 2)
    parts.merge(halves[1], 3)
    assert_same_rows(parts.read().collect(), expected)


def test_regional_report_agrees_with_per_nation_jobs(spark, sf001):
    report = warehouse.regional_report(spark, sf001).where((F.col("r_name") == "ASIA") & (F.col("year") == 1996))
    per_nation = warehouse.nation_revenue(spark, sf001, "ASIA", "1996-01-01", 12)
    assert_same_rows(report.select("n_name", "revenue").collect(), per_nation.collect())
    total = warehouse.regional_report(spark, sf001).where((F.col("r_name") == "ASIA") & F.col("year").isNull())
    open_ended = warehouse.nation_revenue(spark, sf001, "ASIA", "1992-01-01", None)
    assert_same_rows(total.select("n_name", "revenue").collect(), open_ended.collect())


def test_revenue_plus_discounts_is_gross(spark, sf001):
    rev = dict(warehouse.nation_revenue(spark, sf001).collect())
    disc = dict(warehouse.nation_discounts(spark, sf001).collect())
    gross = dict(
        domestic.domestic_lines(warehouse._tables(spark, sf001), "ASIA", "1996-01-01", 12)
        .groupBy("n_name").agg(F.sum(F.col("l_extendedprice").cast("decimal(22,6)")).cast("double")).collect()
    )
    assert set(rev) == set(gross)
    for nation in rev:
        assert rev[nation] + disc[nation] == pytest.approx(gross[nation], rel=1e-12)


def test_capped_similarity_bounds_heavy_users(spark, sf001):
    full = ratings.movie_similarities(spark, sf001)
    capped = ratings.approx_movie_similarities(spark, sf001, cap=20)
    assert capped.agg(F.sum("strength")).first()[0] < full.agg(F.sum("strength")).first()[0]
    assert capped.where((F.col("score") < 0) | (F.col("score") > 1 + 1e-12)).count() == 0


def test_unique_run_dirs(spark):
    assert run_dir(spark, "x") != run_dir(spark, "x")


def test_upsert_replay_of_same_merge(spark, odd):
    raw = read_table(spark, odd, "ratings")
    halves = raw.randomSplit([0.5, 0.5], seed=5)
    table = LatestRatings(spark, run_dir(spark, "test_upsert_replay"))
    table.merge(halves[0], 10)
    table.merge(halves[1], 11)
    expected = table.read().collect()
    table.merge(halves[1], 11)
    assert_same_rows(table.read().collect(), expected)
    whole = LatestRatings(spark, run_dir(spark, "test_upsert_whole2"))
    whole.merge(raw, 1)
    assert_same_rows(whole.read().collect(), expected)


def test_publish_never_deletes_and_skips_uncommitted(spark, tmp_path):
    from kestrel.sources.sinks import publish

    table = str(tmp_path / "t")
    first = publish(spark.range(3), table)
    # A folder left by a write that stopped before committing: no _SUCCESS marker.
    (tmp_path / "t" / "v0000000009-stopped").mkdir()
    (tmp_path / "t" / "v0000000009-stopped" / "part-0.parquet").write_bytes(b"not a table")
    second = publish(spark.range(5), table)
    assert second > first and "v0000000010-" in second
    assert read_latest(spark, table).count() == 5
    assert spark.read.parquet(first).count() == 3


def test_bucketed_layout_keeps_rows_and_never_overwrites(spark, sf001):
    from pyspark.errors import AnalysisException

    from kestrel.sources.layout import save_bucketed

    out = run_dir(spark, "test_bucketed")
    orders = read_table(spark, sf001, "orders")
    saved = save_bucketed(orders, "test_bucketed_orders", f"{out}/orders", "o_orderkey", 4)
    assert_same_rows(saved.collect(), orders.collect())
    assert saved.select(F.input_file_name()).distinct().count() <= 4
    with pytest.raises(AnalysisException):
        save_bucketed(orders, "test_bucketed_orders", f"{out}/orders", "o_orderkey", 4)
    assert saved.count() == orders.count()


def test_upsert_repairs_a_merge_stopped_before_the_latest_table(spark, odd, monkeypatch):
    """A merge that stored its rows but not their effect is made good by its rerun or by any other merge."""
    ratings = read_table(spark, odd, "ratings")
    first, second = ratings.where("user_id % 2 = 0"), ratings.where("user_id % 2 = 1")
    whole = LatestRatings(spark, run_dir(spark, "test_upsert_stop_whole"))
    whole.merge(ratings, 1)
    for rerun, rest in ((ratings, None), (second, first)):
        table = LatestRatings(spark, run_dir(spark, "test_upsert_stop"))
        with monkeypatch.context() as patch:
            patch.setattr(table.latest, "merge", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt))
            with pytest.raises(KeyboardInterrupt):
                table.merge(ratings if rest is None else rest)
        table.merge(rerun)
        assert_same_rows(table.read().collect(), whole.read().collect())


def test_merges_write_changed_rows_and_read_the_newest(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), ["k"])
    table.merge(spark.range(20000).selectExpr("id as k", "uuid() as v"), 1)
    expected = dict(table.read().collect())
    for version in range(2, 5):
        # One key is null, one is new, and one changes every time.
        rows = [(None, f"n{version}"), (7, f"s{version}"), (20000 + version, "new")]
        table.merge(spark.createDataFrame(rows, "k long, v string"), version)
        table.merge(spark.createDataFrame([(7, "replayed")], "k long, v string"), version)
        expected |= dict(rows)
    assert sorted(map(str, table.read().collect())) == sorted(str(Row(k=k, v=v)) for k, v in expected.items())
    assert not committed_snapshots(spark, table.path, "whole")
    assert [spark.read.parquet(f).count() for _, f in committed_snapshots(spark, table.path, "change")] == [20000, 3, 3, 3]

    # Changes that outweigh the table are folded into a new whole copy, which later merges build on.
    table.merge(spark.range(30000).selectExpr("id as k", "uuid() as v"), 5)
    assert [n for n, _ in committed_snapshots(spark, table.path, "whole")] == [5]
    table.merge(spark.createDataFrame([(7, "last")], "k long, v string"), 6)
    assert table.read().count() == 30001
    assert table.read().where("k = 7").first().v == "last"
