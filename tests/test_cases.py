"""Hand-sized inputs with known answers, built by the tests themselves."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, deque
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators import baskets, graph, summaries, warehouse, words
from kestrel.plans import audit, ratings
from kestrel.plans import warehouse as warehouse_jobs
from kestrel.sources.sinks import read_latest

from .conftest import assert_same_rows, duck_rows

RATINGS = "user_id bigint, movie_id bigint, rating double, rated_at timestamp"
T0 = dt.datetime(2020, 1, 1)


def _links(spark, rows):
    return spark.createDataFrame(rows, "vertex_id bigint, neighbors array<bigint>")


def test_degree_counts_listed_neighbours(spark):
    df = graph.vertex_degree(_links(spark, [(1, [2, 3]), (1, [3]), (4, [])]))
    assert dict(df.collect()) == {1: 3, 4: 0}


def test_most_connected_prefers_larger_id(spark):
    links = _links(spark, [(1, [5, 6]), (2, [7, 8]), (3, [1])])
    names = spark.createDataFrame([(1, "ONE"), (2, "TWO")], "vertex_id bigint, name string")
    assert [tuple(r) for r in graph.most_connected(links, names).collect()] == [(2, "TWO", 2)]


def test_least_connected_keeps_every_tie_and_bare_lines(spark):
    links = _links(spark, [(1, [2, 3]), (2, [1]), (3, [1]), (4, []), (5, [])])
    names = spark.createDataFrame([(4, "FOUR")], "vertex_id bigint, name string")
    assert_same_rows(graph.least_connected(links, names).collect(), [(4, "FOUR", 0), (5, None, 0)])


def _edges(spark, pairs):
    return graph.edge_table(_links(spark, [(s, [d]) for s, d in pairs]))


def test_degrees_of_separation_small_graph(spark):
    edges = _edges(spark, [(1, 2), (1, 3), (2, 4), (3, 4), (4, 5)])
    assert tuple(graph.degrees_of_separation(edges, 1, 4).first()) == (2, 2)
    assert tuple(graph.degrees_of_separation(edges, 1, 5).first()) == (3, 1)
    assert tuple(graph.degrees_of_separation(edges, 1, 1).first()) == (0, 0)
    assert tuple(graph.degrees_of_separation(edges, 5, 1).first()) == (None, 0)


def test_hits_count_repeated_listings(spark):
    edges = graph.edge_table(_links(spark, [(1, [2, 2]), (1, [2])]))
    assert tuple(graph.degrees_of_separation(edges, 1, 2).first()) == (1, 3)


def _python_bfs(adj, source, max_depth):
    dist = {source: 0}
    queue = deque([source])
    while queue:
        v = queue.popleft()
        if dist[v] == max_depth:
            continue
        for w in adj.get(v, ()):
            if w not in dist:
                dist[w] = dist[v] + 1
                queue.append(w)
    return dist


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_bfs_matches_plain_search(spark, seed):
    rng = random.Random(seed)
    pairs = [(rng.randrange(60), rng.randrange(60)) for _ in range(150)]
    adj = {}
    for s, d in pairs:
        adj.setdefault(s, []).append(d)
    expected = _python_bfs(adj, 0, 4)
    got = dict(graph.bfs_distances(_edges(spark, pairs), 0, max_depth=4).collect())
    assert got == expected


def _ratings(spark, rows):
    return spark.createDataFrame([(u, m, r, T0 + dt.timedelta(minutes=i)) for i, (u, m, r) in enumerate(rows)], RATINGS)


def test_word_tokenisers(spark):
    lines = spark.createDataFrame([("Don't café caf",), ("The the the.",)], "line string")
    normalized = sorted(map(tuple, words.word_count_normalized(lines).collect()))
    assert normalized == [("caf", 1), ("caf", 1), ("don", 1), ("t", 1), ("the", 3)]
    raw = sorted(map(tuple, words.word_count_raw(lines.where(F.col("line").startswith("The"))).collect()))
    assert raw == [("The", 1), ("the", 1), ("the.", 1)]


def test_raw_tokens_split_on_unicode_space(spark):
    lines = spark.createDataFrame([("a b\tc d\x1ce",)], "line string")
    assert sorted(r.word for r in words.word_count_raw(lines).collect()) == ["a", "b", "c", "d", "e"]


def test_friends_by_age_true_division(spark):
    people = spark.createDataFrame([(1, "A", 33, 385), (2, "B", 33, 2)], "person_id bigint, name string, age int, num_friends int")
    assert summaries.avg_friends_by_age(people).first()["avg_friends"] == 193.5


def test_fahrenheit_conversion(spark):
    obs = spark.createDataFrame([("S1", "20200101", "TMIN", -148, None, None, None, None)], "station_id string, obs_date string, kind string, value int, m_flag string, q_flag string, s_flag string, obs_time string")
    assert summaries.station_min_temp(obs).first()["temp_f"] == pytest.approx(5.36)


def test_teen_range_inclusive(spark):
    people = spark.createDataFrame([(i, "x", a, 1) for i, a in enumerate([12, 13, 19, 20])], "person_id bigint, name string, age int, num_friends int")
    assert sorted(r.age for r in summaries.filter_age_range(people).collect()) == [13, 19]


def test_period_is_half_open(spark):
    orders = spark.createDataFrame(
        [(1, dt.datetime(1996, 1, 1)), (2, dt.datetime(1996, 12, 31)), (3, dt.datetime(1997, 1, 1))], "o_orderkey bigint, o_orderdate timestamp_ntz"
    )
    assert sorted(r.o_orderkey for r in warehouse.filter_period(orders, "o_orderdate", "1996-01-01", 12).collect()) == [1, 2]


def test_exact_money_sum(spark):
    purchases = spark.createDataFrame([(1, 1, 0.1, T0), (1, 2, 0.2, T0), (2, 1, None, T0)], "customer_id bigint, product_id bigint, amount double, purchased_at timestamp")
    assert dict(summaries.customer_spend(purchases).collect()) == {1: 0.3, 2: None}


def test_domestic_requires_same_nation(spark):
    tables = {
        "region": spark.createDataFrame([(0, "ASIA")], "r_regionkey int, r_name string"),
        "nation": spark.createDataFrame([(1, "N1", 0), (2, "N2", 0)], "n_nationkey int, n_name string, n_regionkey int"),
        "customer": spark.createDataFrame([(10, 1)], "c_custkey bigint, c_nationkey int"),
        "supplier": spark.createDataFrame([(20, 2), (21, 1)], "s_suppkey bigint, s_nationkey int"),
        "orders": spark.createDataFrame([(100, 10, dt.datetime(1996, 5, 1))], "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz"),
        "lineitem": spark.createDataFrame([(100, 20, 10.0, 0.1), (100, 21, 20.0, 0.5)], "l_orderkey bigint, l_suppkey bigint, l_extendedprice double, l_discount double"),
    }
    rows = warehouse.domestic_sales_detail(tables, "ASIA").collect()
    assert [tuple(r) for r in rows] == [("N1", 20.0, 0.5)]
    assert [tuple(r) for r in warehouse.nation_revenue(tables, "ASIA", "1996-01-01", 12).collect()] == [("N1", 10.0)]


def test_export_run_twice_reads_as_the_similarities(spark, sf001, tmp_path):
    for _ in range(2):
        best = ratings.similarity_export(spark, sf001, str(tmp_path), min_score=0.9, min_strength=5)
    sql = ratings.SIMILARITY_EXPORT_SQL.replace("score > 0.97 AND strength > 1000", "score > 0.9 AND strength > 5")
    expected = duck_rows(sf001, sql)
    assert expected
    assert_same_rows(best.collect(), expected, ordered=True)
    assert_same_rows(read_latest(spark, str(tmp_path)).collect(), ratings.movie_similarities(spark, sf001).collect())


def test_preview_shows_the_first_lines(spark, sf001):
    sql = """SELECT l_orderkey, l_linenumber, l_quantity, l_extendedprice, l_discount, l_tax
             FROM lineitem ORDER BY l_orderkey, l_linenumber LIMIT 15"""
    assert_same_rows(warehouse_jobs.table_preview(spark, sf001).collect(), duck_rows(sf001, sql), ordered=True)


def test_reports_are_sorted(spark, sf001):
    discounts = [r.max_discount for r in warehouse_jobs.nation_max_discount(spark, sf001).collect()]
    prices = [(r.min_price, r.max_price) for r in warehouse_jobs.nation_price_range(spark, sf001).collect()]
    nations = [r.n_name for r in warehouse_jobs.suppliers_by_nation(spark, sf001).collect()]
    assert discounts and discounts == sorted(discounts, reverse=True)
    assert prices and prices == sorted(prices, reverse=True)
    assert nations and nations == sorted(nations)


def test_clean_ascii_and_fahrenheit(spark):
    df = spark.createDataFrame([("café",), ("ü",), ("ok",)], "w string")
    assert sorted(r.w for r in words.clean_ascii(df, "w").collect()) == ["caf", "ok"]
    obs = spark.createDataFrame([(-148,)], "value int")
    assert summaries.with_fahrenheit(obs).first().temp_f == pytest.approx(5.36)


def test_user_top_genres_ties_repeats_and_uncatalogued(spark):
    movies = spark.createDataFrame(
        [(1, "A", ["Drama", "Comedy", "Drama"]), (2, "B", ["Comedy"]), (3, "C", []), (4, "D", ["War", None])],
        "movie_id bigint, title string, genres array<string>",
    )
    ratings = spark.createDataFrame(
        [
            (7, 1, 4.0, T0),
            (7, 1, 4.0, T0),  # a repeated row counts twice
            (7, 2, 3.0, T0),
            (7, 3, 5.0, T0),  # no genres
            (7, 4, 2.0, T0),
            (7, 9, 5.0, T0),  # not in the catalogue
            (7, 4, 7.0, T0),  # invalid rating
            (8, 3, 1.0, T0),
        ],
        RATINGS,
    )
    rows = summaries.user_top_genres(ratings, movies, k=3).collect()
    # Comedy 3, Drama 2, War 1; user 8 rated only a movie without genres.
    assert [tuple(r) for r in sorted(rows)] == [(7, 1, "Comedy", 3), (7, 2, "Drama", 2), (7, 3, "War", 1)]
    # Without movie 2, Comedy and Drama tie at 2: the name that sorts first wins.
    tied = summaries.user_top_genres(ratings.where(F.col("movie_id") != 2), movies, k=1).collect()
    assert [tuple(r) for r in tied] == [(7, 1, "Comedy", 2)]


def _random_ratings(seed, n=300, users=25, movies=15):
    rng = random.Random(seed)
    values = [1.0, 2.0, 3.0, 4.0, 5.0, 5.0, 0.0, 2.5, None]
    rows = [(rng.randrange(users), rng.randrange(movies), rng.choice(values)) for _ in range(n)]
    rows += rows[: n // 10]  # exact repeats
    return rows


def _valid(rows):
    return [(u, m, int(r)) for u, m, r in rows if r in (1.0, 2.0, 3.0, 4.0, 5.0)]


@pytest.mark.parametrize("seed", [6, 7])
def test_user_top_genres_matches_plain_python(spark, seed):
    rng = random.Random(seed)
    names = ["Action", "Comedy", "Drama", "Horror", "War"]
    catalogue = [(m, f"movie {m}", rng.sample(names, rng.randrange(0, 4))) for m in range(12)]
    movies = spark.createDataFrame(catalogue, "movie_id bigint, title string, genres array<string>")
    rows = _random_ratings(seed, movies=15)
    genres_of = {m: set(g) for m, _, g in catalogue}
    counts = {}
    for u, m, _ in _valid(rows):
        for g in genres_of.get(m, ()):
            counts[(u, g)] = counts.get((u, g), 0) + 1
    expected = []
    for u in {u for u, _ in counts}:
        ranked = sorted(((-n, g) for (v, g), n in counts.items() if v == u))[:3]
        expected += [(u, i + 1, g, -n) for i, (n, g) in enumerate(ranked)]
    got = summaries.user_top_genres(_ratings(spark, rows), movies, k=3).collect()
    assert_same_rows(got, expected)


def _python_components(lines):
    parent = {}

    def find(v):
        parent.setdefault(v, v)
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for v, neighbours in lines:
        find(v)
        for w in neighbours:
            a, b = find(v), find(w)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {v: find(v) for v in parent}


@pytest.mark.parametrize("seed", [9, 10])
def test_components_match_union_find(spark, seed):
    rng = random.Random(seed)
    lines = [(rng.randrange(80), [rng.randrange(80) for _ in range(rng.randrange(0, 3))]) for _ in range(60)]
    lines += [(200, []), (201, [201])]  # a bare line and a self-loop only
    got = dict(graph.connected_components(_links(spark, lines)).collect())
    assert got == _python_components(lines)


def test_components_of_a_long_shuffled_path(spark):
    ids = list(range(1, 601))
    random.Random(3).shuffle(ids)
    lines = [(a, [b]) for a, b in zip(ids, ids[1:])]
    got = dict(graph.connected_components(_links(spark, lines)).collect())
    assert got == dict.fromkeys(ids, 1)


def test_a_long_book_is_read_in_stretches(spark):
    rng = random.Random(5)
    books = {b: [" ".join(rng.choice("ABCDÉ") for _ in range(rng.randrange(4))) for _ in range(60)] for b in range(3)}
    rows = [(100 * b + i, b, i // 2, line) for b, own in books.items() for i, line in enumerate(own)]
    rng.shuffle(rows)
    follows = Counter(p for own in books.values() for w in [" ".join(own).lower().split()] for p in zip(w, w[1:]))
    expected = set()
    for word in {a for a, _ in follows}:
        own = sorted((-n, b) for (a, b), n in follows.items() if a == word)
        expected |= {(word, i + 1, b, -n, -n / -sum(m for m, _ in own)) for i, (n, b) in enumerate(own[:3])}
    df = spark.createDataFrame(rows, "line_id bigint, book_id bigint, line_no int, line string")
    for stretch in (1, 7, 4096):
        assert set(map(tuple, words.next_words(df, stretch=stretch).collect())) == expected
    assert words.next_words(df.limit(0)).count() == 0


@pytest.mark.parametrize("parts", [2, 7, 100])
def test_scores_split_customers_into_fifths(spark, parts):
    rng = random.Random(6)
    values = [5] * 40 + [rng.randrange(50) for _ in range(83)]  # a third are equal
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    (limits,) = baskets.score_limits(df, "v", parts=parts).first()
    for v in values:
        assert 1 + sum(limit is not None and limit <= v for limit in limits) == 1 + 5 * sum(w < v for w in values) // len(values)
    assert baskets.customer_value_scores(spark.createDataFrame([], "customer_id bigint, product_id bigint, amount double, purchased_at timestamp")).count() == 0


def test_missing_keys_are_saved(spark, odd, tmp_path):
    found = audit.key_audit(spark, odd, str(tmp_path)).collect()
    saved = read_latest(spark, str(tmp_path / "missing_keys"))
    counts = {(r["table_name"], r["column_name"]): r["count"] for r in saved.groupBy("table_name", "column_name").count().collect()}
    assert len(found) == 10 and {(r["table_name"], r["column_name"]): r["n_missing_keys"] for r in found if r["n_missing_keys"]} == counts
