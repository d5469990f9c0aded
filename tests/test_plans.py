"""Physical plans: no Python evaluation in relational jobs, filters reach the scans, no stray products."""

from __future__ import annotations

import contextlib
import io
import math
import re

import pytest
from pyspark.sql import functions as F

from kestrel.operators import summaries
from kestrel.operators import warehouse as reports
from kestrel.plans import people, ratings, text, warehouse
from kestrel.sources.tables import load_tables

from .conftest import assert_same_rows, duck_rows


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_period_and_region_reach_the_scan(spark, sf001):
    plan = _plan(warehouse.nation_revenue(spark, sf001))
    assert "GreaterThanOrEqual(o_orderdate,1996-01-01T00:00)" in plan
    assert "LessThan(o_orderdate,1997-01-01T00:00)" in plan
    assert "EqualTo(r_name,ASIA)" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(warehouse.nation_revenue(spark, sf001))
    assert "l_shipdate" not in plan and "l_comment" not in plan and "o_totalprice" not in plan


def test_top_k_per_movie_limits_inside_tasks(spark, sf001):
    plan = ratings.movie_neighbors_top10(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_top_genres_broadcasts_genres_and_limits_inside_tasks(spark, sf001):
    plan = ratings.user_top_genres(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "WindowGroupLimit" in plan


@pytest.fixture
def large_table_joins(spark):
    """Plans joins as for tables too large to broadcast."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_bucketed_orders_and_lines_join_without_shuffle(spark, sf001, large_table_joins):
    plan = _plan(warehouse.lineitems_with_orders_bucketed(spark, sf001, buckets=8))
    assert "SortMergeJoin" in plan
    assert "Exchange" not in plan


def test_bucketed_lines_are_not_shuffled_in_the_domestic_join(spark, sf001, large_table_joins):
    from kestrel.operators import warehouse as reports
    from kestrel.sources.tables import load_tables

    plain = load_tables(spark, sf001, ("region", "nation", "customer", "supplier", "orders", "lineitem"), register=False)
    assert "hashpartitioning(l_orderkey" in _plan(reports.domestic_lines(plain, "ASIA", "1996-01-01", 12))
    bucketed = dict(plain, **warehouse.bucket_orders_and_lines(spark, sf001, buckets=8))
    plan = _plan(reports.domestic_lines(bucketed, "ASIA", "1996-01-01", 12))
    assert "hashpartitioning(l_orderkey" not in plan


def test_similarity_listing_is_shuffled_once_for_both_sides(spark, sf001):
    df = ratings.movie_similarities(spark, sf001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    # By user and movie, by user, and by the two blocks that a pair lies in.
    assert final.count(" Exchange ") == 3 and "Join" not in final
    df = ratings.co_rated_pairs(spark, sf001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    reused = [line for line in final.splitlines() if "ReusedExchange" in line]
    assert any("movie_b" in line and "hashpartitioning(ua" in line for line in reused)


def test_kind_filter_pushed(spark, sf001):
    plan = _plan(people.station_min_temp(spark, sf001))
    assert "StringContains(kind,TMIN)" in plan


@pytest.fixture
def skew_settings(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _largest_task_share(pairs):
    from pyspark.sql import functions as F

    per_task = pairs.groupBy(F.spark_partition_id().alias("task")).count().collect()
    return max(r["count"] for r in per_task) / sum(r["count"] for r in per_task)


def test_popular_movie_is_split_when_titles_are_attached(spark, skew_settings):
    import datetime as dt

    from pyspark.sql import functions as F

    from kestrel.operators import summaries

    # Made-up ratings in which movie 7 holds a third of all rows.
    rows = spark.range(30000).select(
        (F.col("id") % 4000).alias("user_id"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 900 + 8).alias("movie_id"),
        (F.col("id") % 5 + 1).cast("double").alias("rating"),
        F.lit(dt.datetime(2020, 1, 1)).alias("rated_at"),
    )
    movies = spark.range(1000).select(F.col("id").alias("movie_id"), F.concat(F.lit("title "), F.col("id")).alias("title"))
    out = summaries.ratings_with_titles(rows, movies)
    assert len(out.collect()) == 30000
    assert "SortMergeJoin(skew=true)" in out._jdf.queryExecution().executedPlan().toString()


def _tasks_dealt(df) -> list[int]:
    return [int(n) for n in re.findall(r"hashpartitioning\([^)]*, (\d+)\), REPARTITION_BY_NUM", _plan(df))]


def test_large_ratings_are_dealt_to_more_tasks(spark, sf001):
    table = spark.read.parquet(f"{sf001}/ratings.parquet")
    df = summaries.user_activity(table, rows_per_task=1000)
    assert _tasks_dealt(df) == [math.ceil(table.count() / 1000)]
    assert_same_rows(df.collect(), duck_rows(sf001, ratings.USER_ACTIVITY_SQL))


def test_large_sales_are_dealt_to_more_tasks(spark, sf001):
    tables = load_tables(spark, sf001, ("customer", "orders", "lineitem", "part"), register=False)
    df = reports.sales_cube(tables, lines_per_task=3000)
    assert set(_tasks_dealt(df)) == {math.ceil(tables["lineitem"].count() / 3000)}
    assert_same_rows(df.collect(), duck_rows(sf001, warehouse.SALES_CUBE_SQL))


def test_product_pairs_are_added_up_without_a_shuffle(spark, sf001):
    plan = people.products_bought_together(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    after, found, _ = plan.partition("FlatMapGroupsInArrow")
    assert found and "Exchange hashpartitioning" not in after
