"""Approximate summaries computed in one pass with bounded memory per task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.measures import tenths_c_to_f
from kestrel.operators.summaries import valid_ratings
from kestrel.operators.words import word_tokens_of


def approx_distinct_raters(ratings: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per movie: exact valid row count and an estimate of distinct users (about 1 % off at most).

    The sketches start small and grow to 2**lg_k registers, so rarely rated movies stay cheap.
    """
    return (
        valid_ratings(ratings)
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("approx_users"))
    )


def approx_rating_median(ratings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per movie: exact valid row count and an approximate median (a rating that occurs)."""
    return (
        valid_ratings(ratings)
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("rating", 0.5, accuracy).alias("approx_median"))
    )


def approx_station_percentiles(obs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per station: approximate 5th, 50th, 95th percentile of quality-controlled TMAX in Fahrenheit.

    Percentiles are taken on the raw readings and converted afterwards; the
    conversion is increasing, so it commutes with taking a rank.
    """
    rows = obs.where((F.col("kind") == "TMAX") & F.col("value").isNotNull() & F.col("q_flag").isNull())
    agg = rows.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("value", [0.05, 0.5, 0.95], accuracy).alias("q")
    )
    return agg.select(
        "station_id",
        "n",
        tenths_c_to_f(F.col("q")[0]).alias("p05"),
        tenths_c_to_f(F.col("q")[1]).alias("p50"),
        tenths_c_to_f(F.col("q")[2]).alias("p95"),
    )


def approx_top_words(lines: DataFrame, k: int = 200, counters: int = 2000, line_col: str = "line") -> DataFrame:
    """Approximate most frequent words in one pass, ``k`` at most.

    With N tokens, an estimate is above the true count by at most
    N / (counters + 1).  Every returned word truly occurs at least N / 1000
    times, and by default every word with more than N / 100 is returned.
    """
    tracked = 4 * counters  # the sketch is off by at most 3.5 N / tracked
    found = word_tokens_of(lines, line_col).agg(
        F.count("*").alias("total"), F.expr(f"approx_top_k(word, {k}, {tracked})").alias("top")
    )
    least = F.col("total") * (1 / 1000 + 1 / (counters + 1))
    return (
        found.select("total", F.inline("top"))
        .where(F.col("count") >= least)
        .select(F.col("item").alias("word"), F.col("count").alias("approx_n"))
        .orderBy(F.desc("approx_n"), "word")
    )
