"""Streaming jobs equal their batch counterparts, however the input is batched or restarted."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from kestrel.operators import summaries, words
from kestrel.session import run_dir
from kestrel.sources.sinks import path_exists
from kestrel.sources.tables import read_table
from kestrel.streaming import jobs

from .conftest import assert_same_rows


def _split_files(spark, data_dir, table, tmp_path, parts=4):
    folder = tmp_path / f"{table}_files"
    read_table(spark, data_dir, table).repartition(parts).write.mode("overwrite").parquet(str(folder))
    return str(folder)


def _run_args(spark, name):
    base = run_dir(spark, name)
    return {"out_dir": f"{base}/out", "checkpoint_dir": f"{base}/checkpoint"}


def test_station_extremes_equal_batch(spark, odd, tmp_path):
    source = _split_files(spark, odd, "observations", tmp_path)
    got = jobs.streaming_station_extremes(spark, odd, source_path=source, max_files_per_trigger=1, **_run_args(spark, "extremes"))
    obs = read_table(spark, odd, "observations")
    lo = summaries.station_min_temp(obs).withColumnRenamed("temp_f", "min_f")
    hi = summaries.station_max_temp(obs).withColumnRenamed("temp_f", "max_f")
    expected = lo.join(hi, "station_id", "full")
    assert_same_rows(got.select("station_id", "min_f", "max_f").collect(), expected.select("station_id", "min_f", "max_f").collect())


def test_hourly_windows_are_aligned_and_bounded(spark, odd, tmp_path):
    source = _split_files(spark, odd, "ratings", tmp_path)
    got = jobs.streaming_hourly_rating_counts(spark, odd, source_path=source, max_files_per_trigger=1, **_run_args(spark, "hourly"))
    rows = got.where(
        (F.unix_timestamp("window_start") % 3600 != 0) | (F.unix_timestamp("window_end") - F.unix_timestamp("window_start") != 3600)
    )
    assert rows.count() == 0
    total = read_table(spark, odd, "ratings").where(F.col("movie_id").isNotNull()).count()
    assert 0 < got.agg(F.sum("n")).first()[0] <= total
    assert got.groupBy("window_start", "movie_id").count().where(F.col("count") > 1).count() == 0


def test_latest_ratings_keep_no_state_outside_their_table(spark, odd, tmp_path):
    args = _run_args(spark, "stateless")
    jobs.streaming_latest_rating_upsert(spark, odd, source_path=_split_files(spark, odd, "ratings", tmp_path), **args)
    assert path_exists(spark, f"{args['checkpoint_dir']}/commits") and not path_exists(spark, f"{args['checkpoint_dir']}/state")


def test_empty_stream_gives_empty_table(spark, odd, tmp_path):
    empty = tmp_path / "empty"
    read_table(spark, odd, "purchases").limit(0).write.parquet(str(empty))
    got = jobs.streaming_customer_spend(spark, odd, source_path=str(empty), **_run_args(spark, "empty"))
    assert got.columns == ["customer_id", "total"] and got.count() == 0


def test_hourly_counts_in_one_batch_equal_closed_batch_windows(spark, odd, tmp_path):
    # In a single batch no row is late; the windows written are exactly those the
    # final watermark (newest event time minus the lateness) has closed.
    source = _split_files(spark, odd, "ratings", tmp_path)
    got = jobs.streaming_hourly_rating_counts(spark, odd, source_path=source, lateness="6 hours", **_run_args(spark, "hourly_one"))
    rows = read_table(spark, odd, "ratings").where(F.col("movie_id").isNotNull())
    newest = rows.agg(F.max("rated_at")).first()[0]
    watermark = F.lit(newest) - F.expr("INTERVAL 6 HOURS")
    expected = (
        rows.groupBy(F.window("rated_at", "1 hour"), "movie_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("window.end") <= watermark)
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "movie_id", "n")
    )
    assert expected.count() > 0
    assert_same_rows(got.collect(), expected.collect())


def test_replayed_batch_after_a_stop_between_table_and_checkpoint(spark, odd, tmp_path, monkeypatch):
    source = _split_files(spark, odd, "ratings", tmp_path, parts=2)
    args = {"source_path": source, **_run_args(spark, "replay")}
    merge = jobs.VersionedTable.merge

    def merge_and_stop(self, updates, version):
        merge(self, updates, version)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(jobs.VersionedTable, "merge", merge_and_stop)
        with pytest.raises(Exception, match="stopped"):
            jobs.streaming_rating_histogram(spark, odd, **args)
    got = jobs.streaming_rating_histogram(spark, odd, **args)
    assert_same_rows(got.collect(), summaries.rating_histogram(read_table(spark, odd, "ratings")).collect())
