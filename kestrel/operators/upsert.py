"""A table of each user's latest valid rating per movie, maintained by merges.

Storage under the table folder:
  versions/m<id>-<tag>/  distinct valid rating rows first seen in merge <id>
  latest/                one row per (user_id, movie_id), a ``VersionedTable``

A merge stores only rows not already stored (an anti-join on whole rows), so
merging the same input again, in any order or batching, adds nothing.  It then
re-aggregates only the (user_id, movie_id) keys that gained a version and
replaces those rows in the latest table, writing no others: the version with
the greatest ``rated_at`` wins (the larger rating on a tie), so a late row
never replaces a newer one, and ``n_versions`` counts the stored versions.
Replaying a merge after a stop recomputes the same rows and leaves the same
table.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.summaries import valid_ratings
from kestrel.sources.sinks import VersionedTable, committed_snapshots, publish

VERSION_COLS = ["user_id", "movie_id", "rating", "rated_at"]
LATEST_SCHEMA = "user_id bigint, movie_id bigint, rating int, rated_at timestamp, n_versions bigint"


def latest_per_pair(versions: DataFrame) -> DataFrame:
    """Collapse distinct versions to the latest one per (user_id, movie_id)."""
    agg = versions.groupBy("user_id", "movie_id").agg(
        F.max(F.struct("rated_at", "rating")).alias("best"), F.count(F.lit(1)).alias("n_versions")
    )
    return agg.select(
        "user_id", "movie_id", F.col("best.rating").cast("int").alias("rating"), F.col("best.rated_at").alias("rated_at"), "n_versions"
    )


def rating_versions(ratings: DataFrame) -> DataFrame:
    """Distinct valid rating rows with the rating as an integer."""
    return valid_ratings(ratings).select("user_id", "movie_id", F.col("rating").cast("int").alias("rating"), "rated_at").distinct()


class LatestRatings:
    """Each user's latest valid rating per movie, kept by idempotent merges of rating batches."""
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.latest = VersionedTable(spark, f"{self.path}/latest", ["user_id", "movie_id"])

    @property
    def versions_path(self) -> str:
        return f"{self.path}/versions"

    def _stored(self) -> DataFrame | None:
        folders = [f for _, f in committed_snapshots(self.spark, self.versions_path, "m")]
        return self.spark.read.parquet(*folders).select(*VERSION_COLS) if folders else None

    def merge(self, ratings: DataFrame, merge_id: int | None = None) -> None:
        merge_id = int(time.time() * 1000) if merge_id is None else int(merge_id)
        merged = committed_snapshots(self.spark, self.versions_path, "m")
        if all(number != merge_id for number, _ in merged):
            incoming = rating_versions(ratings)
            stored = self._stored()
            if stored is not None:
                incoming = incoming.join(stored, VERSION_COLS, "left_anti")
            publish(incoming, self.versions_path, number=merge_id, prefix="m")
        # A stop may have left stored rows that the latest table doesn't show yet: take those of earlier merges, too.
        shown = self._shown()
        pending = [x for x in committed_snapshots(self.spark, self.versions_path, "m") if x[0] not in shown]
        if not pending:
            return
        stored = self._stored()
        if shown:  # else every stored row is pending
            touched = self.spark.read.parquet(*(f for _, f in pending)).select("user_id", "movie_id").distinct()
            stored = stored.join(touched, ["user_id", "movie_id"], "left_semi")
        updates = latest_per_pair(stored)
        self.latest.merge(updates, (self.latest.latest_version() or 0) + 1)
        publish(self.spark.createDataFrame([(n,) for n, _ in pending], "merge_id long").coalesce(1), f"{self.path}/shown")

    def _shown(self) -> set[int]:
        """Merges whose rows the latest table takes into account: one small row each."""
        folders = [f for _, f in committed_snapshots(self.spark, f"{self.path}/shown", "v")]
        return {r[0] for r in self.spark.read.parquet(*folders).collect()} if folders else set()

    def read(self) -> DataFrame:
        return self.latest.read(empty_schema=LATEST_SCHEMA)
