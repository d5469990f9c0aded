"""Bucketed layout: storing the two largest warehouse tables co-located on the order key.

Every domestic-sales report joins lines to orders on the order key, and those
are the two largest tables.  Written once in the same number of buckets on that
key, each bucket sorted by it, Spark joins them bucket by bucket with neither
side shuffled; when only the lines are bucketed, only the other side of the
join is shuffled to match.  Bucket metadata lives in the session catalog, so
each table is registered there as an external table over the given folder;
with a persistent metastore the layout is written once and reused by every
later session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


LEAST_BUCKETS = 16


def bucket_count(df: DataFrame) -> int:
    """Buckets for ``df``: as many as Spark scans it in partitions, so a bucket grows no larger than one of those."""
    return max(LEAST_BUCKETS, df.rdd.getNumPartitions())


def save_bucketed(df: DataFrame, table: str, path: str, key: str, buckets: int) -> DataFrame:
    """Writes ``df`` at ``path`` in ``buckets`` buckets on ``key`` and registers it as ``table``.

    Rows are first hash-partitioned on ``key`` into ``buckets`` partitions (the
    hash Spark uses for buckets), so each write task holds exactly one bucket
    and writes one file for it, however many tasks scanned the input.  Fails
    if ``table`` or ``path`` already exists; nothing is overwritten.
    """
    (
        df.repartition(buckets, key)
        .write.format("parquet")
        .bucketBy(buckets, key)
        .sortBy(key)
        .option("path", path)
        .mode("errorifexists")
        .saveAsTable(table)
    )
    return df.sparkSession.table(table)
