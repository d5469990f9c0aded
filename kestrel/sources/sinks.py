"""Writing tables without ever deleting data.

A table folder holds snapshot folders ``v<number>-<tag>``.  Each write goes to a
new snapshot folder and becomes visible when Spark's job commit leaves its
``_SUCCESS`` marker; readers take the committed snapshot with the greatest
number.  A write that stops half way leaves an uncommitted folder that no
reader sees, and a rerun publishes a new snapshot with the same rows, so the
table reads the same.  Nothing is removed: pruning old snapshots is left to
whoever owns the storage.

``VersionedTable`` is a keyed table kept by merges.  A merge writes only the
changed rows, readers take each key's newest row, and the whole table is written
anew only once the changes outweigh it.  A merge whose number is already
committed (a replay after a restart) writes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, hpath, _ = _fs_and_path(spark, path)
    return fs.exists(hpath)


def _snapshots(spark: SparkSession, path: str, prefix: str = "v", committed_only: bool = True) -> list[tuple[int, str]]:
    """``(number, folder)`` of the snapshot folders under ``path``, ascending."""
    fs, hpath, _ = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        number = name[len(prefix) :].split("-", 1)[0]
        if not (status.isDirectory() and name.startswith(prefix) and number.isdigit()):
            continue
        if committed_only and not fs.exists(status.getPath().suffix("/_SUCCESS")):
            continue
        found.append((int(number), f"{path.rstrip('/')}/{name}"))
    return sorted(found)


def committed_snapshots(spark: SparkSession, path: str, prefix: str = "v") -> list[tuple[int, str]]:
    """``(number, folder)`` of the committed snapshots of the table at ``path``, oldest first."""
    return _snapshots(spark, path, prefix)


def publish(df: DataFrame, path: str, fmt: str = "parquet", number: int | None = None, prefix: str = "v") -> str:
    """Writes ``df`` as a new snapshot of the table at ``path`` and returns its folder.

    ``number`` defaults to one above every snapshot folder present, committed or not.
    """
    spark = df.sparkSession
    if number is None:
        existing = _snapshots(spark, path, prefix, committed_only=False)
        number = existing[-1][0] + 1 if existing else 1
    folder = f"{path.rstrip('/')}/{prefix}{number:010d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").format(fmt).save(folder)
    return folder


def latest_snapshot(spark: SparkSession, path: str, prefix: str = "v") -> str | None:
    """Folder of the newest committed snapshot of the table at ``path``, or None."""
    snapshots = _snapshots(spark, path, prefix)
    return snapshots[-1][1] if snapshots else None


def read_latest(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The newest committed snapshot of the table at ``path``."""
    folder = latest_snapshot(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no committed snapshot under {path}")
    return spark.read.format(fmt).load(folder)


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Publishes ``df`` as the new content of the table at ``path``; returns the snapshot folder."""
    return publish(df, path, fmt)


def write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Publishes ``df`` at ``path`` and returns the written snapshot, lineage cut."""
    return spark.read.parquet(publish(df, path))


class VersionedTable:
    """A keyed table maintained by merges.

    Storage under the table folder:
      change<n>-<tag>/  rows that merge n added or replaced
      whole<n>-<tag>/   the table as merge n left it
    """

    MOST_CHANGES = 100  # folders of changes that a reader combines before the table is written as a whole
    MERGED_BY = "_merged_by"

    def __init__(self, spark: SparkSession, path: str, keys):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def committed_versions(self) -> list[int]:
        return [number for number, _ in _snapshots(self.spark, self.path, "change")]

    def latest_version(self):
        versions = self.committed_versions()
        return versions[-1] if versions else None

    def _folders(self) -> list[str]:
        """What the table consists of: the newest whole copy, if any, and the changes since, oldest first."""
        whole = _snapshots(self.spark, self.path, "whole")[-1:]
        since = whole[0][0] if whole else -1
        changes = [x for x in _snapshots(self.spark, self.path, "change") if x[0] > since]
        return [folder for _, folder in whole + changes]

    def _newest_rows(self, folders: list[str]) -> DataFrame:
        rows = self.spark.read.parquet(*folders)
        if len(folders) == 1:
            return rows
        others = [c for c in rows.columns if c not in self.keys]
        # Null keys are a group of their own here, as in the aggregates that feed such tables.
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*others), self.MERGED_BY).alias("_newest"))
        return newest.select(*(c if c in self.keys else F.col("_newest")[c].alias(c) for c in rows.columns))

    def read(self, empty_schema=None) -> DataFrame | None:
        """The table after the newest merge; before the first one, an empty table of ``empty_schema`` (or None)."""
        folders = self._folders()
        if not folders:
            return None if empty_schema is None else self.spark.createDataFrame([], empty_schema)
        return self._newest_rows(folders).drop(self.MERGED_BY)

    def merge(self, updates: DataFrame, version: int) -> None:
        """Commit merge ``version``: the rows of ``updates``, one per key, replace rows with the same keys.

        Versions rise from merge to merge.  Does nothing when ``version`` is
        already committed, so a replayed merge cannot apply its rows twice.
        """
        if version in self.committed_versions():
            return
        publish(updates.withColumn(self.MERGED_BY, F.lit(version).cast("long")), self.path, number=version, prefix="change")
        base, *changes = self._folders()
        if changes and (len(changes) >= self.MOST_CHANGES or sum(map(self._bytes, changes)) > self._bytes(base)):
            publish(self._newest_rows([base, *changes]), self.path, number=version, prefix="whole")

    def _bytes(self, folder: str) -> int:
        fs, hpath, _ = _fs_and_path(self.spark, folder)
        return fs.getContentSummary(hpath).getLength()
