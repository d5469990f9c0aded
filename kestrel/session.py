"""Session helpers: building a session and locating shared scratch storage.

Jobs that cut lineage or write intermediate tables put them under the folder the
cluster names in ``spark.checkpoint.dir``; that folder must be on storage every
executor can reach.  Only a local-mode session without that setting gets a fresh
folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "kestrel") -> SparkSession:
    """A session tuned for these jobs: AQE on, UTC clock, no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session, set up on first use.

    Reads ``spark.checkpoint.dir`` (or a folder set with ``setCheckpointDir``).
    When neither is present and the session runs in local mode, a fresh local
    folder is created and registered; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kestrel-ckpt-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    base = shared_dir(spark)
    return f"{base.rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of one-Parquet-per-table data."""
    return os.path.join(base_dir, f"{name}.parquet")
