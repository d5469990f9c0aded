"""How tables are laid out for joins and groups."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sides with at most this many rows may be copied to every task.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when a count proves it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  Larger sides are left to the
    planner, which joins them by shuffle.  Use it for dimension tables whose join
    key has few distinct values: shuffling a large table on such a key would put
    all of its rows into a handful of tasks.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


# Rows that a task groups in memory at a time.
ROWS_PER_TASK = 500_000


def deal(rows: DataFrame, n_rows: int, *keys: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``rows`` dealt by ``keys`` to a task per ``rows_per_task``, if the session's shuffles have fewer tasks than that.

    Spark deals every table to the same number of tasks, so what a task holds
    grows with the table.  Groups whose keys include ``keys`` need no further
    shuffle.  Smaller tables stay as they are.
    """
    tasks = math.ceil(n_rows / rows_per_task)
    few = tasks <= int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows if few else rows.repartition(tasks, *keys)
