"""How much data reaches a Python worker at a time."""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_MB = 4


def bound_batches(spark: SparkSession) -> None:
    """Cuts Arrow batches at a few MB, unless the session sets a limit of its own.

    Spark's own limit of 64 MB holds once in the executor and again in each of
    its Python workers, on top of the heap, and neither gives all of it back.
    """
    if SETTING not in spark.conf.getAll:
        spark.conf.set(SETTING, BATCH_MB << 20)
