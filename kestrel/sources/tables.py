"""Reading the Parquet tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a folder of part files).  Every read declares its schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.session import table_path
from kestrel.sources.schemas import TABLES, WAREHOUSE_TABLES


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def load_tables(spark: SparkSession, base_dir: str, names=WAREHOUSE_TABLES, register: bool = True) -> dict[str, DataFrame]:
    """Scan each named table and, by default, register it as a temp view under its own name."""
    frames = {}
    for name in names:
        df = read_table(spark, base_dir, name)
        if register:
            df.createOrReplaceTempView(name)
        frames[name] = df
    return frames
