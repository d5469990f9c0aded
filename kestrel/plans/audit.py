"""Check of the references between all tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators.audit import Reference, missing_keys, summarise_references
from kestrel.session import run_dir
from kestrel.sources.sinks import write_and_read
from kestrel.sources.tables import load_tables

REFERENCES = (
    Reference("nation", "n_regionkey", "region", "r_regionkey"),
    Reference("customer", "c_nationkey", "nation", "n_nationkey"),
    Reference("supplier", "s_nationkey", "nation", "n_nationkey"),
    Reference("orders", "o_custkey", "customer", "c_custkey"),
    Reference("lineitem", "l_orderkey", "orders", "o_orderkey"),
    Reference("lineitem", "l_partkey", "part", "p_partkey"),
    Reference("lineitem", "l_suppkey", "supplier", "s_suppkey"),
    Reference("ratings", "movie_id", "movies", "movie_id"),
    Reference("hero_links", "vertex_id", "heroes", "vertex_id"),
    Reference("hero_links", "neighbors", "heroes", "vertex_id", entries=True),
)


def key_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts references that are empty or lead nowhere, and writes the missing keys to ``missing_keys``.

    Without ``out_dir`` the keys go to a new folder below the session's shared folder.
    """
    names = {name for ref in REFERENCES for name in (ref.table, ref.target)}
    tables = load_tables(spark, data_dir, sorted(names), register=False)
    missing = write_and_read(spark, missing_keys(tables, REFERENCES), f"{out_dir or run_dir(spark, 'key_audit')}/missing_keys")
    return summarise_references(tables, REFERENCES, missing)


# SQL stating the same result over tables registered under their own names.
KEY_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{r.table}' AS table_name, '{r.column}' AS column_name, count(*) AS n_values, count(*) - count(v) AS n_null,
       count(v) FILTER (v NOT IN (SELECT {r.key} FROM {r.target} WHERE {r.key} IS NOT NULL)) AS n_missing,
       count(DISTINCT v) FILTER (v NOT IN (SELECT {r.key} FROM {r.target} WHERE {r.key} IS NOT NULL)) AS n_missing_keys
FROM (SELECT {f'unnest({r.column})' if r.entries else r.column} AS v FROM {r.table})"""
    for r in REFERENCES
)
