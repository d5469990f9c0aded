"""Exploratory queries over the warehouse tables: previews, ranges, small joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.joins import broadcast_if_small



def preview_table(df: DataFrame, n: int = 5, columns=None, order_by=None) -> DataFrame:
    """``n`` rows of ``df`` (optionally of chosen columns).

    With ``order_by`` the rows are the first ``n`` in that order, computed as a
    per-partition top-n and a merge (no full sort); without it, any ``n`` rows.
    """
    out = df.select(*columns) if columns else df
    if order_by:
        out = out.orderBy(*order_by)
    return out.limit(n)


def date_range(df: DataFrame, column: str) -> DataFrame:
    """Earliest and latest non-null value of ``column``; one row."""
    return df.agg(F.min(column).alias("earliest"), F.max(column).alias("latest"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of ``column``."""
    return df.select(column).distinct()


def table_row_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """One row per table: name and exact row count."""
    parts = [df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows")) for name, df in frames.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def nation_region_cross(nation: DataFrame, region: DataFrame) -> DataFrame:
    """Every nation name with every region name.

    The Cartesian product is the definition of this report.  The region side is
    broadcast only after its row count is checked; otherwise Spark runs a
    partitioned Cartesian product.
    """
    return nation.select("n_name").crossJoin(broadcast_if_small(region.select("r_name")))


def nations_by_region(nation: DataFrame, region: DataFrame) -> DataFrame:
    """Each nation with its region name, sorted by region and nation; the region list is broadcast after a size check."""
    return (
        nation.join(broadcast_if_small(region), F.col("n_regionkey") == F.col("r_regionkey"))
        .select("r_name", "n_name")
        .orderBy("r_name", "n_name")
    )


def suppliers_by_nation(nation: DataFrame, supplier: DataFrame) -> DataFrame:
    """Each supplier with its nation name, sorted by nation; the nation list is broadcast after a size check."""
    return (
        supplier.join(broadcast_if_small(nation), F.col("s_nationkey") == F.col("n_nationkey"))
        .select("n_name", "s_name")
        .orderBy("n_name")
    )


def lineitems_with_orders(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """Every line joined to its order on the order key, all columns of both."""
    return lineitem.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))


def lineitems_with_suppliers(lineitem: DataFrame, supplier: DataFrame) -> DataFrame:
    """Every line joined to its supplier on the supplier key, all columns of both."""
    return lineitem.join(supplier, F.col("l_suppkey") == F.col("s_suppkey"))
