"""Domestic-sales reporting over the warehouse schema.

A line is *domestic* when the customer of its order and its supplier belong to
the same nation.  The join graph is customer -> orders -> lineitem -> supplier,
with nation and region attached through the shared nation key.

Plan shape: the small dimensions (region, nation) are narrowed first, customers
and suppliers are cut to the chosen region, orders are cut by the period (a
range on the bare ``o_orderdate`` column, so the bounds reach the Parquet scan),
and the fact table is joined last.  The nation list is broadcast after a row
count proves it small; for the other joins Spark picks broadcast or
sort-merge from table sizes, and adaptive execution splits skewed partitions.
"""

from __future__ import annotations

import datetime as dt
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.measures import money
from kestrel.operators.joins import broadcast_if_small, deal


def _date(value) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def _add_months(day: dt.date, months: int) -> dt.date:
    total = day.year * 12 + (day.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    # Clamp to the last day of the target month, as add_months does.
    next_month = dt.date(year + (month == 12), month % 12 + 1, 1)
    last = (next_month - dt.timedelta(days=1)).day
    return dt.date(year, month, min(day.day, last))


def period_filter(column: Column, start, months: int | None = None) -> Column:
    """``start <= column < start + months`` (open-ended when months is None).

    The bounds are literals, so Parquet scans receive them as pushed filters.
    """
    lo = _date(start)
    cond = column >= F.lit(dt.datetime.combine(lo, dt.time())).cast("timestamp_ntz")
    if months is not None:
        hi = _add_months(lo, months)
        cond = cond & (column < F.lit(dt.datetime.combine(hi, dt.time())).cast("timestamp_ntz"))
    return cond


def filter_period(df: DataFrame, column: str, start, months: int | None = None) -> DataFrame:
    """Rows of ``df`` whose ``column`` falls in the half-open period."""
    return df.where(period_filter(F.col(column), start, months))


def domestic_lines(
    tables: dict[str, DataFrame],
    region: str | None = None,
    start=None,
    months: int | None = None,
    line_cols=("l_extendedprice", "l_discount"),
    order_cols=(),
) -> DataFrame:
    """Domestic lines with ``r_name``, ``n_name`` and the requested columns.

    ``region`` None keeps every region.  ``start``/``months`` restrict
    ``o_orderdate``.  Rows with a null join key drop out (inner equi-joins).
    """
    region_df = tables["region"].select("r_regionkey", "r_name")
    if region is not None:
        region_df = region_df.where(F.col("r_name") == region)
    # Nations are few; broadcasting them (after a size check) keeps customers
    # and suppliers from being shuffled on a key with a handful of values.
    nations = broadcast_if_small(
        tables["nation"]
        .select("n_nationkey", "n_name", "n_regionkey")
        .join(region_df, F.col("n_regionkey") == F.col("r_regionkey"))
        .select("n_nationkey", "n_name", "r_name")
    )
    customers = (
        tables["customer"]
        .select("c_custkey", "c_nationkey")
        .join(nations, F.col("c_nationkey") == F.col("n_nationkey"))
        .select("c_custkey", "c_nationkey", "n_name", "r_name")
    )
    suppliers = (
        tables["supplier"]
        .select("s_suppkey", "s_nationkey")
        .join(nations.select("n_nationkey"), F.col("s_nationkey") == F.col("n_nationkey"), "left_semi")
    )
    orders = tables["orders"].select("o_orderkey", "o_custkey", "o_orderdate", *[c for c in order_cols if c != "o_orderdate"])
    if start is not None:
        orders = orders.where(period_filter(F.col("o_orderdate"), start, months))
    regional_orders = orders.join(customers, F.col("o_custkey") == F.col("c_custkey")).drop("o_custkey", "c_custkey")
    lines = tables["lineitem"].select("l_orderkey", "l_suppkey", *line_cols)
    joined = lines.join(regional_orders, F.col("l_orderkey") == F.col("o_orderkey")).join(
        suppliers,
        (F.col("l_suppkey") == F.col("s_suppkey")) & (F.col("c_nationkey") == F.col("s_nationkey")),
    )
    return joined.select("r_name", "n_name", "o_orderdate", *line_cols, *[c for c in order_cols if c != "o_orderdate"])


def domestic_sales_detail(tables, region: str) -> DataFrame:
    """Every domestic line of a region: nation, price and discount, no date limit."""
    return domestic_lines(tables, region).select("n_name", "l_extendedprice", "l_discount")


# Measures over domestic lines, each an algebraic aggregate that Spark computes
# partially before the shuffle.
def _revenue() -> Column:
    return F.sum(money(F.col("l_extendedprice")) * (F.lit(1) - money(F.col("l_discount"))))


def _discounts() -> Column:
    return F.sum(money(F.col("l_extendedprice")) * money(F.col("l_discount")))


def nation_revenue(tables, region: str, start, months: int | None = None) -> DataFrame:
    """Revenue (price x (1 - discount)) per nation, largest first."""
    lines = domestic_lines(tables, region, start, months)
    return (
        lines.groupBy("n_name")
        .agg(_revenue().cast("double").alias("revenue"))
        .orderBy(F.desc("revenue"), "n_name")
    )


def nation_max_discount(tables, region: str, start, months: int | None = None) -> DataFrame:
    """Largest discount rate per nation, largest first."""
    lines = domestic_lines(tables, region, start, months, line_cols=("l_discount",))
    return lines.groupBy("n_name").agg(F.max("l_discount").alias("max_discount")).orderBy(F.desc("max_discount"), "n_name")


def nation_discounts(tables, region: str, start, months: int | None = None) -> DataFrame:
    """Total discount given (price x discount) per nation, largest first."""
    lines = domestic_lines(tables, region, start, months)
    return lines.groupBy("n_name").agg(_discounts().cast("double").alias("discounts")).orderBy(F.desc("discounts"), "n_name")


def nation_price_range(tables, region: str, start, months: int | None = None) -> DataFrame:
    """Lowest and highest line price per nation, ordered by both descending."""
    lines = domestic_lines(tables, region, start, months, line_cols=("l_extendedprice",))
    return (
        lines.groupBy("n_name")
        .agg(F.min("l_extendedprice").alias("min_price"), F.max("l_extendedprice").alias("max_price"))
        .orderBy(F.desc("min_price"), F.desc("max_price"), "n_name")
    )


def regional_report(tables, start="1992-01-01", first_year: int = 1992, last_year: int = 1997) -> DataFrame:
    """All five measures per region, nation and year, plus an open-ended total.

    One scan and one join of the fact table feed a single grouping-sets
    aggregate: per (region, nation, year) and per (region, nation) with
    ``year`` null, the total of every line from ``start`` onward, later years
    included.  The partial aggregate runs right after the join inside each
    task, so only a few rows per group leave it.  Years are restricted after
    aggregating, which keeps the totals open-ended.
    """
    lines = domestic_lines(tables, None, start, None).withColumn("year", F.year("o_orderdate"))
    measures = lines.groupingSets([["r_name", "n_name", "year"], ["r_name", "n_name"]], "r_name", "n_name", "year").agg(
        _revenue().cast("double").alias("revenue"),
        F.max("l_discount").alias("max_discount"),
        _discounts().cast("double").alias("discounts"),
        F.min("l_extendedprice").alias("min_price"),
        F.max("l_extendedprice").alias("max_price"),
        F.grouping_id().alias("level"),
    )
    keep = (F.col("level") == 1) | ((F.col("level") == 0) & F.col("year").between(first_year, last_year))
    return measures.where(keep).select(
        "r_name", "n_name", F.col("year").cast("int").alias("year"), "revenue", "max_discount", "discounts", "min_price", "max_price"
    )


# Each of them counts in eight combinations.
LINES_PER_TASK = 250_000


def sales_cube(tables, lines_per_task: int = LINES_PER_TASK) -> DataFrame:
    """Lines, customers and revenue by market segment, brand and year, with every subtotal.

    ``by_segment``, ``by_brand`` and ``by_year`` tell a subtotal from a missing
    value.  Lines are summed per customer, brand and year before they are
    multiplied into the eight combinations.  That happens customer by customer, so
    customers are counted without comparing them between tasks.
    """
    n_lines = tables["lineitem"].count()

    def dealt(rows: DataFrame, *keys: str) -> DataFrame:
        return deal(rows, n_lines, *keys, rows_per_task=lines_per_task)

    orders = tables["orders"].join(tables["customer"], F.col("o_custkey") == F.col("c_custkey")).select(
        "o_orderkey", "c_custkey", F.col("c_mktsegment").alias("segment"), F.year("o_orderdate").alias("year")
    )
    lines = (
        dealt(tables["lineitem"].select("l_orderkey", "l_partkey", "l_extendedprice", "l_discount"), "l_orderkey")
        .join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .join(tables["part"].select("p_partkey", F.col("p_brand").alias("brand")), F.col("l_partkey") == F.col("p_partkey"))
    )
    split = ["segment", "brand", "year"]
    by = [f"by_{c}" for c in split]
    sums = dealt(lines, "c_custkey", *split).groupBy("c_custkey", *split).agg(F.count("*").alias("n"), _revenue().alias("revenue"))
    ways = F.array(*(F.struct(*(F.lit(on).alias(c) for c, on in zip(by, way))) for way in product([False, True], repeat=3)))
    return (
        dealt(sums, "c_custkey")
        .select("*", F.inline(ways))
        .select("c_custkey", *by, *(F.when(F.col(on), F.col(c)).alias(c) for on, c in zip(by, split)), "n", "revenue")
        .groupBy("c_custkey", *by, *split)
        .agg(F.sum("n").alias("n"), F.sum("revenue").alias("revenue"))
        .groupBy(*by, *split)
        .agg(F.sum("n").alias("n_lines"), F.count("*").alias("n_customers"), F.sum("revenue").cast("double").alias("revenue"))
    )


def trade_flows(tables) -> DataFrame:
    """Lines and revenue per supplier nation, customer nation and year, domestic and foreign.

    Lines are summed per pair of nation keys; names join the few rows that are left.
    """
    orders = tables["orders"].where("o_orderdate is not null").join(tables["customer"], F.col("o_custkey") == F.col("c_custkey"))
    sums = (
        tables["lineitem"].select("l_orderkey", "l_suppkey", "l_extendedprice", "l_discount")
        .join(orders.select("o_orderkey", "c_nationkey", F.year("o_orderdate").alias("year")), F.col("l_orderkey") == F.col("o_orderkey"))
        .join(tables["supplier"].select("s_suppkey", "s_nationkey"), F.col("l_suppkey") == F.col("s_suppkey"))
        .groupBy("s_nationkey", "c_nationkey", "year")
        .agg(F.count("*").alias("n"), _revenue().alias("revenue"))
    )
    names = tables["nation"].select("n_nationkey", "n_name")
    return (
        sums.join(names.toDF("s_nationkey", "supplier_nation"), "s_nationkey")
        .join(names.toDF("c_nationkey", "customer_nation"), "c_nationkey")
        .groupBy("supplier_nation", "customer_nation", "year")
        .agg(F.sum("n").alias("n_lines"), F.sum("revenue").cast("double").alias("revenue"))
    )
