"""Warehouse reporting jobs over region, nation, customer, supplier, part, orders and lineitem."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import uuid

from kestrel.operators import explore, warehouse
from kestrel.session import run_dir
from kestrel.sources.layout import bucket_count, save_bucketed
from kestrel.sources.schemas import WAREHOUSE_TABLES
from kestrel.sources.tables import load_tables, read_table

DOMESTIC_TABLES = ("region", "nation", "customer", "supplier", "orders", "lineitem")


def _tables(spark, data_dir, names=DOMESTIC_TABLES):
    return load_tables(spark, data_dir, names, register=False)


def nation_revenue(spark: SparkSession, data_dir: str, region="ASIA", start="1996-01-01", months=12) -> DataFrame:
    """Domestic-sales revenue per nation of ``region`` over the period, largest first."""
    return warehouse.nation_revenue(_tables(spark, data_dir), region, start, months)


def nation_max_discount(spark: SparkSession, data_dir: str, region="ASIA", start="1996-01-01", months=12) -> DataFrame:
    """Largest discount rate of domestic sales per nation of ``region`` over the period."""
    return warehouse.nation_max_discount(_tables(spark, data_dir), region, start, months)


def nation_discounts(spark: SparkSession, data_dir: str, region="ASIA", start="1996-01-01", months=12) -> DataFrame:
    """Total discount given on domestic sales per nation of ``region`` over the period."""
    return warehouse.nation_discounts(_tables(spark, data_dir), region, start, months)


def nation_price_range(spark: SparkSession, data_dir: str, region="ASIA", start="1996-01-01", months=12) -> DataFrame:
    """Lowest and highest line price of domestic sales per nation of ``region`` over the period."""
    return warehouse.nation_price_range(_tables(spark, data_dir), region, start, months)


def regional_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All domestic-sales measures per region, nation and year, plus open-ended totals, in one job."""
    return warehouse.regional_report(_tables(spark, data_dir))


def domestic_sales_detail(spark: SparkSession, data_dir: str, region="ASIA") -> DataFrame:
    """Every domestic sales line of ``region`` with its nation, price and discount."""
    return warehouse.domestic_sales_detail(_tables(spark, data_dir), region)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and customers by market segment, brand and year, with every subtotal."""
    return warehouse.sales_cube(_tables(spark, data_dir, ("customer", "orders", "lineitem", "part")))


def nation_trade_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly revenue between every supplier nation and every customer nation."""
    return warehouse.trade_flows(_tables(spark, data_dir))


def load_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registers the seven tables as temp views and reports their row counts."""
    frames = load_tables(spark, data_dir, WAREHOUSE_TABLES, register=True)
    return explore.table_row_counts({name: spark.table(name) for name in frames})


def table_preview(spark: SparkSession, data_dir: str, table="lineitem", columns=None, n=15, order_by=None) -> DataFrame:
    """A few rows of a table; by default four financial columns of the first lines by order key."""
    if columns is None and table == "lineitem":
        columns = ["l_orderkey", "l_linenumber", "l_quantity", "l_extendedprice", "l_discount", "l_tax"]
        order_by = order_by or ["l_orderkey", "l_linenumber"]
    return explore.preview_table(read_table(spark, data_dir, table), n, columns, order_by)


def order_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest order date."""
    return explore.date_range(read_table(spark, data_dir, "orders"), "o_orderdate")


def ship_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest ship date of lines."""
    return explore.date_range(read_table(spark, data_dir, "lineitem"), "l_shipdate")


def distinct_region_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct region names."""
    return explore.distinct_values(read_table(spark, data_dir, "region"), "r_name")


def distinct_nation_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct nation names."""
    return explore.distinct_values(read_table(spark, data_dir, "nation"), "n_name")


def nation_region_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every combination of a nation name with a region name."""
    return explore.nation_region_cross(read_table(spark, data_dir, "nation"), read_table(spark, data_dir, "region"))


def nations_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each nation with its region, sorted by region and nation."""
    return explore.nations_by_region(read_table(spark, data_dir, "nation"), read_table(spark, data_dir, "region"))


def suppliers_by_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each supplier with its nation name, sorted by nation."""
    return explore.suppliers_by_nation(read_table(spark, data_dir, "nation"), read_table(spark, data_dir, "supplier"))


def lineitems_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line joined to its order, all columns."""
    return explore.lineitems_with_orders(read_table(spark, data_dir, "lineitem"), read_table(spark, data_dir, "orders"))


def bucket_orders_and_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, buckets: int | None = None, prefix: str | None = None
) -> dict[str, DataFrame]:
    """Writes orders and lineitem bucketed on the order key; returns both, read back through the catalog.

    The tables are registered as ``<prefix>_orders`` and ``<prefix>_lineitem``
    (a fresh prefix per call by default) over folders under ``out_dir``.  The
    number of buckets follows the size of lineitem unless given.
    """
    out = out_dir or run_dir(spark, "bucketed_warehouse")
    prefix = prefix or f"kestrel_{uuid.uuid4().hex[:12]}"
    orders, lines = read_table(spark, data_dir, "orders"), read_table(spark, data_dir, "lineitem")
    buckets = buckets or bucket_count(lines)
    return {
        "orders": save_bucketed(orders, f"{prefix}_orders", f"{out}/orders", "o_orderkey", buckets),
        "lineitem": save_bucketed(lines, f"{prefix}_lineitem", f"{out}/lineitem", "l_orderkey", buckets),
    }


def lineitems_with_orders_bucketed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, buckets: int | None = None
) -> DataFrame:
    """Every line joined to its order, after laying both tables out in buckets on the order key.

    Same rows as ``lineitems_with_orders``; the join itself shuffles neither
    table, the layout step pays one shuffle per table once.
    """
    tables = bucket_orders_and_lines(spark, data_dir, out_dir, buckets)
    return explore.lineitems_with_orders(tables["lineitem"], tables["orders"])


def lineitems_with_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line joined to its supplier, all columns."""
    return explore.lineitems_with_suppliers(read_table(spark, data_dir, "lineitem"), read_table(spark, data_dir, "supplier"))


def orders_in_period(spark: SparkSession, data_dir: str, start="1996-01-01", months=12) -> DataFrame:
    """Orders placed within the half-open period."""
    return warehouse.filter_period(read_table(spark, data_dir, "orders"), "o_orderdate", start, months)


# SQL stating the same results over tables registered under their own names.
_DOMESTIC_FROM = """
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN supplier ON l_suppkey = s_suppkey AND c_nationkey = s_nationkey
JOIN nation ON s_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
"""
_ASIA_1996 = "WHERE r_name = 'ASIA' AND o_orderdate >= DATE '1996-01-01' AND o_orderdate < DATE '1997-01-01'"

NATION_REVENUE_SQL = f"""
SELECT n_name, sum(l_extendedprice * (1 - l_discount)) AS revenue
{_DOMESTIC_FROM} {_ASIA_1996}
GROUP BY n_name ORDER BY revenue DESC
"""
NATION_MAX_DISCOUNT_SQL = f"""
SELECT n_name, max(l_discount) AS max_discount
{_DOMESTIC_FROM} {_ASIA_1996}
GROUP BY n_name ORDER BY max_discount DESC
"""
NATION_DISCOUNTS_SQL = f"""
SELECT n_name, sum(l_extendedprice * l_discount) AS discounts
{_DOMESTIC_FROM} {_ASIA_1996}
GROUP BY n_name ORDER BY discounts DESC
"""
NATION_PRICE_RANGE_SQL = f"""
SELECT n_name, min(l_extendedprice) AS min_price, max(l_extendedprice) AS max_price
{_DOMESTIC_FROM} {_ASIA_1996}
GROUP BY n_name ORDER BY min_price DESC, max_price DESC
"""
REGIONAL_REPORT_SQL = f"""
WITH lines AS (
  SELECT r_name, n_name, CAST(year(o_orderdate) AS INTEGER) AS year, l_extendedprice, l_discount
  {_DOMESTIC_FROM}
  WHERE o_orderdate >= DATE '1992-01-01'
), measures AS (
  SELECT r_name, n_name, year,
         sum(l_extendedprice * (1 - l_discount)) AS revenue, max(l_discount) AS max_discount,
         sum(l_extendedprice * l_discount) AS discounts,
         min(l_extendedprice) AS min_price, max(l_extendedprice) AS max_price
  FROM lines GROUP BY GROUPING SETS ((r_name, n_name, year), (r_name, n_name))
)
SELECT * FROM measures WHERE year IS NULL OR year BETWEEN 1992 AND 1997
"""
DOMESTIC_SALES_DETAIL_SQL = f"""
SELECT n_name, l_extendedprice, l_discount {_DOMESTIC_FROM} WHERE r_name = 'ASIA'
"""
LOAD_WAREHOUSE_TABLES_SQL = """
SELECT 'region' AS table_name, count(*) AS n_rows FROM region
UNION ALL SELECT 'nation', count(*) FROM nation
UNION ALL SELECT 'customer', count(*) FROM customer
UNION ALL SELECT 'supplier', count(*) FROM supplier
UNION ALL SELECT 'part', count(*) FROM part
UNION ALL SELECT 'orders', count(*) FROM orders
UNION ALL SELECT 'lineitem', count(*) FROM lineitem
"""
ORDER_DATE_RANGE_SQL = "SELECT min(o_orderdate) AS earliest, max(o_orderdate) AS latest FROM orders"
SHIP_DATE_RANGE_SQL = "SELECT min(l_shipdate) AS earliest, max(l_shipdate) AS latest FROM lineitem"
DISTINCT_REGION_NAMES_SQL = "SELECT DISTINCT r_name FROM region"
DISTINCT_NATION_NAMES_SQL = "SELECT DISTINCT n_name FROM nation"
NATION_REGION_CROSS_SQL = "SELECT n_name, r_name FROM nation CROSS JOIN region"
NATIONS_BY_REGION_SQL = "SELECT r_name, n_name FROM nation JOIN region ON n_regionkey = r_regionkey ORDER BY r_name, n_name"
SUPPLIERS_BY_NATION_SQL = "SELECT n_name, s_name FROM supplier JOIN nation ON s_nationkey = n_nationkey ORDER BY n_name"
LINEITEMS_WITH_ORDERS_SQL = "SELECT lineitem.*, orders.* FROM lineitem JOIN orders ON l_orderkey = o_orderkey"
LINEITEMS_WITH_SUPPLIERS_SQL = "SELECT lineitem.*, supplier.* FROM lineitem JOIN supplier ON l_suppkey = s_suppkey"
ORDERS_IN_PERIOD_SQL = """
SELECT * FROM orders WHERE o_orderdate >= DATE '1996-01-01' AND o_orderdate < DATE '1997-01-01'
"""
SALES_CUBE_SQL = """
WITH l AS (
  SELECT c_mktsegment AS segment, p_brand AS brand, year(o_orderdate) AS year, c_custkey, l_extendedprice * (1 - l_discount) AS revenue
  FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey JOIN part ON l_partkey = p_partkey
)
SELECT grouping(segment) = 0 AS by_segment, grouping(brand) = 0 AS by_brand, grouping(year) = 0 AS by_year, segment, brand, year,
       count(*) AS n_lines, count(DISTINCT c_custkey) AS n_customers, sum(revenue) AS revenue
FROM l GROUP BY CUBE (segment, brand, year)
"""
NATION_TRADE_FLOWS_SQL = """
SELECT s.n_name AS supplier_nation, c.n_name AS customer_nation, year(o_orderdate) AS year, count(*) AS n_lines,
       sum(l_extendedprice * (1 - l_discount)) AS revenue
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey JOIN supplier ON l_suppkey = s_suppkey
JOIN nation s ON s_nationkey = s.n_nationkey JOIN nation c ON c_nationkey = c.n_nationkey
WHERE o_orderdate IS NOT NULL GROUP BY 1, 2, 3
"""
