"""Declared schemas of every input table.

Reading with a declared schema skips schema inference and fails fast when a file
does not carry the columns a job needs.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RATINGS = _schema(("user_id", LongType()), ("movie_id", LongType()), ("rating", DoubleType()), ("rated_at", TimestampType()))
MOVIES = _schema(
    ("movie_id", LongType()), ("title", StringType()), ("release_date", DateType()), ("genres", ArrayType(StringType()))
)
PEOPLE = _schema(("person_id", LongType()), ("name", StringType()), ("age", IntegerType()), ("num_friends", IntegerType()))
PURCHASES = _schema(
    ("customer_id", LongType()), ("product_id", LongType()), ("amount", DoubleType()), ("purchased_at", TimestampType())
)
OBSERVATIONS = _schema(
    ("station_id", StringType()),
    ("obs_date", StringType()),
    ("kind", StringType()),
    ("value", IntegerType()),
    ("m_flag", StringType()),
    ("q_flag", StringType()),
    ("s_flag", StringType()),
    ("obs_time", StringType()),
)
HEROES = _schema(("vertex_id", LongType()), ("name", StringType()))
HERO_LINKS = _schema(("vertex_id", LongType()), ("neighbors", ArrayType(LongType())))
BOOK_LINES = _schema(("line_id", LongType()), ("book_id", LongType()), ("line_no", IntegerType()), ("line", StringType()))
LABELED_POINTS = _schema(("point_id", LongType()), ("label", DoubleType()), ("x", DoubleType()))

REGION = _schema(("r_regionkey", IntegerType()), ("r_name", StringType()))
NATION = _schema(("n_nationkey", IntegerType()), ("n_name", StringType()), ("n_regionkey", IntegerType()))
CUSTOMER = _schema(
    ("c_custkey", LongType()),
    ("c_name", StringType()),
    ("c_nationkey", IntegerType()),
    ("c_acctbal", DoubleType()),
    ("c_mktsegment", StringType()),
)
SUPPLIER = _schema(("s_suppkey", LongType()), ("s_name", StringType()), ("s_nationkey", IntegerType()), ("s_acctbal", DoubleType()))
PART = _schema(
    ("p_partkey", LongType()),
    ("p_name", StringType()),
    ("p_brand", StringType()),
    ("p_type", StringType()),
    ("p_size", IntegerType()),
    ("p_retailprice", DoubleType()),
)
ORDERS = _schema(
    ("o_orderkey", LongType()),
    ("o_custkey", LongType()),
    ("o_orderstatus", StringType()),
    ("o_totalprice", DoubleType()),
    ("o_orderdate", TimestampNTZType()),
    ("o_orderpriority", StringType()),
)
LINEITEM = _schema(
    ("l_orderkey", LongType()),
    ("l_partkey", LongType()),
    ("l_suppkey", LongType()),
    ("l_linenumber", IntegerType()),
    ("l_quantity", DoubleType()),
    ("l_extendedprice", DoubleType()),
    ("l_discount", DoubleType()),
    ("l_tax", DoubleType()),
    ("l_returnflag", StringType()),
    ("l_linestatus", StringType()),
    ("l_shipdate", TimestampNTZType()),
)

TABLES = {
    "ratings": RATINGS,
    "movies": MOVIES,
    "people": PEOPLE,
    "purchases": PURCHASES,
    "observations": OBSERVATIONS,
    "heroes": HEROES,
    "hero_links": HERO_LINKS,
    "book_lines": BOOK_LINES,
    "labeled_points": LABELED_POINTS,
    "region": REGION,
    "nation": NATION,
    "customer": CUSTOMER,
    "supplier": SUPPLIER,
    "part": PART,
    "orders": ORDERS,
    "lineitem": LINEITEM,
}

# The seven warehouse tables, in the order reports list them.
WAREHOUSE_TABLES = ("region", "nation", "customer", "supplier", "part", "orders", "lineitem")
