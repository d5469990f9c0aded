"""What customers buy together, how many come back, and how much each is worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.measures import money
from kestrel.operators.joins import broadcast_if_small, deal
from kestrel.operators.learning import dense_index
from kestrel.operators.pairs import ROWS_PER_GROUP, pair_sums
from kestrel.session import run_dir
from kestrel.sources.sinks import write_and_read

# Products whose basket counts may be copied to every task: a few dozen MB.
MOST_PRODUCTS = 1_000_000


def kept_purchases(purchases: DataFrame) -> DataFrame:
    """Purchase rows with an amount that is no refund."""
    return purchases.where("amount >= 0")


def products_bought_together(purchases: DataFrame, block_rows: int = ROWS_PER_GROUP) -> DataFrame:
    """Number of baskets that hold both of two products, and how much more often than chance (lift).

    A basket is what one customer buys on one UTC day.  Pairs are added up where
    their baskets meet (see ``pairs``), so a busy customer's pairs are never
    shuffled; ``block_rows`` sets how many rows meet in one task.  Baskets are saved
    in the session's shared folder, because several steps read them.
    """
    spark = purchases.sparkSession
    day = F.to_date(F.to_utc_timestamp("purchased_at", F.current_timezone()))
    kept = kept_purchases(purchases).select(F.struct("customer_id", day.alias("day")).alias("basket"), "product_id")
    baskets = deal(kept, purchases.count(), "basket").groupBy("basket").agg(F.collect_set("product_id").alias("products"))
    baskets = write_and_read(spark, baskets, run_dir(spark, "baskets"))
    several = baskets.where(F.size("products") > 1)
    total = baskets.count()
    n_rows = several.agg(F.sum(F.size("products"))).first()[0] or 0
    held = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("n"))
    held = broadcast_if_small(held, MOST_PRODUCTS)
    rows = several.join(dense_index(several, "basket", "user_id"), "basket").select(
        "user_id", F.explode("products").alias("movie_id"), F.lit(1).alias("n")
    )
    return (
        pair_sums(rows, {"n_baskets": ("n", "n")}, n_rows, rows_per_group=block_rows)
        .withColumnsRenamed({"movie_a": "product_a", "movie_b": "product_b"})
        .join(held.toDF("product_a", "n_a"), "product_a")
        .join(held.toDF("product_b", "n_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "n_baskets",
            (F.col("n_baskets").cast("double") * F.lit(total) / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
        )
    )


def customer_retention(purchases: DataFrame) -> DataFrame:
    """Customers of each starting month who buy again in later months, and their share of all who started then.

    A customer is one row with a set of months, which is as short as the time
    span; the rest are counts by pairs of months.
    """
    utc = F.to_utc_timestamp("purchased_at", F.current_timezone())
    month = (F.year(utc) * 12 + F.month(utc) - 1).alias("month")
    months = kept_purchases(purchases).select("customer_id", month).groupBy("customer_id").agg(F.collect_set("month").alias("months"))
    first = F.array_min("months")
    counts = (
        months.select(first.alias("first"), F.explode("months").alias("month"))
        .groupBy("first", (F.col("month") - F.col("first")).alias("months_since"))
        .agg(F.count("*").alias("n_customers"))
    )
    started = F.max(F.when(F.col("months_since") == 0, F.col("n_customers"))).over(Window.partitionBy("first"))
    return counts.select(
        F.make_date(F.floor(F.col("first") / 12).cast("int"), (F.col("first") % 12 + 1).cast("int"), F.lit(1)).alias("cohort_month"),
        F.col("months_since").cast("int").alias("months_since"),
        "n_customers",
        (F.col("n_customers") / started).alias("share"),
    )


def score_limits(df: DataFrame, column: str, levels: int = 5, parts: int = 100) -> DataFrame:
    """One row with the least value of ``column`` that earns each score above 1.

    A value's score rises with the share of rows below it, so equal values score
    alike.  Rows are counted per value, and the running count is taken in
    ``parts`` ranges side by side, on top of the totals of the ranges before.
    """
    values = df.select(F.col(column).alias("value"))
    cuts = sorted(set(values.approxQuantile("value", [i / parts for i in range(1, parts)], 1 / parts)))
    part = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col("value").cast("double"))) if cuts else F.lit(0)
    counts = values.groupBy("value").agg(F.count("*").alias("n")).withColumn("part", part)
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.groupBy("part").agg(F.sum("n").alias("n")).select(  # a row per range
        "part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0)).alias("earlier"), F.sum("n").over(Window.partitionBy()).alias("total")
    )
    within = F.coalesce(F.sum("n").over(before.partitionBy("part").orderBy("value")), F.lit(0))
    below = counts.withColumn("within", within).join(F.broadcast(earlier), "part")
    reached = [(F.col("earlier") + F.col("within")) * levels >= F.col("total") * s for s in range(1, levels)]
    return below.agg(F.array(*(F.min(F.when(r, F.col("value"))) for r in reached)).alias(f"{column}_limits"))


def customer_value_scores(purchases: DataFrame) -> DataFrame:
    """Rates every customer from 1 to 5 by how recently, on how many days and for how much they bought.

    Refunds and repeated rows don't count.  A busy customer's rows are summed per
    day first.
    """
    utc = F.to_utc_timestamp("purchased_at", F.current_timezone())
    days = kept_purchases(purchases).distinct().groupBy("customer_id", F.to_date(utc).alias("day")).agg(
        F.max("purchased_at").alias("last"), F.sum(money(F.col("amount"))).alias("amount")
    )
    customers = days.groupBy("customer_id").agg(
        F.max("last").alias("last_purchase"),
        F.count("day").alias("n_days"),
        F.round(F.sum("amount"), 2).alias("total"),
    ).withColumn("recency", F.unix_micros("last_purchase")).checkpoint()
    rated = {"recency": "recency_score", "n_days": "frequency_score", "total": "total_score"}
    scored = customers
    for column in rated:
        scored = scored.join(F.broadcast(score_limits(customers, column)))  # one row

    def score(column: str):
        return F.size(F.filter(f"{column}_limits", lambda limit: limit <= F.col(column))) + 1

    scores = [score(column).cast("int").alias(name) for column, name in rated.items()]
    return scored.select("customer_id", "last_purchase", "n_days", F.col("total").cast("double").alias("total"), *scores)
