"""References between tables that are empty or lead nowhere."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Reference:
    """A column, or the entries of an array column, that should name a key of another table."""

    table: str
    column: str
    target: str
    key: str
    entries: bool = False

    def values(self, tables: dict[str, DataFrame]) -> DataFrame:
        column = F.col(self.column)
        key = F.explode(F.transform(column, lambda entry: entry.cast("string"))) if self.entries else column.cast("string")
        return tables[self.table].select(key.alias("key"))

    def labelled(self, df: DataFrame) -> DataFrame:
        return df.select(F.lit(self.table).alias("table_name"), F.lit(self.column).alias("column_name"), "*")


def missing_keys(tables: dict[str, DataFrame], references: tuple[Reference, ...]) -> DataFrame:
    """``(table_name, column_name, key, n)``: every key that the target lacks, and how often it is referred to.

    Values are counted before they meet the target, so a key that a third of all
    rows refer to is one row of the join.
    """

    def absent(ref: Reference) -> DataFrame:
        counts = ref.values(tables).where("key is not null").groupBy("key").agg(F.count("*").alias("n"))
        return ref.labelled(counts.join(tables[ref.target].select(F.col(ref.key).cast("string").alias("key")), "key", "left_anti"))

    return reduce(DataFrame.unionAll, map(absent, references))


def summarise_references(tables: dict[str, DataFrame], references: tuple[Reference, ...], missing: DataFrame) -> DataFrame:
    """Per reference the number of values, of nulls and of values that ``missing`` lists; zeros where there are none."""
    totals = reduce(
        DataFrame.unionAll,
        (ref.labelled(ref.values(tables).agg(F.count("*").alias("n_values"), F.count_if(F.col("key").isNull()).alias("n_null"))) for ref in references),
    )
    names = ["table_name", "column_name"]
    absent = missing.groupBy(names).agg(F.sum("n").alias("n_missing"), F.count("*").alias("n_missing_keys"))
    return totals.join(absent, names, "left").fillna(0, ["n_missing", "n_missing_keys"])
