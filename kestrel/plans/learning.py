"""Regression jobs over the labelled points table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import ingest, learning
from kestrel.session import run_dir
from kestrel.sources.sinks import write_and_read, write_table
from kestrel.sources.tables import read_table
from kestrel.sources.text_formats import read_labeled_points


def _points(spark, data_dir):
    return read_table(spark, data_dir, "labeled_points")


def labeled_points_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Every valid point tagged 'train' or 'test' by a seeded hash of its id."""
    return learning.train_test_split(_points(spark, data_dir), seed=seed).select("point_id", "label", "x", "split")


def linear_regression_predictions(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Fits on the train half of the split and predicts the test half."""
    tagged = learning.train_test_split(_points(spark, data_dir), seed=seed)
    model = learning.fit_regression(tagged.where(F.col("split") == "train"))
    return learning.predict_regression(model, tagged.where(F.col("split") == "test"))


def linear_regression_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits on all valid points and reports intercept, slope and the number of rows used."""
    train = learning.valid_points(_points(spark, data_dir))
    model = learning.fit_regression(train)
    n_train = model.summary.numInstances
    return spark.createDataFrame(
        [(float(model.intercept), float(model.coefficients[0]), int(n_train))], "intercept double, slope double, n_train bigint"
    )


def regression_from_files(spark: SparkSession, path: str, seed: int = 42) -> DataFrame:
    """Fits a line to half of the ``label,x`` lines under ``path`` and predicts all of them.

    Lines with an empty field are left out.  Each other line is drawn by chance,
    equal lines apart from each other; the drawn rows are written once, so later
    steps and reruns of lost tasks see the same halves.  Prints the error on the
    test half.  Without any line to learn from, predictions are null.
    """
    drawn = learning.valid_points(read_labeled_points(spark, path)).withColumn(
        "split", F.when(F.rand(seed) < 0.5, "train").otherwise("test")
    )
    rows = write_and_read(spark, drawn, run_dir(spark, "points"))
    train = rows.where("split = 'train'")
    if train.isEmpty():
        return rows.withColumn("prediction", F.lit(None).cast("double"))
    model = learning.fit_regression(train)
    found = rows.withColumn("prediction", F.lit(float(model.coefficients[0])) * F.col("x") + F.lit(float(model.intercept)))
    error = found.where("split = 'test'").agg(F.sqrt(F.avg((F.col("label") - F.col("prediction")) ** 2))).first()[0]
    print(f"Root-mean-square error on the test half: {error}")
    return found


def ingest_labeled_points(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes complete points to ``clean`` and incomplete ones, with a reason, to ``quarantine``."""
    out = out_dir or run_dir(spark, "ingest_labeled_points")
    clean, rejected = ingest.ingest_labeled_points(_points(spark, data_dir))
    write_table(rejected, f"{out}/quarantine")
    return write_and_read(spark, clean, f"{out}/clean")


# SQL stating the same results over tables registered under their own names.
# The elastic-net line for one feature has a closed form (lambda 0.3, alpha 0.8).
LINEAR_REGRESSION_MODEL_SQL = """
WITH s AS (
  SELECT count(*) AS n, avg(x) AS mx, avg(label) AS my, stddev_pop(x) AS sx, stddev_pop(label) AS sy,
         corr(x, label) AS r
  FROM labeled_points WHERE label IS NOT NULL AND x IS NOT NULL
), f AS (
  SELECT n, mx, my, CASE WHEN sx = 0 OR sx IS NULL THEN 0.0 ELSE
           sign(r) * greatest(abs(r) - 0.3 * 0.8 / sy, 0) / (1 + 0.3 * 0.2 / sy) * sy / sx END AS slope
  FROM s
)
SELECT my - slope * mx AS intercept, slope, n AS n_train FROM f
"""
INGEST_LABELED_POINTS_SQL = "SELECT point_id, label, x FROM labeled_points WHERE label IS NOT NULL AND x IS NOT NULL"
