"""From raw documents to packed training windows, in five stages.

Each stage is written as Parquet before the next one reads it, so a lost
executor or a stopped run never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.languages import UNDETERMINED, fit_languages, predict_language
from kestrel.llm.leaks import find_leaks
from kestrel.llm.near import link_near_duplicates
from kestrel.llm.packing import pack_documents
from kestrel.llm.private import redact
from kestrel.session import run_dir, table_path

LEAST_SCORE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters, those whose language is in doubt and those in no learnt language.

    Without any labelled document there is nothing to judge by, and all stay.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs
    found = predict_language(spark, model, docs["text"])
    return docs.where((found["lang"] != UNDETERMINED) & (found["score"] >= LEAST_SCORE) & found["alike"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates.

    Of rows that share an id, or have none, equal texts stay once; a text without
    an id goes if a document with an id has it, too.
    """
    linked = link_near_duplicates(docs)
    kept = docs.join(linked.where("id > component_id").select(F.col("id").alias("doc_id")), "doc_id", "left_anti")
    shared = linked.groupBy("id").count().where("count > 1 or id is null").select(F.col("id").alias("_id"))
    if shared.isEmpty():
        return kept.select(docs.columns)
    # Few rows as a rule, so only these are compared by their texts.
    same_id = F.col("doc_id").eqNullSafe(F.col("_id"))
    single = kept.join(shared, same_id, "left_anti")
    several = kept.join(shared, same_id, "left_semi").dropDuplicates(["doc_id", "text"])
    named = docs.where("doc_id is not null").select(F.col("text").alias("_text"))
    without = several.where("doc_id is null").join(named, F.col("text") == F.col("_text"), "left_anti")
    return single.union(several.where("doc_id is not null")).union(without).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item.

    Null texts hold none.  A row without an id is known by its text, and all rows
    that share an id go if one of them holds an item.
    """
    keyed = docs.withColumn("_key", F.coalesce("doc_id", F.xxhash64("text")))
    leaks = find_leaks(keyed, spark.read.parquet(table_path(sf_dir, "benchmark")), id_col="_key")
    return keyed.join(leaks.select(F.col("id").alias("_key")).distinct(), "_key", "left_anti").select(docs.columns)


def redact_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by its kind; ``n_chars`` follows the new text."""
    return docs.withColumn("text", redact(docs["text"])).withColumn("n_chars", F.length("text").cast("long"))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs what is left into windows of 2048 ids."""
    return pack_documents(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("private_data", redact_private_data),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the packed pieces."""
    folder = run_dir(spark, "pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
