"""Jobs over a folder of corpus tables, each reporting what its operator did to every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.hosts import LEAST_WORDS, Rule, judge_urls, shown_words
from kestrel.llm.languages import fit_languages, predict_language
from kestrel.llm.leaks import find_leaks
from kestrel.llm.near import link_near_duplicates
from kestrel.llm.packing import pack_documents
from kestrel.llm.planes import read_token_files, write_token_files
from kestrel.llm.private import BASE, MORE, find_private_data
from kestrel.llm.repeats import remove_repeats
from kestrel.llm.sharding import shard_by_bytes
from kestrel.llm.vectors import nearest_vectors
from kestrel.llm.warc import archive_pages, read_records
from kestrel.session import run_dir, table_path

URL_RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs all documents into windows of 2048 ids; one row per piece with a checksum of its ids."""
    return pack_documents(_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals all documents to 40 shards of nearly equal bytes, equal texts together."""
    return shard_by_bytes(_table(spark, data_dir, "documents"), shards=40).select(
        F.col("id").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores all documents' ids in token files and reports each document as read back from them."""
    files = write_token_files(_table(spark, data_dir, "documents"), run_dir(spark, "tokens"))
    return read_token_files(files).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages in seekable bundles and reports each record as read back from them."""
    index = archive_pages(_table(spark, data_dir, "pages"), run_dir(spark, "archive"))
    return read_records(index).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, places and scores of personal data and secrets in every document."""

    def listed(kinds) -> Column:
        spans = F.concat(*(F.col(k.name) for k in kinds))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = find_private_data(_table(spark, data_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        *(F.size(k.name).cast("long").alias(f"n_{k.name}") for k in BASE),
        F.sha2(F.encode(listed(BASE), "UTF-8"), 256).alias("base_sha256"),
        listed((*BASE, *MORE)).alias("spans"),
        F.transform(F.concat(*(F.col(k.name) for k in (*BASE, *MORE))), lambda s: s["score"]).alias("scores"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds at least 80 % of."""
    leaks = find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return leaks.select(
        F.col("id").alias("doc_id"), "item_id", "item_shingles", (F.col("found") / F.col("item_shingles")).alias("containment")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicts every document's language, learning from the labels of four fifths of them."""
    documents = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_languages(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), predict_language(spark, model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Removes every passage of 35 words or more that documents share, and reports what is left."""
    return remove_repeats(_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups documents linked by a similarity of 0.85 on three-word shingles; one of each group is kept."""
    linked = link_near_duplicates(_table(spark, data_dir, "documents"), size=3, similarity=0.85)
    return linked.select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    embeddings = _table(spark, data_dir, "embeddings")
    found = nearest_vectors(embeddings, embeddings.where("vec_id % 20 = 0"), k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allows or blocks every page's url, by rules and by how many pages of its host show next to no text."""
    pages = _table(spark, data_dir, "pages")
    return judge_urls(pages, URL_RULES, shown_words(pages["html"]) < LEAST_WORDS).withColumnRenamed("id", "page_id")
