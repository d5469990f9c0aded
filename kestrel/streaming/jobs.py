"""Structured Streaming jobs over the tables, read as unbounded streams.

A table folder is read with the file stream source: files are taken in
arrival order, rows in file order, ``max_files_per_trigger`` at a time.  Each
job keeps its progress and operator state in a checkpoint folder; restarting
with the same checkpoint resumes after the last committed batch.

Running summaries are streaming aggregations in ``update`` mode.  Each
micro-batch's changed keys are merged into a ``VersionedTable`` under the
batch's number, and a replayed batch finds its merge committed and writes nothing, so every row is counted once however the stream is cut
into batches or restarted.  Append-only outputs use the file sink, whose
commit log gives the same exactly-once guarantee.

The jobs run with ``availableNow``: they process everything present and stop.
For a long-running service pass ``trigger={"processingTime": "1 minute"}``.
State for deduplication grows with the distinct rows seen; on a cluster use
the RocksDB state store provider.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.measures import MONEY, rating_reject_reason, tenths_c_to_f, valid_rating
from kestrel.functions.text import word_tokens
from kestrel.operators.summaries import attach_titles
from kestrel.operators.upsert import LatestRatings
from kestrel.session import run_dir, table_path
from kestrel.sources.schemas import TABLES
from kestrel.sources.sinks import VersionedTable
from kestrel.sources.tables import read_table


def stream_table(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Reads a Parquet table (a folder, or a single file) as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    fs_path = path
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        fs_path = os.path.dirname(path.rstrip("/"))
        reader = reader.option("pathGlobFilter", os.path.basename(path.rstrip("/")))
    return reader.parquet(fs_path)


class _Run:
    """Output and checkpoint folders of one streaming job."""

    def __init__(self, spark, name, out_dir=None, checkpoint_dir=None):
        # The default checkpoint belongs to the output, so a second call with the same folder resumes.
        self.out = out_dir or f"{run_dir(spark, name)}/out"
        self.checkpoint = checkpoint_dir or f"{self.out.rstrip('/')}/_checkpoint"


def _start(stream_writer, checkpoint: str, trigger=None, wait: bool = True):
    trigger = trigger or {"availableNow": True}
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    if wait:
        query.awaitTermination()
    return query


def run_keyed_aggregate(aggregated: DataFrame, keys, out_dir: str, checkpoint: str, finalize=None, trigger=None) -> DataFrame:
    """Runs an update-mode aggregation into a keyed VersionedTable and returns the table."""
    spark = aggregated.sparkSession
    table = VersionedTable(spark, out_dir, keys)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        rows = finalize(batch) if finalize else batch
        if batch_id + 1 in table.committed_versions():
            # Replayed after a stop: the table has it, but the state store commits only if the batch runs.
            rows.write.format("noop").mode("overwrite").save()
        else:
            table.merge(rows, batch_id + 1)

    _start(aggregated.writeStream.outputMode("update").foreachBatch(merge_batch), checkpoint, trigger)
    empty = spark.createDataFrame([], aggregated.schema)
    return table.read(empty_schema=(finalize(empty) if finalize else empty).schema)


def _source(spark, data_dir, table, source_path, max_files_per_trigger):
    return stream_table(spark, source_path or table_path(data_dir, table), TABLES[table], max_files_per_trigger)


def streaming_rating_histogram(
    spark: SparkSession, data_dir: str, out_dir=None, checkpoint_dir=None, source_path=None, max_files_per_trigger=None, trigger=None
) -> DataFrame:
    """Running count of rating rows per rating value."""
    run = _Run(spark, "stream_rating_histogram", out_dir, checkpoint_dir)
    agg = _source(spark, data_dir, "ratings", source_path, max_files_per_trigger).groupBy("rating").agg(
        F.count(F.lit(1)).alias("n")
    )
    return run_keyed_aggregate(agg, ["rating"], run.out, run.checkpoint, trigger=trigger)


def streaming_movie_popularity(
    spark: SparkSession, data_dir: str, out_dir=None, checkpoint_dir=None, source_path=None, max_files_per_trigger=None, trigger=None
) -> DataFrame:
    """Running rating-row count per movie; titles from the static catalogue are attached to changed rows only."""
    run = _Run(spark, "stream_movie_popularity", out_dir, checkpoint_dir)
    movies = read_table(spark, data_dir, "movies")
    agg = (
        _source(spark, data_dir, "ratings", source_path, max_files_per_trigger)
        .where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return run_keyed_aggregate(
        agg, ["movie_id"], run.out, run.checkpoint, finalize=lambda b: attach_titles(b, movies).select("movie_id", "title", "n"), trigger=trigger
    )


def streaming_word_count(
    spark: SparkSession, data_dir: str, out_dir=None, checkpoint_dir=None, source_path=None, max_files_per_trigger=None, trigger=None
) -> DataFrame:
    """Running normalised word counts over book lines, Unicode letters kept."""
    run = _Run(spark, "stream_word_count", out_dir, checkpoint_dir)
    lines = _source(spark, data_dir, "book_lines", source_path, max_files_per_trigger)
    agg = lines.select(F.explode(word_tokens(F.col("line"))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return run_keyed_aggregate(agg, ["word"], run.out, run.checkpoint, trigger=trigger)


def streaming_customer_spend(
    spark: SparkSession, data_dir: str, out_dir=None, checkpoint_dir=None, source_path=None, max_files_per_trigger=None, trigger=None
) -> DataFrame:
    """Running exact total per customer."""
    run = _Run(spark, "stream_customer_spend", out_dir, checkpoint_dir)
    agg = (
        _source(spark, data_dir, "purchases", source_path, max_files_per_trigger)
        .groupBy("customer_id")
        .agg(F.sum(F.col("amount").cast(MONEY)).alias("total"))
    )
    return run_keyed_aggregate(
        agg, ["customer_id"], run.out, run.checkpoint, finalize=lambda b: b.select("customer_id", F.col("total").cast("double").alias("total")), trigger=trigger
    )


def streaming_station_extremes(
    spark: SparkSession, data_dir: str, out_dir=None, checkpoint_dir=None, source_path=None, max_files_per_trigger=None, trigger=None
) -> DataFrame:
    """Running lowest TMIN and highest TMAX per station, in Fahrenheit."""
    run = _Run(spark, "stream_station_extremes", out_dir, checkpoint_dir)
    is_min = F.col("kind").contains("TMIN")
    is_max = F.col("kind").contains("TMAX")
    agg = (
        _source(spark, data_dir, "observations", source_path, max_files_per_trigger)
        .where(F.col("value").isNotNull() & (is_min | is_max))
        .groupBy("station_id")
        .agg(F.min(F.when(is_min, F.col("value"))).alias("tmin"), F.max(F.when(is_max, F.col("value"))).alias("tmax"))
    )
    return run_keyed_aggregate(
        agg,
        ["station_id"],
        run.out,
        run.checkpoint,
        finalize=lambda b: b.select("station_id", tenths_c_to_f(F.col("tmin")).alias("min_f"), tenths_c_to_f(F.col("tmax")).alias("max_f")),
        trigger=trigger,
    )


def streaming_ratings_ingest(
    spark: SparkSession, data_dir: str, out_dir=None, checkpoint_dir=None, source_path=None, max_files_per_trigger=None, trigger=None
) -> DataFrame:
    """Appends valid ratings (each distinct row once) to ``clean`` and invalid ones with a reason to ``quarantine``.

    Two queries share the source, each with its own checkpoint and file sink.
    Exact repeats are dropped with streaming deduplication, so a repeat that
    arrives in a later batch is still dropped.
    """
    run = _Run(spark, "stream_ratings_ingest", out_dir, checkpoint_dir)
    stream = _source(spark, data_dir, "ratings", source_path, max_files_per_trigger)
    reason = rating_reject_reason(F.col("user_id"), F.col("movie_id"), F.col("rating"))
    rejected = stream.withColumn("reason", reason).where(F.col("reason").isNotNull())
    clean = (
        stream.where(valid_rating(F.col("user_id"), F.col("movie_id"), F.col("rating")))
        .select("user_id", "movie_id", F.col("rating").cast("int").alias("rating"), "rated_at")
        .dropDuplicates()
    )
    queries = [
        _start(rows.writeStream.format("parquet").option("path", f"{run.out}/{name}"), f"{run.checkpoint}/{name}", trigger, wait=False)
        for name, rows in (("quarantine", rejected), ("clean", clean))
    ]
    for query in queries:
        query.awaitTermination()
    return spark.read.schema("user_id bigint, movie_id bigint, rating int, rated_at timestamp").parquet(f"{run.out}/clean")


def streaming_latest_rating_upsert(
    spark: SparkSession, data_dir: str, out_dir=None, checkpoint_dir=None, source_path=None, max_files_per_trigger=None, trigger=None
) -> DataFrame:
    """Keeps each user's latest valid rating per movie, with the number of distinct versions.

    Batches are merged into a ``LatestRatings`` table, which knows the rows it
    has seen from its own files, so nothing is kept in a state store.  Every
    merge reads the stored rows: few large batches are cheaper than many small ones.
    """
    run = _Run(spark, "stream_latest_ratings", out_dir, checkpoint_dir)
    table = LatestRatings(spark, run.out)
    stream = _source(spark, data_dir, "ratings", source_path, max_files_per_trigger)
    _start(stream.writeStream.foreachBatch(lambda batch, batch_id: table.merge(batch, batch_id + 1)), run.checkpoint, trigger)
    return table.read()


def streaming_hourly_rating_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir=None,
    checkpoint_dir=None,
    source_path=None,
    max_files_per_trigger=None,
    trigger=None,
    lateness: str = "6 hours",
) -> DataFrame:
    """Ratings per movie per event-time hour; rows later than ``lateness`` behind the newest event are dropped.

    Windows are written once, when the watermark passes their end (append mode),
    so hours still open at the end of the input are not in the output yet.
    """
    run = _Run(spark, "stream_hourly_rating_counts", out_dir, checkpoint_dir)
    counts = (
        _source(spark, data_dir, "ratings", source_path, max_files_per_trigger)
        .where(F.col("movie_id").isNotNull())
        .withWatermark("rated_at", lateness)
        .groupBy(F.window("rated_at", "1 hour"), "movie_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "movie_id", "n")
    )
    _start(counts.writeStream.outputMode("append").format("parquet").option("path", run.out), run.checkpoint, trigger)
    return spark.read.schema("window_start timestamp, window_end timestamp, movie_id bigint, n bigint").parquet(run.out)
