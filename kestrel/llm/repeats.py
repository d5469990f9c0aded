"""Passages that occur more than once in a corpus, by content-defined blocks and window hashes.

Every text is cut into blocks by its content: a window of ``size`` words belongs to the
word group in it with the smallest hash (its anchor), so equal windows have
equal anchors wherever they stand, and a block is the stretch of windows that
share one.  Blocks are indexed by anchor, and a text's own blocks are looked up
there:

- a block that occurs again as a whole repeats with all its windows;
- of any other block only a part may repeat.  Such blocks, one of each kind, are
  compared window by window.

Together this finds every repeated window, though only a small part of all
windows is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.words import Words, hash_runs, hash_words, slices, window_starts
from kestrel.session import run_dir

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
_PLACE_BITS = np.uint64(26)


def cut_blocks(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of windows and anchor word of every block."""
    at = window_starts(words, size)
    if not len(at):
        return at, at, at
    group = min(ANCHOR_WORDS, size)
    place = np.arange(len(words.hash) - group + 1)
    # The upper bits order the groups by hash, the lower ones by place and tell where the smallest is.
    low = (hash_runs(words, place, place + group) >> _PLACE_BITS << _PLACE_BITS) | place.astype(np.uint64)
    span, left = 1, size - group + 1
    while span * 2 <= left:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    if left > span:
        low = np.minimum(low[: len(low) - (left - span)], low[left - span :])
    anchor = (low[at] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    return at[first], np.diff(np.r_[first, len(at)]), anchor[first]


def remove_repeats(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = WINDOW_WORDS
) -> DataFrame:
    """Removes each word covered by a run of ``size`` words that occurs anywhere else as well.

    Returns ``id``, ``n_words``, ``n_removed`` and ``text``, the kept words
    joined by single blanks.  All occurrences go, the first included, and runs
    are judged on the texts as given.  Null, empty and short texts lose nothing
    (a null text becomes an empty one).  Rows with equal id and text count as
    separate documents, so both lose their words; other columns are ignored.
    """
    spark = df.sparkSession
    folder = run_dir(spark, "repeats")
    content = F.coalesce(df[text_col], F.lit(""))
    # A row's identity: works for null and repeated ids, too.
    texts = df.select(
        F.xxhash64(df[id_col], content).alias("k1"),
        F.xxhash64(content, df[id_col], F.lit(1)).alias("k2"),
        df[id_col].alias("id"),
        content.alias("text"),
    )
    where = ["k1", "k2"]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2):
                words = hash_words(part.column(2).to_pylist())
                first, windows, anchor = cut_blocks(words, size)
                text = pa.array(words.text[first])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(text),
                        part.column(1).take(text),
                        pa.array((first - words.first[words.text[first]]).astype(np.int32)),
                        pa.array(windows.astype(np.int32)),
                        pa.array(hash_runs(words, anchor, anchor + min(ANCHOR_WORDS, size)).view(np.int64)),
                        pa.array(hash_runs(words, first, first + windows + size - 1).view(np.int64)),
                    ],
                    ["k1", "k2", "first", "windows", "anchor", "block"],
                )

    schema = "k1 long, k2 long, first int, windows int, anchor long, block long"
    texts.select(*where, "text").mapInArrow(blocks, schema).write.parquet(f"{folder}/blocks")
    found = spark.read.parquet(f"{folder}/blocks")

    # Blocks whose anchor occurs again; ``mixed``: in other surroundings.
    anchors = (
        found.groupBy("anchor")
        .agg(F.count("*").alias("n"), (F.min("block") < F.max("block")).alias("mixed"))
        .where("n > 1")
        .drop("n")
    )
    found.join(anchors, "anchor").drop("anchor").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    kinds = (
        shared.where("mixed")
        .groupBy("block")
        .agg(F.count("*").alias("n"), F.min(F.struct(*where, "first", "windows")).alias("one"))
    )
    whole = shared.where("not mixed").select(*where, "first", "windows").union(
        shared.where("mixed").join(kinds.where("n > 1").select("block"), "block").select(*where, "first", "windows")
    )

    # One block of each kind is compared by windows; those of a kind that occurs once still need the answer.
    compared = (
        kinds.select("one.*", (F.col("n") == 1).alias("open"))
        .groupBy(*where)
        .agg(F.collect_list(F.struct("first", "windows", "open")).alias("blocks"))
    )

    def windows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 3):
                words = hash_words(part.column(3).to_pylist())
                lists = part.column(4)
                text = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy())
                first, many, is_open = (x.to_numpy(zero_copy_only=False) for x in lists.flatten().flatten())
                start = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
                text, is_open = np.repeat(text, many), np.repeat(is_open, many)
                at = start + words.first[text]
                text = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(text),
                        part.column(1).take(text),
                        pa.array(start.astype(np.int32)),
                        pa.array(is_open),
                        pa.array(hash_runs(words, at, at + size).view(np.int64)),
                    ],
                    ["k1", "k2", "first", "open", "window"],
                )

    with_blocks = texts.join(compared.hint("shuffle_hash"), where).select(*where, "id", "text", "blocks")
    with_blocks.mapInArrow(windows_of, "k1 long, k2 long, first int, open boolean, window long").write.parquet(
        f"{folder}/windows"
    )
    windows = spark.read.parquet(f"{folder}/windows")
    repeated = windows.groupBy("window").agg(F.count("*").alias("n"), F.max("open").alias("any")).where("n > 1 and any")
    partly = windows.where("open").join(repeated.select("window"), "window").select(*where, "first", F.lit(1).alias("windows"))
    repeats = whole.union(partly).groupBy(*where).agg(F.collect_set(F.struct("first", "windows")).alias("repeats"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                kept, n_words, n_removed = [], [], []
                for text, runs in zip(part.column(1), part.column(2)):
                    words = text.as_py().encode().split()
                    n_words.append(len(words))
                    if runs.is_valid:
                        first, many = (x.to_numpy() for x in runs.values.flatten())
                        change = np.zeros(len(words) + 1, dtype=np.int64)
                        np.add.at(change, first, 1)
                        np.add.at(change, first + many + size - 1, -1)
                        words = list(compress(words, np.cumsum(change[:-1]) == 0))
                    n_removed.append(n_words[-1] - len(words))
                    kept.append(b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                    ["id", "n_words", "n_removed", "text"],
                )

    return (
        texts.join(repeats.hint("shuffle_hash"), where, "left")
        .select("id", "text", "repeats")
        .mapInArrow(clean, f"id {df.schema[id_col].dataType.simpleString()}, n_words long, n_removed long, text string")
    )
