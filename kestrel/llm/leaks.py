"""Benchmark items that leaked into a corpus, found by MinHash containment.

A short item inside a long document has a tiny Jaccard similarity to it, so the
search measures containment: an item's sketch is its smallest shingle hashes,
and a document is a candidate when enough of them occur among all of its own
shingles.  Items are partitioned by size.  Each size class has its own sketch
length, longer for longer items, whose full comparison costs more, and skips
the documents that are too short to hold any of its items.  The number of hits
needed is such that a contained item is missed with a chance of less than one in
a million.  Candidates are confirmed on the items' full sets.

Items are shingled by one job, which writes them in order of size to the shared
folder; the documents are read once, by tasks that load the items in bounded blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from math import ceil, comb

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from kestrel.llm.files import locate
from kestrel.llm.words import hash_words, shingles, slices
from kestrel.session import run_dir

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
MISS = 1e-6
BLOCK_BYTES = 1 << 24  # item shingles read at once
HELD_BLOCKS = 4  # blocks that a task keeps for its next batch of documents


def sketch_length(size: int) -> int:
    """Length of the sketches in the class of items with ``size`` shingles; a class spans a factor of two."""
    return 4 * size.bit_length()


@lru_cache(maxsize=None)
def hits_needed(size: int, containment: float = CONTAINMENT) -> int:
    """Sketch hits that an item of ``size`` shingles shows if it is contained, but for a chance of ``MISS``."""
    sketch = sketch_length(size)
    if size <= sketch:
        return ceil(containment * size - 1e-9)  # the sketch is the whole set
    missed, hits = 0.0, 0
    while missed < MISS:
        missed += comb(sketch, hits) * containment**hits * (1 - containment) ** (sketch - hits)
        hits += 1
    return max(1, hits - 1)


@dataclass
class SizeClass:
    """Items of one size class, ready to be looked up."""

    ids: np.ndarray
    sets: list[np.ndarray]
    least: float  # shingles that a document needs to hold the smallest item
    sketch: np.ndarray  # sorted hashes, and the item that each belongs to
    owner: np.ndarray
    needed: np.ndarray
    seen: np.ndarray  # by the first 16 bits of a hash: whether any sketch hash starts so

    @classmethod
    def of(cls, rows: list[tuple[int, np.ndarray]], containment: float) -> SizeClass:
        length = sketch_length(len(rows[0][1]))
        sketch = np.concatenate([s[:length] for _, s in rows])
        owner = np.repeat(np.arange(len(rows)), [min(length, len(s)) for _, s in rows])
        order = np.argsort(sketch, kind="stable")
        seen = np.zeros(1 << 16, dtype=bool)
        seen[sketch >> np.uint64(48)] = True
        return cls(
            np.array([i for i, _ in rows]), [s for _, s in rows], containment * min(len(s) for _, s in rows) - 1e-9,
            sketch[order], owner[order], np.array([hits_needed(len(s), containment) for _, s in rows]), seen,
        )

    def search(self, text: np.ndarray, hashes: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Text, item id, item size and shingles found, for pairs with enough sketch hits."""
        if not len(text):
            return
        likely = np.flatnonzero(self.seen[hashes >> np.uint64(48)] & (np.bincount(text) >= self.least)[text])
        low = np.searchsorted(self.sketch, hashes[likely], side="left")
        many = np.searchsorted(self.sketch, hashes[likely], side="right") - low
        entry = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        pairs = np.unique(np.stack([np.repeat(text[likely], many), entry]), axis=1)  # a repeated shingle hits once
        hit, hits = np.unique(np.stack([pairs[0], self.owner[pairs[1]]]), axis=1, return_counts=True)
        for doc, item in hit[:, hits >= self.needed[hit[1]]].T.tolist():
            own = hashes[slice(*np.searchsorted(text, [doc, doc + 1]))]
            whole = self.sets[item]
            yield doc, int(self.ids[item]), len(whole), int(np.isin(whole, own).sum())


def store_items(items: DataFrame, id_col: str, text_col: str) -> list[str]:
    """Writes the sorted shingle hashes of every item in order of size; returns the files.

    Items without an id or without words are left out.
    """

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in slices(batch, 1):
                text, hashes = shingles(hash_words(own.column(1).to_pylist(), fold_case=True), SHINGLE_WORDS)
                ends = np.searchsorted(text, np.arange(own.num_rows + 1))
                sets = [np.unique(hashes[a:b]) for a, b in zip(ends, ends[1:])]
                sizes = pa.array([len(s) for s in sets], pa.int64())
                yield pa.RecordBatch.from_arrays([own.column(0), sizes, pa.array([s.tobytes() for s in sets], pa.binary())], ["item_id", "size", "hashes"])

    spark, schema = items.sparkSession, "item_id long, size long, hashes binary"
    folder = run_dir(spark, "benchmark_items")
    rows = items.select(items[id_col].cast("long").alias("item_id"), items[text_col].alias("text")).where("item_id is not null")
    stored = rows.mapInArrow(shingle, schema).where("size > 0").orderBy("size", "item_id")
    stored.write.option("parquet.block.size", BLOCK_BYTES).parquet(folder)
    return spark.read.schema(schema).parquet(folder).inputFiles()


def read_block(file: str, group: int, containment: float) -> list[SizeClass]:
    """The size classes of one bounded part of a file."""
    fs, path = locate(file)
    with fs.open_input_file(path) as source:
        ids, hashes = pq.ParquetFile(source).read_row_group(group, columns=["item_id", "hashes"]).columns
    rows = [(i, np.frombuffer(h, dtype=np.uint64)) for i, h in zip(ids.to_pylist(), hashes.to_pylist())]
    return [SizeClass.of(list(own), containment) for _, own in groupby(rows, lambda row: len(row[1]).bit_length())]


def count_blocks(file: str) -> int:
    fs, path = locate(file)
    with fs.open_input_file(path) as source:
        return pq.ParquetFile(source).num_row_groups


def find_leaks(
    df: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    containment: float = CONTAINMENT,
) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds at least ``containment``.

    Returns ``id``, ``item_id``, ``item_shingles`` and ``found``, the number of
    the item's five-word shingles that occur in the document, case ignored.  A
    text or item of fewer words is one shingle, its whole sequence, so a very
    short item matches only a document that says nothing else.  Null and empty
    texts match nothing; repeated rows and items match each time; other columns
    are ignored.  Without items or documents the result is empty.
    """
    files = store_items(items, item_id_col, item_text_col)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = [(file, group) for file in files for group in range(count_blocks(file))]
        load = lru_cache(maxsize=HELD_BLOCKS)(read_block)
        for batch in batches:
            texts = [
                (own.column(0), *shingles(hash_words(own.column(1).to_pylist(), fold_case=True), SHINGLE_WORDS))
                for own in slices(batch, 1)
            ]
            for block in blocks:
                for sizes in load(*block, containment):
                    for ids, text, hashes in texts:
                        found = [x for x in sizes.search(text, hashes) if x[3] >= containment * x[2] - 1e-9]
                        if found:
                            doc, *rest = zip(*found)
                            yield pa.RecordBatch.from_arrays(
                                [ids.take(pa.array(doc, pa.int64())), *(pa.array(c, pa.int64()) for c in rest)],
                                ["id", "item_id", "item_shingles", "found"],
                            )

    id_type = df.schema[id_col].dataType.simpleString()
    rows = df.select(df[id_col].alias("id"), df[text_col].alias("text"))
    return rows.mapInArrow(match, f"id {id_type}, item_id long, item_shingles long, found long")
