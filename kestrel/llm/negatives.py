"""Hard negatives for contrastive training: rows of another label that score close to an anchor's positives.

Every vector is rotated and coded by one bit per coordinate; what a code leaves
of its vector is coded again, a few times.  Each code is stored with its
alignment to what it codes.  For an anchor, population counts of the bits give
an estimate of each score, and the Cauchy-Schwarz inequality on the part that is
left gives an interval that surely holds the true one.  Only rows whose interval
still allows a place in the answer are scored, in whole numbers, so the result
is exact.

Anchors lie in files of a bounded size.  A task holds a block of rows and reads
one such file after another, so no table is broadcast or copied per anchor, and
each block passes on its own best rows only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.files import locate
from kestrel.session import run_dir

SCALE = 256
BLOCK_ROWS = 8192  # rows that a task compares with the anchors at a time
ANCHOR_ROWS = 4096  # anchors of a file
LAYERS = 5  # each leaves about six tenths of what it codes
QUERY_BITS = 6
LARGEST = 1 << 20  # whole-number components beyond this could make a score inexact


@cache
def rotation(size: int) -> np.ndarray:
    """A fixed orthogonal map from ``size`` coordinates to the next power of two, 64 at least."""
    width = max(64, 1 << (size - 1).bit_length())
    mixed = np.ones((1, 1))
    while len(mixed) < width:
        mixed = np.block([[mixed, mixed], [mixed, -mixed]])
    first, second = np.random.default_rng(0).choice([-1.0, 1.0], size=(2, width))
    return ((first[:, None] * mixed * second) @ mixed / width)[:size]


def _packed(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.uint64)


@dataclass
class Codes:
    """One-bit codes of vectors, each layer coding what the layers before it leave of the vector.

    ``bits`` holds the packed signs (vector, layer, word), ``along`` the length
    of each layer's part along its code, which is the part's own length times
    its alignment, and ``left`` the length of what no layer holds.
    """

    bits: np.ndarray
    along: np.ndarray
    left: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Codes:
        part = vectors @ rotation(vectors.shape[1])
        bits, along = [], []
        for _ in range(LAYERS):
            sign = np.where(part > 0, 1.0, -1.0)
            bits.append(_packed(part > 0))
            along.append(np.abs(part).sum(axis=1) / np.sqrt(part.shape[1]))
            part = part - along[-1][:, None] * sign / np.sqrt(part.shape[1])
        return cls(np.stack(bits, axis=1), np.stack(along, axis=1), np.sqrt((part**2).sum(axis=1)))

    def intervals(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible inner product of every anchor (rows) with every coded vector (columns)."""
        turned = anchors @ rotation(anchors.shape[1])
        width = turned.shape[1]
        # The anchor on a grid of a few bits: one population count per bit gives its product with a code.
        low = turned.min(axis=1, keepdims=True)
        step = (turned.max(axis=1, keepdims=True) - low) / (2**QUERY_BITS - 1)
        grid = np.rint(np.divide(turned - low, step, out=np.zeros_like(turned), where=step > 0)).astype(np.uint8)
        near = low + step * grid
        size, total = np.sqrt((near**2).sum(axis=1, keepdims=True)), near.sum(axis=1, keepdims=True)
        rest = np.sqrt(((turned - near) ** 2).sum(axis=1, keepdims=True))
        planes = [_packed(grid >> bit & 1) for bit in range(QUERY_BITS)]
        centre = np.zeros((len(anchors), len(self.bits)))
        for layer in range(LAYERS):
            own = self.bits[:, layer]
            counts = np.zeros_like(centre)
            for bit, plane in enumerate(planes):
                for word in range(plane.shape[1]):
                    counts += np.bitwise_count(plane[:, word, None] & own[:, word]) * float(1 << bit)
            ones = np.bitwise_count(own).sum(axis=1, dtype=np.int64)
            product = (2 * (low * ones + step * counts) - total) / np.sqrt(width)
            centre += self.along[:, layer] * product
        # What is left of a vector is at a right angle to its last code.
        length = np.sqrt((self.along**2).sum(axis=1) + self.left**2)
        slack = self.left * np.sqrt(np.maximum(size**2 - product**2, 0)) + length * rest
        slack += 1e-9 * length * (size + rest) + 1e-6
        return centre - slack, centre + slack


def _possible(low: np.ndarray, high: np.ndarray, sure: np.ndarray, k: int) -> np.ndarray:
    """Rows that may be among the ``k`` best: those not surely below ``k`` rows that are ``sure`` to count."""
    if sure.sum() < k:
        return np.ones(len(low), dtype=bool)
    return high >= np.partition(low[sure], -k)[-k]


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<i4").reshape(len(column), -1).astype(np.float64)


def _scan(rows: DataFrame, anchors: DataFrame, pick: Callable, schema: str) -> DataFrame:
    """What ``pick`` finds for every anchor in every block of rows."""
    files = anchors.inputFiles()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= BLOCK_ROWS:
                yield from compare(pa.Table.from_batches(held))
                held = []
        if held:
            yield from compare(pa.Table.from_batches(held))

    def compare(block: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, labels = block["id"].to_numpy(), block["label"].to_numpy()
        vectors = _matrix(block["vector"])
        codes = Codes(
            np.frombuffer(b"".join(block["bits"].to_pylist()), dtype=np.uint64).reshape(len(ids), LAYERS, -1),
            np.frombuffer(b"".join(block["along"].to_pylist())).reshape(len(ids), LAYERS),
            block["left"].to_numpy(),
        )
        for file in files:
            fs, inner = locate(file)
            with fs.open_input_file(inner) as source:
                asked = pq.read_table(source)
            for start in range(0, asked.num_rows, 64):
                part = asked.slice(start, 64)
                own = _matrix(part["vector"])
                found = []
                for anchor, vector, low, high in zip(part.to_pylist(), own, *codes.intervals(own)):
                    found += pick(anchor, vector, low, high, ids, labels, vectors)
                if found:
                    columns = [np.concatenate(c) for c in zip(*found)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    names = [c.split()[0] for c in schema.split(", ")]
    return rows.mapInArrow(scan, schema)


def mine_hard_negatives(
    df: DataFrame,
    anchors: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 10,
    least: int = 30,
    most: int = 90,
) -> DataFrame:
    """For each anchor and each of its nearest positives, the best rows of other labels that score in a band below it.

    Components are scaled by 256 and rounded down; a score is the inner product
    of these whole numbers, and ties go to the smaller id.  The positives of an
    anchor (a row for which ``anchors`` holds) are its ``positives`` best other
    rows of the same label.  A negative scores from ``least`` to ``most`` per
    cent of its positive.  Returns ``anchor_id``, ``positive_id``, ``rank`` from
    1, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without an id, a label or a vector, or with a null or non-finite
    component, take no part; all other vectors are equally long, and a component
    beyond a few thousand stops the job, as scores would no longer be exact.  Of
    rows that share an id the one with the smallest label, then vector, counts.
    Other columns are ignored, and an empty table, like one without anchors,
    gives no rows.
    """
    spark = df.sparkSession
    folder = run_dir(spark, "negatives")
    whole = F.transform(F.col("vector"), lambda x: F.floor(x * SCALE))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (
        df.select(
            df[id_col].cast("long").alias("id"),
            df[label_col].cast("long").alias("label"),
            df[vector_col].cast("array<double>").alias("vector"),
            anchors.alias("anchor"),
        )
        .where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(usable, F.lit(False)))
        .groupBy("id")
        .agg(F.min(F.struct("label", whole.alias("vector"), "anchor")).alias("row"))
        .select("id", "row.*")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            flat = batch.column(2).flatten().to_numpy()
            if len(flat) and np.abs(flat).max() > LARGEST:
                raise ValueError(f"vector components beyond {LARGEST // SCALE} can't be scored exactly")
            vectors = flat.reshape(batch.num_rows, -1)
            codes = Codes.of(vectors.astype(np.float64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array([v.tobytes() for v in vectors.astype("<i4")], pa.binary()),
                    batch.column(3),
                    pa.array([b.tobytes() for b in codes.bits], pa.binary()),
                    pa.array([a.tobytes() for a in codes.along], pa.binary()),
                    pa.array(codes.left),
                ],
                ["id", "label", "vector", "anchor", "bits", "along", "left"],
            )

    schema = "id long, label long, vector binary, anchor boolean, bits binary, along binary, left double"
    rows.mapInArrow(encode, schema).write.parquet(f"{folder}/codes")
    codes = spark.read.parquet(f"{folder}/codes")
    asked = codes.where("anchor").select("id", "label", "vector")
    parts = -(-asked.count() // ANCHOR_ROWS) or 1
    blocks = codes.repartition(-(-codes.count() // BLOCK_ROWS) or 1, "id").drop("anchor")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.repartition(parts, "id").write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def pick_positives(anchor, vector, low, high, ids, labels, vectors):
        same = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["id"]))
        same = same[_possible(low[same], high[same], np.ones(len(same), dtype=bool), positives)]
        score = (vectors[same] @ vector).astype(np.int64)
        best = _best(ids[same], score, positives)
        return [(np.full(len(best), anchor["id"]), ids[same[best]], score[best])] if len(best) else []

    def pick_negatives(anchor, vector, low, high, ids, labels, vectors):
        other = labels != anchor["label"]
        bands = [(p, -(-least * p["score"] // 100), most * p["score"] // 100) for p in anchor["positives"]]
        wanted = np.zeros(len(ids), dtype=bool)
        for _, bottom, top in bands:
            at = np.flatnonzero(other & (high >= bottom) & (low <= top))
            sure = (low[at] >= bottom) & (high[at] <= top)
            wanted[at[_possible(low[at], high[at], sure, negatives)]] = True
        at = np.flatnonzero(wanted)
        score, found = (vectors[at] @ vector).astype(np.int64), []
        for positive, bottom, top in bands:
            fits = np.flatnonzero((score >= bottom) & (score <= top))
            best = fits[_best(ids[at[fits]], score[fits], negatives)]
            given = (np.full(len(best), x) for x in (anchor["id"], positive["id"], positive["score"]))
            if len(best):
                found.append((*given, ids[at[best]], score[best]))
        return found

    def ranked(table: DataFrame, keys: list[str], score: str, of: str, k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), of)
        return table.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = _scan(blocks, stored(asked, "anchors"), pick_positives, "anchor_id long, id long, score long")
    near = ranked(near, ["anchor_id"], "score", "id", positives).groupBy(F.col("anchor_id").alias("id"))
    near = near.agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    found = _scan(
        blocks,
        stored(asked.join(near, "id"), "positives"),
        pick_negatives,
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    return ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
