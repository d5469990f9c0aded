"""Token-id files that store each block of ids as compressed byte planes.

The ids of a block are transposed: all lowest bytes, then all second bytes and
so on.  The upper planes of small vocabularies are almost constant, so each
plane, compressed by itself with Zstandard, is much smaller than the ids in
their usual order.

A file is a run of blocks followed by an index and a fixed-size tail::

    block*   four Zstandard frames, one per byte plane
    index    Zstandard frame of: block offsets and plane sizes, document ids, document lengths (64-bit)
    tail     index offset, number of blocks, number of documents (64-bit), magic

Any block can be read by itself through the index.
"""

from __future__ import annotations

from collections.abc import Iterator
from struct import Struct

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.files import create_file, locate
from kestrel.llm.tokens import encoder, share_tokenizer

MAGIC = b"KTPLANE1"
BLOCK_IDS = 1 << 16
DOCUMENT_END = 0
NO_ID = -(1 << 63)  # stands for a missing document id
_TAIL = Struct("<3q8s")


class PlaneWriter:
    """Appends documents' packed 32-bit ids to an open binary file."""

    def __init__(self, out, block_ids: int = BLOCK_IDS):
        self.out, self.step = out, 4 * block_ids
        self.waiting = bytearray()
        self.at = 0
        self.blocks, self.ids, self.lengths = [], [], []
        self.packer = zstandard.ZstdCompressor(level=3)

    def add(self, doc_id: int, ids: bytes) -> None:
        self.ids.append(doc_id)
        self.lengths.append(len(ids) // 4)
        self.waiting += ids
        while len(self.waiting) >= self.step:
            self._flush(self.step)

    def _flush(self, size: int) -> None:
        planes = np.frombuffer(bytes(self.waiting[:size]), dtype=np.uint8).reshape(-1, 4).T
        del self.waiting[:size]
        frames = [self.packer.compress(np.ascontiguousarray(p)) for p in planes]
        self.blocks.append((self.at, *map(len, frames)))
        self.at += self.out.write(b"".join(frames))

    def close(self) -> None:
        if self.waiting:
            self._flush(len(self.waiting))
        index = np.array([*(x for b in self.blocks for x in b), *self.ids, *self.lengths], dtype="<i8")
        self.out.write(self.packer.compress(index.tobytes()))
        self.out.write(_TAIL.pack(self.at, len(self.blocks), len(self.lengths), MAGIC))
        self.out.close()


class PlaneReader:
    """Reads a file written by :class:`PlaneWriter`."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        source.seek(size - _TAIL.size)
        at, blocks, documents, magic = _TAIL.unpack(source.read(_TAIL.size))
        if magic != MAGIC:
            raise ValueError("not a token plane file")
        source.seek(at)
        self.unpacker = zstandard.ZstdDecompressor()
        index = np.frombuffer(self.unpacker.decompress(source.read(size - _TAIL.size - at)), dtype="<i8")
        self.blocks = index[: 5 * blocks].reshape(-1, 5)
        self.ids, self.lengths = index[5 * blocks :].reshape(2, documents)

    def block(self, i: int) -> bytes:
        """Packed 32-bit ids of block ``i``."""
        at, *sizes = self.blocks[i].tolist()
        self.source.seek(at)
        planes = [self.unpacker.decompress(self.source.read(n)) for n in sizes]
        return np.stack([np.frombuffer(p, dtype=np.uint8) for p in planes], axis=1).tobytes()

    def documents(self) -> Iterator[bytes]:
        """Packed ids of each document in order, holding one block and one document at a time."""
        held, at, block = b"", 0, 0
        for n in (4 * self.lengths).tolist():
            parts = []
            while n > len(held) - at:
                parts.append(held[at:])
                n -= len(held) - at
                held, at, block = self.block(block), 0, block + 1
            parts.append(held[at : at + n])
            at += n
            yield b"".join(parts)


def write_token_files(
    df: DataFrame,
    folder: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer: str | None = None,
) -> DataFrame:
    """Writes the ids of all texts in ascending order of ``id_col``; returns the list of files.

    Each document is followed by id 0; a null or empty text is that id alone.
    The list has ``file``, ``first`` (its smallest document id), ``documents``,
    ``tokens`` and ``start``, the ids in all files before it.  It is itself
    stored under ``folder``, and only files that it names belong to the output.
    Ids are whole numbers; rows without one come first.  Rows with equal ids stay
    in one file, in any order; an empty table gives an empty list.
    """
    spark = df.sparkSession
    shared = share_tokenizer(spark, tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value).encode
        end = np.array([DOCUMENT_END], dtype="<u4").tobytes()
        writer = None
        for batch in batches:
            ids, texts = batch.column(0).fill_null(NO_ID), batch.column(1)
            if writer is None and batch.num_rows:
                first, (file, out) = ids[0].as_py(), create_file(f"{folder}/tokens", ".planes")
                writer = PlaneWriter(out)
            for doc_id, text in zip(ids.to_pylist(), texts):
                writer.add(doc_id, encode(text.as_py()) + end)
        if writer:
            writer.close()
            row = {"file": file, "first": first, "documents": len(writer.lengths), "tokens": sum(writer.lengths)}
            yield pa.RecordBatch.from_pylist([row])

    (
        df.select(df[id_col].cast("long").alias("id"), df[text_col].alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id")
        .mapInArrow(write, "file string, first long, documents long, tokens long")
        .write.parquet(f"{folder}/files")
    )
    # One row per file, so one task can number them.
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(f"{folder}/files").withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Reads listed files back: document ``id``, ``start`` over all files, ``n_tokens`` and ``ids`` (packed)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                fs, inner = locate(row["file"])
                with fs.open_input_file(inner) as source:
                    reader, low, start, held, size = PlaneReader(source), 0, row["start"], [], 0
                    for ids in reader.documents():
                        held.append(ids)
                        size += len(ids)
                        if size > 1 << 23:
                            yield _rows(reader.ids[low : low + len(held)], start, held)
                            low, start, held, size = low + len(held), start + size // 4, [], 0
                    if held:
                        yield _rows(reader.ids[low:], start, held)

    # A task for each file: the list is small, but what it names is not.
    spread = files.select("file", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(read, "id long, start long, n_tokens long, ids binary")


def _rows(doc_ids: np.ndarray, start: int, held: list[bytes]) -> pa.RecordBatch:
    lengths = np.array([len(x) // 4 for x in held], dtype=np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids, mask=doc_ids == NO_ID), pa.array(start + np.cumsum(lengths) - lengths), pa.array(lengths), pa.array(held, pa.binary())],
        ["id", "start", "n_tokens", "ids"],
    )
