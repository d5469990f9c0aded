"""Packing token sequences into fixed windows with minimum bin slack.

Documents are encoded and cut into full windows and one remainder each.  The
remainders share windows: for each window a subset-sum over a bitset finds the
multiset of remaining lengths that comes closest to the capacity, and that
pattern is used as often as its lengths last.  Every task packs what it reads,
a few million ids at a time, so there is no shuffle, memory is bounded, and
only the last window of such a batch can be left far from full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from kestrel.llm.batches import bound_batches
from kestrel.llm.tokens import encoder, share_tokenizer

CAPACITY = 2048
DOCUMENT_END = 1
BATCH_IDS = 1 << 22  # ids that a task holds and packs together


def fullest_pattern(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """Length -> copies whose sum is as near ``capacity`` as ``counts`` allow, and not above it.

    The longest length is always part of the pattern, so lengths that are hard
    to place go first.  ``counts`` lists its lengths from long to short.
    """
    longest = next(iter(counts))
    room = capacity - longest
    mask = (1 << (room + 1)) - 1
    # reach[i]: bit s is set when some of the first i items add up to s.
    reach, items = [1], []
    for n, many in counts.items():
        left, copies = min(many - (n == longest), room // n), 1
        while left > 0 and not reach[-1] >> room:
            copies = min(copies, left)  # 1, 2, 4, ... copies add up to any number of them
            items.append((n, copies))
            reach.append((reach[-1] | reach[-1] << n * copies) & mask)
            left -= copies
            copies *= 2
        if reach[-1] >> room:
            break
    total = reach[-1].bit_length() - 1
    used = {longest: 1}
    for (n, copies), before in zip(reversed(items), reversed(reach[:-1])):
        if not before >> total & 1:
            used[n] = used.get(n, 0) + copies
            total -= n * copies
    return used


def fill_windows(lengths: list[int], capacity: int = CAPACITY) -> list[tuple[int, int]]:
    """Window (numbered from 0) and offset for each of ``lengths``, none above ``capacity``."""
    waiting: dict[int, list[int]] = {}
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], -i)):
        waiting.setdefault(lengths[i], []).append(i)
    counts = {n: len(x) for n, x in waiting.items()}
    places, window = [(0, 0)] * len(lengths), 0
    while counts:
        pattern = fullest_pattern(counts, capacity)
        for _ in range(min(counts[n] // copies for n, copies in pattern.items())):
            offset = 0
            for n, copies in pattern.items():
                for _ in range(copies):
                    places[waiting[n].pop()] = (window, offset)
                    offset += n
                counts[n] -= copies
            window += 1
        counts = {n: many for n, many in counts.items() if many}
    return places


def pack_documents(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = CAPACITY,
    tokenizer: str | None = None,
) -> DataFrame:
    """Packs all texts into windows of ``capacity`` ids with little padding.

    Returns one row per piece: ``id``, ``start`` (its place in the document),
    ``length``, ``doc_tokens``, ``ids`` (packed little-endian unsigned 32-bit),
    ``sequence_id`` and ``offset`` (its place in that window; pieces leave no
    gap from 0).  Each document ends in id 1, so a null or empty text is one
    piece of one id.  A text longer than a window is cut into full windows and a
    remainder.  Repeated rows are packed like any others, an empty table gives
    no rows, and other columns are ignored.
    """
    bound_batches(df.sparkSession)
    shared = share_tokenizer(df.sparkSession, tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value).encode
        end = np.array([DOCUMENT_END], dtype="<u4").tobytes()
        window = TaskContext.get().partitionId() << 36
        held, size = [], 0
        for batch in batches:
            ids, texts = batch.columns
            for i in range(batch.num_rows):
                packed = encode(texts[i].as_py()) + end
                held.append((ids[i], packed))
                size += len(packed) // 4
                if size >= BATCH_IDS:
                    yield from _packed(held, capacity, window)
                    window += size  # more than the windows just used
                    held, size = [], 0
        if held:
            yield from _packed(held, capacity, window)

    schema = (
        f"id {df.schema[id_col].dataType.simpleString()}, start long, length long, doc_tokens long, "
        "ids binary, sequence_id long, offset long"
    )
    return df.select(df[id_col].alias("id"), df[text_col].alias("text")).mapInArrow(pack, schema)


def _packed(held: list[tuple[pa.Scalar, bytes]], capacity: int, window: int) -> Iterator[pa.RecordBatch]:
    """Rows for the documents that a task holds, with windows numbered from ``window``."""
    step = 4 * capacity
    pieces = [(doc, at) for doc, (_, packed) in enumerate(held) for at in range(0, len(packed), step)]
    places = fill_windows([min(step, len(held[doc][1]) - at) // 4 for doc, at in pieces], capacity)
    for low in range(0, len(pieces), 1024):
        part = pieces[low : low + 1024]
        ids = [held[doc][1][at : at + step] for doc, at in part]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([held[doc][0].as_py() for doc, _ in part], held[0][0].type),
                pa.array([at // 4 for _, at in part], pa.int64()),
                pa.array([len(x) // 4 for x in ids], pa.int64()),
                pa.array([len(held[doc][1]) // 4 for doc, _ in part], pa.int64()),
                pa.array(ids, pa.binary()),
                pa.array([window + w for w, _ in places[low : low + 1024]], pa.int64()),
                pa.array([offset for _, offset in places[low : low + 1024]], pa.int64()),
            ],
            ["id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset"],
        )
