"""Hashes of words and of runs of words, for whole batches of texts at once.

A word is a maximal run of characters other than the blank and U+0009 to
U+000D.  All texts of a batch are laid out in one byte array; a word's hash is
the difference of two prefix sums, so the cost per byte is a few vectorised
numpy steps and no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True

BATCH_BYTES = 1 << 18  # text at a time; numpy takes some hundred times as much memory meanwhile


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BYTE_FOLDED = _BYTE.copy()
_BYTE_FOLDED[65:91] = _BYTE[97:123]


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            self.up, self.down = (
                np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, b, dtype=np.uint64)])
                for b in (self.base, self.inverse)
            )
        return self.up[:n], self.down[:n]


_LETTERS = _Powers(0xD1342543DE82EF95)
_WORDS = _Powers(0xAF251AF3B0F025B5)


def _run_hashes(values: np.ndarray, powers: _Powers, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each pair, independent of its place."""
    up, down = powers.upto(len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


@dataclass
class Words:
    """Words of a batch in order: the text each belongs to, its hash and its byte span in ``data``."""

    data: bytes
    text: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # index of each text's first word, and the number of words at the end


def hash_words(texts: list[str | None], fold_case: bool = False) -> Words:
    """Words of ``texts``; null texts have none.  ``fold_case`` treats A-Z as a-z."""
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = b"\n".join(parts)
    raw = np.frombuffer(data, dtype=np.uint8)
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = ~_BLANK[raw]
    edge = np.diff(inside)
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    begins = np.r_[0, np.cumsum([len(p) + 1 for p in parts])].astype(np.int64)
    first = np.searchsorted(start, begins)
    table = _BYTE_FOLDED if fold_case else _BYTE
    return Words(
        data,
        np.repeat(np.arange(len(parts)), np.diff(first)),
        _run_hashes(table[raw], _LETTERS, start, end),
        start,
        end,
        first,
    )


def hash_runs(words: Words, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the words from ``start`` to before ``end``, for each pair."""
    return _run_hashes(words.hash, _WORDS, start, end)


def window_starts(words: Words, size: int) -> np.ndarray:
    """First word of every run of ``size`` consecutive words of one text."""
    at = np.arange(max(0, len(words.hash) - size + 1))
    return at[words.text[at] == words.text[at + size - 1]]


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` consecutive words of one text."""
    at = window_starts(words, size)
    return at, hash_runs(words, at, at + size)


def text_hashes(words: Words) -> np.ndarray:
    """One hash per text of its whole word sequence."""
    return _run_hashes(words.hash, _WORDS, words.first[:-1], words.first[1:])


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every run of ``size`` words, texts in order, repeats included.

    A text with fewer words has its whole sequence as its only run; one without words has none.
    """
    at, hashes = window_hashes(words, size)
    lengths = np.diff(words.first)
    short = np.flatnonzero((lengths > 0) & (lengths < size))
    if not len(short):
        return words.text[at], hashes
    text = np.r_[words.text[at], short]
    order = np.argsort(text, kind="stable")
    return text[order], np.r_[hashes, text_hashes(words)[short]][order]


def slices(batch: pa.RecordBatch, column: int, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts ``batch`` into runs of rows whose texts in ``column`` take about ``limit`` bytes at most."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    low, total = 0, 0
    for i, n in enumerate(lengths.tolist()):
        if total and total + n > limit:
            yield batch.slice(low, i - low)
            low, total = i, 0
        total += n
    if low < batch.num_rows:
        yield batch.slice(low)
