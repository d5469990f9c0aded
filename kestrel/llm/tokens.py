"""Token ids of texts from a tokenizer file, fast enough to run over a whole corpus.

A byte-level BPE vocabulary splits text before every single blank that starts
a new word, so the ids of a text are the ids of its blank-led words in a row.
Words repeat, so each worker keeps the ids of the words it has seen; only new
words reach the tokenizer.  Any tokenizer that is not a plain byte-level BPE,
and any text where the split would not be exact, is encoded whole.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from struct import pack

import numpy as np
import regex
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

VOCABULARY_FILE = "byte_bpe_50k.json"
KNOWN_WORDS = 250_000  # words whose ids a worker keeps at a time
KNOWN_PIECES = 500_000  # and pieces of words, the part that costs most to encode

# How a byte-level BPE cuts text into pieces before it merges bytes.
_PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
_BEFORE_WORD = regex.compile(r"(?<=\S)(?= )", flags=regex.V1)


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder named by TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def share_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast[str]:
    """The tokenizer's definition (a few MB, fixed by its vocabulary) for every executor."""
    with open(tokenizer_file(path), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class _Known(dict):
    """A dict that asks ``make`` for a missing value and keeps a bounded number."""

    def __init__(self, make, limit: int):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key: str) -> bytes:
        value = self.make(key)
        if len(self) >= self.limit:
            self.clear()
        self[key] = value
        return value


class _Unsplittable(Exception):
    pass


class Encoder:
    """Encodes texts to packed little-endian unsigned 32-bit ids, without special tokens."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        spec = json.loads(definition)
        split = spec.get("pre_tokenizer") or {}
        self.by_word = (
            spec["model"].get("type", "BPE") == "BPE"
            and not spec["model"].get("dropout")
            and spec.get("normalizer") is None
            and split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and not any(t["lstrip"] or t["rstrip"] or " " in t["content"] for t in spec.get("added_tokens", []))
        )
        self.added = [t["content"] for t in spec.get("added_tokens", [])]
        self.letters = _byte_letters()
        self.blank = self.letters[32]
        self.model = self.tokenizer.model
        self.pieces = _Known(self._piece, KNOWN_PIECES)
        self.words = _Known(self._word, KNOWN_WORDS)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _piece(self, piece: str) -> bytes:
        if piece.isascii() and piece.isprintable():
            letters = piece.replace(" ", self.blank)
        else:
            letters = piece.encode("utf-8").decode("latin-1").translate(self.letters)
        ids = [t.id for t in self.model.tokenize(letters)]
        return pack(f"<{len(ids)}I", *ids)

    def _run(self, text: str) -> bytes:
        # Latin text only: there the letter and digit classes of all Unicode versions agree.
        if not text.isascii() and max(text) > "ɏ":
            return self._whole(text)
        for token in self.added:
            if token in text:
                return self._whole(text)
        if text[1:].isalpha() and text[0] == " ":
            return self.pieces[text]
        return b"".join([self.pieces[p] for p in _PIECES.findall(text)])

    def _word(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise _Unsplittable
        return self._run(" " + word)

    def encode(self, text: str | None) -> bytes:
        """Packed ids of ``text``; none for a null or empty text."""
        if not text:
            return b""
        if not self.by_word:
            return self._whole(text)
        first, *rest = text.split(" ")
        try:
            return self._run(first) + b"".join(map(self.words.__getitem__, rest))
        except _Unsplittable:
            return b"".join(map(self._run, _BEFORE_WORD.split(text)))


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """The encoder of this worker process for one tokenizer definition."""
    return Encoder(definition)
