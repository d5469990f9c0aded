"""The JVM-side tokenisers against plain Python on random Unicode text."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kestrel.operators import words

# Letters, digits, marks, punctuation and every kind of separator the
# tokenisers must treat correctly, mixed at random.
ALPHABET = list("abcXYZ019_'\u2019-.,!?") + [
    "\u00e9", "\u00dc", "\u00df", "\u03a3", "\u03c2", "\u03bb", "\u00bd", "\u0663", "\u0301",
    "\u00a0", "\u2003", "\u3000", "\u2028", "\u202f", "\t", "\x1c", "\x85", " ", "\n",
]
LINES = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=20)

RAW_WS = re.compile("[\\s\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\x0b\x1c-\x1f\x85]+")


def _raw_counts(lines):
    return Counter(t for line in lines for t in RAW_WS.split(line) if t)


def _word_counts(lines):
    return Counter(t for line in lines for t in re.split(r"[^\w]+", line.lower()) if t)


def _ascii(counts):
    out = Counter()
    for word, n in counts.items():
        cleaned = word.encode("ascii", "ignore").decode()
        if cleaned:
            out[(cleaned, n, word)] += 1
    return sorted((w, n) for (w, n, _), k in out.items() for _ in range(k))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=LINES)
def test_tokenisers_match_python(spark, lines):
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    raw = sorted(map(tuple, words.word_count_raw(df, ascii_only=False).collect()))
    assert raw == sorted(_raw_counts(lines).items())
    normalized = sorted(map(tuple, words.word_count_normalized(df, ascii_only=False).collect()))
    assert normalized == sorted(_word_counts(lines).items())
    cleaned = sorted(map(tuple, words.word_count_normalized(df).collect()))
    assert cleaned == _ascii(_word_counts(lines))
