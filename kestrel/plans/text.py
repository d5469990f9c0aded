"""Word-frequency jobs over the lines of the books table (one row per line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import books, sketches, words
from kestrel.sources.tables import read_table


def _lines(spark, data_dir):
    return read_table(spark, data_dir, "book_lines")


def word_count_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of white-space separated tokens of all lines, case and punctuation kept."""
    return words.word_count_raw(_lines(spark, data_dir))


def word_count_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of lower-cased words of all lines, split on non-word characters."""
    return words.word_count_normalized(_lines(spark, data_dir))


def word_count_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised word counts from rarest to most frequent."""
    return words.word_count_sorted(_lines(spark, data_dir))


def word_count_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised word counts per book, Unicode letters kept."""
    return words.word_count_per_book(_lines(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent normalised words."""
    return words.top_words(_lines(spark, data_dir), k)


def similar_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike every two books are by the words that set them apart from others."""
    return books.similar_books(_lines(spark, data_dir))


def next_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three words that most often follow each word, as a typing aid needs them."""
    return words.next_words(_lines(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 200) -> DataFrame:
    """Approximate most frequent words from a one-pass, bounded-memory summary."""
    return sketches.approx_top_words(_lines(spark, data_dir), k)


# SQL stating the same results over tables registered under their own names.
_RAW_SPLIT = "regexp_split_to_array(line, '[\\s\\p{Z}\\x0B\\x1C-\\x1F\\x85]+')"
_WORD_SPLIT = "regexp_split_to_array(lower(line), '[^\\p{L}\\p{N}_]+')"
_ASCII = "regexp_replace(word, '[^\\x00-\\x7F]', '', 'g')"

WORD_COUNT_RAW_SQL = f"""
WITH t AS (SELECT unnest({_RAW_SPLIT}) AS word FROM book_lines),
c AS (SELECT word, count(*) AS n FROM t WHERE word <> '' GROUP BY word)
SELECT {_ASCII} AS word, n FROM c WHERE {_ASCII} <> ''
"""
WORD_COUNT_NORMALIZED_SQL = f"""
WITH t AS (SELECT unnest({_WORD_SPLIT}) AS word FROM book_lines),
c AS (SELECT word, count(*) AS n FROM t WHERE word <> '' GROUP BY word)
SELECT {_ASCII} AS word, n FROM c WHERE {_ASCII} <> ''
"""
WORD_COUNT_SORTED_SQL = WORD_COUNT_NORMALIZED_SQL.strip() + " ORDER BY n, word"
WORD_COUNT_PER_BOOK_SQL = f"""
WITH t AS (SELECT book_id, unnest({_WORD_SPLIT}) AS word FROM book_lines)
SELECT book_id, word, count(*) AS n FROM t WHERE word <> '' GROUP BY book_id, word
"""
TOP_WORDS_SQL = f"""
WITH t AS (SELECT unnest({_WORD_SPLIT}) AS word FROM book_lines)
SELECT word, count(*) AS n FROM t WHERE word <> '' GROUP BY word ORDER BY n DESC, word LIMIT 20
"""
WORD_COUNT_UNICODE_SQL = f"""
WITH t AS (SELECT unnest({_WORD_SPLIT}) AS word FROM book_lines)
SELECT word, count(*) AS n FROM t WHERE word <> '' GROUP BY word
"""
SIMILAR_BOOKS_SQL = f"""
WITH t AS (SELECT book_id, unnest({_WORD_SPLIT}) AS word FROM book_lines),
c AS (SELECT book_id, word, count(*) AS n FROM t WHERE word <> '' GROUP BY 1, 2),
w AS (
  SELECT book_id, word, n * ln((SELECT count(DISTINCT book_id) FROM book_lines) / count(*) OVER (PARTITION BY word)) AS w FROM c
), l AS (SELECT book_id, sqrt(sum(w * w)) AS l FROM w GROUP BY 1),
p AS (
  SELECT a.book_id AS book_a, b.book_id AS book_b, sum(a.w * b.w) AS s, count(*) AS n_shared
  FROM w a JOIN w b ON a.word = b.word AND a.book_id < b.book_id WHERE a.w > 0 GROUP BY 1, 2
)
SELECT book_a, book_b, s / (la.l * lb.l) AS score, n_shared
FROM p JOIN l la ON book_a = la.book_id JOIN l lb ON book_b = lb.book_id
"""
NEXT_WORDS_SQL = f"""
WITH t AS (SELECT book_id, line_no, line_id, list_filter({_WORD_SPLIT}, lambda x: x <> '') AS w FROM book_lines),
u AS (SELECT book_id, line_no, line_id, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM t),
p AS (SELECT word, lead(word) OVER (PARTITION BY book_id ORDER BY line_no, line_id, i) AS next_word FROM u),
c AS (SELECT word, next_word, count(*) AS n FROM p WHERE next_word IS NOT NULL GROUP BY ALL)
SELECT word, row_number() OVER (PARTITION BY word ORDER BY n DESC, next_word) AS rank, next_word, n, n / sum(n) OVER (PARTITION BY word) AS share
FROM c QUALIFY rank <= 3
"""
