"""Word frequencies over a column of text lines.

Lines are tokenised and exploded inside the JVM; counts are partial-aggregated
per task, so frequent words cost one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.text import raw_tokens, strip_non_ascii, word_tokens


def _count(tokens: DataFrame, keys=("word",)) -> DataFrame:
    return tokens.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def clean_ascii(df: DataFrame, column: str) -> DataFrame:
    """Deletes non-ASCII characters from ``column`` and drops rows left empty."""
    return df.withColumn(column, strip_non_ascii(F.col(column))).where(F.col(column) != "")


def _ascii_after_counting(counts: DataFrame) -> DataFrame:
    """Cleans counted words to ASCII without regrouping, so two rows may now read the same."""
    # Depending on the count keeps the clean-up above it: it runs on distinct words, not on every one.
    cleaned = F.when(F.col("n") > 0, strip_non_ascii(F.col("word")))
    return counts.select(cleaned.alias("word"), "n").where(F.col("word") != "")


def word_tokens_of(lines: DataFrame, line_col: str = "line", keep=()) -> DataFrame:
    """One row per normalised word occurrence."""
    return lines.select(*keep, F.explode(word_tokens(F.col(line_col))).alias("word"))


def word_count_raw(lines: DataFrame, line_col: str = "line", ascii_only: bool = True) -> DataFrame:
    """Counts of white-space separated tokens, case and punctuation kept."""
    counts = _count(lines.select(F.explode(raw_tokens(F.col(line_col))).alias("word")))
    return _ascii_after_counting(counts) if ascii_only else counts


def word_count_normalized(lines: DataFrame, line_col: str = "line", ascii_only: bool = True) -> DataFrame:
    """Counts of lower-cased words split on non-word characters."""
    counts = _count(word_tokens_of(lines, line_col))
    return _ascii_after_counting(counts) if ascii_only else counts


def word_count_sorted(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Normalised counts ordered from rarest to most frequent, then by word."""
    return word_count_normalized(lines, line_col).orderBy("n", "word")


def word_count_per_book(lines: DataFrame, line_col: str = "line", book_col: str = "book_id") -> DataFrame:
    """Normalised word counts per book, non-ASCII letters kept."""
    return _count(word_tokens_of(lines, line_col, keep=(book_col,)), keys=(book_col, "word"))


def top_words(lines: DataFrame, k: int = 20, line_col: str = "line") -> DataFrame:
    """The ``k`` most frequent normalised words; ties go to the smaller word."""
    counts = word_count_normalized(lines, line_col, ascii_only=False)
    return counts.orderBy(F.desc("n"), "word").limit(k)


# Lines of a book that are put in order together.
STRETCH_LINES = 4096


def next_words(lines: DataFrame, k: int = 3, stretch: int = STRETCH_LINES) -> DataFrame:
    """The ``k`` words that most often follow each word, with their share of all that follow it.

    Words follow each other across line ends, but not from book to book.  Only a
    line's first and last word are put in order for that: first within stretches
    of a book, then one row per stretch, so a very long book is not one task's work.
    """
    words = lines.select(
        "book_id", F.floor(F.col("line_no") / stretch).alias("stretch"), F.struct("line_no", "line_id").alias("at"),
        word_tokens(F.col("line")).alias("words"),
    ).where(F.size("words") > 0)
    rest = F.size("words") - 1
    inside = words.select(F.explode(F.arrays_zip(F.slice("words", 1, rest).alias("word"), F.slice("words", 2, rest).alias("next_word"))).alias("p"))
    ends = words.select("book_id", "stretch", "at", F.get("words", F.lit(0)).alias("first"), F.element_at("words", -1).alias("last"))
    stretches = ends.groupBy("book_id", "stretch").agg(F.min_by("first", "at").alias("first"), F.max_by("last", "at").alias("last"))

    def joints(df: DataFrame, order: str, *keys: str) -> DataFrame:
        return df.select(F.lag("last").over(Window.partitionBy(*keys).orderBy(order)).alias("word"), F.col("first").alias("next_word")).dropna()

    pairs = inside.select("p.word", "p.next_word").unionAll(joints(ends, "at", "book_id", "stretch")).unionAll(joints(stretches, "stretch", "book_id"))
    counts = _count(pairs, ("word", "next_word"))
    best = counts.withColumn("rank", F.row_number().over(Window.partitionBy("word").orderBy(F.desc("n"), "next_word"))).where(F.col("rank") <= k)
    followed = counts.groupBy("word").agg(F.sum("n").alias("total"))
    return best.join(followed, "word").select("word", "rank", "next_word", "n", (F.col("n") / F.col("total")).alias("share"))
