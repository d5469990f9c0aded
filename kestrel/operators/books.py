"""How alike books are by the words that set them apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import word_tokens
from kestrel.operators.similarity import BLOCK_ROWS, blocked_sides, same_user_and_blocks


def similar_books(lines: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Cosine similarity of every two books that share a telling word, and the number of such words.

    A word weighs its occurrences times the logarithm of how rare it is among
    books, so words of every book drop out before books are paired.  Pairs come
    from an inverted index, word by word; a word of very many books is split into
    blocks of them, every two of which meet once.
    """
    counts = lines.select("book_id", F.explode(word_tokens(F.col("line"))).alias("word")).groupBy("word", "book_id").agg(F.count("*").alias("n"))
    held = counts.groupBy("word").agg(F.count("*").alias("books"))
    total = lines.agg(F.count_distinct("book_id").alias("total"))
    telling = held.join(F.broadcast(total)).where("books < total")  # one row
    rarity = telling.select("word", F.log(F.col("total") / F.col("books")).alias("rarity"))
    weights = counts.join(rarity, "word").select(
        F.col("word").alias("user_id"), F.col("book_id").alias("movie_id"), (F.col("n") * F.col("rarity")).alias("weight")
    )
    a, b = blocked_sides(
        weights, block_rows, *({f"movie_{s}": F.col("movie_id"), f"weight_{s}": F.col("weight")} for s in "ab"), ("movie_id",)
    )
    pairs = a.join(b.hint("merge"), same_user_and_blocks()).groupBy("movie_a", "movie_b")
    pairs = pairs.agg(F.sum(F.col("weight_a") * F.col("weight_b")).alias("product"), F.count("*").alias("n_shared"))
    length = weights.groupBy("movie_id").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    return (
        pairs.join(length.toDF("movie_a", "length_a"), "movie_a")
        .join(length.toDF("movie_b", "length_b"), "movie_b")
        .select(
            F.col("movie_a").alias("book_a"),
            F.col("movie_b").alias("book_b"),
            (F.col("product") / (F.col("length_a") * F.col("length_b"))).alias("score"),
            "n_shared",
        )
    )
