"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.batches import bound_batches
from kestrel.llm.words import slices

BUCKETS = 1 << 16
TRAINING_ROWS = 5000  # labelled texts per language that the model is fitted on
UNDETERMINED = "und"
UNLIKE = 2  # standard deviations of an n-gram that a text's mean may differ by; texts in two learnt languages differ by one
SHORT_TEXTS = 6  # standard errors that it may differ by besides


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Text and bucket of the 2- and 3-grams around every letter, in order of the texts.

    Case is ignored, and a run of other characters than letters is one blank, as
    are both ends of a text.
    """
    joined = "\n" + "\n".join((t or "").lower().replace("\n", " ") for t in texts) + "\n"
    chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _letters()[chars]
    text = np.cumsum(chars == 10) - 1
    keep = letter | np.r_[True, letter[:-1]]
    chars, text = np.where(letter, chars, 0)[keep].astype(np.uint64), text[keep]
    at = np.flatnonzero(chars)  # never the first or the last
    before, own, after = chars[at - 1], chars[at], chars[at + 1]
    two = (before * np.uint64(0x9E3779B97F4A7C15) + own) * np.uint64(0xC2B2AE3D27D4EB4F)
    three = ((two ^ (two >> np.uint64(29))) + after) * np.uint64(0x94D049BB133111EB)
    buckets = np.stack([two, three], axis=1) >> np.uint64(48)
    return np.repeat(text[at], 2), buckets.ravel().astype(np.int64)


@dataclass
class LanguageModel:
    """Log-probability of each bucket (rows) in each language (columns), and of each language.

    ``usual`` and ``spread`` are the mean and the standard deviation of the
    log-probability that an n-gram of a further text in each language has.
    """

    languages: list[str]
    weights: np.ndarray
    prior: np.ndarray
    usual: np.ndarray
    spread: np.ndarray

    def classify(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Most likely language, its probability, and whether the text reads like that language at all.

        The probability only compares the learnt languages with each other, so it
        is high for any long text.  A text is like its language if its n-grams are
        about as likely as usual there; short texts may differ more.  Texts without
        letters get ``und``, 0 and false.
        """
        text, buckets = ngrams(texts)
        best, score = np.full(len(texts), len(self.languages)), np.zeros(len(texts))
        alike = np.zeros(len(texts), dtype=bool)
        if len(text) and self.languages:
            first = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
            own = np.add.reduceat(self.weights[buckets], first, axis=0, dtype=np.float64)
            total = own + self.prior
            total -= total.max(axis=1, keepdims=True)
            chance = np.exp(total) / np.exp(total).sum(axis=1, keepdims=True)
            best[text[first]], score[text[first]] = chance.argmax(axis=1), chance.max(axis=1)
            lang, n = best[text[first]], np.diff(np.r_[first, len(text)])
            least = self.usual[lang] - self.spread[lang] * (UNLIKE + SHORT_TEXTS / np.sqrt(n))
            alike[text[first]] = own[np.arange(len(first)), lang] / n >= least
        names = np.array([*self.languages, UNDETERMINED], dtype=object)
        return names[best].tolist(), score, alike


def fit_languages(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", rows: int = TRAINING_ROWS
) -> LanguageModel:
    """Fits the model on about ``rows`` labelled texts of each language, all of them if there are fewer.

    The choice depends only on a hash of the id.  Rows without a text or a label
    are left out; without any labelled row every text is undetermined.
    """
    labelled = df.select(df[id_col].alias("id"), df[text_col].alias("text"), df[lang_col].alias("lang")).dropna(
        subset=["text", "lang"]
    )
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), dtype=np.float32), *np.zeros((3, 0)))
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, rows / sizes[lang]))))
    chosen = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), BUCKETS), dtype=np.int64)
        for batch in batches:
            for part in slices(batch, 0):
                lang = np.array([languages.index(x) for x in part.column(1).to_pylist()], dtype=np.int64)
                text, buckets = ngrams(part.column(0).to_pylist())
                counts += np.bincount(lang[text] * BUCKETS + buckets, minlength=counts.size).reshape(counts.shape)
        lang, bucket = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(lang), pa.array(bucket), pa.array(counts[lang, bucket])], ["lang", "bucket", "n"]
        )

    # The chosen rows are bounded, so a few tasks count them and the table of counts is small.
    found = (
        chosen.select("text", "lang")
        .repartition(8)
        .mapInArrow(count, "lang long, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    counts = np.ones((BUCKETS, len(languages)))
    counts[found["bucket"], found["lang"]] += found["n"]
    prior = np.log([min(sizes[lang], rows) for lang in languages])
    # An n-gram of a further text is as likely as one of these would be, had it not been counted itself.
    seen, total = counts - 1, counts.sum(axis=0)
    share, chance = seen / np.maximum(seen.sum(axis=0), 1), np.log(np.maximum(seen, 1) / total)
    usual = (share * chance).sum(axis=0)
    spread = np.sqrt((share * (chance - usual) ** 2).sum(axis=0))
    return LanguageModel(languages, np.log(counts / total).astype(np.float32), prior, usual, spread)


def predict_language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """The language of a whole text: a struct of ``lang``, ``score`` (0 to 1) and ``alike``, whether it reads like that language."""
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, alike boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        lang, score, alike = [], [], []
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string(), from_pandas=True)], ["text"])
        for part in slices(batch, 0):
            own = shared.value.classify(part.column(0).to_pylist())
            lang += own[0]
            score += own[1].tolist()
            alike += own[2].tolist()
        return pd.DataFrame({"lang": lang, "score": score, "alike": alike})

    return predict(text)
