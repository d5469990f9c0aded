"""Personal data and secrets in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

The score decides where a pattern alone says too little, as with access tokens.

Everything is a column expression, so the work stays inside the JVM.  The
patterns use possessive repeats and start only where a run of their characters
starts; they find what the plain patterns would, in linear time and without
recursion on very long runs.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.2


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _card(match: Column) -> Column:
    digits = _digits(match)
    return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)


def _iban(match: Column) -> Column:
    """The country and check digits moved to the end, letters as 10 to 35, leave 1 modulo 97."""
    plain = F.replace(match, F.lit(" "))
    moved = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.filter(F.split(moved, ""), lambda c: c != ""), F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: how to find it, what confirms it, and words that make it likelier."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    least: float = 0.0  # score from which on a confirmed match counts


_LOCAL = "[A-Za-z0-9._%+-]"
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
BASE = (
    Kind(
        "email",
        rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda m: F.lit(True),
        0.8,
        "mail|contact|write",
    ),
    Kind(
        "ip",
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda m: m.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"),
        0.6,
        "ip|address|server|host",
    ),
    Kind("card", r"[0-9](?:[\x20-]?+[0-9])++", _card, 0.7, "card|credit|visa|pay"),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: F.length(_digits(m)).between(9, 15),
        0.6,
        "phone|call|tel|mobile|fax",
    ),
)
MORE = (
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        _iban,
        0.8,
        "iban|account|bank",
    ),
    # Long runs of letters and digits are common and harmless; only the words before tell a secret.
    Kind(
        "secret",
        r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}+",
        lambda m: m.rlike("[0-9]") & m.rlike("[A-Za-z]"),
        0.5,
        "token|secret|passw|api.?key|access.?key|credential|bearer",
        0.6,
    ),
)


def _pieces(text: Column, kind: Kind) -> Column:
    """The text cut at each match: ``gap`` before it and ``found``, null after the last."""
    gaps, found = F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    return F.zip_with(gaps, found, lambda g, m: F.struct(g.alias("gap"), m.alias("found")))


def _score(piece: Column, kind: Kind) -> Column:
    """How likely a match is what it looks like: more so if a word of its context stands shortly before it."""
    near = F.lower(F.right(piece["gap"], F.lit(CONTEXT_CHARS))).rlike(kind.context)
    return F.when(near, F.lit(kind.score + CONTEXT_SCORE)).otherwise(F.lit(kind.score))


def _accepted(piece: Column, kind: Kind) -> Column:
    valid = kind.valid(piece["found"])
    return valid & (_score(piece, kind) >= kind.least) if kind.least else valid


def spans_of(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind, leftmost first and not overlapping, in code points."""
    span = "struct<kind:string,start:int,end:int,score:double,found:string>"

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end = start + F.length(piece["found"])
        one = F.struct(
            F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), _score(piece, kind).alias("score"),
            piece["found"].alias("found"),
        )
        kept = F.when(_accepted(piece, kind), F.concat(done["spans"], F.array(one))).otherwise(done["spans"])
        more = F.struct(end.alias("at"), kept.alias("spans"))
        return F.when(piece["found"].isNull(), done).otherwise(more).cast(f"struct<at:int,spans:array<{span}>>")

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))
    return F.aggregate(_pieces(text, kind), nothing, step, lambda done: done["spans"])


def find_private_data(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All personal data of every text: ``id`` and an array of spans per kind, named for it.

    A span has kind, start, end (exclusive), score and the text found.  A null or
    empty text has none.  Rows are handled one by one, so repeated rows give
    repeated results; other columns are ignored.
    """
    text = F.coalesce(df[text_col], F.lit(""))
    return df.select(df[id_col].alias("id"), *(spans_of(text, k).alias(k.name) for k in (*BASE, *MORE)))


def _redact_kind(text: Column, kind: Kind) -> Column:
    def kept(piece: Column) -> Column:
        found, mark = piece["found"], F.lit(f"<{kind.name.upper()}>")
        return F.concat(
            piece["gap"], F.when(found.isNull(), F.lit("")).when(_accepted(piece, kind), mark).otherwise(found)
        )

    return F.array_join(F.transform(_pieces(text, kind), kept), "")


def redact(text: Column) -> Column:
    """``text`` with each confirmed span replaced by its kind, such as ``<EMAIL>``; null stays null."""

    def one(kind: Kind) -> Callable[[Column], Column]:
        return lambda t: _redact_kind(t, kind)

    for kind in (*MORE, *BASE):  # a secret may hold what looks like a number of another kind
        # The array of one binds the text so far to a variable: it is computed once, though used twice.
        text = F.get(F.transform(F.array(text), one(kind)), F.lit(0))
    return text
