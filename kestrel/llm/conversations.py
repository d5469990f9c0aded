"""Repairs the turn order of conversations: an optional system turn, then user and assistant in turn.

A generalised LR parser reads the turns.  Where a turn doesn't fit it forks:
delete the turn, give it the role that fits, or insert an empty turn before it.
All forks live in one graph-structured stack, and forks that reach the same
stack top merge into the one of least (cost, audit).  What a turn does to the
stack depends only on its kind and on how far the tops are apart, so each such
step is worked out once and then looked up.

Long conversations are cut into chunks of turns.  Each chunk is parsed from
every state it may start in, without its texts, and the chunks' results are
joined afterwards; so no task needs a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.session import run_dir

CHUNK_TURNS = 4096
WORD = r"[^\x20\x09-\x0D]"
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3  # faults; 0 is none
DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1  # costs; the last one is for keeping a truncated turn

# What the parser has read: nothing, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # the role that always fits
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}


def _moves(state: int, initial: str, fault: int) -> Iterator[tuple[int, int, str]]:
    """Ways to read one turn: the state reached, the cost and the edits, inserts before the turn included."""
    for inserts in range(3):
        paid, edits = inserts * INSERT, "I" * inserts
        yield state, paid + DELETE, edits + "D"
        if fault not in (BLANK, DUPLICATE):
            more = CUT_OFF if fault == TRUNCATED else 0
            yield NEXT[state], paid + REROLE + more, edits + "R"
            role = INITIALS.get(initial)
            if role == NEXT[state] or (role == SYSTEM and state == START):
                yield role, paid + more, edits + "K"
        state = NEXT[state]


@cache
def step(tops: tuple, initial: str, fault: int) -> tuple[tuple, int, dict]:
    """Reads one turn with all stack tops at once.

    ``tops`` lists (state, cost above the cheapest top) in order of their audits.
    Returns the new tops in that form, what the cheapest one has cost more, and
    for each new top the old one it came from and the edits between.  No audit is
    the start of another one here, as each ends with its own edit of the same
    turn; so the order of two audits is that of the old tops, then of the edits.
    """
    best = {}
    for rank, (state, cost) in enumerate(tops):
        for reached, paid, edits in _moves(state, initial, fault):
            found = (cost + paid, rank, edits)
            if reached not in best or found < best[reached]:
                best[reached] = found
    least = min(cost for cost, _, _ in best.values())
    order = sorted(best, key=lambda s: best[s][1:])
    return (
        tuple((s, best[s][0] - least) for s in order),
        least,
        {s: (tops[best[s][1]][0], best[s][2]) for s in order},
    )


def parse(turns: list[tuple[str, int]], start: int) -> dict[int, tuple[int, str]]:
    """Cost and audit of the best reading of ``turns`` (role initial, fault) from ``start``, by the state reached."""
    tops, total, back = ((start, 0),), 0, []
    for initial, fault in turns:
        tops, paid, came = step(tops, initial, fault)
        total += paid
        back.append(came)
    found = {}
    for state, cost in tops:
        at, edits = state, []
        for came in reversed(back):
            at, edit = came[at]
            edits.append(edit)
        found[state] = (total + cost, "".join(reversed(edits)))
    return found


def finish(tops: dict[int, tuple[int, str]]) -> tuple[int, str]:
    """Least cost and audit that end the conversation well: with nothing left, or with an assistant's turn."""
    found = []
    for state, (cost, audit) in tops.items():
        while state not in (START, ASSISTANT):
            state, cost, audit = NEXT[state], cost + INSERT, audit + "I"
        found.append((cost, audit))
    return min(found)


def join_chunks(chunks: list[dict[int, dict[int, tuple[int, str]]]]) -> tuple[int, str, list[tuple[int, int]]]:
    """Cost, audit, and for each chunk the state it starts in and its number of edits."""
    tops: dict[int, tuple[int, str, tuple]] = {START: (0, "", ())}
    for readings in chunks:
        after: dict[int, tuple[int, str, tuple]] = {}
        for start, (cost, audit, path) in tops.items():
            for state, (paid, edits) in readings[start].items():
                found = (cost + paid, audit + edits, (path, start, len(edits)))
                if state not in after or found[:2] < after[state][:2]:
                    after[state] = found
        tops = after
    cost, audit = finish({s: t[:2] for s, t in tops.items()})
    ends = [t for s, t in tops.items() if finish({s: t[:2]}) == (cost, audit)]
    path, places = ends[0][2], []
    while path:
        path, start, n = path
        places.append((start, n))
    return cost, audit, places[::-1]


def apply_edits(turns: Iterator[tuple[str, str]], edits: str, state: int) -> Iterator[tuple[str, str, str]]:
    """Role, text and edit of every turn of the repaired conversation."""
    for edit in edits:
        if edit == "I":
            state = NEXT[state]
            yield ROLES[state], "", edit
            continue
        role, text = next(turns)
        if edit == "R":
            state = NEXT[state]
            yield ROLES[state], text, edit
        elif edit == "K":
            state = INITIALS[role[0]]
            yield role, text, edit


@dataclass(frozen=True)
class Repair:
    """``conversations``: one row each, with its faults, cost and audit.  ``turns``: the repaired turns in order of ``place``."""

    conversations: DataFrame
    turns: DataFrame


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType], size: int = 2000) -> Iterator[pa.RecordBatch]:
    held, weight = [], 0
    for row in rows:
        held.append(row)
        weight += sum(len(x) for x in row if isinstance(x, str))
        if len(held) >= size or weight > 1 << 22:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held, weight = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def _fault(text: Column, again: Column) -> Column:
    blank = ~text.rlike(WORD)
    whole = text.rlike(r"[.!?][\x20\x09-\x0D]*\z")
    return F.when(blank, BLANK).when(again, DUPLICATE).when(~whole, TRUNCATED).otherwise(0)


def repair_conversations(
    df: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    chunk: int = CHUNK_TURNS,
) -> Repair:
    """Finds the cheapest edits after which the roles of every conversation alternate.

    Turns are read by number, those without one first, and by role and text where
    numbers are equal.  A turn's first fault counts: blank, duplicate (role and
    text seen earlier in the conversation) or truncated (it doesn't end in
    ``.``, ``!`` or ``?``).  Keeping a turn is free, another role costs 2, an
    inserted empty turn 2 and a deletion 3; blank and duplicate turns must go,
    and a truncated one costs 1 if it stays.  Of equally cheap repairs the one
    with the least audit wins: the initials of Keep, Rerole, Delete and Insert.

    ``conversations`` has ``id``, ``gaps`` (missing turn numbers), ``blank``,
    ``duplicate``, ``truncated``, ``illegal`` (neighbours whose roles don't
    follow each other), ``cost`` and ``audit``.  ``turns`` has ``id``,
    ``chunk``, ``place``, ``role``, ``text`` and ``edit``.

    A null role or text counts as one blank, and a blank or empty role fits
    nowhere.  Rows without a conversation id form
    one conversation.  Repeated rows are duplicates, an empty table gives none,
    and other columns are ignored.
    """
    spark = df.sparkSession
    folder = run_dir(spark, "conversations")
    role, text = F.coalesce(df[role_col], F.lit(" ")), F.coalesce(df[text_col], F.lit(" "))
    turn = df[turn_col].cast("long")
    part = F.coalesce(F.floor(turn / chunk), F.lit(-(1 << 62)))
    rows = df.select(
        df[id_col].alias("id"), part.alias("chunk"), turn.alias("turn"), role.alias("role"), text.alias("text")
    )
    # Equal texts have equal keys, and the order of keys is nearly that of the texts.
    key = F.concat(F.left("text", F.lit(32)), F.md5(F.encode("text", "UTF-8")))
    order = ["id", "chunk", "turn", "role", "key"]
    keyed = rows.withColumn("key", key)

    slim = keyed.select(*order, _fault(F.col("text"), F.lit(False)).alias("fault"))
    seen = slim.where(F.col("fault") != BLANK).groupBy("id", "role", "key").agg(
        F.count("*").alias("n"), F.min(F.struct("chunk", "turn")).alias("first")
    )
    seen = seen.where("n > 1").select(F.col("id").alias("_id"), F.col("role").alias("_role"), F.col("key").alias("_key"), "first")
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("role") == F.col("_role")) & (F.col("key") == F.col("_key"))
    later = F.coalesce(F.struct("chunk", "turn") > F.col("first"), F.lit(False))
    marked = slim.join(seen, same, "left").select(
        *order, F.when((F.col("fault") != BLANK) & later, DUPLICATE).otherwise(F.col("fault")).alias("fault")
    )

    def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chunks():
            for (conversation, number), own in groupby(_rows(batches), key=itemgetter(0, 1)):
                turns, counts, before = [], [0, 0, 0, 0], None
                low = high = None
                distinct = 0
                for _, _, turn, role, key, fault in own:
                    if fault != BLANK and before == (turn, role, key):
                        fault = DUPLICATE
                    if turn is not None and (before is None or turn != before[0]):
                        distinct, low, high = distinct + 1, turn if low is None else low, turn
                    before = (turn, role, key)
                    counts[fault] += 1
                    turns.append((role[:1], fault))
                pairs = sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(turns, turns[1:]))
                found = [(s, e, *t) for s in range(4) for e, t in parse(turns, s).items()]
                readings = [dict(zip(("start", "state", "cost", "edits"), x)) for x in found]
                yield (conversation, number, low, high, distinct, *counts[1:], pairs, turns[0][0], turns[-1][0], readings)

        return _batches(chunks(), CHUNK_NAMES, [id_type, *CHUNK_TYPES], 500)

    id_type = pa.string() if df.schema[id_col].dataType.simpleString() == "string" else pa.int64()
    id_sql = "string" if id_type == pa.string() else "long"
    if id_sql == "long":
        marked = marked.withColumn("id", F.col("id").cast("long"))
    marked.repartition("id", "chunk").sortWithinPartitions(*order).mapInArrow(
        read_chunks, f"id {id_sql}, {CHUNK_SCHEMA}"
    ).write.parquet(f"{folder}/chunks")

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def whole():
            for conversation, own in groupby(_rows(batches), key=itemgetter(0)):
                parts = [dict(zip(CHUNK_NAMES, row)) for row in own]
                tables = []
                for p in parts:
                    table: dict[int, dict] = {s: {} for s in range(4)}
                    for r in p["readings"]:
                        table[r["start"]][r["state"]] = (r["cost"], r["edits"])
                    tables.append(table)
                cost, audit, places = join_chunks(tables)
                low = min((p["low"] for p in parts if p["low"] is not None), default=None)
                high = max((p["high"] for p in parts if p["high"] is not None), default=None)
                gaps = 0 if low is None else high - low + 1 - sum(p["turns"] for p in parts)
                pairs = sum(a["last"] + b["first"] not in ("su", "ua", "au") for a, b in zip(parts, parts[1:]))
                at, pieces = 0, []
                for i, (p, (start, n)) in enumerate(zip(parts, places)):
                    n = len(audit) - at if i == len(parts) - 1 else n
                    pieces.append({"chunk": p["chunk"], "start": start, "at": at, "n": n})
                    at += n
                sums = (sum(p[c] for p in parts) for c in ("blank", "duplicate", "truncated"))
                yield (conversation, gaps, *sums, pairs + sum(p["illegal"] for p in parts), cost, audit, pieces)

        return _batches(whole(), WHOLE_NAMES, [id_type, *WHOLE_TYPES], 500)

    chunks = spark.read.parquet(f"{folder}/chunks")
    chunks.repartition("id").sortWithinPartitions("id", "chunk").mapInArrow(
        join_up, f"id {id_sql}, {WHOLE_SCHEMA}"
    ).write.parquet(f"{folder}/repairs")
    repairs = spark.read.parquet(f"{folder}/repairs")

    # The edits of a chunk come as a row before its turns.
    piece = repairs.select("id", "audit", F.explode("pieces").alias("p")).select(
        "id",
        F.col("p.chunk").alias("chunk"),
        F.lit(None).cast("long").alias("turn"),
        F.lit("").alias("role"),
        F.substr("audit", (F.col("p.at") + 1).cast("int"), F.col("p.n").cast("int")).alias("text"),
        F.lit("").alias("key"),
        F.col("p.start").alias("start"),
    )
    texts = keyed.withColumns({"id": F.col("id").cast(id_sql), "start": F.lit(None).cast("int")})

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def turns():
            for (conversation, number), own in groupby(_rows(batches), key=itemgetter(0, 1)):
                _, _, _, _, edits, _, start = next(own)
                for place, turn in enumerate(apply_edits((row[3:5] for row in own), edits, start)):
                    yield (conversation, number, place, *turn)

        types = [id_type, pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
        return _batches(turns(), ["id", "chunk", "place", "role", "text", "edit"], types)

    columns = ["id", "chunk", "turn", "role", "text", "key", "start"]
    repaired = (
        texts.select(*columns)
        .union(piece.select(*columns))
        .repartition("id", "chunk")
        .sortWithinPartitions("id", "chunk", F.col("start").isNull(), "turn", "role", "key")
        .mapInArrow(edit, f"id {id_sql}, chunk long, place long, role string, text string, edit string")
    )
    return Repair(repairs.drop("pieces"), repaired)


CHUNK_NAMES = ["id", "chunk", "low", "high", "turns", "blank", "duplicate", "truncated", "illegal", "first", "last", "readings"]
CHUNK_SCHEMA = (
    "chunk long, low long, high long, turns long, blank long, duplicate long, truncated long, illegal long, "
    "first string, last string, readings array<struct<start:int,state:int,cost:long,edits:string>>"
)
_READING = pa.struct([("start", pa.int32()), ("state", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())])
CHUNK_TYPES = [*[pa.int64()] * 8, pa.string(), pa.string(), pa.list_(_READING)]
WHOLE_NAMES = ["id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "pieces"]
WHOLE_SCHEMA = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "pieces array<struct<chunk:long,start:int,at:long,n:long>>"
)
_PIECE = pa.struct([("chunk", pa.int64()), ("start", pa.int32()), ("at", pa.int64()), ("n", pa.int64())])
WHOLE_TYPES = [*[pa.int64()] * 6, pa.string(), pa.list_(_PIECE)]


def digest_turns(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, read turn by turn: ``id`` and ``sha256``."""
    id_type = turns.schema["id"].dataType.simpleString()
    arrow = pa.string() if id_type == "string" else pa.int64()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def whole():
            for conversation, own in groupby(_rows(batches), key=itemgetter(0)):
                found, between = hashlib.sha256(), ""
                for _, _, _, role, text in own:
                    found.update(f"{between}{role}:{text}".encode())
                    between = "\n"
                yield conversation, found.hexdigest()

        return _batches(whole(), ["id", "sha256"], [arrow, pa.string()])

    rows = turns.select("id", "chunk", "place", "role", "text").repartition("id").sortWithinPartitions("id", "chunk", "place")
    return rows.mapInArrow(digest, f"id {id_type}, sha256 string")
