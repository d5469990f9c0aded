"""Conversation repair against an exhaustive search, on made-up turns."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

from kestrel.llm.conversations import digest_turns, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, id string, chunk string, edit int"  # the last columns clash


def cheapest(turns):
    """Edits and repaired turns of least (cost, audit), by best-first search over whole sequences."""
    heap = [(0, "", 0, ())]
    done = set()
    while heap:
        cost, audit, at, out = heapq.heappop(heap)
        letters = "".join(role[:1] or "-" for role, _ in out)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", letters):
            return cost, audit, out
        key = (at, letters[-1:], audit[-2:] == "II")
        if not re.fullmatch("(s?(ua)*u?)?", letters) or audit.endswith("III") or key in done:
            continue
        done.add(key)
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, audit + "I", at, (*out, (role, ""))))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, out))
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                heapq.heappush(heap, (cost + more, audit + "K", at + 1, (*out, (role, text))))
                for other in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 2 + more, audit + "R", at + 1, (*out, (other, text))))


def expected(rows):
    """All results for one conversation's rows (turn, role, text)."""
    rows = sorted(((t, *(" " if x is None else x for x in own)) for t, *own in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    seen, turns = set(), []
    for _, role, text in rows:
        shown = re.sub("[\x20\x09-\x0d]", "", text)
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else ""
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    faults = [sum(f == kind for _, _, f in turns) for kind in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, out = cheapest(turns)
    return (gaps, *faults, illegal, cost, audit), list(out)


def made_up_rows(seed, conversations=150):
    rng = random.Random(seed)
    rows = []
    for c in range(conversations):
        for turn in range(rng.randrange(1, 9)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", None, "tool", ""])
            text = rng.choice(["Yes.", "no", "What?", "", " \n", None, "x" * 40 + ".", "x" * 40 + "!", "漢字.", "ok. \t"])
            rows.append((c, rng.choice([turn, turn, turn, None, turn + 20]), role, text))
    return rows


def check(spark, rows, **options):
    df = spark.createDataFrame([(*r, "x", "y", 1) for r in rows], SCHEMA)
    repair = repair_conversations(df, **options)
    own, turns = defaultdict(list), defaultdict(list)
    for c, *row in rows:
        own[c].append(row)
    for r in repair.turns.orderBy("id", "chunk", "place").collect():
        turns[r["id"]].append((r["role"], r["text"]))
    digests = {r["id"]: r["sha256"] for r in digest_turns(repair.turns).collect()}
    found = repair.conversations.collect()
    assert len(found) == len(own)
    for r in found:
        values, out = expected(own[r["id"]])
        assert (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"]) == values
        assert turns[r["id"]] == out
        assert not out or digests[r["id"]] == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in out).encode()).hexdigest()


def test_repairs_are_the_cheapest(spark):
    check(spark, made_up_rows(1))


def test_chunks_of_a_conversation_join_exactly(spark):
    check(spark, made_up_rows(2), chunk=3)


def test_repeated_rows_and_rows_without_a_conversation(spark):
    check(spark, [(None, 1, "user", "Hi."), (None, 1, "user", "Hi."), (None, 2, "assistant", "Yes."), (3, None, None, None)])


def test_an_empty_table_gives_no_conversations(spark):
    repair = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert repair.conversations.count() == repair.turns.count() == 0
