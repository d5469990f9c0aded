"""Corpus operators against brute-force versions and exact round trips, on small rows with odd cases."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kestrel.llm import jobs, leaks
from kestrel.llm.languages import fit_languages, predict_language
from kestrel.llm.leaks import find_leaks
from kestrel.llm.near import DEPTH, MEETINGS, link_near_duplicates, linked_to, region_keys, signatures
from kestrel.llm.packing import fill_windows, pack_documents
from kestrel.llm.planes import read_token_files, write_token_files
from kestrel.llm.private import find_private_data, redact
from kestrel.llm.repeats import remove_repeats
from kestrel.llm.sharding import best_fit, shard_by_bytes
from kestrel.llm.tokens import Encoder, tokenizer_file
from kestrel.llm.vectors import nearest_vectors
from kestrel.llm.warc import archive_pages, read_records
from kestrel.session import run_dir

SCHEMA = "doc_id long, text string, id string, start int, shard string"  # the last columns clash with results


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in enumerate(texts)], SCHEMA)


def _prose(seed, n, words=400):
    rng = random.Random(seed)
    return [" ".join(f"w{rng.randrange(words)}" for _ in range(rng.randrange(20, 90))) for _ in range(n)]


# Invented texts: nothing, blanks, one word, repeats, and one very long text.
ODD = [None, "", " \n\t", "word", "word", "a b c", "a b c", "漢字 text  with odd  blanks \n end ", "long " * 40_000]


@pytest.fixture(scope="module")
def vocabulary():
    return Tokenizer.from_file(tokenizer_file())


def _packed(vocabulary, text, end):
    ids = vocabulary.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, end], dtype="<u4").tobytes()


def test_encoder_equals_the_tokenizer(vocabulary):
    with open(tokenizer_file(), encoding="utf-8") as f:
        encoder = Encoder(f.read())
    rng = random.Random(1)
    bits = ["a", "B", "é", " ", "  ", "\n", " \n", "1", "²", "'s", "don't", ".", "!!", "<|endoftext|>", "漢", "😀", "_", "\x1c", "\x85", "İ"]
    for _ in range(5000):
        text = "".join(rng.choices(bits, k=rng.randint(0, 9)))
        assert encoder.encode(text) + b"\0" * 4 == _packed(vocabulary, text, 0)


def test_windows_are_full_and_overlap_free():
    rng = random.Random(2)
    lengths = [rng.randint(1, 100) for _ in range(500)]
    windows = {}
    for (window, offset), n in zip(fill_windows(lengths, 100), lengths):
        windows.setdefault(window, []).append((offset, n))
    for parts in windows.values():
        at = 0
        for offset, n in sorted(parts):
            assert offset == at
            at += n
        assert at <= 100
    assert len(windows) <= 1.05 * sum(lengths) / 100


def test_packing_holds_every_id_once(spark, vocabulary):
    texts = [*ODD, *_prose(3, 60)]
    rows = pack_documents(_docs(spark, texts), capacity=64).orderBy("id", "start").collect()
    whole = {}
    for r in rows:
        assert len(whole.get(r["id"], b"")) == 4 * r["start"] and len(r["ids"]) == 4 * r["length"]
        whole[r["id"]] = whole.get(r["id"], b"") + r["ids"]
    assert whole == {i: _packed(vocabulary, t, 1) for i, t in enumerate(texts)}


def test_token_files_round_trip(spark, vocabulary):
    texts = [*ODD, *_prose(4, 60)]
    files = write_token_files(_docs(spark, texts), run_dir(spark, "test_planes"))
    at = 0
    for i, r in enumerate(read_token_files(files).orderBy("start").collect()):
        assert (r["id"], r["start"], bytes(r["ids"])) == (i, at, _packed(vocabulary, texts[i], 0))
        at += r["n_tokens"]
    assert i == len(texts) - 1


def test_best_fit_takes_the_tightest_bin():
    assert best_fit([6, 5, 4, 3, 2], 10, 2) == [0, 1, 0, 1, 1]
    assert best_fit([6, 6, 6], 10, 2) is None


def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = [*ODD[:-1], *_prose(5, 400), *_prose(5, 40)]
    rows = shard_by_bytes(_docs(spark, texts), shards=4).collect()
    size, slots, homes = Counter(), {}, {}
    for r in rows:
        size[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
        homes.setdefault(texts[r["id"]] or "", set()).add(r["shard"])
    assert len(rows) == len(texts) and max(size.values()) < 1.05 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())


def test_archive_round_trip_with_revisits(spark):
    pages = spark.createDataFrame([(i, None if i % 3 else "http://a.test/ b", t) for i, t in enumerate(ODD)], "page_id long, url string, html string")
    index = archive_pages(pages, run_dir(spark, "test_archive"))
    got = {r["id"]: r for r in read_records(index).collect()}
    last = {t or "": i for i, t in enumerate(ODD)}
    for i, text in enumerate(ODD):
        first = last[text or ""]
        assert got[i]["record_type"] == ("response" if i == first else "revisit")
        assert got[i]["refers_to"] == (None if i == first else first)
        assert got[i]["payload_bytes"] == len((text or "").encode()) and got[i]["payload_digest"] == got[first]["payload_digest"]
        assert i != first or bytes(got[i]["payload"]).decode() == (text or "")
    assert read_records(index.where("id = 3 or id = 4")).count() == 2


def test_repeats_equal_brute_force(spark):
    shared = _prose(6, 1)[0]
    texts = [*ODD, *_prose(7, 30, words=3), *(f"{a} {shared} {b}" for a, b in zip(_prose(8, 9), _prose(9, 9)))]
    words = [re.findall("[^\x20\x09-\x0d]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + 7]) for w in words for i in range(len(w) - 6))
    for r in remove_repeats(_docs(spark, texts), size=7).collect():
        own = words[r["id"]]
        gone = {j for i in range(len(own) - 6) if seen[tuple(own[i : i + 7])] > 1 for j in range(i, i + 7)}
        assert (r["n_words"], r["n_removed"]) == (len(own), len(gone))
        assert r["text"] == " ".join(w for j, w in enumerate(own) if j not in gone)


def test_private_data_is_found_and_redacted(spark):
    # All addresses and numbers are made up; the card and account numbers are published test numbers.
    text = "mail a.b@c.de@f.gh, 10.0.0.256 1.2.3.4.5 card 4111 1111 1111 1111 or 4111 1111 1111 1112; +49 (30) 123-4567 DE89 3704 0044 0532 0130 00"
    docs = _docs(spark, [text, None, "", "9" * 100_000, "a.-" * 50_000])
    found = {r["id"]: r for r in find_private_data(docs).collect()}
    spans = [s["found"] for k in ("email", "ip", "card", "phone", "iban") for s in found[0][k]]
    assert spans == ["a.b@c.de", "1.2.3.4", "4111 1111 1111 1111", "+49 (30) 123-4567", "DE89 3704 0044 0532 0130 00"]
    assert all(text[s["start"] : s["end"]] == s["found"] for k in ("email", "card", "iban") for s in found[0][k])
    assert not any(found[i][k] for i in range(1, 5) for k in ("email", "ip", "card", "phone", "iban"))
    clean = [r[0] for r in docs.orderBy("doc_id").select(redact(F.col("text"))).collect()]
    assert not any(s in clean[0] for s in spans) and clean[1:3] == [None, ""]


def test_context_tells_secrets_from_other_long_runs(spark):
    # Invented keys and numbers.
    key = "4f9a0c1b2d3e4455667788990011aabbccddeeff"
    texts = [f'TOKEN = "{key}"!', f"commit {key} is fine", "token of appreciation in characteristicallylong", f"{'x' * 50} token {key}", f"my api-key: {key[:16]}"]
    docs = _docs(spark, texts)
    found = {r["id"]: [s["found"] for s in r["secret"]] for r in find_private_data(docs).collect()}
    assert found == {0: [key], 1: [], 2: [], 3: [key], 4: [key[:16]]}
    clean = [r[0] for r in docs.orderBy("doc_id").select(redact(F.col("text"))).collect()]
    assert clean == [t.replace(found[i][0], "<SECRET>") if found[i] else t for i, t in enumerate(texts)]


def test_reported_spans_equal_plain_patterns(spark, sf001):
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    def digits(match):
        return re.sub("[^0-9]", "", match)

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for r in jobs.private_data(spark, sf001).collect():
        spans = {k: [m.span() for m in re.finditer(p, texts[r["doc_id"]]) if valid(m.group())] for k, (p, valid) in kinds.items()}
        listed = ",".join(f"{k}:{a}:{b}" for k, own in spans.items() for a, b in own)
        assert [r[f"n_{k}"] for k in kinds] == [len(own) for own in spans.values()]
        assert r["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert r["spans"].startswith(listed) and len(r["scores"]) == len(r["spans"].split(",")) * bool(r["spans"])


def test_leaks_equal_brute_force(spark):
    items = [*_prose(10, 8), "too short", None, ""]
    texts = [*ODD, *_prose(11, 20), "too short", *(f"{a} {i[: len(i) * 9 // 10]} {a}" for a, i in zip(_prose(12, 8), items))]

    def sets(text):
        w = (text or "").split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    expected = {
        (i, j) for i, t in enumerate(texts) for j, q in enumerate(items)
        if sets(q) and len(sets(q) & sets(t)) >= 0.8 * len(sets(q))
    }
    assert len(expected) > 5
    assert {(r["id"], r["item_id"]) for r in find_leaks(_docs(spark, texts), bench).collect()} == expected


def test_every_size_of_item_is_found_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(leaks, "BLOCK_BYTES", 2048)
    rng = random.Random(31)
    # Made-up items of 1 to 3000 words; each lies whole in one document and with a gap of a third in another.
    items = [" ".join(f"w{rng.randrange(5000)}" for _ in range(n)) for n in (1, 3, 5, 6, 9, 17, 40, 90, 200, 700, 3000) for _ in range(40)]
    texts = [f"before it {q.upper()} after it" for q in items] + [q[: len(q) // 3] + " gap " + q[len(q) * 2 // 3 :] for q in items]

    def sets(text):
        w = text.lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))}

    held = {}
    for i, q in enumerate(items):
        for s in sets(q):
            held.setdefault(s, []).append(i)
    sizes = [len(sets(q)) for q in items]
    expected = set()
    for d, t in enumerate(texts):
        found = Counter(i for s in sets(t) for i in held.get(s, ()))
        expected |= {(d, i, sizes[i], n) for i, n in found.items() if n >= 0.8 * sizes[i]}
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string").repartition(5)
    assert len(expected) > 300
    assert set(map(tuple, find_leaks(_docs(spark, texts), bench).collect())) == expected


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(13)
    base = _prose(14, 40)
    copies = [" ".join(w if rng.random() > 0.03 else "new" for w in t.split()) for t in base for _ in range(3)]
    texts = [*ODD, *base, *copies, *base[:5]]

    def sets(text):
        w = re.findall("[^\x20\x09-\x0d]+", text or "")
        return {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set()

    own, root = [sets(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if own[i] and 100 * len(own[i] & own[j]) >= 85 * len(own[i] | own[j]):
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    got = link_near_duplicates(_docs(spark, texts), size=3, similarity=0.85).collect()
    assert {r["id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(own[i]), root[i]) for i in range(len(texts))}


def test_pairs_at_the_limit_share_enough_crowded_regions():
    # Pairs of sets with a similarity of 0.8: 80 common hashes and 10 of each one's own.
    pairs, missed = 40_000, 0
    rng = np.random.default_rng(17)
    for _ in range(0, pairs, 4000):
        drawn = rng.integers(0, 1 << 64, size=(4000, 100), dtype=np.uint64)
        sets = np.stack([drawn[:, :90], np.delete(drawn, range(80, 90), axis=1)], axis=1)
        _, found = signatures(np.repeat(np.arange(8000), 90), sets.ravel())
        keys = region_keys(found, DEPTH)
        missed += int(((keys[::2] == keys[1::2]).sum(axis=1) < MEETINGS).sum())
    assert missed <= 4  # one in 10,000


def test_blocks_link_over_several_steps():
    sets = [np.arange(i, i + 100, dtype=np.uint64) for i in (0, 5, 10, 15, 500)]
    assert linked_to(sets, 0.9).tolist() == [0, 0, 0, 0, 4]


def test_languages_on_held_out_texts(spark):
    words = {"aa": "the and of with this", "bb": "der und mit nicht eine"}  # two made-up languages
    rng = random.Random(15)
    rows = [(i, " ".join(rng.choices(words[x].split(), k=12)), x) for i, x in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !?", None)], "doc_id long, text string, lang string")
    model = fit_languages(docs.where("doc_id % 2 = 0 or doc_id < 60"))
    found = docs.select("doc_id", "lang", predict_language(spark, model, F.col("text")).alias("p")).collect()
    assert all(r["p"]["lang"] == (r["lang"] if r["doc_id"] < 900 else "und") and 0 <= r["p"]["score"] <= 1 for r in found)


def test_nearest_vectors_reach_the_recall(spark):
    rng = np.random.default_rng(16)
    own = np.vstack([rng.normal(size=(1500, 16)), np.tile(rng.normal(size=16), (60, 1))]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(own)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16)]
    df = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")
    got = {}
    for r in nearest_vectors(df, df.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["id"])
    hits, exact = 0, own.astype(np.float64)
    for q in range(0, len(own), 20):
        score = exact @ exact[q]
        score[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(len(own)), -score))[:10].tolist()) & set(got[q]))
    assert set(got) == set(range(0, len(own), 20)) and hits >= 0.9 * 10 * len(got)


def test_rows_without_an_id_are_kept(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(None, text), (None, None), (3, text), (4, "")], "doc_id long, text string")
    pages = docs.select(F.col("doc_id").alias("page_id"), F.lit(None).cast("string").alias("url"), F.col("text").alias("html"))
    for result in (
        pack_documents(docs), shard_by_bytes(docs), remove_repeats(docs), find_private_data(docs), link_near_duplicates(docs),
        read_token_files(write_token_files(docs, run_dir(spark, "test_no_id"))),
        read_records(archive_pages(pages, run_dir(spark, "test_no_id"))),
    ):
        assert Counter(r["id"] for r in result.select("id").collect()) == Counter([None, None, 3, 4])
    items = spark.createDataFrame([(1, text), (None, text)], "item_id long, text string")
    assert Counter(r["id"] for r in find_leaks(docs, items).collect()) == Counter([None, 3])


def test_empty_tables_give_no_rows(spark):
    docs = _docs(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for result in (
        pack_documents(docs), shard_by_bytes(docs), remove_repeats(docs), find_private_data(docs), link_near_duplicates(docs),
        find_leaks(docs, items), read_token_files(write_token_files(docs, run_dir(spark, "test_none"))),
        nearest_vectors(vectors, vectors), read_records(archive_pages(pages, run_dir(spark, "test_none"))),
    ):
        assert result.count() == 0
    assert fit_languages(docs.withColumn("lang", F.lit("aa"))).languages == []
