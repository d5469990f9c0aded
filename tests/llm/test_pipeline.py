"""The corpus pipeline on a small made-up corpus: what each stage drops, mends and keeps."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, component_id string"


def _save(spark, folder, texts, items):
    rows = [(i, text, lang, None, len(text or ""), "x", "y") for i, (text, lang) in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_only_clean_documents_are_packed(spark, tmp_path):
    rng = random.Random(1)
    words = {lang: ["".join(rng.choices(letters, k=5)) for _ in range(60)] for lang, letters in (("aa", "abcdef"), ("bb", "mnopqr"))}

    def prose(lang, n=40):
        return " ".join(rng.choices(words[lang], k=n))

    clean = [(prose(lang), lang) for lang in ("aa", "bb") * 20] + [(prose("aa"), None)]
    item = prose("bb", 20)
    # Invented address, benchmark passage and texts without any language.
    private = (prose("aa") + " mail jo@example.org", "aa")
    dropped = [(clean[0][0] + " more", "aa"), (f"{prose('bb')} {item} {prose('bb')}", "bb"), (None, "aa"), ("", None), ("12 34", None)]
    _save(spark, tmp_path, [*clean, private, *dropped], [(1, item), (2, None), (None, "")])

    packed = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()
    assert sorted(r.doc_id for r in packed) == list(range(len(clean) + 1))

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).dtypes == docs.dtypes
    mended = corpus_pipeline.redact_private_data(spark, docs.where(f"doc_id = {len(clean)}"), str(tmp_path)).first()
    assert mended.text == private[0].replace("jo@example.org", "<EMAIL>") and mended.n_chars == len(mended.text)


def test_long_texts_in_no_learnt_language_are_dropped(spark, tmp_path):
    rng = random.Random(2)
    words = {lang: ["".join(rng.choices(letters, k=5)) for _ in range(200)] for lang, letters in (("aa", "abcdefg"), ("bb", "mnopqrs"), ("cc", "bdnoxyz"))}
    # Three made-up languages; nothing is labelled as the third one.
    texts = [(" ".join(rng.choices(words[lang], k=n)), lang) for n in (1, 3, 10, 40, 2000) for lang in ("aa", "bb") * 10]
    unlearnt = [(" ".join(rng.choices(words["cc"], k=n)), None) for n in (200, 2000)]
    _save(spark, tmp_path, [*texts, *((t, None) for t, _ in texts), *unlearnt], [])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = corpus_pipeline.identify_language(spark, docs, str(tmp_path)).select("doc_id").collect()
    assert sorted(r.doc_id for r in kept) == list(range(2 * len(texts)))


def test_an_empty_corpus_gives_no_windows(spark, tmp_path):
    _save(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_repeated_rows_and_rows_without_an_id_stay_once(spark, tmp_path):
    texts = [" ".join(f"{word}{i}" for i in range(30)) for word in "abcd"]
    ids = [(1, 0), (1, 0), (2, 0), (3, 1), (None, 1), (None, 2), (None, 2), (4, 3), (5, None), (6, None)]
    rows = [(i, None if t is None else texts[t], None, None, 0, "x", "y") for i, t in ids]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    assert kept.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    expected = [(1, texts[0]), (3, texts[1]), (None, texts[2]), (4, texts[3]), (5, None), (6, None)]
    assert sorted(map(str, ((r.doc_id, r.text) for r in kept.collect()))) == sorted(map(str, expected))


def test_leaks_go_even_from_rows_without_an_id(spark, tmp_path):
    item = " ".join(f"question{i}" for i in range(20))  # an invented benchmark item
    _save(spark, tmp_path, [], [(1, item)])
    rows = [(i, text, None, None, 0, "x", "y") for i, text in ((None, f"see {item} here"), (None, "fine"), (None, None), (2, item), (3, None))]
    kept = corpus_pipeline.drop_benchmark_leaks(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    assert sorted(map(str, ((r.doc_id, r.text) for r in kept.collect()))) == ["(3, None)", "(None, 'fine')", "(None, None)"]
