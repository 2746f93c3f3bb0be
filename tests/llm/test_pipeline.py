"""Every stage of the corpus pipeline takes effect on what the one before kept. All texts and insults are made up."""

from __future__ import annotations

import random

import corpus_pipeline
import numpy as np
from earshot.llm import byte_pairs


def _documents():
    pick = random.Random(14)
    syllables = ["ta", "ri", "mo", "len", "su", "ke", "bar", "nin", "dor", "fal"]
    say = lambda n: ["".join(pick.choices(syllables, k=pick.randint(1, 4))) for _ in range(n)]
    passage = say(45)
    rows = []
    for i in range(600):
        words = say(60)
        if i % 3 == 0:
            words[pick.randrange(60)] = "grumpf" + pick.choice(["", "el", "ig", "zx"])
        elif i % 50 == 1:
            words[10:10] = passage
        rows.append([i, " ".join(words), "de", ("big", "small", None)[min(i % 5, 2)], 0])
    rows += [[1000 + i, rows[i][1], "de", "big", 0] for i in (4, 5, 7)]  # exact copies of clean documents
    return [(i, text, lang, source, len(text)) for i, text, lang, source, _ in rows], " ".join(passage)


def test_stages(spark, tmp_path):
    rows, passage = _documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int("grumpf" in text)) for i, text, *_ in rows if i < 400], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    texts = {i: text for i, text, *_ in rows}
    kept = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        docs = stage(spark, docs, str(tmp_path))
        docs.write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        kept.append(docs)
    clean, single, cut, mixed, encoded = kept
    assert all(k.columns == ["doc_id", "text", "lang", "source", "n_chars"] for k in kept[:4])

    left = {r.doc_id for r in clean.collect()}
    toxic = {i for i, text in texts.items() if "grumpf" in text}
    assert len(left & toxic) <= 0.05 * len(toxic) and len(left - toxic) >= 0.95 * (len(texts) - len(toxic))
    once = {r.doc_id for r in single.collect()}
    assert once == {i for i in left if i < 1000 or i - 1000 not in left}
    for r in cut.collect():
        assert passage not in r.text and r.n_chars == len(r.text)
        assert r.text == " ".join(texts[r.doc_id].replace(passage, " ").split())
    after = {r.doc_id: r.text for r in cut.collect()}
    taken = [(r.doc_id, r.text) for r in mixed.collect()]
    assert taken and all(after[i] == text for i, text in taken) and len(taken) <= 3 * len(after)
    coder = byte_pairs.BytePairs(byte_pairs.load_vocabulary())
    got = [(r.doc_id, coder.decode(r.ids).decode()) for r in encoded.collect()]
    assert sorted(got) == sorted(taken)
    assert all(r.n_tokens == len(np.frombuffer(r.ids, "<u4")) for r in encoded.collect())


def test_run_gives_the_last_stage(spark, tmp_path):
    rows, _ = _documents()
    spark.createDataFrame(rows[:60], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int("grumpf" in text)) for i, text, *_ in rows[:60]], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).columns == ["doc_id", "n_tokens", "ids"]
