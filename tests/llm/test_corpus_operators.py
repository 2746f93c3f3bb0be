"""Corpus operators against brute-force versions, on small invented rows with odd ones among them."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash

from earshot.llm import byte_pairs, chunk_prints, components, embeddings, language_model, mixing, repeats, sharding, simhash, toxicity, url_filter
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, source string, chunk string, `row` int"  # two names that operators use inside


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _rows():
    pick = random.Random(3)
    words = [f"w{i}" for i in range(60)]
    say = lambda n: " ".join(pick.choice(words) for _ in range(n))
    passage = say(45)
    texts = [say(n) for n in (1, 2, 34, 35, 80, 200)] + [f"{say(20)} {passage}\n{say(9)}", f"{passage} {say(3)}", None, "", " \t\n", "É A\x0bB ß𝒳", say(4000), "x" * 5000]
    texts += [texts[4]] * 3 + [texts[5].replace("w1 ", "w2 ", 1), passage + " " + passage]
    return [(i, t, (None, "b", "a")[i % 3], None, i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _fingerprint(text):
    w = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    w = _words(w)
    parts = [" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    h = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def _groups(prints, most=2):
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= most:
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_simhash(docs, none):
    prints = {i: _fingerprint(t) for i, t, *_ in _rows()}
    root = _groups(prints)
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], root[i]) for i in prints}
    assert sorted(r.doc_id for r in simhash.one_of_each(docs).collect()) == sorted(set(root.values()))
    assert simhash.near_duplicates(none).count() == 0


def test_crowded_fingerprints_keep_their_groups(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWD", 3)
    pick = random.Random(5)
    centre = pick.getrandbits(62)
    prints = {n: centre ^ sum(1 << b for b in pick.sample(range(62), 1 + n % 4)) for n in range(40)}
    root = _groups(prints)
    links = simhash.linked_prints(spark.createDataFrame([(p,) for p in set(prints.values())], "print long"))
    least = {r.node: r.root for r in components.connected(links).collect()}
    assert {frozenset(n for n in prints if least.get(prints[n], prints[n]) == g) for g in {least.get(p, p) for p in prints.values()}} == {
        frozenset(n for n in prints if root[n] == g) for g in set(root.values())}


def test_repeated_passages(docs, none):
    runs = Counter(tuple(w[k : k + 35]) for _, t, *_ in _rows() for w in [_words(t)] for k in range(len(w) - 34))
    got = {r.rest.doc_id: r for r in repeats.without_repeats(docs).collect()}
    for i, text, *_ in _rows():
        w = _words(text)
        gone = {j for k in range(len(w) - 34) if runs[tuple(w[k : k + 35])] > 1 for j in range(k, k + 35)}
        assert (got[i].n_words, got[i].n_removed, got[i].kept) == (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    assert repeats.strip_repeats(docs).columns == docs.columns
    assert repeats.strip_repeats(none).count() == 0


def test_mixing(docs, none):
    got = mixing.mix(docs).select("row.doc_id", "row.source", "size", "source_size", "target", "copies").collect()
    sizes = Counter()
    for _, text, source, *_ in _rows():
        sizes[source] += len(_words(text))
    assert len(got) == len(_rows()) and all(r.source_size == sizes[r.source] and r.copies <= 3 for r in got)
    targets = {r.source: r.target for r in got}
    assert math.isclose(sum(targets.values()), sum(sizes.values()))
    largest = max(r.size for r in got)
    for source, target in targets.items():
        assert target <= 3 * sizes[source] + 1e-6
        assert abs(sum(r.size * r.copies for r in got if r.source == source) - target) <= largest
    assert mixing.mixed(docs).count() == sum(r.copies for r in got)
    assert mixing.mix(none).count() == 0


def test_shards(docs, none):
    got = sharding.shards(docs, 4).collect()
    assert {r.doc_id: r.size for r in got} == {i: len((t or "").encode()) + 16 for i, t, *_ in _rows()}
    for s in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == s)
        assert slots == list(range(len(slots)))
    even = sharding.pack(np.random.default_rng(1).random((4000, 3)), 40)
    assert np.bincount(even, minlength=40).min() > 80
    assert sharding.shards(none).count() == 0


def test_byte_pairs_like_the_reference_library():
    coder = byte_pairs.BytePairs(byte_pairs.load_vocabulary())
    other = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=coder.ranks, special_tokens={})
    pick = random.Random(1)
    texts = ["", "a" * 3000, "ab" * 900 + "!", *("".join(pick.choices("aaab thein  \n\t\x1c\x85\xa0'sé1234€𝒳.,中", k=pick.randint(0, 80))) for _ in range(1500))]
    for text in texts:
        ids = coder.encode([text])[0]
        assert np.frombuffer(ids, "<u4").tolist() == other.encode_ordinary(text)
        assert coder.decode(ids).decode() == text


def test_embeddings(spark):
    make = np.random.default_rng(2)
    centres = make.standard_normal((6, 16))
    rows = [(i, (centres[i % 6] + make.standard_normal(16) * 0.25).tolist(), i % 2) for i in range(120)]
    rows += [(200, None, 1), (201, [0.0] * 16, 1), (202, [math.nan] * 16, 1), (203, [None] * 16, 1), (204, rows[0][1], None), (205, [1.0], 0), (206, [], 0)]
    got = {r.vec_id: r for r in embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows[:120]}
    links = {i: [j for j in unit if j != i and rows[i][2] == rows[j][2] and unit[i] @ unit[j] >= 0.93] for i in unit}
    assert sum(map(len, links.values())) > 0 and len(got) == len(rows)
    root = {i: i for i in unit}
    for _ in unit:
        for i in unit:
            root[i] = min([root[i], *(root[j] for j in links[i])])
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (len(links[i]), root[i], root[i] == i) for i in unit)
    assert all((got[i].n_links, got[i].component_id) == (0, i) for i in range(200, 207))


def test_language_model(docs, none):
    learn = F.col("doc_id") % 3 != 1
    got = {r.doc_id: r for r in language_model.scored(docs, learn).collect()}
    tokens = {i: [*_words(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for i, t, *_ in _rows()}
    seen = Counter(w for i, ws in tokens.items() if i % 3 != 1 for w in ws)
    n, v = sum(seen.values()), len(seen)
    for i, ws in tokens.items():
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), sum(seen[w] > 0 for w in ws), n)
        assert math.isclose(got[i].base_score, sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in ws), rel_tol=1e-9)
        assert got[i].score < 0
    assert language_model.scored(none, learn).count() == 0


def test_language_model_keeps_a_million_contexts_apart(spark):
    """Contexts that were each seen once before one word say the same about it, however many there are."""
    n = (1 << 20) + 100_000
    text = F.concat(F.lit("c"), (F.col("id") % n).cast("string"), F.lit(" x"), (F.col("id") % n % 1000).cast("string"))
    texts = spark.range(0, n, 1, 4).union(spark.range(n, n + 300_000, 1000, 1)).select(F.col("id").alias("doc_id"), text.alias("text"))
    got = language_model.scored(texts, F.col("doc_id") < n).where("not learn").select("score").toPandas().score
    assert len(got) == 300 and np.ptp(got) < 1e-3


def test_language_model_has_one_discount_for_all_ranges(spark, monkeypatch):
    """Contexts seen once before the same word say the same about it, whatever other contexts share their range."""
    monkeypatch.setattr(language_model, "RANGE_BYTES", 100)
    texts = [*(f"once{i} x" for i in range(200)), *(f"twice{i // 2} x" for i in range(200)), *(f"once{i} x" for i in range(200))]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = language_model.scored(frame, F.col("doc_id") < 400).where("not learn").select("score").toPandas().score
    assert len(got) == 200 and np.ptp(got) < 1e-3


def test_language_model_shares_tables_of_all_ranges():
    """Every range of contexts hears the same chance of a word, from the tables that all of them have."""
    word = np.array([5, 9], np.uint64)
    model = language_model.Seating(discount=0.5, words=2, tables=3000, shared=2)
    rows = [(2, 0, 0, [language_model._packed(word), language_model._packed(np.array([300, 0], np.uint32))], [2.0])]
    for at, tables in enumerate(([500, 1000], [700, 500])):
        rows += language_model._by_range(1, at, word, np.array(tables), 1)
    got = language_model._share(0, model)(language_model._seats(rows)).to_pylist()
    told = [language_model._unpacked(r["parts"][0], np.float32) for r in got if r["parts"]]
    assert len(told) == 2 and (told[0] == told[1]).all()
    assert told[0] == pytest.approx([0.5, 0.5], abs=0.02)


def test_fingerprints(docs, none):
    got = {r.doc_id: r for r in chunk_prints.fingerprint_stability(docs).collect()}
    texts = [t or "" for _, t, *_ in reversed(_rows())]
    for n, (i, *_) in enumerate(reversed(_rows())):
        text, after, half = texts[n], texts[(n + 1) % len(texts)], len(texts[n]) // 2
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest())
    assert got[14].fingerprint == got[4].fingerprint and 0.4 < got[12].near_edited < 0.6
    assert chunk_prints.fingerprint_stability(none).count() == 0


def test_url_rules(spark):
    rows = [(1, "http://WWW.example.com/en/1?q#f", "<p>casino win</p>"), (2, "https://a.example.com/en/x", None), (3, "http://b.com", ""), (4, "x", ""), (5, None, ""), (6, "http://c.net/fr/", ""), (7, "http://casinowin.org/fr/", "")]
    got = {r.page_id: tuple(r)[1:] for r in url_filter.judged(spark.createDataFrame(rows, "page_id long, url string, html string")).select("row.page_id", "host", "path", "rule", "verdict").collect()}
    assert got[1] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert got[2] == ("a.example.com", "/en/x", "example.com/en/", "block")
    assert got[3][:3] == ("b.com", "", None) and got[4][:3] == got[5][:3] == ("", "", None)
    assert got[6][2:] == ("net/fr/", "block") and got[7][2] is None
    counts = spark.createDataFrame([("casino", 5), ("win", 9), ("in", 50)], "word string, count long")
    names = spark.createDataFrame([("casinowin",), ("",)], "name string")
    assert {r.name: r.words for r in url_filter.segmented(names, counts).collect()}["casinowin"] == ["casino", "win"]


def test_toxicity_on_held_out_texts(spark, none):
    """Insults made up for the test, in one of their forms for each text."""
    pick = random.Random(4)
    syllables = ["ta", "ri", "mo", "len", "su", "ke", "bar", "nin"]
    say = lambda: ["".join(pick.choices(syllables, k=pick.randint(1, 4))) for _ in range(40)]
    rows = []
    for i in range(600):
        words = say()
        if i % 3 == 0:
            words[pick.randrange(40)] = "grumpf" + pick.choice(["", "el", "ig", "zx"])
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(frame.where("doc_id < 400"), frame.select("doc_id", "toxic"))
    got = frame.where("doc_id >= 400").select("toxic", toxicity.toxicity(model, F.col("text")).alias("score")).collect()
    assert np.mean([(r.score >= 0.7) == (r.toxic == 1) for r in got]) > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("g r u m p f",)], "text string").select(toxicity.toxicity(model, F.col("text"))).collect()
    assert odd[0][0] == odd[1][0] < 0.7
    assert toxicity.fit(none, frame.select("doc_id", "toxic")).probability(np.zeros(1))[0] == pytest.approx(0.5)


def test_toxicity_threshold_ignores_texts_without_insults():
    clean, toxic = np.linspace(-0.9, -0.3, 100), np.array([-0.8, -0.7, *np.linspace(1.5, 2, 18)])
    assert toxicity._step(clean, toxic) == pytest.approx(0.6)
    assert toxicity._step(clean, np.zeros(0)) >= -0.3
