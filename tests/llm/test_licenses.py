"""License notices against a plain comparison of every block with every notice. All texts are made up."""

from __future__ import annotations

import random
import re

from earshot.llm import licenses

SCHEMA = "doc_id long, text string, words string, `row` int"  # the last two are names that the operator uses itself


def _words(text):
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _texts():
    pick = random.Random(8)
    say = lambda n: " ".join(pick.choice(["the", "of", "and", "software", "license", "copy", "permission", "mit", "Übung", "x1", "public"]) for _ in range(n))
    notices = [text for _, text in licenses.NOTICES]
    torn = [" ".join(w for w in t.split() if pick.random() > 0.1) for t in notices for _ in range(4)]
    texts = [None, "", "...", "MIT License", "mit\nlicense, the Apache license! mit-license", "GNU General Public Licence", "general public license general public license", say(3000)]
    return texts + notices + torn + [f"{say(200)} {t} {say(90)}" for t in torn] + [texts[4]]


def test_phrases_and_notices(spark):
    notices = [(label, set(_words(text))) for label, text in licenses.NOTICES]
    longest = max(len(_words(text)) for _, text in licenses.NOTICES)
    rows = [(i, t, None, 0) for i, t in enumerate(_texts())]
    got = {r.id: r for r in licenses.scan(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    matched = 0
    for i, text, *_ in rows:
        w = _words(text)
        at = {p: [k for k in range(len(w)) if w[k : k + len(p.split())] == p.split()] for p in licenses.PHRASES}
        places = sum(at.values(), [])
        base = {licenses.PHRASES[p] for p in at if at[p]}
        blocks = [set(w[k : k + 2 * longest]) for k in range(0, max(1, len(w)), longest)]
        found = {label: max(len(b & words) / len(words) for b in blocks) for label, words in notices if any(len(b & words) >= 0.9 * len(words) for b in blocks)}
        matched += len(set(found) - base)
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(w), len(places), min(places, default=None), max(places, default=None))
        assert (r.base_labels, r.labels) == (",".join(sorted(base)), ",".join(sorted(base | set(found))))
        assert bool(r.score) == bool(r.labels) and r.score <= 1
    assert matched > 20


def test_rare_words_decide_but_every_match_is_found(spark):
    """Notices that are common in the texts have common opening words; they match all the same."""
    text = licenses.NOTICES[1][1]
    rows = [(i, text if i % 3 else "nothing here", None, 0) for i in range(60)]
    assert licenses.scan(spark.createDataFrame(rows, SCHEMA)).where("labels = 'bsd'").count() == 40


def test_no_rows(spark):
    assert licenses.scan(spark.createDataFrame([], SCHEMA)).count() == 0
