"""The learnt verdicts on urls that no rule decides, against a plain multinomial model. All pages are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from earshot.llm import url_filter


def _split(name, counts, total):
    """Likeliest words of a name, by trying every way to cut it."""
    best = None
    for cuts in range(2 ** (len(name) - 1)):
        ends = [i + 1 for i in range(len(name) - 1) if cuts >> i & 1] + [len(name)]
        words = [name[a:b] for a, b in zip([0, *ends], ends)]
        if any(w not in counts and len(w) > 1 for w in words):
            continue
        score = sum(max(math.log(counts[w] / total) if w in counts else -math.inf, -math.log(total) - url_filter.UNKNOWN if len(w) == 1 else -math.inf) for w in words)
        if best is None or score > best[0]:
            best = (score, words)
    return best[1]


def test_every_occurrence_of_a_word_counts(spark):
    pick = random.Random(9)
    words = ["win", "tea", "cat", "bet"]
    say = lambda n: "/".join(pick.choice(words) for _ in range(n))
    hosts = ["teacat.org", "winbet.org", "betbet.org", "cat.win", "catcat.net", "betwin.net", "tea.com"]
    rows = [(i, f"https://{pick.choice(hosts)}/{pick.choice(['es', 'en', 'fr'])}/{say(pick.randint(1, 6))}", "<p>win bet tea cat cat org com net es en fr</p>", None) for i in range(250)]
    rules = (url_filter.Rule("allow", "com"), url_filter.Rule("block", "net"))
    got = {r.page_id: r.verdict for r in url_filter.judged(spark.createDataFrame(rows, "page_id long, url string, html string, path string"), rules).select("row.page_id", "verdict").collect()}

    counts = Counter(w for *_, html, _ in rows for w in re.findall("[a-z]+", re.sub("<[^>]*>", " ", html)))
    total = sum(counts.values()) + 1
    bags, kinds = {}, {}
    for i, url, *_ in rows:
        host, path = re.match("https://([^/]*)(.*)", url).groups()
        bags[i] = [("host", w) for name in host.split(".") for w in _split(name, counts, total)] + [("path", w) for w in re.findall("[a-z]+", path)]
        kinds[i] = "allow" if host.endswith("com") else "block" if host.endswith("net") else None
    seen = {kind: Counter(t for i in bags if kinds[i] == kind for t in bags[i]) for kind in ("allow", "block")}
    size = len({t for bag in bags.values() for t in bag})
    urls = Counter(kinds.values())
    for i, bag in bags.items():
        leaning = math.log((urls["block"] + 1) / (urls["allow"] + 1)) + sum(
            math.log((seen["block"][t] + 1) / (seen["block"].total() + size + 1)) - math.log((seen["allow"][t] + 1) / (seen["allow"].total() + size + 1)) for t in bag)
        if abs(leaning) > 1e-9:
            assert got[i] == (kinds[i] or ("block" if leaning > 0 else "allow"))
    assert {got[i] for i in bags if not kinds[i]} == {"allow", "block"}


def test_no_pages(spark):
    assert url_filter.judged(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
