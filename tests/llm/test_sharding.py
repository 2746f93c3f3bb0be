"""Shards of made-up texts: alike in bytes, words and rows, with equal texts together, numbered without gaps."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np

from earshot.llm import sharding

SCHEMA = "doc_id long, text string, shard string"  # the last is a name that the operator uses itself


def _rows():
    pick = random.Random(12)
    say = lambda n: " ".join("word" + str(pick.randint(0, 99)) for _ in range(n))
    texts = [say(pick.randint(1, 60)) for _ in range(3000)]
    texts += [texts[0]] * 30 + [say(900)] * 3 + [None] * 900 + [""] * 100  # empty texts are rows above all
    return [(i, t, None) for i, t in enumerate(texts)]


def test_balance_groups_and_slots(spark):
    rows = _rows()
    got = {r.doc_id: r for r in sharding.shards(spark.createDataFrame(rows, SCHEMA).repartition(4), 8).collect()}
    assert len(got) == len(rows)
    totals, slots, where = np.zeros((8, 3)), defaultdict(list), defaultdict(set)
    for i, text, _ in rows:
        r, data = got[i], (text or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        totals[r.shard] += r.size, len(data.split()), 1
        slots[r.shard].append(r.slot)
        where[text or ""].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(shards) == 1 for text, shards in where.items() if text)
    share = totals / totals.mean(0)
    assert np.abs(share[:, 0] - 1).max() < 0.03 and share.max() < 1.35


def test_few_rows_and_none(spark):
    few = spark.createDataFrame([(1, "a", None), (1, "a", None), (None, None, None)], SCHEMA)
    assert sharding.shards(few, 8).count() == 3
    assert sharding.shards(few.limit(0), 8).count() == 0
