"""The Merkle manifest against one built by hand, and what it says about altered rows. All rows are made up."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from earshot.llm import merkle


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*values):
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(nodes):
    """The last node, and each first node's siblings as (left, right) from below."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = nodes[i // 16 * 16 : i // 16 * 16 + 16]
            path.append(("".join(run[: i % 16]), "".join(run[i % 16 + 1 :])))
        nodes, at = [_hash(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)], [i // 16 for i in at]
    return nodes[0], paths


# Groups of one, sixteen, seventeen and 300 rows; a name that the operator uses itself, and one with a dot.
ROWS = [(n, source, f"Text {n} É" if n % 7 else None, n) for source, ids in ((None, [5]), ("b", range(100, 116)), ("", range(200, 217)), ("é", range(1000, 1300))) for n in ids]
SCHEMA = "id long, `so.urce` string, text string, pos int"


def test_every_proof_and_the_root(spark):
    got = merkle.manifest(spark.createDataFrame(ROWS, SCHEMA).repartition(3), ["id", "text"], "id", "so.urce").collect()
    groups = {}
    for n, source, text, _ in ROWS:
        groups.setdefault(source, []).append((n, _leaf(n, text)))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [_tree([leaf for _, leaf in groups[s]]) for s in order]
    root, upper = _tree([top for top, _ in trees])
    want = {(n, s, leaf, top, root, tuple(path + above)) for s, (top, paths), above in zip(order, trees, upper) for (n, leaf), path in zip(groups[s], paths)}
    assert {(r.id, r.group, r.leaf, r.subroot, r.root, tuple(map(tuple, r.path))) for r in got} == want
    assert all(r.received_leaf == r.leaf for r in got)


def test_altered_rows_miss_the_root(spark):
    rows = spark.createDataFrame(ROWS, SCHEMA).withColumn("copy", F.when(F.col("id") % 10 == 0, F.lower("text")).otherwise(F.col("text")))
    got = merkle.manifest(rows, ["id", "text"], "id", "so.urce", {"text": "copy"}).select("id", (merkle.fold(F.col("received_leaf"), F.col("path")) == F.col("root")).alias("right")).collect()
    assert {r.id for r in got if not r.right} == {n for n, _, text, _ in ROWS if n % 10 == 0 and text}


def test_repeated_rows_null_ids_one_row_and_none(spark):
    rows = spark.createDataFrame([(None, "a", "x", 0), (None, "a", "y", 0), (1, "a", "x", 0), (1, "a", "x", 0)], SCHEMA)
    got = merkle.manifest(rows, ["id", "text"], "id", "so.urce")
    assert got.where(merkle.fold(F.col("leaf"), F.col("path")) == F.col("root")).count() == 4
    one = merkle.manifest(rows.limit(1), ["text"], "id", "so.urce").first()
    assert one.leaf == one.subroot == one.root and one.path == []
    assert merkle.manifest(rows.limit(0), ["text"], "id", "so.urce").count() == 0
