"""A Merkle manifest: one digest that vouches for every row of a dataset.

A row's digest is a leaf. The leaves of each group, in order of their ids, are hashed in runs of
``FANOUT`` until one node is left, the group's subroot; the subroots are hashed likewise into the root.
Whoever knows the root can check any single row with the digests beside its way up, its siblings.

Levels are built by pivoting: conditional aggregates spread the children of a parent over one column for
each slot. Joined as they stand, the columns hash to the parent; without a child's own column they are
its siblings. A hot group is numbered range by range, so no task sees more than its share of it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.ranking import numbered
from earshot.llm.tables import stored

FANOUT = 16
_SLOTS = [f"slot_{k}" for k in range(FANOUT)]
_PATH = "array<struct<left: string, right: string>>"


def row_digest(columns: Sequence[Column]) -> Column:
    """Digest of some values of a row in turn: ``-`` for a null, else its length in UTF-8 bytes, a colon and itself."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with these siblings."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def path_digest(path: Column) -> Column:
    """One digest of all siblings on a path."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Rows with their place ``pos`` in their group, from 0, and the group's row count ``n``."""
    return numbered(rows, "group", [F.col(c) for c in order], "pos", "n").withColumn("pos", F.col("pos") - 1)


def _digest(level: DataFrame) -> Column:
    """A leaf's own digest, or that of a parent's children.

    Parents don't store theirs: the optimizer would remember how it depends on every slot, and try all
    combinations when slots are renamed.
    """
    return F.col("digest") if "digest" in level.columns else F.sha2(F.concat_ws("", *_SLOTS), 256)


def _parents(nodes: DataFrame) -> DataFrame:
    slot = F.col("pos") % FANOUT
    return nodes.groupBy("group", F.expr(f"(n + {FANOUT - 1}) div {FANOUT}").alias("n"), F.expr(f"pos div {FANOUT}").alias("pos")).agg(
        *(F.max(F.when(slot == k, _digest(nodes))).alias(c) for k, c in enumerate(_SLOTS)))


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """The levels above numbered nodes, lowest first; a group goes no higher once it has a single node."""
    levels, most = [nodes], nodes.agg(F.max("n")).first()[0] or 0
    while most > 1:
        levels.append(stored(_parents(levels[-1].where("n > 1"))))
        most = -(-most // FANOUT)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    tops = [level.where("n = 1").select("group", _digest(level).alias("digest")) for level in levels]
    out = tops[0]
    for top in tops[1:]:
        out = out.union(top)
    return out


def _with_paths(levels: list[DataFrame], tops: DataFrame | None = None) -> DataFrame:
    """The lowest level with each node's ``path``: its siblings level by level, then the path of its group in ``tops``, if given.

    Other columns of ``tops`` come along.
    """
    more = [c for c in tops.columns if c not in ("group", "path")] if tops is not None else []
    slot = F.col("pos") % FANOUT
    beside = F.struct(F.concat_ws("", *(F.when(slot > k, F.col(f"of_{c}")) for k, c in enumerate(_SLOTS))).alias("left"),
                      F.concat_ws("", *(F.when(slot < k, F.col(f"of_{c}")) for k, c in enumerate(_SLOTS))).alias("right"))
    above = None
    for level in reversed(levels):
        here = level.where("n = 1")
        here = here.join(tops, "group") if tops is not None else here.withColumn("path", F.array().cast(_PATH))
        if above is not None:
            parents = above.select("group", F.col("pos").alias("parent"), *(F.col(c).alias(f"of_{c}") for c in _SLOTS), F.col("path").alias("upper"), *more)
            below = level.where("n > 1").withColumn("parent", F.expr(f"pos div {FANOUT}")).join(parents, ["group", "parent"])
            here = here.unionByName(below.select(*level.columns, *more, F.concat(F.array(beside), "upper").alias("path")))
        above = here
    return above


def manifest(rows: DataFrame, columns: Sequence[str], id_col: str, group_col: str, received: Mapping[str, str] | None = None) -> DataFrame:
    """``id, group, leaf, received_leaf, subroot, root, path`` of each row.

    ``columns`` are hashed in this order. ``received`` names, for some of them, a column with the value that
    somebody else holds: ``received_leaf`` is the digest of the row with those values, to be compared by
    ``fold(received_leaf, path) == root``. Without it both leaves are equal.

    Rows without a group form one of their own, before all others; groups are ordered by their bytes. Within
    a group, null ids come first and repeated ids are ordered by digest. The lone leaf of a group is its
    subroot, the lone subroot the root. An empty table gives an empty result.
    """
    other = {c: (received or {}).get(c, c) for c in columns}
    # A text that is never null and sorts like the group, nulls first.
    group = F.coalesce(F.concat(F.lit("="), F.col(f"`{group_col}`").cast("string")), F.lit(""))
    leaves = stored(rows.select(F.col(f"`{id_col}`").alias("id"), group.alias("group"), row_digest([F.col(f"`{c}`") for c in columns]).alias("digest"),
                                row_digest([F.col(f"`{c}`") for c in other.values()]).alias("received_leaf")))
    levels = _levels(_numbered(leaves, "id", "digest"))
    subroots = _levels(_numbered(_tops(levels).select(F.lit("").alias("group"), F.col("group").alias("of"), "digest"), "of"))
    root = _tops(subroots).first()
    tops = stored(_with_paths(subroots).select(F.col("of").alias("group"), F.col("digest").alias("subroot"), "path"))
    return _with_paths(levels, tops).select("id", F.expr("if(group = '', null, substring(group, 2))").alias("group"), F.col("digest").alias("leaf"), "received_leaf", "subroot",
                                            F.lit(root["digest"] if root else None).cast("string").alias("root"), "path")
