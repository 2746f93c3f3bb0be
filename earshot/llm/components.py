"""Connected components of a link table, as repeated joins and aggregates.

Each pass alternates the two star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond": every node first hands its larger neighbours to the smallest node it knows, then its smaller
ones. Trees become flat stars after a number of passes that grows with the logarithm of their depth,
and the number of links never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.tables import stored


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Links arrive with a > b."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches.

    ``links`` has two columns of one orderable type, in any direction and with repeats; null ends and
    links of a node to itself count for nothing. Returns ``node, root`` for each node that has a
    link; a node without links is absent and is its own component.
    """
    a, b = (F.col(c) for c in links.columns)
    links = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                   .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    before, now = None, _state(links)
    while now != before:
        links = stored(_small_star(_large_star(links)))
        before, now = now, _state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
