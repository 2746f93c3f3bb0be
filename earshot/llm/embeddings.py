"""Near-duplicate embeddings by randomly rotated binary codes with an error bound.

Every vector is scaled to length one, turned by one random rotation, and coded by the signs of its
components. The product of one vector's signs with another rotated vector, divided by a correction
factor stored with the code, estimates their cosine without bias, and the estimate's spread is known
from the same factor (Gao and Long, "RaBitQ"). Only pairs whose bound reaches the wanted cosine are
computed exactly, in double precision.

Vectors are compared within their label only. Labels are cut into blocks, each pair of blocks is one
task, and a task returns for each vector its number of links and one link towards the smallest vector
it reaches there: a cluster of any size never leaves a task as pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.components import connected
from earshot.llm.tables import read, stored

BLOCK = 2048
#: Half width of the confidence bound in standard deviations; a miss has a chance of about one in a billion.
SIGMAS = 6.0
_ROWS, _PAIRS = 512, 200_000


def rotation(dims: int, seed: int = 5) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))


class Codes:
    """Signs of rotated unit vectors, with the factor that makes estimates unbiased and their spread."""

    def __init__(self, unit: np.ndarray):
        dims = unit.shape[1]
        self.turned = (unit @ rotation(dims)).astype(np.float32)
        self.signs = np.where(self.turned >= 0, 1, -1).astype(np.int8)
        self.factor = np.abs(self.turned).sum(1) / np.sqrt(dims)
        self.spread = np.sqrt(np.maximum(1 / self.factor**2 - 1, 0) / max(dims - 1, 1))

    def may_reach(self, rows: slice, others: Codes, cosine: float) -> np.ndarray:
        """Pairs of some own rows with all others whose estimate could be at least ``cosine``."""
        estimate = self.signs[rows].astype(np.float32) @ others.turned.T / (np.sqrt(self.signs.shape[1]) * self.factor[rows, None])
        return estimate + SIGMAS * self.spread[rows, None] + 1e-5 >= cosine


def _reached(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest position that each of n positions reaches by links a-b."""
    least = np.arange(n)
    while True:
        low = np.minimum(least[a], least[b])
        new = least.copy()
        np.minimum.at(new, least[a], low)
        np.minimum.at(new, least[b], low)
        new = new[new]
        if (new == least).all():
            return least
        least = new


def _compare(cosine: float) -> Callable[[pa.Table], pa.Table]:
    def compare(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        ids, own = np.asarray(tile["id"]), np.asarray(tile["block"])
        x = np.stack([np.asarray(v.values, np.float64) for v in tile["vector"]])
        x = x / np.abs(x).max(1)[:, None]  # keeps squares of tiny and huge components finite
        x /= np.linalg.norm(x, axis=1)[:, None]
        left = np.flatnonzero(own == own.min())
        right = np.flatnonzero(own == own.max()) if tile["first"][0].as_py() != tile["second"][0].as_py() else left
        if left is not right and own.min() == own.max():  # one of the two blocks is empty
            right = right[:0]
        codes, others = Codes(x[left]), Codes(x[right])
        found = [(np.zeros(0, int),) * 2]
        for i in range(0, len(left), _ROWS):
            a, b = np.nonzero(codes.may_reach(slice(i, i + _ROWS), others, cosine))
            a, b = left[a + i], right[b]
            if left is right:
                a, b = a[a < b], b[a < b]
            for j in range(0, len(a), _PAIRS):
                c, d = a[j : j + _PAIRS], b[j : j + _PAIRS]
                close = np.einsum("nd,nd->n", x[c], x[d]) >= cosine
                found.append((c[close], d[close]))
        a, b = (np.concatenate(side) for side in zip(*found))
        links = np.bincount(np.concatenate([a, b]), minlength=len(ids))
        some = np.flatnonzero(links)
        return pa.table({"id": ids[some], "links": links[some].astype(np.int64), "root": ids[_reached(a, b, len(ids))[some]]})

    return compare


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", cosine: float = 0.93) -> DataFrame:
    """``id_col, n_links, component_id, kept`` of each vector; ids are integers.

    Vectors with equal labels and a cosine of at least ``cosine`` are linked. Vectors that are null,
    empty, zero or have null or non-finite components, and those without a label or an id, link with
    nothing; vectors of different lengths never link. Rows that repeat an id count as one vector.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector")).dropDuplicates(["id"])
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))) & F.exists("vector", lambda v: v != 0)
    usable = rows.where(F.col("label").isNotNull() & F.col("id").isNotNull() & finite).withColumn("dims", F.size("vector"))
    blocks = usable.groupBy("label", "dims").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = usable.join(blocks, ["label", "dims"]).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    tiles = (dealt.select("id", "vector", "label", "dims", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other")).drop("other"))
    found = stored(tiles.groupBy("label", "dims", "first", "second").applyInArrow(_compare(cosine), "id long, links long, root long"))
    roots = connected(found.select("id", "root"))
    return (rows.select("id").join(found.groupBy("id").agg(F.sum("links").alias("n_links")), "id", "left").join(roots.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def embedding_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and groups of all embeddings with the same label and a cosine of at least 0.93."""
    return near_duplicates(read(spark, source_dir, "embeddings"))
