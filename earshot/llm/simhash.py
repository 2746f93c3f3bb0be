"""Near-duplicate texts by SimHash fingerprints and generalised pigeonhole search.

A text's fingerprint has bit i set when more than half of its word shingles have bit i set in their
hash. Texts whose fingerprints differ in a few bits are linked. Linked fingerprints are found without
comparing all pairs: the 64 bits are split into parts, and two fingerprints within ``max_bits`` must
be within a part's own, smaller threshold in at least one part. Bits that tend to agree share a part,
so that the other parts tell texts apart, and the thresholds are the cheapest by estimated candidates
(Qin et al., "GPH: Similarity Search in Hamming Space").
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.components import connected
from earshot.llm.tables import in_small_batches, read, stored

BITS = 64
#: Fingerprints that share a part's value are compared pairwise up to this many; see ``_star_links``.
CROWD = 128
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Fingerprint of one text as a signed 64-bit number; 0 without any word."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = [b" ".join(words)] if len(words) < shingle else map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    n, ones = max(1, len(words) - shingle + 1), np.zeros(BITS, np.int64)
    hashes = (xxhash.xxh64_intdigest(p, 42) for p in parts)
    for done in range(0, n, _BLOCK):
        h = np.fromiter(itertools.islice(hashes, _BLOCK), np.uint64, min(_BLOCK, n - done))
        ones += np.unpackbits(h.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """Fingerprint of each text of a column (bigint)."""

    @F.arrow_udf("long")
    def each(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_py(), shingle) for t in texts), pa.int64())

    return each(text)


@dataclass(frozen=True)
class Part:
    """Some bit positions, and in how many of them two fingerprints may differ here."""

    bits: tuple[int, ...]
    threshold: int


def _agreement(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each pair of bits how often both are set."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            bits = np.unpackbits(np.asarray(batch.column(0)).view(np.uint8), bitorder="little").reshape(-1, BITS).astype(np.float32)
            both += bits.T @ bits
            n += len(bits)
        yield pa.RecordBatch.from_arrays([pa.array(range(BITS * BITS + 1), pa.int32()), pa.array([*both.ravel(), n], pa.float64())], ["cell", "n"])

    rows = prints.select("print").mapInArrow(sums, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    cells = np.zeros(BITS * BITS + 1)
    for r in rows:
        cells[r.cell] = r.n
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def _within(bits: list[int], differ: np.ndarray, threshold: int) -> float:
    """Chance that two fingerprints differ in at most ``threshold`` of some bits."""
    chance = np.eye(1, threshold + 1)[0]
    for b in bits:
        chance = chance * (1 - differ[b]) + np.concatenate([[0], chance[:-1]]) * differ[b]
    return float(chance.sum())


def plan_parts(n: int, both: np.ndarray, max_bits: int) -> list[Part]:
    """Split the bits and set each part's threshold so that the estimated candidates are fewest.

    Thresholds of m parts that add up to ``max_bits - m + 1`` miss no pair; a part at -1 is unused.
    """
    ones = np.diag(both) / max(n, 1)
    differ = np.clip(2 * ones * (1 - ones), 1e-6, 0.5)
    spread = np.sqrt(np.clip(ones * (1 - ones), 1e-9, None))
    alike = np.abs((both / max(n, 1) - np.outer(ones, ones)) / np.outer(spread, spread))
    best: tuple[float, list[Part]] = (math.inf, [])
    for m in range(1, max_bits + 2):
        free, groups = set(range(BITS)), []
        for i in range(m):  # each part gathers the bits that go with those it has
            group = [max(free, key=lambda b: (alike[b, list(free)].sum(), b))]
            free.discard(group[0])
            while free and len(group) < -(-(len(free) + len(group)) // (m - i)):
                group.append(max(free, key=lambda b: (alike[b, group].sum(), b)))
                free.discard(group[-1])
            groups.append(sorted(group))
        # Cheapest thresholds for the first parts, by what they use up of the sum.
        chosen: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for group in groups:
            step: dict[int, tuple[float, list[int]]] = {}
            for used, (cost, ts) in chosen.items():
                for t in range(-1, max_bits - used + 1):
                    probes = sum(math.comb(len(group), j) for j in range(t + 1))
                    c = cost + (probes + n * _within(group, differ, t) if t >= 0 else 0)
                    if used + t + 1 not in step or c < step[used + t + 1][0]:
                        step[used + t + 1] = (c, [*ts, t])
            chosen = step
        cost, thresholds = chosen[max_bits + 1]
        if cost < best[0]:
            best = (cost, [Part(tuple(g), t) for g, t in zip(groups, thresholds) if t >= 0])
    return best[1]


def _long(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def _flips(bits: tuple[int, ...], most: int) -> Column:
    """Every way to change at most ``most`` of some bits, as numbers to combine by exclusive or."""
    return F.array(*(F.lit(_long(sum(1 << b for b in c))) for k in range(most + 1) for c in itertools.combinations(bits, k)))


def _star_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links that join the same fingerprints as all pairs within ``max_bits`` would, in linear work.

    For an even limit, two fingerprints are within it exactly when some value lies within half of it
    of both; all fingerprints around one value are within the limit of each other, so each is linked
    to the smallest of them alone. An odd limit needs one more exact comparison and is not offered.
    """
    around = prints.select("print", F.explode(F.transform(_flips(tuple(range(BITS)), max_bits // 2), lambda f: f.bitwiseXOR(F.col("print")))).alias("near"))
    least = around.groupBy("near").agg(F.min("print").alias("least"), F.max("print").alias("most"))
    return around.join(least.where("least != most"), "near").where("print != least").select("print", "least").distinct()


def linked_prints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links between distinct fingerprints (column ``print``) with the components of all close pairs."""
    parts = plan_parts(*_agreement(prints), max_bits)
    mask = [F.lit(_long(sum(1 << b for b in p.bits))) for p in parts]
    own = prints.select("print", F.explode(F.array(*(F.struct(F.lit(i).alias("part"), F.col("print").bitwiseAND(m).alias("value")) for i, m in enumerate(mask)))).alias("at")).select("print", "at.*")
    if any(p.threshold for p in parts):
        tries = prints.select("print", F.explode(F.flatten(F.array(*(
            F.transform(_flips(p.bits, p.threshold), lambda f, m=m, i=i: F.struct(F.lit(i).alias("part"), f.bitwiseXOR(F.col("print")).bitwiseAND(m).alias("value")))
            for i, (p, m) in enumerate(zip(parts, mask)))))).alias("at")).select("print", "at.*")
    else:
        tries = own
    sizes = own.groupBy("part", "value").count()
    few, crowded = sizes.where(F.col("count").between(2 if tries is own else 1, CROWD)), sizes.where(F.col("count") > CROWD)
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= max_bits
    pairs = (tries.join(few.drop("count"), ["part", "value"])
             .join(own.withColumnRenamed("print", "other"), ["part", "value"])
             .where((F.col("print") < F.col("other")) & near).select("print", "other"))
    crowd = tries.join(crowded.drop("count"), ["part", "value"], "left_semi").select("print").distinct()
    return pairs.union(_star_links(crowd, max_bits))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``id_col, fingerprint, component_id`` of every row of ``docs``.

    ``component_id`` is the smallest id that links reach, the row's own included. Null and empty
    texts have fingerprint zero and are linked with each other like any other texts; repeated rows
    come back as often as they occur; rows with a null id share the component of their fingerprint.
    ``max_bits`` is even. An empty table gives an empty result.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    prints = stored(in_small_batches(docs).select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), shingle).alias("print")))
    least = stored(prints.groupBy("print").agg(F.min("id").alias("least")))
    roots = connected(linked_prints(least.select("print"), max_bits))
    placed = least.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    component = placed.join(placed.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("print", "component_id")
    return prints.join(component, "print").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` that stand for their near-duplicate group: those with its smallest id.

    Rows that repeat that id stay once; rows with a null id stay only if no row of their group has an id.
    """
    kept = near_duplicates(docs, id_col, text_col, shingle, max_bits).where(F.col(id_col).eqNullSafe(F.col("component_id"))).select(id_col).distinct()
    return docs.join(kept, docs[id_col].eqNullSafe(kept[id_col]), "left_semi").dropDuplicates([id_col])


def simhash_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most two differing bits."""
    return near_duplicates(read(spark, source_dir, "documents"))
