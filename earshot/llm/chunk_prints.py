"""Document fingerprints from content-defined chunks.

A rolling gear hash of the last 16 bytes decides where a chunk ends, so an insertion moves only the
boundaries near it and the other chunks stay as they are. Boundaries are harder to meet before the
normal chunk size and easier after it, which keeps sizes close together (Xia et al., "FastCDC"). A
text's fingerprint is the set of its chunks' digests and lengths; the likeness of two texts is the
share of the first one's chunk bytes that the second has too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm import words
from earshot.llm.tables import in_small_batches, read

SMALLEST, NORMAL, LARGEST = 16, 64, 256
_GEAR = np.random.default_rng(64).integers(0, 1 << 16, 256, dtype=np.uint16)
_CHUNK = np.dtype([("digest", ">u4"), ("size", ">u2")])
#: Documents are compared with their neighbours in ranges of about this many bytes.
RANGE_BYTES, MAX_RANGES = 4 << 20, 1000


def _gear(data: np.ndarray) -> np.ndarray:
    """Gear hash of the 16 bytes up to each position: the sum of each byte's number shifted by its age."""
    h = _GEAR[data]
    for span in (1, 2, 4, 8):
        older = h.copy()
        older[span:] += h[:-span] << np.uint16(span)
        h = older
    return h


def _boundaries(ends: list[int], hard: list[bool], start: int, stop: int) -> Iterator[int]:
    """Ends of a text's chunks, from the places where a chunk may end."""
    for end, is_hard in zip(ends, hard):
        while end - start > LARGEST:
            start += LARGEST
            yield start
        if end - start >= (SMALLEST if is_hard else NORMAL):
            yield (start := end)
    while stop - start > LARGEST:
        start += LARGEST
        yield start
    if stop > start:
        yield stop


def fingerprints(texts: pa.Array) -> Iterator[np.ndarray]:
    """Distinct chunks of each text, as sorted digests with lengths."""
    for part in words.slices(texts):
        h = _gear(part.data)
        ends = np.flatnonzero(h < 1 << 11)  # one place in 32; of these, one in four is a hard one
        hard = (h[ends] < 1 << 9).tolist()
        own = np.searchsorted(ends, part.offsets + SMALLEST - 1).tolist()  # earlier hashes reach into the text before
        upto = np.searchsorted(ends, part.offsets).tolist()
        ends = (ends + 1).tolist()
        bounds, counts = [], []
        for i, (start, stop) in enumerate(zip(part.offsets[:-1].tolist(), part.offsets[1:].tolist())):
            found = list(_boundaries(ends[own[i] : upto[i + 1]], hard[own[i] : upto[i + 1]], start, stop))
            bounds += found
            counts.append(len(found))
        stops = np.array(bounds, np.int64)
        last = np.cumsum([0, *counts])
        starts = np.concatenate([[0], stops])[:-1].astype(np.int64)
        chunks = np.empty(len(stops), _CHUNK)
        chunks["digest"] = words.hash_bytes(part.data, starts, stops) >> np.uint64(32)
        chunks["size"] = stops - starts
        for a, b in zip(last, last[1:]):
            yield np.unique(chunks[a:b])


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of a's chunk bytes that b has too; two empty texts are alike, an empty one is unlike others."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    return float(a["size"][np.isin(a["digest"], b["digest"])].sum() / a["size"].sum())


def _edit(text: str, following: str) -> str:
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by range; the last rows of a range only follow the others."""
    held: list[tuple] = []
    for batch in batches:
        for first in range(0, len(batch), 1000):
            some = batch.slice(first, 1000)
            held += zip(*(some.column(c).to_pylist() for c in ("range", "follows", "id", "text")))
            yield _compared(held)
            held = held[-1:]


def _compared(rows: list[tuple]) -> pa.RecordBatch:
    pairs = [(a, b) for a, b in zip(rows, rows[1:]) if not a[1] and a[0] == b[0]]
    own = [a[3] for a, _ in pairs]
    edited = [_edit(a[3], b[3]) for a, b in pairs]
    prints, edits, nexts = (list(fingerprints(pa.array(t, pa.string()))) for t in (own, edited, [b[3] for _, b in pairs]))
    return pa.RecordBatch.from_pydict({
        "id": pa.array([a[2] for a, _ in pairs], pa.int64()), "n_chars": pa.array(map(len, own), pa.int64()),
        "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
        "fingerprint": pa.array([p.tobytes().hex() for p in prints], pa.string()), "edited_fingerprint": pa.array([p.tobytes().hex() for p in edits], pa.string()),
        "near_edited": pa.array(map(likeness, prints, edits), pa.float64()), "near_next": pa.array(map(likeness, prints, nexts), pa.float64())})


def fingerprint_stability(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint of each text, of the text with its second half overwritten, and how alike they are.

    The second half is overwritten with the beginning of the next text, by descending id; the first
    text follows the last. Returns ``id_col, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``. Null texts count as empty; null ids come last; rows that share an id are
    ordered by a hash of their text; a single row follows itself.

    Ids are cut into ranges at ids that exist, and the row at each cut is also sent to the range above
    it, as the text that follows there. No text moves more than twice.
    """
    rows = in_small_batches(docs).select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn("place", F.coalesce("id", F.lit(-(1 << 63))))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = min(MAX_RANGES, size // RANGE_BYTES + 1)
    cuts, top = rows.agg(F.percentile_approx("place", [i / n for i in range(n)], 100 * n), F.max("place")).first()
    cuts = sorted({*(cuts or []), top or 0})
    own = F.size(F.filter(F.array(*(F.lit(c) for c in cuts)), lambda c: c < F.col("place")))
    above = F.when(F.col("place") == cuts[-1], F.lit(0)).when(F.col("place").isin(cuts), F.col("range") + 1)
    dealt = rows.withColumn("range", own).withColumn("to", F.explode(F.array_compact(F.array(
        F.struct(F.col("range"), F.lit(False).alias("follows")), F.when(above.isNotNull(), F.struct(above.alias("range"), F.lit(True).alias("follows")))))))
    dealt = dealt.select("to.range", "to.follows", "id", "text", "place", F.xxhash64("text").alias("tie"))
    ordered = dealt.repartition(n // 4 + 1, "range").sortWithinPartitions("range", "follows", F.desc("place"), "tie").drop("place", "tie")
    return ordered.mapInArrow(_compare, "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double").withColumnRenamed("id", id_col)


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how far they survive overwriting half of the text."""
    return fingerprint_stability(read(spark, source_dir, "documents"))
