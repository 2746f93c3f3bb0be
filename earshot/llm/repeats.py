"""Removal of long word passages that occur more than once in a corpus.

The words of the corpus form a de Bruijn graph: each run of ``window`` words is an edge that leads from
its first ``window - 1`` words to its last. An edge that the corpus walks twice is repeated text, and
neighbouring repeated edges of a document compact into one span of words.

Texts are dealt into chunks of a few megabytes. Each chunk sends its distinct edges, as sorted 64-bit
hashes cut into hash ranges, to one task per range; that task answers with one bit per edge. A join
brings the answers back to the chunk, where the edges' places in the source texts give the spans.
A passage in a third of all documents is sent once per chunk, so no range outgrows the others.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earshot.llm import words
from earshot.llm.tables import in_small_batches, read

CHUNK_BYTES = 4 << 20
RANGE_EDGES = 2_000_000
MAX_RANGES = 1 << 14


def _edges(texts: words.Texts, cut: words.Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``window`` words inside one text."""
    hashes = words.hash_bytes(texts.data, cut.starts, cut.ends)
    firsts = np.arange(len(hashes))
    firsts = firsts[firsts + window <= np.repeat(cut.offsets[1:], np.diff(cut.offsets))]
    return firsts, words.hash_spans(hashes, firsts, firsts + window)


def _chunk_edges(column: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct edge hashes of a chunk, sorted, and how often each occurs in it."""
    found = [_edges(t, words.cut(t), window)[1] for t in words.slices(column)]
    return np.unique(np.concatenate([*found, np.zeros(0, np.uint64)]), return_counts=True)


def _column(table: pa.Table, name: str) -> pa.Array:
    return pa.concat_arrays(table[name].chunks) if table[name].num_chunks else pa.array([], table[name].type)


def _ask(window: int, ranges: int) -> Callable[[pa.Table], pa.Table]:
    limits = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)

    def ask(chunk: pa.Table) -> pa.Table:
        edges, _ = _chunk_edges(_column(chunk, "text"), window)
        parts = np.split(edges, np.searchsorted(edges, limits))
        sent = [i for i, p in enumerate(parts) if len(p)]
        return pa.table({"chunk": pa.array([chunk["chunk"][0].as_py()] * len(sent), pa.int64()), "range": pa.array(sent, pa.int32()),
                         "edges": pa.array([parts[i].tobytes() for i in sent], pa.binary())})

    return ask


def _answer(asked: pa.Table) -> pa.Table:
    """One bit for each edge of each chunk: whether another chunk has it too."""
    lists = [np.frombuffer(e.as_py(), np.uint64) for e in asked["edges"]]
    edges = np.sort(np.concatenate(lists))
    shared = np.unique(edges[1:][edges[1:] == edges[:-1]])
    bits = [np.packbits(np.isin(x, shared, assume_unique=True)).tobytes() for x in lists]
    return pa.table({"chunk": asked["chunk"], "range": asked["range"], "n": pa.array(map(len, lists), pa.int32()), "shared": pa.array(bits, pa.binary())})


def _strip(window: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def strip(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        column = _column(chunk, "text")
        edges, times = _chunk_edges(column, window)
        answers = answers.sort_by("range")
        shared = [np.unpackbits(np.frombuffer(b.as_py(), np.uint8), count=n.as_py()).astype(bool) for n, b in zip(answers["n"], answers["shared"])]
        repeated = edges[np.concatenate([*shared, np.zeros(0, bool)]) | (times > 1)]
        kept, n_words, n_removed = [], [], []
        for texts in words.slices(column):
            cut = words.cut(texts)
            firsts, hashes = _edges(texts, cut, window)
            # Overlapping repeated edges compact into spans: words with more span begins than ends before them.
            step = np.zeros(len(cut.starts) + 1, np.int32)
            hit = firsts[np.isin(hashes, repeated)]
            np.add.at(step, hit, 1)
            np.add.at(step, hit + window, -1)
            gone = np.cumsum(step[:-1]) > 0
            before = np.concatenate([[0], np.cumsum(gone)])
            for i in range(len(texts)):
                a, b = cut.offsets[i], cut.offsets[i + 1]
                n_words.append(int(b - a))
                n_removed.append(int(before[b] - before[a]))
                own = texts.data[texts.offsets[i] : texts.offsets[i + 1]].tobytes().split() if n_removed[-1] < b - a else []
                kept.append(b" ".join(w for w, g in zip(own, gone[a:b].tolist()) if not g) if n_removed[-1] else b" ".join(own))
        return pa.table({"rest": _column(chunk, "rest"), "text": column, "kept": pa.array(kept, pa.binary()).cast(pa.string()),
                         "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())})

    return strip


def without_repeats(docs: DataFrame, text_col: str = "text", window: int = 35) -> DataFrame:
    """The words of every text that are left without its repeated passages.

    A word goes when a run of ``window`` words that covers it starts at more than one place of the
    corpus, every occurrence included. Returns ``rest`` (the columns of ``docs`` other than the text),
    ``text`` (as it was), ``kept`` (remaining words joined by one space), ``n_words`` and
    ``n_removed``. Null texts have no words; repeated rows repeat each other's passages; texts shorter
    than the window lose nothing; an empty table gives an empty result.
    """
    rest = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col), F.lit(0).alias("_"))
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    chunks = size // CHUNK_BYTES + 1
    ranges = min(MAX_RANGES, size // (6 * RANGE_EDGES) + 8)
    dealt = in_small_batches(docs).select(F.pmod(F.xxhash64(text_col, *(c for c, t in docs.dtypes if c != text_col and not t.startswith("map"))), F.lit(chunks)).alias("chunk"), F.col(text_col).alias("text"), rest.alias("rest"))
    answers = (dealt.groupBy("chunk").applyInArrow(_ask(window, ranges), "chunk long, range int, edges binary")
               .groupBy("range").applyInArrow(_answer, "chunk long, range int, n int, shared binary"))
    shape = T.StructType([dealt.schema["rest"], dealt.schema["text"]]).add("kept", "string").add("n_words", "long").add("n_removed", "long")
    return dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(_strip(window), shape)


def strip_repeats(docs: DataFrame, text_col: str = "text", window: int = 35) -> DataFrame:
    """``docs`` without its repeated passages: texts that lose words keep the others, joined by spaces."""
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    return without_repeats(docs, text_col, window).select(*(text.alias(c) if c == text_col else F.col(f"rest.`{c}`").alias(c) for c in docs.columns))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document is passages of 35 words or more that occur elsewhere, and what is left."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    return without_repeats(docs).select("rest.doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
