"""Byte-level BPE encoding and decoding of whole texts.

A vocabulary file lists byte sequences with their ranks, which are also the token ids. Texts are split
by a pattern, and in each piece the adjacent pair whose joined bytes rank lowest is merged until no
pair is in the vocabulary.

Pieces are merged together in one buffer. Its tokens form a linked list, and a queue with one bucket
per rank holds the places of all pairs. A bitmap of filled buckets with two smaller bitmaps above it
finds the lowest rank in three steps, whatever the length of the text, so a piece of a million bytes
costs the same per byte as a short word. Entries whose pair has changed since are skipped when met.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.tables import in_small_batches, read

#: How texts are split before merging: contractions, words, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Encoded pieces that a worker remembers, and the longest piece worth remembering.
REMEMBERED, LONGEST = 240_000, 64
_PIECES_AT_ONCE = 10_000
#: Texts are encoded together up to about this many characters; a longer text goes alone.
_CHARS_AT_ONCE = 1 << 18
_BYTES = [bytes((b,)) for b in range(256)]


class RankQueue:
    """Places by rank, lowest rank first."""

    def __init__(self, ranks: int):
        self.places: dict[int, list[int]] = {}
        self.levels = [[0] * ((ranks >> shift) + 1) for shift in (6, 12, 18)]

    def add(self, rank: int, *places: int) -> None:
        if (own := self.places.get(rank)) is not None:
            own.extend(places)
            return
        self.places[rank] = list(places)
        for level in self.levels:
            seen = level[rank >> 6]
            level[rank >> 6] = seen | 1 << (rank & 63)
            if seen:
                return
            rank >>= 6

    def pop(self) -> tuple[int, list[int]] | None:
        """The lowest rank and its places; None when empty."""
        at = next((i for i, bits in enumerate(self.levels[-1]) if bits), None)
        if at is None:
            return None
        for level in reversed(self.levels):
            bits = level[at]
            at = at << 6 | (bits & -bits).bit_length() - 1
        rank = at
        for level in self.levels:
            level[at >> 6] &= ~(1 << (at & 63))
            if level[at >> 6]:
                break
            at >>= 6
        return rank, self.places.pop(rank)


class BytePairs:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, vocabulary: bytes, pattern: str = PATTERN):
        self.ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in vocabulary.splitlines() if line)}
        self.size = max(self.ranks.values()) + 1
        self.tokens = [b""] * self.size
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.byte_pairs = np.array([[self.ranks.get(a + b, -1) for b in _BYTES] for a in _BYTES])
        self.pieces = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece, as little-endian unsigned 32-bit numbers."""
        ranks, none = self.ranks, -1
        ends = np.cumsum([0, *map(len, pieces)])
        filled = np.unique(ends)
        data = np.frombuffer(b"".join(pieces), np.uint8)
        if not len(data):
            return [b""] * len(pieces)
        first = np.full(len(data), none, np.int64)
        first[:-1] = self.byte_pairs[data[:-1], data[1:]]
        after, before = np.arange(1, len(data) + 1), np.arange(-1, len(data) - 1)
        first[filled[1:] - 1] = after[filled[1:] - 1] = before[filled[:-1]] = none
        queue = RankQueue(self.size)
        order = np.argsort(first, kind="stable")[np.count_nonzero(first == none) :]
        lowest_ranks, begins = np.unique(first[order], return_index=True)
        order, begins = order.tolist(), begins.tolist()
        for rank, i, j in zip(lowest_ranks.tolist(), begins, [*begins[1:], len(order)]):
            queue.add(rank, *order[i:j])
        parts: list[bytes | None] = list(map(_BYTES.__getitem__, data.tolist()))
        pair, after, before = first.tolist(), after.tolist(), before.tolist()
        rank_of, waiting = ranks.get, queue.places
        while (found := queue.pop()) is not None:
            rank, places = found
            places.sort()  # of equal pairs the first goes first
            for n, i in enumerate(places):
                if pair[i] != rank:
                    continue  # stale: one of its tokens has merged otherwise
                j, lowest = after[i], rank
                joined = parts[i] = parts[i] + parts[j]
                parts[j], pair[j] = None, none
                after[i] = k = after[j]
                if k == none:
                    pair[i] = none
                else:
                    before[k] = i
                    pair[i] = new = rank_of(joined + parts[k], none)
                    if new != none:
                        if new in waiting:
                            waiting[new].append(i)
                        else:
                            queue.add(new, i)
                        lowest = min(lowest, new)
                if (left := before[i]) != none:
                    pair[left] = new = rank_of(parts[left] + joined, none)
                    if new != none:
                        if new in waiting:
                            waiting[new].append(left)
                        else:
                            queue.add(new, left)
                        lowest = min(lowest, new)
                if lowest < rank:  # a lower pair has come up: it goes before the rest of these
                    if rest := places[n + 1 :]:
                        queue.add(rank, *rest)
                    break
        tokens = [p for p in parts if p is not None]
        ids = np.fromiter(map(ranks.__getitem__, tokens), "<u4", len(tokens)).tobytes()
        at = (4 * np.searchsorted(np.cumsum([0, *map(len, tokens)]), ends)).tolist()
        return [ids[i:j] for i, j in zip(at, at[1:])]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit numbers."""
        cut = [self.pieces(text) for text in texts]
        new = set().union(*cut).difference(self.known)
        again = new.intersection(self.older)
        self.known.update(zip(again, map(self.older.__getitem__, again)))
        new = list(new.difference(again))
        for i in range(0, len(new), _PIECES_AT_ONCE):
            some = new[i : i + _PIECES_AT_ONCE]
            self.known.update(zip(some, self.merge([p.encode() for p in some])))
        encoded = [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]
        for piece in new:
            if len(piece) > LONGEST:
                del self.known[piece]
        if len(self.known) > REMEMBERED // 2:  # what is in use comes back from there, the rest goes next time
            self.older, self.known = self.known, {}
        return encoded

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _coder(vocabulary: bytes, pattern: str) -> BytePairs:
    return BytePairs(vocabulary, pattern)


def encode(docs: DataFrame, vocabulary: bytes, id_col: str = "doc_id", text_col: str = "text", pattern: str = PATTERN, decode: bool = True) -> DataFrame:
    """``id_col, ids, decoded`` of every row: token ids (little-endian unsigned 32-bit) and, with ``decode``, their bytes.

    Null and empty texts have no tokens; repeated rows are encoded each; ids may be null. The text may
    hold any characters: names of special tokens are ordinary text.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(vocabulary, pattern)
        for batch in batches:
            chars = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            first = 0
            while first < len(batch):
                done = int(chars[first - 1]) if first else 0
                end = max(first + 1, int(np.searchsorted(chars, done + _CHARS_AT_ONCE, "right")))
                some = batch.slice(first, end - first)
                first = end
                ids = coder.encode([t or "" for t in some.column(1).to_pylist()])
                decoded = pa.array(map(coder.decode, ids), pa.binary()) if decode else pa.nulls(len(ids), pa.binary())
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(ids, pa.binary()), decoded], [id_col, "ids", "decoded"])

    rows = in_small_batches(docs).select(F.col(id_col), F.col(text_col).alias("text"))
    return rows.mapInArrow(each, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, ids binary, decoded binary")


def digests(encoded: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Token count and digests of the token ids and of the decoded bytes, to compare encodings by."""
    return encoded.select(id_col, (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def load_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> bytes:
    """A vocabulary file of ``folder``, or else of the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document encoded and decoded again."""
    return digests(encode(read(spark, source_dir, "documents"), load_vocabulary()))
