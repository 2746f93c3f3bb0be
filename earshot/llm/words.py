"""Words of Arrow text columns as numpy arrays.

Words are runs of characters other than space and the control characters tab to carriage return.
All of those are single bytes in UTF-8, so words can be cut and hashed on the bytes of a whole
Arrow batch at once. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Regular expression of a word, for Spark's own string functions.
WORD = r"[^\x20\x09-\x0D]+"
#: Texts are worked on in slices of about this many bytes, to bound memory; a longer text is one slice.
SLICE_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE = np.random.default_rng(20240501).integers(0, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


@dataclass
class Texts:
    """Some consecutive texts of a batch: their rows, joined bytes and where each text begins."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Begin and end of every word in the joined bytes; words of text i: offsets[i] to offsets[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def slices(column: pa.Array, lower: bool = False, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow column in bounded slices of whole texts."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1)
        end = min(end, len(column))
        piece = data[offsets[row] : offsets[end]]
        yield Texts(row, _LOWER[piece] if lower else piece, offsets[row : end + 1] - offsets[row])
        row = end


def cut(texts: Texts) -> Words:
    """The words of each text."""
    inside = ~_SPACE[texts.data]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    # Texts are joined without a separator: a word also begins and ends where its text does.
    filled = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    begins[filled] = inside[filled]
    last = texts.offsets[1:][np.diff(texts.offsets) > 0] - 1
    finishes[last] = inside[last]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, texts.offsets))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _power(kind: str, base: int, n: int) -> np.ndarray:
    have = _powers.get(kind)
    if have is None or len(have) < n:
        size = max(n, SLICE_BYTES + 1)
        have = np.full(size, base, np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if n <= 8 * SLICE_BYTES:  # powers for exceptionally long texts are not kept
            _powers[kind] = have
    return have[:n]


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of 64-bit values; equal spans have equal hashes wherever they are."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power("up", _BASE, len(values)), out=total[1:])
    inverse = _power("down", pow(_BASE, -1, 2**64), len(values) + 1)
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes."""
    return hash_spans(_BYTE[data], starts, ends)
