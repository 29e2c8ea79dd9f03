"""Vectorised words, word hashes and shingles over Arrow text columns.

A word is a maximal run of bytes other than space and tab to carriage return.
Every function works on the raw UTF-8 buffer of a record batch, so no Python
object is made per word. Nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32  # A-Z to a-z

#: Batches are worked through in slices of about this many text bytes, which
#: bounds the memory of the per-byte arrays; one longer text is a slice alone.
SLICE_BYTES = 1 << 20

_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def _power(sign: int, n: int) -> np.ndarray:
    """The first n powers, modulo 2**64, of the hash base or of its inverse."""
    if len(_powers[sign]) < n:
        base = _BASE if sign == 1 else pow(_BASE, -1, 2**64)
        steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[sign] = np.multiply.accumulate(steps)
    return _powers[sign][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Slice(NamedTuple):
    """Some consecutive texts: their bytes, and where each one starts and ends in them."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """The texts of a column, in order, in slices of about ``size`` bytes."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        end = min(end, len(column))
        yield Slice(at, data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at])
        at = end


class Words(NamedTuple):
    """Words of a slice: byte range, text number within the slice, and hash."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges; equal bytes have equal hashes wherever they stand."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power(1, len(data)), out=sums[1:])
    return mix((sums[end] - sums[start]) * _power(-1, len(data) + 1)[start])


def words_of(part: Slice, breaks: np.ndarray = IS_SPACE) -> Words:
    """Every word of the slice, A-Z counting as a-z; ``breaks`` marks the bytes between words."""
    data = FOLD[part.data]
    letter = np.zeros(len(data) + 1, bool)
    np.logical_not(breaks[data], out=letter[:-1])
    opens = letter.copy()
    opens[1:] &= ~letter[:-1]
    closes = ~letter
    closes[1:] &= letter[:-1]
    closes[0] = False
    inner = part.bounds[1:-1]
    inner = inner[inner < len(data)]
    joined = inner[letter[inner] & (inner > 0)]  # a text may end and the next begin without a space
    joined = joined[letter[joined - 1]]
    opens[joined] = closes[joined] = True
    start, end = np.flatnonzero(opens), np.flatnonzero(closes)
    return Words(start, end, np.searchsorted(part.bounds, start, "right") - 1,
                 hash_ranges(data, start, end))


def shingles_by_text(part: Slice, size: int) -> list[np.ndarray]:
    """Per text of the slice, its distinct shingle hashes in ascending order.

    A text of fewer words than ``size`` has its whole word sequence as its one
    shingle; a text without words has none.
    """
    words = words_of(part)
    edges = np.searchsorted(words.text, np.arange(len(part.bounds)))
    out = []
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        out.append(np.unique(rolling(words.hash[a:b], min(size, b - a))) if b > a
                   else np.zeros(0, np.uint64))
    return out


def rolling(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive words, in order."""
    n = len(hashes) - size + 1
    total = np.full(max(n, 0), size, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k:k + n]
    return mix(total)


def lists_of(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """An Arrow list column from one array per row."""
    offsets = np.zeros(len(values) + 1, np.int32)
    np.cumsum([len(v) for v in values], out=offsets[1:])
    flat = np.concatenate(values) if values else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, kind))


def sum_by_text(values: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Sums of the values of each text; ``text`` has the text number of each value."""
    return np.bincount(text, weights=values, minlength=texts)
