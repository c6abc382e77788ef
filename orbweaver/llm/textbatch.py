"""Vectorised word and byte hashing over Arrow batches of texts.

Python stages of this package receive texts as Arrow columns and work on the
raw UTF-8 buffer with numpy, so no Python object is made per word. A word is a
run of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``); a null
text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are handled in slices of about this many bytes, so that working arrays stay small.
SLICE_BYTES = 512 << 10

_SEED = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODES = _SEED.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP_CODES = _SEED.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The concatenated bytes of a string or binary column, and ``len + 1`` offsets into them."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    _, offsets, data = column.buffers()
    kind = np.dtype(np.int64 if wide else np.int32)
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, kind, len(column) + 1, column.offset * kind.itemsize).astype(np.int64)
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[at[0]:at[-1]], at - at[0]


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column into row ranges of about ``size`` bytes: ``(first row, end row, bytes, offsets)``.

    A text is never cut; one longer than ``size`` gets a slice of its own.
    """
    data, offsets = text_buffer(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.cumprod(np.full(n, _BASE, np.uint64))
    down = np.cumprod(np.full(n, _BASE_INVERSE, np.uint64))
    return up, down


@dataclass
class Words:
    """The words of a slice of texts, in order."""

    start: np.ndarray   # first byte of each word
    end: np.ndarray     # byte after each word
    first: np.ndarray   # per text, plus one: index of its first word
    code: np.ndarray    # 64-bit hash of each word

    @property
    def text(self) -> np.ndarray:
        """The text (row of the slice) that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; words end where their text ends."""
    inside = np.empty(len(data) + 1, dtype=bool)
    np.logical_not(IS_SPACE[data], out=inside[:-1])
    inside[-1] = False
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    at = offsets[:-1][offsets[:-1] < len(data)]
    begins[at] = inside[at]
    start = np.flatnonzero(begins)
    ends = inside[:-1] & (~inside[1:] | begins[1:])
    return start, np.flatnonzero(ends) + 1


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of non-empty, ordered, non-overlapping byte ranges."""
    if not len(start):
        return np.zeros(0, np.uint64)
    up, down = _powers(1 << max(16, int(len(data)).bit_length()))
    terms = _BYTE_CODES[data]
    terms *= up[:len(data)]
    edges = np.empty(2 * len(start), np.int64)
    edges[0::2], edges[1::2] = start, end
    sums = np.add.reduceat(terms, edges[:-1] if edges[-1] == len(data) else edges)[0::2]
    return mix(sums * down[start])


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Find and hash every word of the texts in ``data``."""
    start, end = word_bounds(data, offsets)
    return Words(start, end, np.searchsorted(start, offsets), hash_spans(data, start, end))


def sums_between(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sum of ``values`` in each range between neighbouring ``edges``."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return np.diff(total[edges])


def repeats(codes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which codes occur twice or more within their owner, and which follow an equal earlier one."""
    keys = codes ^ mix(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later = np.zeros(len(keys), dtype=bool)
    later[order[1:][same]] = True
    shared = later.copy()
    shared[order[:-1][same]] = True
    return shared, later


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``n``-word windows, and the index of each window's first word.

    Windows never cross texts; a text with fewer than ``n`` words has none.
    """
    total = len(words.code)
    if total < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    codes = words.code[:total - n + 1] * _STEP_CODES[0]
    for k in range(1, n):
        codes += words.code[k:total - n + 1 + k] * _STEP_CODES[k]
    inside = np.ones(total - n + 1, dtype=bool)
    for k in range(1, n):
        cut = words.first[1:-1] - k
        inside[cut[(cut >= 0) & (cut < len(inside))]] = False
    at = np.flatnonzero(inside)
    return mix(codes[at]), at
