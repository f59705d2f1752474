"""Vectorised helpers over the UTF-8 bytes of an Arrow text column.

Tasks receive text as Arrow batches. These helpers look at the bytes of many texts at
once, so that splitting and hashing words costs a few array passes instead of a Python
call for each word. Nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are handled in slices of about this many bytes, which bounds the memory of a
#: task to a small multiple of it (or of the longest single text).
SLICE_BYTES = 2 << 20
#: For helpers that need many bytes for each byte of a slice: a worker keeps much of that
#: memory for the jobs that follow.
SHORT_SLICE_BYTES = 512 << 10

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

#: ASCII white space: space, and tab to carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class TextSlice(NamedTuple):
    """Rows ``first`` up to ``last`` of a column: row i has ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of whole texts, without copying the bytes."""
    if len(column) == 0:
        return
    column = column.fill_null("").cast(pa.large_binary())
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextSlice(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


#: A random-looking 64-bit value for each byte value.
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n + 1`` powers of the hash base and of its inverse."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(n, base, np.uint64)]) for base in (_BASE, _INVERSE))


@lru_cache(maxsize=3)
def _usual_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(n)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``data[start:end]`` for many spans, from one running sum."""
    n = len(data)
    # Rounded up to a power of two, so that few different lengths are kept.
    powers, inverses = _powers(n) if n > SLICE_BYTES else _usual_powers(max(SHORT_SLICE_BYTES, 1 << (n - 1).bit_length()))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * powers[:n], out=sums[1:])
    found = (sums[ends] - sums[starts]) * inverses[starts]
    return mix(found + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and row numbers of the white-space-separated words of a slice.

    ``cuts`` names bytes at which a new word starts even without white space before them.
    """
    if len(data) == 0:
        none = np.zeros(0, np.int64)
        return none, none, none
    inside = ~SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True  # a text's first byte never continues the word before it
    if cuts is not None:
        first[cuts] = True
    starts = np.flatnonzero(inside & (first[:-1] | np.r_[True, ~inside[:-1]]))
    ends = np.flatnonzero(inside & (first[1:] | np.r_[~inside[1:], True])) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def word_counts(rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Number of words in each row of a slice."""
    return np.bincount(rows, minlength=n_rows)
