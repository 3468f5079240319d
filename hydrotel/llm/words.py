"""Words, hashes and character n-grams of many texts at once, as NumPy arrays.

The per-row operators get Arrow batches of texts.  Working on one joined byte
array per few megabytes of text replaces a Python loop over words by a handful
of array operations.  Texts are UTF-8; separators are ASCII, so words split on
bytes are the words split on characters.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, functions as F
from pyspark.sql.pandas.types import from_arrow_type

#: Texts are taken in slices of about this many bytes; a longer text is a slice of its own.
#: The arrays for a slice take up to 50 times as much, and a Python worker keeps most of that memory.
SLICE_BYTES = 1 << 19

_BYTES = np.arange(256)
#: Words end at blanks, tabs and line ends only.
NOT_SPACE = ~np.isin(_BYTES, [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Words hold ASCII letters, digits and everything beyond ASCII.
ALPHANUMERIC = (_BYTES >= 0x80) | np.isin(_BYTES, list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
#: For bytes.translate: lower-cases A-Z and turns everything between words into blanks.
WORD_BYTES = bytes(int(LOWER[b]) if ALPHANUMERIC[b] else 0x20 for b in range(256))


def release_memory() -> None:
    """Gives memory that is no longer used back to the system.

    Python workers live on between tasks, and would keep most of what their largest arrays took.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.pythonapi, "malloc_trim", None)
    if trim:
        trim(ctypes.c_size_t(0))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64-bit result; different inputs stay different."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(_BASE))
_powers = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(size + (size >> 2), base, np.uint64)
        table[0] = 1
        np.cumprod(table, out=table)
        if len(table) <= 4 * SLICE_BYTES:
            _powers[base] = table
    return table[:size]


class RangeHashes:
    """Hashes any byte range of `data` in constant time, from running sums."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, len(data)), out=self.sums[1:])
        self.inverse = _power_table(pow(_BASE, -1, 1 << 64), len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


#: A text's n-grams for training: int32 buckets and each one's float32 share, as bytes.
SHARES = pa.struct([("bucket", pa.binary()), ("share", pa.binary())])


@dataclass
class Words:
    """Words of a slice of texts, in order.

    `first[i]:first[i + 1]` are the words of text i, `begin[i]:end[i]` its bytes in `data`.
    """

    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def doc(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.begin)), np.diff(self.first))


def join_texts(texts: list[bytes | None], lower: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one byte array, a line end on each side of each; where each begins and ends."""
    joined = b"\n" + b"\n\n".join(t or b"" for t in texts) + b"\n"
    data = np.frombuffer(joined, np.uint8)
    sizes = np.fromiter((len(t or b"") for t in texts), np.int64, len(texts))
    end = np.cumsum(sizes + 2) - 1
    return (LOWER[data] if lower else data), end - sizes, end


def split_words(texts: list[bytes | None], is_word: np.ndarray, lower: bool = False) -> Words:
    data, begin, end = join_texts(texts, lower)
    inside = is_word[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    first = np.append(np.searchsorted(starts, begin), len(starts))
    return Words(data, begin, end, starts, ends, first)


def sum_ranges(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Sum of values[begin:end] for each pair; a sum never depends on other ranges."""
    values = np.append(values, np.zeros(1, values.dtype))
    sums = np.add.reduceat(values, np.stack([begin, np.maximum(begin, end)], 1).ravel())[::2]
    return np.where(end > begin, sums, 0)


def gram_hashes(data: np.ndarray, n: int) -> np.ndarray:
    """A 32-bit hash of the n bytes from each position on."""
    total = np.zeros(max(len(data) - n + 1, 0), np.uint32)
    for i in range(n):
        total *= np.uint32(0x01000193)
        total += data[i:len(data) - n + 1 + i]
    total ^= total >> np.uint32(15)
    total *= np.uint32(0x85EBCA6B)
    return total ^ (total >> np.uint32(13))


def slice_ranges(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cuts an array of texts into ranges of rows with about `most_bytes` each; a longer text is alone."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        limit = most_bytes + (int(sizes[at - 1]) if at else 0)
        upto = max(int(np.searchsorted(sizes, limit, "right")), at + 1)
        yield at, upto
        at = upto


def over_slices(batches: Iterator[pa.Array], work: Callable[[list[bytes | None]], pa.Array],
                kind: pa.DataType, most_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Applies `work` to slices of each batch and returns one array of results per batch."""
    for texts in batches:
        parts = [work(texts.slice(a, b - a).to_pylist()) for a, b in slice_ranges(texts, most_bytes)]
        yield pa.concat_arrays(parts) if parts else pa.array([], kind)
        del texts, parts
        release_memory()


def text_function(kind: pa.DataType, prepare: Callable[[], Callable[[list[bytes | None]], pa.Array]],
                  most_bytes: int = SLICE_BYTES) -> Callable[[Column], Column]:
    """A column function of whole texts that runs in Arrow batches.

    `prepare` runs once per task and returns the work for one slice of texts, whose
    result is an array of `kind`.  Slices have about `most_bytes`.
    """

    @F.arrow_udf(from_arrow_type(kind))
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return over_slices(batches, prepare(), kind, most_bytes)

    return lambda text: apply(text.cast("binary"))
