"""Words of Arrow text columns as numpy arrays, shared by the text operators.

A word is a run of bytes that are no separators. It is identified by a 64-bit key,
a polynomial hash of its bytes, so that a batch of texts is cut, counted and looked up
without making a Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256).astype(np.uint64)

#: Bytes that belong to words: all but the ASCII white space \x20 and \x09-\x0D.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes of letters and digits; every byte of a character beyond ASCII counts.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


class Words(NamedTuple):
    """Words of a text array: ``data[start[i]:end[i]]`` is word i, ``first[r]`` the
    number of words before row r (one more entry than rows)."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    first: np.ndarray
    offset: np.ndarray


def prepare(spark: SparkSession) -> None:
    """Keep Arrow batches small, whatever the length of the texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(32 << 20))


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` with at most ``size`` bytes of text, or one row."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total, begin = np.cumsum(lengths, dtype=np.int64), 0
    while begin < len(lengths):
        before = total[begin - 1] if begin else 0
        stop = max(begin + 1, int(np.searchsorted(total, before + size, "right")))
        yield batch.slice(begin, stop - begin)
        begin = stop


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all rows in a row, and where each begins (and the last ends)."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None or not data.size:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    where = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[where[0] : where[-1]], where - where[0]


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


class Hashes:
    """Hashes of any stretch of ``data`` in constant time."""

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        room = 1 << max(16, int(len(data)).bit_length())
        values = _BYTE_VALUES[LOWER] if fold_case else _BYTE_VALUES
        self.sums = np.zeros(len(data) + 1, np.uint64)
        own = values[data]
        own *= _powers(_BASE, room)[: len(data)]
        np.cumsum(own, out=self.sums[1:])
        self.back = _powers(pow(_BASE, -1, 2**64), room)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start])


def runs(data: np.ndarray, offset: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the longest stretches of ``inside`` bytes begin and end, within rows."""
    own = inside[data]
    cuts = np.unique(offset[(offset > 0) & (offset < len(data))])
    begins, ends = own.copy(), own.copy()
    begins[1:] &= ~own[:-1]
    ends[:-1] &= ~own[1:]
    begins[cuts], ends[cuts - 1] = own[cuts], own[cuts - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def words(texts: pa.Array, inside: np.ndarray = NOT_SPACE, fold_case: bool = True) -> Words:
    """Cut every row into words; NULL is an empty text. ``inside`` tells word bytes from
    separators. With ``fold_case``, words that differ in A-Z and a-z only share a key."""
    data, offset = utf8(texts)
    start, end = runs(data, offset, inside)
    key = Hashes(data, fold_case).of(start, end)
    return Words(data, start, end, key, np.searchsorted(start, offset), offset)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key the number of its distinct value, and where each value comes first."""
    import pandas as pd

    codes, values = pd.factorize(keys)
    where = np.empty(len(values), np.int64)
    where[codes[::-1]] = np.arange(len(keys))[::-1]
    return codes, where


def spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the given stretches one after another, and their offsets."""
    length = end - start
    offset = np.concatenate([[0], np.cumsum(length)]).astype(np.int64)
    flat = data[np.repeat(start - offset[:-1], length) + np.arange(offset[-1])]
    return (LOWER[flat] if fold_case else flat), offset


def strings(flat: np.ndarray, offset: np.ndarray) -> pa.Array:
    """An Arrow string array over bytes that are valid UTF-8."""
    return pa.StringArray.from_buffers(len(offset) - 1, pa.py_buffer(offset.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(flat)))


def row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each row's values; 0 for rows without any."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[first[1:]] - total[first[:-1]]


class Memo:
    """Numbers words seen by a Python worker, so that each is worked out once.

    It starts anew once it holds ``limit`` words, which bounds its memory.
    """

    def __init__(self, limit: int = 600_000):
        self.limit, self.at = limit, {}

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, bool]:
        """Numbers of distinct ``keys``, which of them are new, and if it started anew."""
        fresh = not self.at or len(self.at) + len(keys) > self.limit
        if fresh:
            self.at = {}
        at, get = self.at, self.at.get
        rows = np.fromiter((get(k, -1) for k in keys.tolist()), np.int64, len(keys))
        new = np.flatnonzero(rows < 0)
        rows[new] = np.arange(len(at), len(at) + len(new))
        at.update(zip(keys[new].tolist(), rows[new].tolist(), strict=True))
        return rows, new, fresh
