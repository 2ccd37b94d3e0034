"""Words of whole texts: JVM expressions, and numpy hashes taken straight from Arrow buffers.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"

#: Bytes of text hashed at once, which bounds a task's temporary arrays; a longer text is hashed alone.
CHUNK_BYTES = 1 << 21

_random = np.random.default_rng(20240229)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES.encode())] = True
#: ASCII characters other than letters and digits, for comparisons that ignore punctuation.
_IS_BREAK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_STEPS = _random.integers(1, 2**62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_array(text: Column) -> Column:
    """The words of ``text`` as an array; empty for a null text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_RUN))


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up = down = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, CHUNK_BYTES)
            steps = np.full((2, size), 1, dtype=np.uint64)
            steps[0, 1:], steps[1, 1:] = _BASE, pow(_BASE, -1, 2**64)
            cls.up, cls.down = np.multiply.accumulate(steps, axis=1)
        return cls.up, cls.down


def sequence_hash(hashes: np.ndarray) -> np.ndarray:
    """One hash, in an array, for up to 64 word hashes in order; never that of a window of ``Words.grams``."""
    return mix(np.array([(hashes * _STEPS[::-1][: len(hashes)]).sum() ^ np.uint64(len(hashes))]))


@dataclass
class Words:
    """Word hashes of consecutive texts: text ``i`` has ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all ``n``-word windows and each text's first one, as in ``first``."""
        return self.picked(range(n))

    def picked(self, places: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """As ``grams``, but of the words at ``places`` of each window alone; gaps don't change a hash."""
        n = places[-1] + 1
        counts = np.maximum(np.diff(self.first) - (n - 1), 0)
        first = np.concatenate(([0], np.cumsum(counts)))
        if not first[-1]:
            return np.empty(0, np.uint64), first
        every = np.zeros(len(self.hashes) - n + 1, np.uint64)
        for step, j in zip(_STEPS, places):
            every += self.hashes[j : j + len(every)] * step
        at = np.repeat(self.first[:-1] - first[:-1], counts) + np.arange(first[-1])
        return mix(every[at]), first


def hash_words(data: np.ndarray, edges: np.ndarray, punctuation: bool = True) -> Words:
    """Hash the words of UTF-8 ``data`` cut into texts at ``edges``; A-Z count as a-z.

    Without ``punctuation``, words end at it as they do at spaces.
    """
    inside = ~(_IS_SPACE if punctuation else _IS_BREAK)[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = edges[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
    up, down = _Powers.upto(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[: len(data)], out=total[1:])
    return Words(mix((total[ends + 1] - total[begins]) * down[begins]), np.searchsorted(begins, edges))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the texts' edges in them; nulls are empty."""
    column = column.fill_null("")
    edges = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[edges[0] : edges[-1]], (edges - edges[0]).astype(np.int64)


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Row slices of bounded text size, each with its bytes and edges."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, edges = text_bytes(batch.column(text))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(edges, edges[start] + CHUNK_BYTES, "right")) - 1)
            yield batch.slice(start, stop - start), data[edges[start] : edges[stop]], edges[start : stop + 1] - edges[start]
            start = stop
