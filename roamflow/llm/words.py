"""Vectorised reading of words and word windows from Arrow text columns.

Words are runs of characters other than the ASCII white space bytes (space, tab, line feed,
vertical tab, form feed, carriage return).  Texts are handled as UTF-8 bytes, in which those
bytes never occur inside a longer character.  All hashes are unsigned 64-bit numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Text bytes that one numpy step works on.  Its arrays take about 60 bytes per text byte.
CHUNK_BYTES = 1 << 19

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of an odd ``base`` modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        steps = np.full(max(count, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers evenly (the SplitMix64 finaliser)."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of ``values[start:end]`` for every pair, from one running sum."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(base, len(values)), out=sums[1:])
    inverse = pow(base, -1, 1 << 64)
    return mix((sums[ends] - sums[starts]) * powers(inverse, len(values) + 1)[starts])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets that bound each; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_chunks(batches: Iterator[pa.RecordBatch], column: str,
                limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``limit`` text bytes each; a longer text stands alone."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


@dataclass
class Words:
    """Words of several texts: byte spans, and ``bounds[i]:bounds[i + 1]`` for text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def read(cls, texts: pa.Array) -> Words:
        data, offsets = text_bytes(texts)
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = ~IS_SPACE[data]
        first = inside[1:-1] & ~inside[:-2]
        last = inside[1:-1] & ~inside[2:]
        edges = np.unique(offsets[1:-1])
        edges = edges[(edges > 0) & (edges < len(data))]
        first[edges] = inside[edges + 1]
        last[edges - 1] = inside[edges]
        starts = np.flatnonzero(first)
        return cls(data, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """A hash of each word's bytes."""
        if not len(self.starts):
            return np.zeros(0, dtype=np.uint64)
        return _span_hashes(self.data.astype(np.uint64) + np.uint64(1), self.starts, self.ends, _BYTE_BASE)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words, indexed by its first word.

    Runs that reach past the end of a text are included; callers mask them by ``window_starts``.
    """
    starts = np.arange(max(0, len(hashes) - size + 1))
    return _span_hashes(hashes, starts, starts + size, _WORD_BASE) if len(starts) else hashes[:0]


def window_starts(bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all whole windows, and the text that each lies in."""
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    texts = np.repeat(np.arange(len(counts)), counts)
    skipped = np.cumsum(counts) - counts
    return np.arange(len(texts)) - skipped[texts] + bounds[:-1][texts], texts
