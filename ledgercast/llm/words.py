"""Vectorised word spans and hashes over Arrow text batches.

The text operators look at every word of every document. These helpers treat a
batch of texts as one byte buffer, so finding and hashing its words are a few
numpy passes instead of a Python object per word.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODE = np.random.RandomState(20240229).randint(0, 1 << 62, 256, dtype=np.int64).astype(np.uint64) | np.uint64(1)
_FOLDED_CODE = _BYTE_CODE.copy()
_FOLDED_CODE[ord("A"):ord("Z") + 1] = _BYTE_CODE[ord("a"):ord("z") + 1]

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, length: int) -> np.ndarray:
    """Powers of ``base`` modulo 2**64. Those for a usual chunk are kept between batches; a longer text makes its own."""
    usual = CHUNK_BYTES + (1 << 16)
    known = _powers.get(base)
    if known is None or len(known) < length:
        factors = np.full(max(length, usual), base, dtype=np.uint64)
        factors[0] = 1
        known = np.multiply.accumulate(factors)
        if length <= usual:
            _powers[base] = known
    return known[:length]


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly over all bits."""
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


@dataclass
class TextChunk:
    """Some consecutive rows of a batch with their texts as one byte buffer."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def word_spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word, and where each row's words begin and end (rows + 1 values)."""
        inside = ~_WHITE[self.data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        cuts = self.offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(self.data))]
        first[cuts] = inside[cuts]
        last[cuts - 1] = inside[cuts - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
        """64-bit hashes of byte spans, by default with the letters A to Z in lower case."""
        n = len(self.data)
        sums = np.zeros(n + 1, dtype=np.uint64)
        codes = (_FOLDED_CODE if fold_case else _BYTE_CODE)[self.data]
        codes *= _power_table(_BASE, n)
        np.cumsum(codes, out=sums[1:])
        return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, n + 1)[starts])


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
                chunk_bytes: int = CHUNK_BYTES) -> Iterator[TextChunk]:
    """Cut Arrow batches into chunks of about ``chunk_bytes`` of text; a longer text is a chunk of its own.

    Null texts count as empty.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
        row = 0
        while row < len(texts):
            upto = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk_bytes, side="right")) - 1)
            yield TextChunk(batch.slice(row, upto - row), data[offsets[row]:offsets[upto]],
                            offsets[row:upto + 1] - offsets[row])
            row = upto


def spread(values: np.ndarray, bounds: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs ``values[bounds[i]:bounds[i + 1]]`` for each i in ``which``, one after the other, and their new bounds."""
    lengths = (bounds[1:] - bounds[:-1])[which]
    edges = np.concatenate([[0], np.cumsum(lengths)])
    return values[np.arange(edges[-1]) + np.repeat(bounds[which] - edges[:-1], lengths)], edges
