"""Vectorised reading of many texts at once: words, their hashes, and word shingles.

A word is a run of bytes other than space and the control characters 9 to 13. Hashes are 64 bits
wide, fixed across processes, and take A-Z as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are read in pieces of about this many bytes, which bounds the size of every array.
PIECE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_WORD_STEP = np.uint64(0xD6E8FEB86659FD93)


def _byte_codes() -> np.ndarray:
    codes = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
    codes[65:91] = codes[97:123]
    return codes


_CODES = _byte_codes()


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA3B195354A39B70D)
    return x ^ (x >> np.uint64(32))


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the n + 1 places where its values begin; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, starts, data = column.buffers()
    starts = np.frombuffer(starts, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def pieces(starts: np.ndarray, size: int = PIECE_BYTES,
           rows: int = 4096) -> Iterator[tuple[int, int]]:
    """Ranges of up to ``rows`` values with about ``size`` bytes, or of one value with more."""
    first = 0
    while first < len(starts) - 1:
        last = int(np.searchsorted(starts, starts[first] + size, "right")) - 1
        last = min(max(last, first + 1), first + rows, len(starts) - 1)
        yield first, last
        first = last


class Powers:
    """Powers of the hash base and of its inverse modulo 2**64, as many as were asked for."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << max(16, (n - 1).bit_length())
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up, self.down


_POWERS = Powers()


def prefix_hashes(data: np.ndarray, codes: np.ndarray = _CODES) -> np.ndarray:
    """n + 1 running sums from which ``span_hashes`` gets the hash of any span."""
    up, _ = _POWERS(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up[:len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The hash of each span of bytes; equal bytes give equal hashes wherever they stand."""
    _, down = _POWERS(len(sums))
    return mixed((sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64))


def word_spans(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word begins and ends, and the n + 1 places where each text's words begin."""
    inner = ~((data == 32) | ((data >= 9) & (data <= 13)))
    begins, ends = inner.copy(), inner.copy()
    begins[1:] &= ~inner[:-1]
    ends[:-1] &= ~inner[1:]
    edge = starts[(starts > 0) & (starts < len(data))]
    begins[edge] = inner[edge]
    ends[edge - 1] = inner[edge - 1]
    begin = np.flatnonzero(begins)
    return begin, np.flatnonzero(ends) + 1, np.searchsorted(begin, starts)


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and the n + 1 places where each text's words begin."""
    begin, end, first = word_spans(data, starts)
    return span_hashes(prefix_hashes(data), begin, end), first


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` words; run i begins at word i."""
    n = max(0, len(words) - width + 1)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = out * _WORD_STEP + words[i:i + n]
    return mixed(out + np.uint64(width))


def shingle_sets(data: np.ndarray, starts: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text.

    A text of fewer words has its whole sequence as its one shingle; one without words has none.
    """
    words, first = word_hashes(data, starts)
    runs = shingle_hashes(words, width)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= width:
            yield np.unique(runs[a:b - width + 1])
        else:
            yield shingle_hashes(words[a:b], b - a) if b > a else runs[:0]
