"""Word shingles of whole texts as sorted 64-bit hashes, computed with numpy over Arrow buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in runs of about this many bytes, which bounds a task's memory.
RUN_BYTES = 1 << 19

_BASE = 0xD1342543DE82EF95
_STEP = np.uint64(0x9E3779B97F4A7C15)
_RANDOM = np.random.Generator(np.random.PCG64(20240607))
_BYTE_CODES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODES = _BYTE_CODES[_LOWER]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    """_BASE ** 0 .. _BASE ** (n-1) modulo 2**64."""
    out = np.ones(n, np.uint64)
    if n > 1:
        out[1:] = np.uint64(_BASE)
        np.multiply.accumulate(out, out=out)
    return out


def text_runs(texts: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string array into runs of rows: (first row, end row, bytes, row offsets into them).

    Null texts count as empty. A single text longer than run_bytes forms a run by itself.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + run_bytes, "right")) - 1
        end = min(max(end, start + 1), len(texts))
        yield start, end, data[offsets[start]: offsets[end]], offsets[start: end + 1] - offsets[start]
        start = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a run, A-Z lower-cased, and the row each word belongs to.

    Words are maximal runs of bytes other than space, tab, newline, vertical tab, form feed
    and carriage return; they end at row boundaries.
    """
    n = len(data)
    if n == 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    inside = ~_IS_SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | np.r_[True, ~inside[:-1]]))
    ends = np.flatnonzero(inside & (edge[1:] | np.r_[~inside[1:], True])) + 1
    length = ends - starts
    # prefix sums of code * _BASE**position; dividing out the start makes the hash position-free
    powers = _powers(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODES[data] * powers, out=sums[1:])
    top = powers[n - 1 - starts]
    hashes = mix((sums[ends] - sums[starts]) * top * np.uint64(pow(_BASE, 1 - n, 1 << 64)) + length.astype(np.uint64) * _STEP)
    return hashes, np.searchsorted(offsets, starts, "right") - 1


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) for every row of a string array.

    A text with fewer words than a shingle has one shingle, its whole word sequence; a text
    without words has none.
    """
    for first, end, data, offsets in text_runs(texts):
        hashes, rows = word_hashes(data, offsets)
        bounds = np.searchsorted(rows, np.arange(end - first + 1))
        joined = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for k in range(words):
            joined = mix(joined * _STEP + hashes[k: k + len(joined)])
        for i in range(end - first):
            a, b = bounds[i], bounds[i + 1]
            if b - a >= words:
                yield first + i, np.unique(joined[a: b - words + 1])
            elif b > a:
                short = np.array([b - a], np.uint64)
                for h in hashes[a:b]:
                    short = mix(short * _STEP + h)
                yield first + i, short
            else:
                yield first + i, np.empty(0, np.uint64)
