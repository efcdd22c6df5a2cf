"""Vectorised hashing of UTF-8 text in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text handled at once, so that a task's working memory doesn't follow the batch size.
SLICE_BYTES = 1 << 21

# Word separators: space, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


def powers(kind: str, base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    if kind not in _powers or len(_powers[kind]) < n:
        steps = np.full(max(n, SLICE_BYTES + (1 << 18)), base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each text starts (one more entry than texts). Null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about SLICE_BYTES of text each; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, starts = utf8(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(starts, starts[at] + SLICE_BYTES, "right")) - 1
            end = min(max(end, at + 1), batch.num_rows)
            yield batch.slice(at, end - at)
            at = end


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """h[i] covers data[:i]; span_hashes turns two of its entries into the hash of any span."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(VALUES[data] * powers("up", BASE, len(data)), dtype=np.uint64, out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of data[start:end], equal wherever the same bytes stand."""
    down = powers("down", INVERSE, len(prefix))
    return mix((prefix[end] - prefix[start]) * down[start] + (end - start).astype(np.uint64))


def words(
    data: np.ndarray, starts: np.ndarray, lower: bool = False, gap: np.ndarray = IS_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the index of each text's first word (one more entry than texts).

    ``gap`` says for each byte value whether it parts words.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~gap[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[starts] = True
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    begin = np.flatnonzero(inside & (edge | ~before))
    end = np.flatnonzero(before & (edge | ~inside))
    prefix = prefix_hashes(LOWER[data] if lower else data)
    return span_hashes(prefix, begin, end), np.searchsorted(begin, starts)


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words.

    A text with fewer words has its whole sequence as one shingle; a text
    without words has none.
    """
    joined = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        joined[: len(hashes) - k] = mix(joined[: len(hashes) - k] * BASE + hashes[k:])
    out = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= size:
            out.append(np.unique(joined[a : b - size + 1]))
        elif b > a:
            short = np.array([b - a], np.uint64)
            for h in hashes[a:b]:
                short = mix(short * BASE + h)
            out.append(short)
        else:
            out.append(np.zeros(0, np.uint64))
    return out
