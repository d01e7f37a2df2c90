"""Vectorised word splitting, hashing and window sampling over Arrow text columns.

Tasks receive texts as Arrow batches.  These helpers work on many texts at
once, as one array of UTF-8 bytes, so that per-word Python is needed only
where an operator decides something.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15 | 1
_POWERS = {}


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES, rows: int = 1 << 30) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first, last, data, offsets)`` for runs of texts of about ``limit`` bytes and at most ``rows`` texts.

    A null text reads as an empty one.  ``data`` holds the bytes of rows
    ``first`` to ``last`` (exclusive), ``offsets`` where each row begins and
    ends in it.  A text longer than the limit comes alone and whole.
    """
    column = column.fill_null("") if column.null_count else column
    column = column.cast(pa.large_string())
    if not len(column):
        return
    _, where, what = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(what, np.uint8) if what is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), first + rows, len(column))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def byte_table(outside: bytes) -> np.ndarray:
    """A table that is true for every byte that belongs to a word."""
    table = np.ones(256, bool)
    table[np.frombuffer(outside, np.uint8)] = False
    return table


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words before each text."""
    n = len(data)
    mask = np.zeros(n + 2, bool)
    mask[1:-1] = inside[data]
    begins, ends = mask[1:] & ~mask[:-1], mask[:-1] & ~mask[1:]
    cut = offsets[(offsets > 0) & (offsets < n)]
    begins[cut], ends[cut] = mask[cut + 1], mask[cut]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    return start, end, np.searchsorted(start, offsets)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) < n:
        size = max(n, CHUNK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def running(symbols: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`span_hash` hashes any span of the symbols."""
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * _powers(len(symbols) + 1)[0][: len(symbols)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans; equal spans have equal hashes wherever they stand."""
    return mixed((sums[end] - sums[start]) * _powers(len(sums))[1][start])


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


#: A fixed random 64-bit value for each byte.
BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)


def least_places(values: np.ndarray, width: int) -> np.ndarray:
    """Where the least of each run of ``width`` values is, the first one of equals."""
    least, place, span = values, np.arange(len(values), dtype=np.int32), 1
    while span < width:
        # Two runs of ``span`` values that overlap cover any length up to twice that.
        step = min(span, width - span)
        less = least[step:] < least[:-step]
        least, place = np.where(less, least[step:], least[:-step]), np.where(less, place[step:], place[:-step])
        span += step
    return place


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with ASCII and Western European (U+00C0 to U+00DE) capitals in lower case."""
    out = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * 32
    if len(data):
        out[1:] += ((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)).astype(np.uint8) * 32
    return out
