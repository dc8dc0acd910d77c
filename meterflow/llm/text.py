"""Whole columns of text as flat byte arrays, for work that numpy does over many rows at once.

A word is a run of bytes other than space and the control characters 9 to 13; upper-case
letters A to Z count as lower case. Null text is empty text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

#: Rows are worked on in runs of about this many bytes of text, so memory stays level
#: however long the texts are; one longer text makes a run of its own.
RUN_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def runs(batch: pa.RecordBatch, column: str = "text", limit: int = RUN_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices whose texts hold at most ``limit`` bytes, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def flat(column: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each row starts in them (one more for the end)."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8)[offsets[0] : offsets[-1]] if held else np.zeros(0, np.uint8)
    return (LOWER[data] if lower else data), offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values over their whole range, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        made = []
        for base in (_ODD, _INVERSE):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        if n > 4 * RUN_BYTES:  # a single very long text: not worth keeping
            return made[0], made[1]
        _powers = made[0], made[1]
    return _powers


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the row that it lies in."""
    n = len(data)
    inside = np.zeros(n + 1, dtype=bool)
    inside[:n] = ~WHITE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    bounds = offsets[(offsets > 0) & (offsets < n)]
    first[bounds] |= inside[bounds]
    last = np.zeros(n + 1, dtype=bool)  # one past the end
    last[1:] = inside[:-1] & ~inside[1:]
    last[bounds] |= inside[bounds - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same wherever the word stands."""
    up, down = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingles(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of each row's distinct runs of ``width`` words, and where each row's start.

    A row of fewer words has its whole word sequence as its one shingle, a row without
    words has none."""
    data, offsets = flat(column)
    starts, ends, rows = words(data, offsets)
    hashed = word_hashes(data, starts, ends)
    counts = np.bincount(rows, minlength=len(column))
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    word_at = np.concatenate([[0], np.cumsum(counts)])
    at = np.concatenate([[0], np.cumsum(made)])
    owner = np.repeat(np.arange(len(column)), made)
    begin = np.arange(at[-1]) - at[owner] + word_at[owner]
    n = np.minimum(counts, width)[owner]
    total = n.astype(np.uint64)
    padded = np.concatenate([hashed, np.zeros(width, np.uint64)])
    for k in range(width):
        total = mix(total) + np.where(k < n, padded[begin + k], np.uint64(0)) * np.uint64(2 * k + 1)
    total = mix(total)
    out, kept = [], np.zeros(len(column) + 1, dtype=np.int64)
    for i in range(len(column)):
        own = total[at[i] : at[i + 1]]
        if len(own) > 1:
            own = np.unique(own)
        out.append(own)
        kept[i + 1] = kept[i] + len(own)
    return (np.concatenate(out) if out else np.zeros(0, np.uint64)), kept


def spans(data: np.ndarray, offsets: np.ndarray, outside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of bytes that ``outside`` (true or false for each value) leaves, and its row."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~outside[data]
    bounds = offsets[(offsets > 0) & (offsets < len(data))]
    bounds = np.unique(bounds[inside[bounds] & inside[bounds + 1]])  # one text ends and the next begins inside a run
    edges = np.sort(np.concatenate([np.flatnonzero(inside[1:] != inside[:-1]), bounds, bounds]))
    return edges[::2], edges[1::2], np.searchsorted(offsets, edges[::2], side="right") - 1
