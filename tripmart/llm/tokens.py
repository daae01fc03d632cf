"""Vectorised tokens, rolling hashes and content-defined anchors over blocks of many texts.

A block is the joined bytes of several texts and the offsets at which each
begins. Everything here works on whole blocks, so the cost per text is small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; bounds the memory of a task (about 60 bytes for each byte here).
BLOCK_BYTES = 2 << 20
BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}
_is_space = np.zeros(256, bool)
_is_space[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_of(which: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    if which not in _powers or len(_powers[which][0]) < n:
        size = max(n, BLOCK_BYTES + 4096)
        base = int(BASES[which])
        both = []
        for b in (base, pow(base, -1, 1 << 64)):
            row = np.full(size, b, np.uint64)
            row[0] = 1
            both.append(np.multiply.accumulate(row))
        _powers[which] = both[0], both[1]
    up, down = _powers[which]
    return up[:n], down[:n]


def span_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, which: int = 0) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each pair, independent of where the span lies."""
    up, down = _powers_of(which, len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[:-1], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets behind a string or binary array, without copying."""
    _, offsets, data = column.buffers()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), at


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, offsets from 0) of consecutive rows of about ``limit`` bytes."""
    data, at = buffers(column)
    a = 0
    while a < len(column):
        b = min(len(column), max(a + 1, int(np.searchsorted(at, at[a] + limit, "right")) - 1))
        yield a, b, data[at[a]:at[b]], at[a:b + 1] - at[a]
        a = b


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each text the number of words before it."""
    solid = ~_is_space[data]
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1] | begins[1:-1]
    last[:-1] &= ~solid[1:] | begins[1:-1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of ``x[i:i + width]`` for every full window."""
    have = 1
    while have * 2 <= width:
        x = np.minimum(x[:-have], x[have:])
        have *= 2
    return np.minimum(x[:len(x) - (width - have)], x[width - have:]) if have < width else x


class Runs:
    """Runs of consecutive windows of one text that share their anchor.

    A window is ``window`` consecutive tokens; its anchor is the least hash
    among its spans of ``gram`` tokens. Equal windows have equal anchors at the
    same place, so they lie in runs with equal anchors. ``value`` is the
    anchor, ``row`` the text, ``first`` and ``last`` the first tokens of the
    run's first and last window within the block, and ``again`` tells that the
    run holds its anchor more than once.
    """

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray, window: int, gram: int) -> None:
        n = len(tokens) - window + 1
        empty = np.zeros(0, np.int64)
        self.value, self.row, self.first, self.last, self.again = empty, empty, empty, empty, empty.astype(bool)
        if n <= 0:
            return
        at = np.arange(len(tokens) - gram + 1)
        grams = span_hash(tokens, at, at + gram)
        low = np.uint64((1 << max(1, len(at).bit_length())) - 1)
        where = (sliding_min((grams & ~low) | at.astype(np.uint64), window - gram + 1) & low).astype(np.int64)
        value = grams[where]
        sizes = np.diff(offsets)
        valid = np.zeros(n + 1, np.int32)
        full = sizes >= window
        np.add.at(valid, offsets[:-1][full], 1)
        np.add.at(valid, offsets[1:][full] - window + 1, -1)
        valid = np.cumsum(valid[:n]) > 0
        changed = value[1:] != value[:-1]
        text = np.zeros(n, bool)
        text[offsets[:-1][full]] = True
        first = valid.copy()
        first[1:] &= changed | ~valid[:-1] | text[1:]
        last = valid.copy()
        last[:-1] &= changed | ~valid[1:] | text[1:]
        self.first, self.last = np.flatnonzero(first), np.flatnonzero(last)
        self.value = value[self.first].view(np.int64)
        self.row = np.searchsorted(offsets, self.first, "right") - 1
        self.again = where[self.first] != where[self.last]


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of intervals as maximal runs; touching intervals become one."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.ones(len(starts), bool)
    new[1:] = starts[1:] > reach[:-1]
    at = np.flatnonzero(new)
    return starts[at], reach[np.append(at[1:], len(starts)) - 1]
