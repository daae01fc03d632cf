"""Removing byte strings that already occurred earlier in the corpus, by sorting suffixes.

Suffixes are sorted bucket by bucket. Within a bucket, suffixes with equal
first bytes may agree for long; comparing them byte by byte would cost memory
and time. A difference cover of a small modulus holds, for any two positions, a
common small shift that takes both into the cover. The suffixes at cover
positions are ranked beforehand, so one comparison of ranks settles a long tie.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmart.llm.corpus import keyed, original_id
from tripmart.llm.passages import Unit, removed_runs, repeated_spans, with_spans
from tripmart.llm.tokens import blocks

#: Every difference modulo 13 is that of two of these numbers.
MODULUS, COVER = 13, (0, 1, 3, 9)
#: Suffixes sorted at once.
BUCKET_SUFFIXES = 1 << 20

_slot = np.full(MODULUS, -1)
_slot[list(COVER)] = range(len(COVER))
#: Least shift that takes positions with the two remainders into the cover.
_shift = np.array([[min(d for d in range(MODULUS) if (a + d) % MODULUS in COVER and (b + d) % MODULUS in COVER) for b in range(MODULUS)] for a in range(MODULUS)])


def _number(text: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """``size`` (at most 8) bytes from each position, as one number in byte order."""
    value = np.zeros(len(at), np.uint64)
    for k in range(size):
        value = (value << np.uint64(8)) | text[at + k]
    return value


def _ranks(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    order = np.lexsort((low, high))
    new = np.zeros(len(order), np.int64)
    new[1:] = (high[order][1:] != high[order][:-1]) | (low[order][1:] != low[order][:-1])
    rank = np.empty(len(order), np.int64)
    rank[order] = np.cumsum(new)
    return rank


def cover_ranks(text: np.ndarray, length: int) -> np.ndarray:
    """Ranks of the strings of ``length`` bytes (a multiple of the modulus) at cover positions, in order of position.

    ``text`` must be padded by ``length`` bytes. Ranks of longer strings come from those of two shorter ones.
    """
    n = len(text) // MODULUS
    at = (np.arange(n)[:, None] * MODULUS + np.array(COVER)).ravel()
    at = at[at + MODULUS <= len(text)]
    rank, have = _ranks(_number(text, at, 8), _number(text, at + 8, MODULUS - 8)), MODULUS
    while have < length:
        step = min(have, length - have)
        ahead = np.zeros_like(rank)
        by = step // MODULUS * len(COVER)
        ahead[:-by] = rank[by:]
        rank, have = _ranks(rank, ahead), have + step
    return rank


def suffix_classes(text: np.ndarray, positions: np.ndarray, window: int) -> np.ndarray:
    """A class for each position; two share it exactly if their strings of ``window`` bytes are equal."""
    text = np.append(text, np.zeros(window + 2 * MODULUS, np.uint8))
    kind = -1 - np.arange(len(positions))
    length = (window - MODULUS + 1) // MODULUS * MODULUS
    if length <= 0:
        raise ValueError(f"the window must have at least {2 * MODULUS - 1} bytes")
    ranks = cover_ranks(text, length)
    head = _number(text, positions, 8)
    order = np.argsort(head, kind="stable")
    edges = [0]
    while edges[-1] < len(order):  # a bucket holds all suffixes with the same first bytes
        stop = min(len(order), edges[-1] + BUCKET_SUFFIXES)
        edges.append(int(np.searchsorted(head[order], head[order[stop - 1]], "right")))
    found = 0
    for a, z in zip(edges[:-1], edges[1:]):
        members = order[a:z]
        group = np.unique(head[members], return_inverse=True)[1]
        for at, size in [(8, MODULUS - 8), *((k, min(8, window - k)) for k in range(length, window, 8))]:
            members, group = _split(members, group, _number(text, positions[members] + at, size))
        while len(members):
            new = np.ones(len(members), bool)
            new[1:] = group[1:] != group[:-1]
            p = positions[members]
            pivot = p[np.flatnonzero(new)[np.cumsum(new) - 1]]
            shift = _shift[pivot % MODULUS, p % MODULUS]
            mine, other = (ranks[(x // MODULUS) * len(COVER) + _slot[x % MODULUS]] for x in (p + shift, pivot + shift))
            same = mine == other
            kind[members[same]] = found + np.cumsum(new)[same]
            found += int(new.sum())
            members, group = _split(members[~same], group[~same], (mine > other)[~same])
    return kind


def _split(members: np.ndarray, group: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split groups by a further key, in order; members left alone in their group need no more comparison."""
    order = np.lexsort((key, group))
    members, group, key = members[order], group[order], key[order]
    new = np.ones(len(members), bool)
    new[1:] = (group[1:] != group[:-1]) | (key[1:] != key[:-1])
    alone = new & np.append(new[1:], True) if len(new) else new
    return members[~alone], np.cumsum(new)[~alone]


def _kept(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("starts").to_pylist(), batch.column("ends").to_pylist()
            total, gone, runs, texts = [], [], [], []
            for a, b, data, offsets in blocks(batch.column("text")):
                raw = data.tobytes()
                for i in range(b - a):
                    text = raw[offsets[i]:offsets[i + 1]]
                    s, e = removed_runs(np.array(lists[0][a + i] or [], np.int64), np.array(lists[1][a + i] or [], np.int64), len(text), window)
                    total.append(len(text))
                    gone.append(int((e - s).sum()))
                    runs.append(len(s))
                    texts.append(b"".join([text[x:y] for x, y in zip([0, *e.tolist()], [*s.tolist(), len(text)])]) if len(s) else text)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(total, pa.int64()), pa.array(gone, pa.int64()), pa.array(runs, pa.int64()), pa.array(texts, pa.binary())],
                                             ["id", "n_bytes", "n_removed", "n_spans", "kept"])
    return of


def remove_repeated_bytes(docs: DataFrame, window: int = 100, gram: int = 40, bucket_limit: int = 100_000) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``docs`` (doc_id, text).

    A byte of the UTF-8 text is removed if a string of ``window`` bytes that
    covers it also starts earlier: in a document with a smaller doc_id, or
    before it in the same document. ``kept`` holds the remaining bytes in order;
    it is binary, because a cut can fall inside a character.

    A missing text is empty. A missing doc_id is smaller than any other. Rows
    that repeat both doc_id and text count as one document; different texts
    with the same doc_id follow in order of their hash. Other columns are ignored.
    """
    unit = Unit(by_word=False, window=window, gram=min(gram, window), within=True)

    def classes(data: np.ndarray, offsets: np.ndarray, at: np.ndarray, first: np.ndarray) -> np.ndarray:
        return suffix_classes(data, first, window)

    rows = keyed(docs)
    kept = with_spans(rows, repeated_spans(rows, unit, classes, bucket_limit)).mapInArrow(_kept(window), "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return kept.select(original_id(), "n_bytes", "n_removed", "n_spans", "kept")
