"""Finding benchmark items in documents, small edits included.

An item of n words may differ from a passage in ``errors`` words. Cut into
errors + 1 pieces, it then shares at least one piece with the passage word for
word. Pieces are looked up by hash in every document; around each hit, Myers'
bit-parallel algorithm gives the edit distance in words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.corpus import by_key, keyed, original_id, saved, text_or_empty
from tripmart.llm.tokens import blocks, span_hash

#: Bytes of item text that one pass over the documents looks for; more items take more passes.
ITEMS_BYTES = 8 << 20
_is_word = np.ones(256, bool)
_is_word[:128] = [chr(c).isalnum() for c in range(128)]
#: Characters of scripts without spaces, each a word of its own: Thai to Tibetan, Burmese, Khmer, kana and Han.
ALONE = ((0x0E00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x3007), (0x3040, 0x30FA), (0x30FC, 0x312F), (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF))
#: Punctuation of these scripts.
MARKS = ((0x3000, 0x3004), (0x3008, 0x303F), (0x30FB, 0x30FB), (0xFF01, 0xFF0F), (0xFF1A, 0xFF20), (0xFF3B, 0xFF40), (0xFF5B, 0xFF65))


def _within(codes: np.ndarray, ranges: tuple[tuple[int, int], ...]) -> np.ndarray:
    return np.logical_or.reduce([(codes >= a) & (codes <= b) for a, b in ranges])


def word_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the words before each text.

    A word is a run of letters and digits, or one character of a script without spaces.
    """
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    solid = _is_word[data]
    lead = np.flatnonzero(data >= 0xE0)
    if len(lead):
        byte = lambda k: data[np.minimum(lead + k, len(data) - 1)].astype(np.int64) & 0x3F
        size = np.where(data[lead] >= 0xF0, 4, 3)
        short = (data[lead].astype(np.int64) & 0x0F) << 12 | byte(1) << 6 | byte(2)
        codes = np.where(size == 4, (short & 0x7FFF) << 6 | byte(3), short)
        alone, mark = _within(codes, ALONE), _within(codes, MARKS)
        begins[lead[alone]] = begins[(lead + size)[alone]] = True
        for k in range(3):
            solid[lead[mark] + k] = False
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1] | begins[1:-1]
    last[:-1] &= ~solid[1:] | begins[1:-1]
    starts = np.flatnonzero(first)
    return span_hash(data, starts, np.flatnonzero(last) + 1), np.searchsorted(starts, offsets)


def edit_distance_within(item: list[int], text: list[int]) -> tuple[int, int]:
    """The least edit distance between ``item`` and any part of ``text``, and where that part ends.

    One bit for each word of the item holds whether its column of the distance table rises or falls.
    """
    places: dict[int, int] = defaultdict(int)
    for k, w in enumerate(item):
        places[w] |= 1 << k
    full = (1 << len(item)) - 1
    top, rise, fall, now = 1 << (len(item) - 1), full, 0, len(item)
    best = now, 0
    for end, w in enumerate(text, 1):
        eq = places.get(w, 0)
        vertical = eq | fall
        across = (((eq & rise) + rise) ^ rise) | eq
        up, down = fall | (full & ~(across | rise)), rise & across
        now += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        rise, fall = down | (full & ~(vertical | up)), up & vertical
        best = min(best, (now, end))
    return best


@dataclass
class Items:
    """Benchmark items by their words, and their pieces by length and hash."""

    ids: list
    words: list[np.ndarray]
    hashes: list[int]
    errors: list[int]
    pieces: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, rows: list[tuple], error_rate: float, least_words: int) -> "Items":
        ids, words, hashes, errors = [], [], [], []
        by_length: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        for item, text in rows:
            raw = np.frombuffer(text.encode(), np.uint8)
            codes, _ = word_codes(raw, np.array([0, len(raw)]))
            if not len(codes):
                continue
            budget = int(error_rate * len(codes)) if len(codes) >= least_words else 0
            cuts = [k * len(codes) // (budget + 1) for k in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                key = span_hash(codes, np.array([a]), np.array([b]))[0]
                by_length[b - a].append((key, len(ids), a))
            ids.append(item)
            words.append(codes)
            hashes.append(int(span_hash(codes, np.array([0]), np.array([len(codes)])).view(np.int64)[0]))
            errors.append(budget)
        pieces = {}
        for n, found in by_length.items():
            found.sort()
            pieces[n] = np.array([x[0] for x in found], np.uint64), np.array([x[1] for x in found]), np.array([x[2] for x in found])
        return cls(ids, words, hashes, errors, pieces)

    def candidates(self, codes: np.ndarray) -> np.ndarray:
        """Rows (item, place where the item would begin, place of the hit) of all piece hits."""
        found = []
        for n, (keys, items, shift) in self.pieces.items():
            at = np.arange(max(0, len(codes) - n + 1))
            here = span_hash(codes, at, at + n)
            low = np.searchsorted(keys, here)
            at = np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == here)
            low, times = low[at], np.searchsorted(keys, here[at], "right") - low[at]
            hit = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
            place = np.repeat(at, times)
            found.append(np.stack([items[hit], place - shift[hit], place], 1))
        return np.concatenate(found) if found else np.zeros((0, 3), np.int64)

    def matches(self, codes: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, errors, word after the match) of the best match of each item in each text."""
        hits = self.candidates(codes)
        if not len(hits):
            return
        # A hit across two texts counts for the first; the comparison reads only that one.
        wide = np.array(self.errors)[hits[:, 0]]
        size = np.array([len(w) for w in self.words])[hits[:, 0]]
        row = np.searchsorted(at, hits[:, 2], "right") - 1
        # Without errors to spare, a hit within its text is a match, and the first one counts.
        exact = wide == 0
        whole = np.flatnonzero(exact & (hits[:, 2] + size <= at[row + 1]))
        whole = whole[np.lexsort((hits[whole, 2], hits[whole, 0], row[whole]))]
        new = np.ones(len(whole), bool)
        new[1:] = (row[whole][1:] != row[whole][:-1]) | (hits[whole, 0][1:] != hits[whole, 0][:-1])
        for k in whole[new].tolist():
            yield int(row[k]), int(hits[k, 0]), 0, int(hits[k, 2] + size[k] - at[row[k]])
        hits, wide, size, row = hits[~exact], wide[~exact], size[~exact], row[~exact]
        order = np.lexsort((hits[:, 1], hits[:, 0], row))
        best: dict[tuple[int, int], tuple[int, int]] = {}
        last = None
        for k in order.tolist():
            r, item, begin = int(row[k]), int(hits[k, 0]), int(hits[k, 1])
            if last == (r, item, begin):
                continue
            last = (r, item, begin)
            a, b = max(int(at[r]), begin - int(wide[k])), min(int(at[r + 1]), begin + int(size[k]) + int(wide[k]))
            part, words = codes[a:b], self.words[item]
            if len(part) < size[k] - wide[k] or np.isin(words, part).sum() < size[k] - wide[k]:
                continue
            errors, end = edit_distance_within(words.tolist(), part.tolist())
            if errors <= wide[k]:
                best[r, item] = min(best.get((r, item), (errors, 1 << 62)), (errors, a + end - int(at[r])))
        for (r, item), (errors, end) in best.items():
            yield r, item, errors, end


def _search(items: Items) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, ths = batch.column("id"), batch.column("th")
            for a, b, data, offsets in blocks(batch.column("text")):
                found = list(items.matches(*word_codes(data, offsets)))
                row = pa.array([a + f[0] for f in found], pa.int64())
                sizes = [(len(items.words[f[1]]), items.hashes[f[1]]) for f in found]
                yield pa.RecordBatch.from_arrays(
                    [ids.take(row), ths.take(row), pa.array([items.ids[f[1]] for f in found], pa.int64()), *(pa.array([f[k] for f in found], pa.int32()) for k in (2, 3)),
                     pa.array([n for n, _ in sizes], pa.int32()), pa.array([h for _, h in sizes], pa.int64())],
                    ["id", "th", "item_id", "errors", "end_word", "item_words", "item_hash"])
    return of


def find_items(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.2, least_words: int = 8) -> DataFrame:
    """(id, th, item_id, errors, end_word, item_words, item_hash) for every document and each item found in it."""
    rows = keyed(docs).select("id", "th", F.lower("text").alias("text"))
    items = benchmark.select(F.col("item_id").cast("long"), F.lower(text_or_empty()).alias("text")).distinct()
    total = items.agg(F.coalesce(F.sum(F.octet_length("text").cast("long")), F.lit(0))).first()[0]
    passes = 1 + total // ITEMS_BYTES
    found = None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        one = rows.mapInArrow(_search(Items.of([tuple(r) for r in part], error_rate, least_words)), "id long, th long, item_id long, errors int, end_word int, item_words int, item_hash long")
        found = one if found is None else found.unionByName(one)
    return found


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.2, least_words: int = 8) -> DataFrame:
    """(doc_id, item_id, errors, end_word): the benchmark items that each document of ``docs`` holds.

    Texts and items are lower-cased and split at everything but letters and
    digits; in scripts without spaces each character is a word. An item is found if a passage differs from it in at most
    ``error_rate`` of its words (inserted, missing or changed). ``errors`` is the
    least such number and ``end_word`` the count of words up to the end of that
    passage. Documents without a match have no row.

    Items of fewer than ``least_words`` words must match word for word, since with edits
    they say too little to tell a leak from chance. Missing and empty texts and items match nothing.
    Repeated rows give repeated results. Other columns are ignored.
    """
    return find_items(docs, benchmark, error_rate, least_words).select(original_id(), "item_id", "errors", "end_word")


def clean_documents(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.2, least_words: int = 8, rare: int = 10_000) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item.

    An item of fewer than ``least_words`` words, such as "the", may be in any text.
    It counts only if at most three documents hold it, or one in ``rare``. Missing
    and empty texts hold nothing and stay. Repeated rows stay or go together, and
    all columns are kept.
    """
    found = saved(find_items(docs, benchmark, error_rate, least_words).select("id", "th", "item_words", "item_hash").distinct(), "found-items")
    common = found.where(F.col("item_words") < least_words).groupBy("item_hash").agg(F.count("*").alias("n")).where(F.col("n") > max(3, docs.count() // rare))
    leaks = saved(found.join(common, "item_hash", "left_anti").select("id", "th").distinct(), "contaminated")
    return by_key(docs, leaks, "left_anti").select(*docs.columns)
