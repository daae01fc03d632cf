"""Removing word passages that an earlier document already holds.

Windows of consecutive words that share their minimiser (the least hash of a
short span of words) travel to its bucket as one packed string, a super-k-mer.
In the bucket, sorting brings equal windows together and tells for each of them
the first document that holds it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmart.llm.corpus import keyed, original_id
from tripmart.llm.passages import Unit, removed_runs, repeated_spans, with_spans
from tripmart.llm.tokens import blocks, span_hash, words


def sorted_windows(unit: Unit) -> Callable:
    """Classes of equal windows by sorting their 128-bit hashes."""
    def of(data: np.ndarray, offsets: np.ndarray, at: np.ndarray, first: np.ndarray) -> np.ndarray:
        one, two = (span_hash(unit.tokens(data, offsets, k)[0], first, first + unit.window, k) for k in (0, 1))
        order = np.lexsort((two, one))
        new = np.ones(len(order), bool)
        new[1:] = (one[order][1:] != one[order][:-1]) | (two[order][1:] != two[order][:-1])
        kind = np.empty(len(order), np.int64)
        kind[order] = np.cumsum(new)
        return kind
    return of


def _kept(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("starts").to_pylist(), batch.column("ends").to_pylist()
            total, gone, texts = [], [], []
            for a, b, data, offsets in blocks(batch.column("text")):
                starts, ends, at = words(data, offsets)
                raw = data.tobytes()
                for i in range(b - a):
                    s, e = starts[at[i]:at[i + 1]], ends[at[i]:at[i + 1]]
                    keep = np.ones(len(s), bool)
                    for x, y in zip(*removed_runs(np.array(lists[0][a + i] or [], np.int64), np.array(lists[1][a + i] or [], np.int64), len(s), window)):
                        keep[x:y] = False
                    total.append(len(s))
                    gone.append(int(len(s) - keep.sum()))
                    texts.append(b" ".join([raw[x:y] for x, y in zip(s[keep].tolist(), e[keep].tolist())]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(total, pa.int64()), pa.array(gone, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                                             ["id", "n_words", "n_removed", "kept_text"])
    return of


def remove_repeated_words(docs: DataFrame, window: int = 50, gram: int = 16, bucket_limit: int = 100_000) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) for every row of ``docs`` (doc_id, text).

    A word is removed if a window of ``window`` words that covers it also
    starts in a document with a smaller doc_id; what remains is joined by
    single spaces. Windows are judged on the input, never on what is left.

    A missing text has no words. A missing doc_id is smaller than any other.
    Rows with the same doc_id never remove words from each other. Texts shorter
    than the window stay whole. Other columns are ignored.
    """
    unit = Unit(by_word=True, window=window, gram=min(gram, window), within=False)
    rows = keyed(docs)
    spans = repeated_spans(rows, unit, sorted_windows(unit), bucket_limit)
    kept = with_spans(rows, spans).mapInArrow(_kept(window), "id long, n_words long, n_removed long, kept_text string")
    return kept.select(original_id(), "n_words", "n_removed", "kept_text")
