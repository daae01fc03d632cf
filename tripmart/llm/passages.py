"""Finding passages that repeat across a corpus, without comparing texts in pairs.

Every window of ``window`` tokens has an anchor that depends on its tokens
alone, so equal windows have equal anchors and meet in one bucket. Windows that
follow one another mostly share their anchor and travel as one packed string.

1. Exact copies of a text are set aside; only the first copy goes on.
2. Anchors are counted. One that occurs once marks windows that occur once,
   and their text is never shuffled.
3. Documents with repeated anchors send the packed strings of those windows to
   the buckets, where the windows are compared exactly.
4. An anchor found in more than ``bucket_limit`` places has no bucket: each of
   its windows is summed up by a 128-bit hash before any shuffle and joined
   back, so that no task has to hold a passage that very many documents share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.corpus import saved
from tripmart.llm.tokens import BLOCK_BYTES, Runs, blocks, buffers, merged, span_hash, words

WHOLE = 2**31 - 1
#: Gives each window of a bucket (bytes, their offsets, tokens' starts and ends, first tokens) a class; equal windows share it.
Classes = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Unit:
    """What a window is made of: ``window`` words or bytes, anchored by spans of ``gram`` of them.

    ``within`` tells whether a window also repeats one that starts earlier in the same document.
    """

    by_word: bool
    window: int
    gram: int
    within: bool

    def tokens(self, data: np.ndarray, offsets: np.ndarray, which: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hash, start and end of each token, and the tokens before each text."""
        if self.by_word:
            starts, ends, at = words(data, offsets)
            return span_hash(data, starts, ends, which), starts, ends, at
        place = np.arange(len(data) + 1)
        return data, place[:-1], place[1:], offsets


SPAN = "id long, th long, start int, end int"


def _sketches(unit: Unit) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in blocks(batch.column("text")):
                tokens, _, _, at = unit.tokens(data, offsets)
                runs = Runs(tokens, at, unit.window, unit.gram)
                times = 1 + runs.again
                sizes = np.bincount(np.repeat(runs.row, times), minlength=b - a)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(np.repeat(runs.value, times)))
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("th"), part.column("th2"), lists], ["id", "th", "th2", "anchors"])
    return of


def _pieces(unit: Unit) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The packed strings of the runs whose anchors are listed with the document."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("wanted")
            ids, ths = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "th"))
            for a, b, data, offsets in blocks(batch.column("text")):
                tokens, starts, ends, at = unit.tokens(data, offsets)
                runs = Runs(tokens, at, unit.window, unit.gram)
                keep = np.flatnonzero(np.isin(runs.value, wanted.slice(a, b - a).flatten().to_numpy(zero_copy_only=False)))
                row, raw = runs.row[keep], data.tobytes()
                cut = zip(starts[runs.first[keep]].tolist(), ends[runs.last[keep] + unit.window - 1].tolist())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(runs.value[keep]), pa.array(ids[a + row]), pa.array(ths[a + row]), pa.array((runs.first[keep] - at[row]).astype(np.int32)), pa.array([raw[x:y] for x, y in cut], pa.binary())],
                    ["anchor", "id", "th", "start", "piece"])
    return of


def _repeats(unit: Unit, rows: pa.Table, classes: Classes) -> pa.RecordBatch:
    """The windows of some complete buckets that also start earlier, as runs of tokens."""
    rows = rows.sort_by([("id", "ascending"), ("th", "ascending"), ("start", "ascending")]).combine_chunks()
    ids, ths, start = (rows.column(c).to_numpy() for c in ("id", "th", "start"))
    piece = rows.column("piece")
    joined = pa.array(piece.to_pylist(), pa.large_binary())
    _, _, data, offsets = next(blocks(joined, 1 << 62))
    _, starts, ends, at = unit.tokens(data, offsets)
    sizes = np.maximum(np.diff(at) - unit.window + 1, 0)
    row = np.repeat(np.arange(len(ids)), sizes)
    first = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + at[row]
    kind = classes(data, offsets, at, first)
    order = np.argsort(kind, kind="stable")
    head = np.ones(len(order), bool)
    head[1:] = kind[order][1:] != kind[order][:-1]
    earliest = np.empty(len(order), np.int64)
    earliest[order] = order[np.flatnonzero(head)[np.cumsum(head) - 1]]
    later = earliest != np.arange(len(order)) if unit.within else ids[row[earliest]] != ids[row]
    row, begin = row[later], (first - at[row])[later]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (begin[1:] != begin[:-1] + 1)
    a = np.flatnonzero(new)
    z = np.append(a[1:], len(row)) - 1 if len(row) else a
    at_row = row[a]
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[at_row]), pa.array(ths[at_row]), pa.array((start[at_row] + begin[a]).astype(np.int32)), pa.array((start[at_row] + begin[z] + unit.window).astype(np.int32))],
        ["id", "th", "start", "end"])


def _buckets(unit: Unit, classes: Classes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows arrive sorted by anchor; as many complete buckets as fit in a block are compared at once."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            anchors = batch.column("anchor").to_numpy()
            cuts = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
            if held and held[-1].column("anchor")[-1].as_py() != anchors[0]:
                cuts = np.append(0, cuts)
            at = 0
            bytes_at = np.append(0, np.cumsum(np.diff(buffers(batch.column("piece"))[1])))
            for cut in cuts.tolist():
                if size + bytes_at[cut] - bytes_at[at] >= BLOCK_BYTES:
                    held.append(batch.slice(at, cut - at))
                    yield _repeats(unit, pa.Table.from_batches(held), classes)
                    held, size, at = [], 0, cut
            held.append(batch.slice(at))
            size += bytes_at[-1] - bytes_at[at]
            held = [x for x in held if x.num_rows]
        if held:
            yield _repeats(unit, pa.Table.from_batches(held), classes)
    return of


def _windows(unit: Unit) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each window of the listed anchors by a 128-bit hash."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("wanted")
            ids, ths = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "th"))
            for a, b, data, offsets in blocks(batch.column("text")):
                tokens, _, _, at = unit.tokens(data, offsets)
                runs = Runs(tokens, at, unit.window, unit.gram)
                keep = np.flatnonzero(np.isin(runs.value, wanted.slice(a, b - a).flatten().to_numpy(zero_copy_only=False)))
                sizes = runs.last[keep] - runs.first[keep] + 1
                row = np.repeat(runs.row[keep], sizes)
                first = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes - runs.first[keep], sizes)
                other = unit.tokens(data, offsets, 1)[0]
                hashes = [span_hash(x, first, first + unit.window, k) for k, x in enumerate((tokens, other))]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(h.view(np.int64)) for h in hashes), pa.array(ids[a + row]), pa.array(ths[a + row]), pa.array((first - at[row]).astype(np.int32))],
                    ["w1", "w2", "id", "th", "start"])
    return of


def repeated_spans(docs: DataFrame, unit: Unit, classes: Classes, bucket_limit: int = 100_000) -> DataFrame:
    """(id, th, start, end): runs of tokens covered by windows that also start earlier.

    ``docs`` holds id, th, th2 and text. For a copy of a whole text, the run
    reaches from 0 to ``WHOLE``; it holds if the text has a full window.
    """
    sketches = saved(docs.mapInArrow(_sketches(unit), "id long, th long, th2 long, anchors array<long>"), "anchors")
    firsts = sketches.groupBy("th", "th2").agg(F.min("id").alias("first"), F.first("anchors").alias("anchors"))
    copies = (sketches.select("id", "th", "th2").distinct()
              .join(firsts.select("th", "th2", "first"), ["th", "th2"]).where("id > first")
              .select("id", "th", F.lit(0).alias("start"), F.lit(WHOLE).alias("end")))
    places = firsts.select(F.col("first").alias("id"), "th", F.explode("anchors").alias("anchor"))
    counts = saved(places.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "repeated-anchors")

    def holding(some: DataFrame) -> DataFrame:
        wanted = places.join(some.select("anchor"), "anchor").groupBy("id", "th").agg(F.collect_set("anchor").alias("wanted"))
        return docs.select("id", "th", "text").join(wanted, ["id", "th"])

    pieces = (holding(counts.where(F.col("n") <= bucket_limit))
              .mapInArrow(_pieces(unit), "anchor long, id long, th long, start int, piece binary"))
    spans = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_buckets(unit, classes), SPAN).unionByName(copies)
    crowded = counts.where(F.col("n") > bucket_limit)
    if not crowded.isEmpty():
        windows = saved(holding(crowded).mapInArrow(_windows(unit), "w1 long, w2 long, id long, th long, start int"), "crowded-windows")
        place = F.struct("id", "th", "start")
        # Saved before the join, so that Spark can split the places of one very common window among tasks.
        least = saved(windows.groupBy("w1", "w2").agg(F.min("id").alias("first_id"), F.min(place).alias("least")), "first-windows")
        later = F.col("least") < place if unit.within else F.col("first_id") < F.col("id")
        spans = spans.unionByName(windows.join(least, ["w1", "w2"]).where(later).select("id", "th", "start", (F.col("start") + unit.window).cast("int").alias("end")))
    return spans


def removed_runs(start: np.ndarray, end: np.ndarray, n: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs to remove from a text of ``n`` tokens; none if it is shorter than a window."""
    if n < window or not len(start):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return merged(start.astype(np.int64), np.minimum(end.astype(np.int64), n))


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """The documents, each with the list of its spans (null if it has none)."""
    listed = spans.groupBy("id", "th").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    return docs.select("id", "th", "text").join(listed, ["id", "th"], "left")
