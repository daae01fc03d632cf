"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint is embedded as the bit counts of its 32 segments of two bits. The
Manhattan distance of two embeddings is never more than the number of bits in
which the fingerprints differ. Split into ``distance // 2 + 1`` parts, two near
embeddings are at most 1 apart in some part, so a range join over the grid of
that part's counts meets every near pair; the bits then decide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import connected_components
from tripmart.llm.corpus import NO_ID, by_key, keyed, original_id, saved
from tripmart.llm.tokens import blocks, words

SEGMENTS = 32
_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32


def _fingerprint(hashes: list[int]) -> int:
    if not hashes:
        return 0
    bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes), bitorder="little").view(np.uint64)[0])


def _fingerprints(shingle: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        for batch in batches:
            prints = []
            for a, b, data, offsets in blocks(batch.column("text")):
                low = _lower[data]
                starts, ends, at = words(low, offsets)
                # The words of a block, each followed by one space: a shingle is then one slice.
                sizes = ends - starts + 1
                place = np.append(0, np.cumsum(sizes))
                source = np.repeat(starts - place[:-1], sizes) + np.arange(place[-1])
                flat = np.append(low, np.uint8(32))[source]
                flat[place[1:] - 1] = 32
                flat, place = flat.tobytes(), place.tolist()
                for i in range(b - a):
                    x, y = int(at[i]), int(at[i + 1])
                    n = min(shingle, y - x)
                    prints.append(_fingerprint([digest(flat[place[k]:place[k + n] - 1], 42) for k in range(x, y - n + 1)] if n else []))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("th"), pa.array(np.array(prints, np.uint64).view(np.int64))], ["id", "th", "fp"])
    return of


def segment_counts(fp: Column) -> Column:
    """The bit counts of the 32 two-bit segments, packed into one number at two bits each."""
    odd, half = F.lit(0x5555555555555555), F.shiftrightunsigned(fp, 1)
    both, one = fp.bitwiseAND(half).bitwiseAND(odd), fp.bitwiseXOR(half).bitwiseAND(odd)
    return F.shiftleft(both, 1).bitwiseOR(one)


def near_pairs(prints: DataFrame, distance: int, cell_limit: int = 2_000) -> DataFrame:
    """(a, b): links between fingerprints (column fp) that differ in 1 to ``distance`` bits.

    Where a grid cell holds more than ``cell_limit`` fingerprints and
    ``distance`` is 2, its fingerprints are linked through the points one
    bit away from them instead: two fingerprints are within 2 bits exactly if
    they share such a point, themselves included, and at most 65
    fingerprints share one. That keeps every chain of links without making all pairs.
    """
    parts = distance // 2 + 1
    width = -(-SEGMENTS // parts)
    counts = segment_counts(F.col("fp"))
    homes, visits = [], []
    for part in range(parts):
        low, high = part * width, min(SEGMENTS, (part + 1) * width)
        own = counts.bitwiseAND(F.lit(_signed(sum(3 << (2 * s) for s in range(low, high)))))
        homes.append(F.struct(F.lit(part).alias("part"), own.alias("cell")))
        visits.append(F.struct(F.lit(part).alias("part"), own.alias("cell")))
        for s in range(low, high):
            # Of two cells that differ by 1 in a segment, the lower one visits the upper one.
            count = F.shiftrightunsigned(own, 2 * s).bitwiseAND(F.lit(3))
            step = F.when(count == 0, F.lit(_signed(1 << (2 * s)))).when(count == 1, F.lit(_signed(3 << (2 * s))))
            visits.append(F.when(step.isNotNull(), F.struct(F.lit(part).alias("part"), own.bitwiseXOR(step).alias("cell"))))
    home = prints.select("fp", F.inline(F.array(*homes)))
    crowded = saved(home.groupBy("part", "cell").count().where(F.col("count") > (cell_limit if distance == 2 else 2**62)), "crowded-cells")
    visit = prints.select("fp", F.inline(F.filter(F.array(*visits), lambda v: v.isNotNull())))
    if crowded.isEmpty():
        dense = None
    else:
        dense = home.join(crowded, ["part", "cell"], "left_semi").select("fp").distinct()
        home = home.join(crowded, ["part", "cell"], "left_anti")
    found = (home.withColumnRenamed("fp", "a").join(visit.withColumnRenamed("fp", "b"), ["part", "cell"])
             .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)).select("a", "b"))
    if dense is None:
        return found
    return found.unionByName(_through_points(dense, visit, crowded))


def _through_points(dense: DataFrame, visit: DataFrame, crowded: DataFrame) -> DataFrame:
    """Links of the fingerprints in crowded cells and those that visit them, through shared points."""
    several = visit.join(crowded, ["part", "cell"], "left_semi").select("fp").unionByName(dense).distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.lit(_signed(1 << k)).cast("long") for k in range(64)))
    points = several.select("fp", F.explode(flips).alias("flip")).select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("point"))
    stars = points.groupBy("point").agg(F.min("fp").alias("a"), F.collect_list("fp").alias("all")).where(F.size("all") > 1)
    return stars.select("a", F.explode("all").alias("b")).where("a <> b").distinct()


def _signed(x: int) -> int:
    return x - (1 << 64) if x >= 1 << 63 else x


def _classes(docs: DataFrame, shingle: int, distance: int, cell_limit: int) -> tuple[DataFrame, DataFrame]:
    """(id, th, fp) for every row of ``docs``, and (fp, first, class) for every fingerprint.

    ``first`` is the least (id, th) that has the fingerprint. A class is named by the
    least fingerprint in it, so texts that share a doc_id, or have none, are linked only if they are alike.
    """
    rows = saved(keyed(docs).mapInArrow(_fingerprints(shingle), "id long, th long, fp long"), "fingerprints")
    prints = saved(rows.groupBy("fp").agg(F.min(F.struct("id", "th")).alias("first")), "distinct-fingerprints")
    reached = connected_components(near_pairs(prints.select("fp"), distance, cell_limit)).withColumnRenamed("node", "fp")
    return rows, saved(prints.join(reached, "fp", "left").select("fp", "first", F.coalesce("component", "fp").alias("class")), "classes")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2, cell_limit: int = 2_000) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    Words are lower-cased in A-Z and joined by single spaces into shingles of
    ``shingle`` words (a shorter text is one shingle). Bit k of the fingerprint
    is set if it is set in over half of the shingles' 64-bit hashes. Documents
    are linked at ``distance`` or fewer differing bits; component_id is the
    smallest doc_id that links reach, the document's own included.

    Texts without words, missing ones included, have fingerprint 0 and are linked
    like any other. A missing doc_id stays missing and sorts before the others, so its
    component has a missing id. Different texts with the same doc_id, or without one,
    are not linked by that. Other columns are ignored.
    """
    rows, classes = _classes(docs, shingle, distance, cell_limit)
    least = saved(classes.groupBy("class").agg(F.min("first.id").alias("component")), "least-ids")
    return (rows.join(classes.join(least, "class").select("fp", "component"), "fp")
            .select(original_id(), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.when(F.col("component") != NO_ID, F.col("component")).alias("component_id")))


def one_of_each_group(docs: DataFrame, shingle: int = 3, distance: int = 2, cell_limit: int = 2_000) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each class, the document with the smallest doc_id stays.

    A missing doc_id counts as the smallest. Of different texts with that doc_id the
    one with the least hash stays, and of rows that repeat doc_id and text one.
    """
    _, classes = _classes(docs, shingle, distance, cell_limit)
    heads = classes.groupBy("class").agg(F.min("first").alias("first")).select("first.id", "first.th")
    kept = by_key(docs, saved(heads, "kept-documents"), "left_semi")
    return kept.dropDuplicates(["__id", "__th"]).select(*docs.columns)
