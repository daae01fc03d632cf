"""Shards of nearly equal size whose documents share metadata.

A k-d tree splits the corpus at weighted medians: each node is cut along the
metadata column in which its documents spread widest, so that both sides hold their
part of the bytes. Equal values stay side by side; among equal values the order
is that of the text's hash. Copies of a text share one place, whatever metadata each
has. Texts whose copies fill much of a shard are placed whole before the rest is cut
around them, so copies are split only where they outweigh what a shard has room for.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.corpus import saved, text_or_empty

#: Bits of a point's place along a dimension: the value, the text, the document.
VALUE_BITS, TEXT_BITS, ROW_BITS = 20, 28, 15
PLACE_BITS = VALUE_BITS + TEXT_BITS + ROW_BITS
#: Copies of a text that outweigh this share of a shard are placed first; there are at most shards / LARGE of them.
LARGE = 0.05
#: Bits of the place that one pass over the points settles; it sends at most 2**STEP_BITS sums a node to the driver.
STEP_BITS = 12


@dataclass
class Node:
    """A part of the corpus that becomes the shards from ``first`` to ``first + leaves - 1``."""

    first: int
    leaves: int
    dimension: int = 0
    cut: int = 0
    sides: tuple["Node", "Node"] | None = None

    def leaf(self) -> Column:
        """The first shard of the node a point lies in, as an expression over its places."""
        if self.sides is None:
            return F.lit(self.first)
        left, right = self.sides
        return F.when(F.col(f"at{self.dimension}") < F.lit(self.cut), left.leaf()).otherwise(right.leaf())

    def ends(self) -> list["Node"]:
        return [self] if self.sides is None else [n for s in self.sides for n in s.ends()]


def _with_values(rows: DataFrame, dimensions: list[str]) -> DataFrame:
    """``rows`` with value0, value1, ...: hashed metadata, the same for all copies of a text (column th)."""
    names = [f"value{k}" for k in range(len(dimensions))]
    rows = rows.select("*", *(F.shiftrightunsigned(F.xxhash64(F.col(f"row.`{c}`").cast("string")), 64 - VALUE_BITS).alias(v) for c, v in zip(dimensions, names)))
    if not names:
        return rows
    texts = rows.groupBy("th").agg(*(F.min(v).alias(f"least_{v}") for v in names), *(F.max(v).alias(f"most_{v}") for v in names))
    differ = F.array_contains(F.array(*(F.col(f"least_{v}") < F.col(f"most_{v}") for v in names)), True)
    # Only texts whose copies disagree; read from a table, so Spark broadcasts them only if they are small.
    mixed = saved(texts.where(differ).select("th", *(f"least_{v}" for v in names)), "copies-of-many-kinds")
    return rows.join(mixed, "th", "left").withColumns({v: F.coalesce(f"least_{v}", v) for v in names}).drop(*(f"least_{v}" for v in names))


def _places(dimensions: int) -> list[Column]:
    """Where a document lies along each metadata column, and last along the text's hash alone."""
    tail = F.shiftleft(F.shiftrightunsigned(F.col("th"), 64 - TEXT_BITS), ROW_BITS).bitwiseOR(F.shiftrightunsigned(F.xxhash64("row.doc_id"), 64 - ROW_BITS))
    return [*(F.shiftleft(f"value{k}", TEXT_BITS + ROW_BITS).bitwiseOR(tail).alias(f"at{k}") for k in range(dimensions)), tail.alias(f"at{dimensions}")]


def _cuts(points: DataFrame, tree: Node, nodes: dict[int, Node], share: dict[int, float], slack: float, whole: float) -> None:
    """Set every node's cut to its weighted median, a few more bits of the place with every pass.

    A text whose copies weigh no more than ``whole`` is not cut.
    """
    low = dict.fromkeys(nodes, 0)
    before = dict.fromkeys(nodes, 0)
    left, shift = dict(nodes), PLACE_BITS
    while left and shift:
        step = min(STEP_BITS, shift)
        shift -= step
        node, place = tree.leaf(), F.lit(None).cast("long")
        for k, n in left.items():
            at = F.col(f"at{n.dimension}")
            inside = (node == k) & (F.shiftrightunsigned(at, shift + step) == F.lit(low[k] >> (shift + step)))
            place = F.when(inside, F.shiftrightunsigned(at, shift)).otherwise(place)
        sums: dict[int, list] = {k: [] for k in left}
        for k, at, size in points.select(node.alias("node"), place.alias("place"), "size").where("place is not null").groupBy("node", "place").agg(F.sum("size")).collect():
            sums[k].append((at, size))
        for k in list(left):
            want, so_far = share[k], before[k]
            for at, size in sorted(sums[k]):
                if so_far + size >= want:
                    break
                so_far += size
            before[k], low[k] = so_far, at << shift
            whole_texts = shift <= ROW_BITS
            if size <= slack or shift == 0 or whole_texts and size <= whole:
                nearer_after = so_far + size - want < want - so_far
                left.pop(k).cut = min((at + nearer_after) << shift, 2**63 - 1)


def grow_tree(points: DataFrame, dimensions: int, room: list[float], shard_bytes: float, tolerance: float = 0.001) -> Node:
    """Split ``points`` (at0, at1, ..., size) until every node is one shard; each gets its part of ``room``.

    Cuts may miss it by ``tolerance`` of a whole shard's bytes, or by the copies of one text that is not large.
    """
    shards = len(room)
    tree = Node(0, shards)
    while open_nodes := {n.first: n for n in tree.ends() if n.leaves > 1}:
        spread = [F.max(c) - F.min(c) for c in (F.shiftrightunsigned(F.col(f"at{k}"), TEXT_BITS + ROW_BITS) for k in range(dimensions))]
        rows = {r[0]: r for r in points.groupBy(tree.leaf().alias("node")).agg(F.sum("size"), *spread).collect()}
        share = {}
        for k, n in open_nodes.items():
            _, size, *widths = rows.get(k) or (k, 0, *[0] * dimensions)
            n.dimension = max(range(dimensions), key=lambda d: widths[d]) if any(widths) else dimensions
            inside = room[k:k + n.leaves]
            share[k] = size * sum(inside[:n.leaves // 2]) / (sum(inside) or 1.0)
        _cuts(points, tree, {k: n for k, n in open_nodes.items() if k in rows}, share, tolerance * shard_bytes, LARGE * shard_bytes)
        for n in open_nodes.values():
            half = n.leaves // 2
            n.sides = Node(n.first, half), Node(n.first + half, n.leaves - half)
    return tree


def place_large(texts: list[tuple[int, int]], room: list[float]) -> dict[int, int]:
    """The shard of each text (hash, bytes of all copies) that fits whole: heaviest first, into the emptiest shard. Takes its bytes off ``room``."""
    placed = {}
    for th, size in sorted(texts, key=lambda x: (-x[1], x[0])):
        shard = max(range(len(room)), key=lambda k: room[k])
        if size <= room[shard]:
            placed[th] = shard
            room[shard] -= size
    return placed


def shard_documents(docs: DataFrame, shards: int = 24, target_bytes: int | None = None, dimensions: tuple[str, ...] = ("source", "lang"), rows_per_task: int = 200_000) -> DataFrame:
    """``docs`` with size, text_crc32, shard and slot.

    There are ``shards`` shards, or as many as keep them near ``target_bytes``. A
    document's size is its text's UTF-8 bytes plus 8. Slots number a shard's
    documents from 0 without gaps, in random order, so copies of a document are
    spread over their shard. The order is the same for the same stored files.

    A missing text has no bytes and checksum 0. Missing metadata is a value like
    any other, and metadata columns that ``docs`` lacks are passed over. Copies of a
    text stay together unless no shard has room for all of them. Repeated rows get
    slots of their own. Columns named like one of the four new ones are replaced,
    all others are kept.
    """
    names = [c for c in docs.columns if c.lower() not in ("size", "text_crc32", "shard", "slot")]
    used = [c for c in dimensions if c in names]
    text = text_or_empty()
    # The caller's columns travel in one struct, so no name can clash with those used here.
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("th"), F.xxhash64(F.monotonically_increasing_id()).alias("order"))
    rows = _with_values(rows, used).select("*", *_places(len(used)))
    points = saved(rows.select("size", "th", *(f"at{k}" for k in range(len(used) + 1))), "points")
    count, total = points.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    if target_bytes:
        shards = max(1, round(total / target_bytes))
    room = [total / shards] * shards
    large = points.groupBy("th").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > LARGE * total / shards)
    chosen = list(place_large([tuple(r) for r in large.collect()], room).items())
    whole = F.broadcast(docs.sparkSession.createDataFrame(chosen, "th long, whole int"))
    tree = grow_tree(points.join(whole, "th", "left_anti"), len(used), room, total / shards)
    placed = rows.join(whole, "th", "left").withColumn("shard", F.coalesce("whole", tree.leaf()).cast("int"))
    blocks = 1 + count // (shards * rows_per_task)
    placed = placed.withColumn("block", F.pmod(F.xxhash64("th", "row.doc_id"), F.lit(blocks)).cast("int"))
    sizes = placed.groupBy("shard", "block").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = saved(sizes.select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin")), "slot-starts")
    within = Window.partitionBy("shard", "block").orderBy("order", "th")
    numbered = placed.withColumn("place", F.row_number().over(within)).join(starts, ["shard", "block"])
    return numbered.select("row.*", "size", "text_crc32", "shard", (F.col("begin") + F.col("place") - 1).cast("long").alias("slot"))
