"""Log-probabilities of texts under a word model with deleted interpolation.

The probability of a word mixes three estimates: its share after the word before
it, its share among all words, and a uniform one. How much each counts depends on
how often the word before was seen; these weights are learned by expectation
maximisation on documents whose own counts are taken out of the corpus counts.

Counting and looking up happen by blocks of documents. A block asks for each word
and each pair of words that it holds once, whatever their number in the block. The
questions are dealt to buckets by hash; a bucket adds up what all blocks
counted and answers each with the totals. So frequent words weigh no more than
rare ones, and nothing of the corpus passes through one task or the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.corpus import keyed, original_id, saved
from tripmart.llm.tokens import blocks, mixed, span_hash, words

START, END = np.uint64(1), np.uint64(2)
#: Contexts are grouped by the power of two of their count.
CONTEXTS = 32
#: Probabilities are told apart by a quarter of a power of two when weights are learned.
STEPS = 4
_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32
BLOCKS = "block long, tuning boolean, ids array<long>, folds array<int>, ends array<int>, codes binary, vocabulary binary"


def _packed(numbers: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of each number, all first bytes first: high bytes are mostly equal and then compress well."""
    return numbers.view(np.uint8).reshape(len(numbers), -1)[:, :width].T.tobytes()


def _unpacked(data: bytes, width: int, kind: type) -> np.ndarray:
    numbers = np.zeros((len(data) // width, np.dtype(kind).itemsize), np.uint8)
    numbers[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return numbers.view(kind).ravel()


def _block(docs: list[tuple[int, int, np.ndarray]], tuning: bool) -> pa.RecordBatch:
    tokens = np.concatenate([t for _, _, t in docs])
    vocabulary, codes = np.unique(tokens, return_inverse=True)
    one = lambda values, kind: pa.array([values], pa.list_(kind))
    return pa.RecordBatch.from_arrays(
        [pa.array([uuid.uuid4().int >> 65]), pa.array([tuning]), one([d[0] for d in docs], pa.int64()), one([d[1] for d in docs], pa.int32()),
         one(np.cumsum([len(t) for _, _, t in docs]), pa.int32()), pa.array([_packed(codes.astype(np.uint32), 4)], pa.binary()), pa.array([_packed(vocabulary, 8)], pa.binary())],
        ["block", "tuning", "ids", "folds", "ends", "codes", "vocabulary"])


def _blocks(tuning_fold: int, block_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bool, list] = {False: [], True: []}
        size = {False: 0, True: 0}
        for batch in batches:
            ids, folds = batch.column("id").to_pylist(), batch.column("fold").to_pylist()
            for a, b, data, offsets in blocks(batch.column("text")):
                low = _lower[data]
                starts, ends, at = words(low, offsets)
                hashes = span_hash(low, starts, ends)
                for i in range(b - a):
                    kind = folds[a + i] == tuning_fold
                    held[kind].append((ids[a + i], folds[a + i], np.append(hashes[at[i]:at[i + 1]], END)))
                    size[kind] += int(offsets[i + 1] - offsets[i]) + 8
                    if size[kind] >= block_bytes:
                        yield _block(held[kind], kind)
                        held[kind], size[kind] = [], 0
        for kind, docs in held.items():
            if docs:
                yield _block(docs, kind)
    return of


@dataclass
class Block:
    """The tokens of a block as numbers, with the word before each; words and pairs in order of their hash."""

    ids: np.ndarray
    folds: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    before: np.ndarray
    doc: np.ndarray
    vocabulary: np.ndarray
    pairs: np.ndarray
    pair_codes: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, row: int) -> "Block":
        ids, folds, ends = (batch.column(c)[row].values.to_numpy(zero_copy_only=False) for c in ("ids", "folds", "ends"))
        # The start of a text is a context of its own; it comes first, as its hash is the least.
        vocabulary = np.append(START, _unpacked(batch.column("vocabulary")[row].as_py(), 8, np.uint64))
        codes = _unpacked(batch.column("codes")[row].as_py(), 4, np.uint32).astype(np.int64) + 1
        before = np.append(0, codes[:-1])
        before[ends[:-1]] = 0
        pairs, pair_codes = np.unique(mixed(vocabulary[before] * np.uint64(0x9E3779B97F4A7C15) + mixed(vocabulary[codes])), return_inverse=True)
        doc = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        return cls(ids, folds, ends, codes, before, doc, vocabulary, pairs, pair_codes)


def _questions(held_out: int, bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each bucket, a block's words (kind 0) or pairs (kind 1) as packed hashes with their training counts."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = Block.of(batch, row)
                learned = (block.folds != held_out)[block.doc]
                counts = [np.bincount(block.codes[learned], minlength=len(block.vocabulary)), np.bincount(block.pair_codes[learned], minlength=len(block.pairs))]
                counts[0][0] = int((block.folds != held_out).sum())
                out = []
                # The bucket is the hash's first bits; of the rest, words keep all and pairs 40.
                for kind, (keys, n) in enumerate(zip((block.vocabulary, block.pairs), counts)):
                    bucket = (keys >> np.uint64(64 - bits)).astype(np.int64)
                    cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
                    rest = keys if kind == 0 else keys << np.uint64(bits) >> np.uint64(24)
                    for a, z in zip(cuts.tolist(), [*cuts[1:].tolist(), len(keys)]):
                        out.append((int(bucket[a]) * 2 + kind, _packed(rest[a:z], 8 if kind == 0 else 5), _packed(n[a:z].astype(np.uint32), 4)))
                yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in out], pa.int64()), pa.array([batch.column("block")[row].as_py()] * len(out), pa.int64()),
                                                  pa.array([x[1] for x in out], pa.binary()), pa.array([x[2] for x in out], pa.binary())], ["bucket", "block", "keys", "counts"])
    return of


def _answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The totals over all blocks for each question, bucket by bucket; rows arrive sorted by bucket.

    A row without a block tells how many different keys of the bucket occur in training.
    """
    def answer(bucket: int, rows: list[tuple[int, bytes, bytes]]) -> pa.RecordBatch:
        width = 8 if bucket % 2 == 0 else 5
        sizes = [len(k) // width for _, k, _ in rows]
        _, place = np.unique(np.concatenate([_unpacked(k, width, np.uint64) for _, k, _ in rows]), return_inverse=True)
        sums = np.bincount(place, weights=np.concatenate([_unpacked(c, 4, np.uint32) for _, _, c in rows]))
        totals, cuts = sums[place].astype(np.uint32), np.cumsum([0, *sizes])
        return pa.RecordBatch.from_arrays(
            [pa.array([b for b, _, _ in rows] + [None], pa.int64()), pa.array([bucket] * (len(rows) + 1), pa.int64()),
             pa.array([_packed(totals[a:z], 4) for a, z in zip(cuts, cuts[1:])] + [np.uint64((sums > 0).sum()).tobytes()], pa.binary())], ["block", "bucket", "totals"])

    now, rows = None, []
    for batch in batches:
        for bucket, *rest in zip(*(batch.column(c).to_pylist() for c in ("bucket", "block", "keys", "counts"))):
            if bucket != now and rows:
                yield answer(now, rows)
                rows = []
            now = bucket
            rows.append(tuple(rest))
    if rows:
        yield answer(now, rows)


def _totals(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, np.ndarray]:
    """Corpus counts of a block's words and pairs, in its order."""
    found = sorted((x["bucket"] % 2, x["bucket"], x["totals"]) for x in batch.column("answers")[row].as_py())
    return tuple(np.concatenate([_unpacked(t, 4, np.uint32) for k, _, t in found if k == kind]).astype(np.int64) for kind in (0, 1))


def _own(doc: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """For each token, how often its document holds the same code."""
    _, place, n = np.unique(doc.astype(np.int64) << 32 | codes, return_inverse=True, return_counts=True)
    return n[place]


def _context(n: np.ndarray) -> np.ndarray:
    """0 for a word never seen before, else one more than the power of two of its count."""
    return np.where(n > 0, np.minimum(np.log2(np.maximum(n, 1)).astype(np.int64) + 1, CONTEXTS - 1), 0)


def _held_out_counts(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How often each pair of rounded estimates occurs in each context, with every document's own counts taken out."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = Block.of(batch, row)
                single, pair = _totals(batch, row)
                rest = single[block.codes] - _own(block.doc, block.codes)
                context = single[block.before] - np.where(block.before == 0, 1, _own(block.doc, block.before))
                both = pair[block.pair_codes] - _own(block.doc, block.pair_codes)
                steps = lambda n, of_all: np.where(n > 0, np.round(-STEPS * np.log2(np.maximum(n, 1) / np.maximum(of_all, 1))), -1).astype(np.int64)
                key = (_context(context) << 40) | (steps(both, context) + 1 << 20) | (steps(rest, np.full(len(rest), size)) + 1)
                keys, n = np.unique(key, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n.astype(np.int64))], ["key", "n"])
    return of


def learned_weights(counts: list[tuple[int, int]], vocabulary: int, rounds: int = 60) -> np.ndarray:
    """Weights of (pair, word, uniform) for each context, by expectation maximisation over held-out counts.

    Contexts without held-out tokens take the weights of the next rarer one.
    """
    keys, n = np.array([c[0] for c in counts], np.int64), np.array([c[1] for c in counts], float)
    context, pair, word = keys >> 40, (keys >> 20 & 0xFFFFF) - 1, (keys & 0xFFFFF) - 1
    value = lambda step: np.where(step >= 0, 2.0 ** (-np.maximum(step, 0) / STEPS), 0.0)
    estimates = np.stack([value(pair), value(word), np.full(len(keys), 1 / (vocabulary + 1))], 1)
    weights = np.zeros((CONTEXTS, 3))
    weights[0] = 0.0, 0.9, 0.1
    for c in range(CONTEXTS):
        e, m = estimates[context == c], n[context == c]
        mix = weights[max(c - 1, 0)].copy()
        if len(m):
            mix = np.array([0.0, 0.5, 0.5]) if c == 0 else np.full(3, 1 / 3)
            for _ in range(rounds):
                part = e * mix
                mix = (part / part.sum(1, keepdims=True) * m[:, None]).sum(0) / m.sum()
            # A trace of the uniform estimate keeps every text possible.
            mix[2] = max(mix[2], 1e-6)
            mix /= mix.sum()
        weights[c] = mix
    return weights


def _scores(size: int, vocabulary: int, weights: np.ndarray, held_out: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = Block.of(batch, row)
                single, pair = _totals(batch, row)
                n, context = single[block.codes], single[block.before]
                mix = weights[_context(context)]
                chance = mix[:, 0] * pair[block.pair_codes] / np.maximum(context, 1) + mix[:, 1] * n / max(size, 1) + mix[:, 2] / (vocabulary + 1)
                first = np.append(0, block.ends[:-1])
                total = lambda x: np.add.reduceat(x, first)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block.ids), pa.array(block.folds == held_out), pa.array(np.diff(block.ends, prepend=0).astype(np.int64)), pa.array(total((n > 0).astype(np.int64))),
                     pa.array(total(np.log10((n + 1) / (size + vocabulary + 1)))), pa.array(total(np.log10(chance)))],
                    ["id", "held_out", "n_tokens", "n_known", "base_score", "score"])
    return of


def score_texts(docs: DataFrame, folds: int = 7, held_out: int = 2, tuning: int = 3, block_bytes: int = 4 << 20) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs`` (doc_id, text).

    A document's fold is the CRC-32 of its doc_id as text, modulo ``folds``. All
    folds but ``held_out`` train the model; ``tuning``, one of them, also gives the
    held-out counts for the weights. A block holds about ``block_bytes`` of text. Tokens are the words, lower-cased in A-Z,
    and one end for each text. ``base_score`` is the log10 probability under
    word counts raised by one, ``score`` that of the interpolated model.

    A missing or empty text is its end alone. A missing doc_id counts as an empty
    text for its fold. Repeated rows count and score each time. Without any
    training text all words are equally likely. Other columns are ignored.
    """
    rows = keyed(docs.select("doc_id", "text"))
    fold = F.pmod(F.crc32(F.coalesce(original_id().cast("string"), F.lit(""))), F.lit(folds)).cast("int")
    table = saved(rows.select("id", fold.alias("fold"), "text").mapInArrow(_blocks(tuning, block_bytes), BLOCKS), "token-blocks")
    count = table.count()
    # Shuffles get a task for every 16 blocks, however large the corpus; a bucket holds what about 8 blocks ask.
    bits = max(4, (count // 8).bit_length())
    tasks = max(1, min(count, max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), count // 16)))
    questions = table.mapInArrow(_questions(held_out, bits), "bucket long, block long, keys binary, counts binary")
    answers = saved(questions.repartition(tasks, "bucket").sortWithinPartitions("bucket").mapInArrow(_answers, "block long, bucket long, totals binary"), "corpus-counts")
    distinct = answers.where("block is null and bucket % 2 = 0").select("totals").toLocalIterator()
    # The start of a text is counted as a context, not as a word.
    trained = F.filter(F.arrays_zip("folds", "ends", F.concat(F.array(F.lit(0)), F.slice("ends", 1, F.size("ends") - 1)).alias("begins")), lambda x: x["folds"] != held_out)
    size, texts = table.select(F.aggregate(trained, F.lit(0).cast("long"), lambda a, x: a + x["ends"] - x["begins"]).alias("n"), F.size(trained).alias("t")).agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("t"), F.lit(0))).first()
    vocabulary = sum(int.from_bytes(r[0], "little") for r in distinct) - (texts > 0)
    by_block = answers.where("block is not null").repartition(tasks, "block").groupBy("block").agg(F.collect_list(F.struct("bucket", "totals")).alias("answers"))
    weights = learned_weights([tuple(r) for r in table.where("tuning").repartition(tasks, "block").join(by_block, "block").mapInArrow(_held_out_counts(size), "key long, n long").groupBy("key").agg(F.sum("n")).collect()], vocabulary)
    scored = table.repartition(tasks, "block").join(by_block, "block").mapInArrow(_scores(size, vocabulary, weights, held_out), "id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select(original_id(), "held_out", "n_tokens", "n_known", F.lit(size).cast("long").alias("train_tokens"), "base_score", "score")
