"""Both removals of repeated passages against brute force on small, repetitive texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tripmart.llm.substring_dedup import remove_repeated_words
from tripmart.llm.suffix_dedup import remove_repeated_bytes, suffix_classes

ODD = [(None, "a b c d e f g h"), (1, None), (2, ""), (3, " \t\n "), (4, "a b c d e f g h"), (4, "a b c d e f g h"), (5, "x" * 3000), (6, "é b c d e f g h\x0ba  b")]


def corpus(seed: int) -> list[tuple]:
    """Short texts over few words, with copies and shared passages."""
    rng = random.Random(seed)
    shared = [" ".join(rng.choice("abcde") for _ in range(12)) for _ in range(3)]
    rows = []
    for i in range(40):
        parts = [" ".join(rng.choice(["a", "b", "c", "dd", "éé"]) for _ in range(rng.randint(0, 15))), rng.choice([*shared, ""]), rng.choice(["", "zz " * rng.randint(1, 9)])]
        rows.append((10 + i, rng.choice([" ", "\n", "  "]).join(parts)))
    rows += [(100 + i, rows[rng.randrange(40)][1]) for i in range(8)]
    rng.shuffle(rows)
    return rows + ODD


def words_by_hand(rows: list[tuple], window: int) -> list[tuple]:
    split = [(-1 if i is None else i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first: dict = {}
    for i, w in split:
        for k in range(len(w) - window + 1):
            key = tuple(w[k:k + window])
            first[key] = min(i, first.get(key, i))
    out = []
    for (i, _), (n, w) in zip(rows, split):
        gone = {k + j for k in range(len(w) - window + 1) if first[tuple(w[k:k + window])] < n for j in range(window)}
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


def bytes_by_hand(rows: list[tuple], window: int) -> list[tuple]:
    first: dict = {}
    texts = {(-1 if i is None else i, (t or "").encode()) for i, t in rows}
    for i, t in sorted(texts):
        for k in range(len(t) - window + 1):
            first.setdefault(t[k:k + window], (i, k))
    out = []
    for i, text in rows:
        t, n = (text or "").encode(), -1 if i is None else i
        gone = sorted({k + j for k in range(len(t) - window + 1) if first[t[k:k + window]] != (n, k) for j in range(window)})
        runs = sum(1 for a, b in zip([-2, *gone], gone) if b != a + 1)
        out.append((i, len(t), len(gone), runs, bytes(x for k, x in enumerate(t) if k not in set(gone))))
    return out


def same(df, expected: list[tuple]) -> None:
    key = lambda r: tuple((x is not None, x) for x in r)
    got = [tuple(bytes(x) if isinstance(x, bytearray) else x for x in r) for r in df.collect()]
    assert sorted(got, key=key) == sorted(expected, key=key)


@pytest.mark.parametrize("limit", [100_000, 2])
def test_words_equal_brute_force(spark, limit):
    rows = corpus(limit)
    df = spark.createDataFrame([(*r, 0, "x") for r in rows], "doc_id long, text string, id int, anchors string")
    same(remove_repeated_words(df, window=6, gram=2, bucket_limit=limit), words_by_hand(rows, 6))


@pytest.mark.parametrize("limit", [100_000, 2])
def test_bytes_equal_brute_force(spark, limit):
    rows = corpus(7 + limit)
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, start int")
    same(remove_repeated_bytes(df, window=26, gram=8, bucket_limit=limit), bytes_by_hand(rows, 26))


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_words(empty).count() == 0
    assert remove_repeated_bytes(empty).count() == 0


@pytest.mark.parametrize("letters", [1, 2, 200])
def test_suffix_classes_tell_equal_strings(letters):
    rng = np.random.default_rng(letters)
    text = rng.integers(0, letters, 3000).astype(np.uint8)
    text[1500:2100] = text[100:700]
    at = np.arange(0, len(text) - 40)
    classes = suffix_classes(text, at, 40)
    strings = {}
    expected = [strings.setdefault(text[i:i + 40].tobytes(), i) for i in at]
    seen: dict = {}
    assert [seen.setdefault(c, i) for i, c in enumerate(classes.tolist())] == expected
