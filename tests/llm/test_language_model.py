"""Counts and scores against a plain model, and better held-out scores than the base."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from tripmart.llm.language_model import score_texts


def tokens(text: str | None) -> list[str | None]:
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


@pytest.mark.parametrize("block", [300, 1 << 22])
def test_scores(spark, block):
    rng = random.Random(6)
    follow = {f"w{i}": [f"w{(i * 7 + k) % 40}" for k in range(3)] for i in range(40)}
    rows = [(None, "W1 w2"), (900, None), (901, ""), (902, "É w1\x0bw2"), (902, "É w1\x0bw2"), (903, "never seen words")]
    for i in range(400):
        text = [rng.choice(list(follow))]
        while len(text) < 30:
            text.append(rng.choice(follow[text[-1]]))
        rows.append((i, " ".join(text)))
    fold = lambda i: crc32(("" if i is None else str(i)).encode()) % 7
    counts = Counter(t for i, x in rows if fold(i) != 2 for t in tokens(x))
    size, distinct = sum(counts.values()), len(counts)
    got = score_texts(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, fold int"), block_bytes=block).collect()
    text = dict(rows)
    assert Counter(r["doc_id"] for r in got) == Counter(r[0] for r in rows)
    gain = []
    for r in got:
        t = tokens(text[r["doc_id"]])
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (fold(r["doc_id"]) == 2, len(t), sum(counts[x] > 0 for x in t), size)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[x] + 1) / (size + distinct + 1)) for x in t))
        assert r["score"] < 0
        if r["held_out"]:
            gain.append((r["score"] - r["base_score"]) / len(t))
    # A pair leaves 3 of 40 words: about log10(40 / 3) for each token.
    assert sum(gain) / len(gain) > 0.9


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
