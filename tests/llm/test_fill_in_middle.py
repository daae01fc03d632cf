"""Cuts of texts against a plain version with a regular expression, and round trips."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tripmart.llm.fill_in_middle import UnitEnds, cut_places, fill_in_middle, restored

UNIT = re.compile("[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_version(doc_id, text, percent=50, suffix_first=80):
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(units), "plain", text, None, None
    if h[3] % 100 < suffix_first:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


def odd_texts():
    rng = random.Random(5)
    texts = ["".join(rng.choices("ab é日𝄞 \t\n\r\x0b\x0c\x1f\x21\x08\x0e\x7f\xa0\x85<PSM>", k=rng.randrange(40))) for _ in range(600)]
    return [*texts, "", " ", "a", " a ", "  \n ", "word", "x<P>y", "x<P", "<", "<M", "one two  three\n", "w " * 300_000 + "日本", "long" * 100_000]


@pytest.mark.parametrize("percent, suffix_first", [(50, 80), (100, 50)])
def test_like_the_plain_version_and_back(spark, percent, suffix_first):
    texts = odd_texts()
    rows = [(i, t, i, "theirs") for i, t in enumerate(texts)] + [(3, "a b c d", 0, ""), (-7, None, 0, ""), (2**40, "a b c", 0, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, first int, form string")
    got = fill_in_middle(docs, percent, suffix_first).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows)
    for r in got:
        text = r["text"] or ""
        assert (r["n_units"], r["form"], r["output"], r["prefix_chars"], r["middle_chars"]) == plain_version(r["doc_id"], text, percent, suffix_first)
        assert r["back"] == text
    assert {r["form"] for r in got} == {"plain", "spm", "psm"} and {r["first"] for r in got} >= set(range(600))


def test_every_unit_end_is_found():
    texts = [t.encode() for t in odd_texts()[:610]]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    ends = UnitEnds(data, offsets)
    want = [o + len("".join(units[:k + 1]).encode()) for t, o in zip(texts, offsets) for units in [UNIT.findall(t.decode())] for k in range(len(units))]
    assert ends.end(np.arange(1, len(want) + 1)).tolist() == want
    assert ends.before(offsets)[-1] == len(want)


def test_only_empty_texts():
    got = cut_places(pa.array(["", ""]), pa.array([5, 6]), pa.array([7, 8]))
    assert got.to_pylist() == [{"n": 0, "first": 0, "second": 0}] * 2


def test_no_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b")], "doc_id long, text string")
    one, other = fill_in_middle(docs).collect()
    assert one == other
    assert fill_in_middle(docs.limit(0)).count() == 0
