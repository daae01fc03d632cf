"""Balance, whole groups and gapless slots of shards; rates, counts and order of mixed sources."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tripmart.llm.kd_sharding import shard_documents
from tripmart.llm.poisson_mixing import mix_sources, poisson_steps

SCHEMA = "doc_id long, text string, lang string, source string, shard string, copy int"


def documents(n: int = 3000) -> list[tuple]:
    rng = random.Random(n)
    rows = [(i, "x" * rng.randint(0, 400) + str(i), rng.choice(["en", "de", None]), "big" if i % 3 else rng.choice("abcdef"), "s", 0) for i in range(n)]
    return rows + [(n + i, "copy " * 60, "en", "big", "s", 0) for i in range(n // 3)] + [(None, None, None, None, None, None), (5, "", "en", "a", "s", 1), (5, "", "en", "a", "s", 1)]


def test_shards_are_even_and_slots_gapless(spark):
    rows = documents()
    got = shard_documents(spark.createDataFrame(rows, SCHEMA), shards=24, rows_per_task=20).collect()
    assert Counter((r["doc_id"], r["text"]) for r in got) == Counter((r[0], r[1]) for r in rows)
    bytes_of, slots = Counter(), defaultdict(list)
    for r in got:
        text = (r["text"] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 8, crc32(text))
        bytes_of[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    mean = sum(bytes_of.values()) / 24
    assert sorted(bytes_of) == list(range(24)) and max(abs(b - mean) for b in bytes_of.values()) < 0.06 * mean


@pytest.mark.parametrize("dimensions", [("lang", "missing"), ("source", "lang")])
def test_copies_stay_together_when_they_are_few(spark, dimensions):
    rows = [(i, f"text {i // 3} " + "y" * 50, "en", f"s{i % 5}", None, 0) for i in range(6000)]
    got = shard_documents(spark.createDataFrame(rows, SCHEMA), shards=4, dimensions=dimensions).select("text", "shard").distinct().count()
    assert got == 2000


def test_large_groups_of_copies_stay_whole(spark):
    rng = random.Random(2)
    texts = [str(k) * 90 for k in range(10, 40) for _ in range(rng.randrange(20, 400))] + [f"{i} " + "z" * rng.randrange(200) for i in range(9000)]
    rows = [(i, t, rng.choice(["en", "de"]), rng.choice("abc"), None, 0) for i, t in enumerate(texts)]
    got = shard_documents(spark.createDataFrame(rows, SCHEMA), shards=12).collect()
    shards_of, bytes_of = defaultdict(set), Counter()
    for r in got:
        shards_of[r["text"]].add(r["shard"])
        bytes_of[r["shard"]] += r["size"]
    mean = sum(bytes_of.values()) / 12
    assert max(map(len, shards_of.values())) == 1 and max(abs(b - mean) for b in bytes_of.values()) < 0.05 * mean


def test_copies_are_spread_and_other_columns_kept(spark):
    names = "place long, block string, begin int, th int, value1 string, at0 int, row int, order int, whole int"
    rows = [(i // 4, f"text {i // 4} " * 9, 7, "b", 1, 2, "v", 3, 4, 5, 6) for i in range(4000)]
    df = spark.createDataFrame(rows, f"doc_id long, text string, {names}")
    got = shard_documents(df, shards=3).orderBy("shard", "slot").collect()
    assert Counter(tuple(r)[:11] for r in got) == Counter(rows) and got[0].__fields__ == [*df.columns, "size", "text_crc32", "shard", "slot"]
    assert sum(a["doc_id"] == b["doc_id"] for a, b in zip(got, got[1:])) < 40


@pytest.mark.parametrize("rows", [[], [(1, "a", None, None, None, None)]])
def test_tiny_tables(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    assert shard_documents(df).count() == len(rows)
    assert mix_sources(df).count() >= 0


def test_poisson_steps_are_its_distribution(spark):
    for rate in (0.0, 0.3, 4.0, 900.0):
        steps = spark.sql(f"select double({rate}) as rate").select(poisson_steps(F.col("rate"))).first()[0]
        exact = [math.exp(-rate + k * math.log(rate) - math.lgamma(k + 1)) if rate else float(k == 0) for k in range(len(steps))]
        assert steps[-1] == pytest.approx(1.0, abs=1e-9)
        assert all(abs(s - sum(exact[:k + 1])) < 1e-9 for k, s in list(enumerate(steps))[::37])


def test_mixture_follows_the_weights(spark):
    rows = [(i, "w" * 20, "en", "a" if i % 4 else "b", "s", 0) for i in range(20_000)] + [(None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(df, {"a": 1, "b": 3, "absent": 5}).select("doc_id", "source", "copy").collect()
    by_source = Counter(r["source"] for r in got)
    assert set(by_source) == {"a", "b"}
    assert by_source["a"] == pytest.approx(5_000, rel=0.06) and by_source["b"] == pytest.approx(15_000, rel=0.06)
    times = Counter(r["doc_id"] for r in got)
    assert {(r["doc_id"], r["copy"]) for r in got} == {(d, k) for d, n in times.items() for k in range(1, n + 1)}
    shares = Counter(times[i] for i in range(0, 20_000, 4))  # source b: 3 copies on average
    assert all(shares[k] / 5_000 == pytest.approx(math.exp(-3) * 3**k / math.factorial(k), abs=0.02) for k in range(8))
    assert mix_sources(df, {"a": 1, "b": 3, "absent": 5}).select("doc_id", "source", "copy").collect() == got
    ids = [r["doc_id"] for r in got]
    assert sum(a > b for a, b in zip(ids, ids[1:])) == pytest.approx(len(ids) / 2, rel=0.05)
