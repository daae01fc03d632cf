"""Fingerprints and near-duplicate classes against brute force, and components on chains and stars."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from tripmart.llm.components import connected_components
from tripmart.llm.simhash_dedup import near_duplicates, near_pairs, one_of_each_group


def fingerprint(text: str | None, n: int = 3) -> int:
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(w[i:i + n]) for i in range(len(w) - n + 1)] or ([" ".join(w)] if w else [])
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(x >> k & 1 for x in h) > len(h))


def test_classes_equal_brute_force(spark):
    rng = random.Random(1)
    base = [[rng.choice("abcdefghij") * rng.randint(1, 3) for _ in range(80)] for _ in range(12)]
    rows = [(i, " ".join(base[i % 12][:70 + i % 9])) for i in range(60)] + [(200, None), (201, ""), (202, " \n"), (203, "One"), (204, "one two"), (204, "one two"), (205, "É a b c")]
    prints = [fingerprint(t) for _, t in rows]
    component = [i for i, _ in rows]
    for _ in rows:
        for x, p in enumerate(prints):
            component[x] = min(component[y] for y, q in enumerate(prints) if (p ^ q).bit_count() <= 2)
    got = near_duplicates(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, fp int")).collect()
    assert sorted(map(tuple, got)) == sorted((i, f"{p:016x}", c) for (i, _), p, c in zip(rows, prints, component))


@pytest.mark.parametrize("distance, limit", [(0, 9), (1, 10**6), (2, 10**6), (3, 10**6), (2, 1)])
def test_links_connect_what_brute_force_connects(spark, distance, limit):
    rng = random.Random(distance)
    prints = {rng.getrandbits(64) for _ in range(20)} | {0, (1 << 64) - 1}
    for _ in range(150):
        x = rng.choice(sorted(prints))
        for _ in range(rng.randint(1, 3)):
            x ^= 1 << rng.randrange(64)
        prints.add(x)
    prints = sorted(prints)

    def classes(links) -> list[int]:
        parent = {p: p for p in prints}

        def root(p: int) -> int:
            while parent[p] != p:
                p = parent[p]
            return p
        for a, b in links:
            parent[max(root(a), root(b))] = min(root(a), root(b))
        return [root(p) for p in prints]

    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    got = [(a % (1 << 64), b % (1 << 64)) for a, b in near_pairs(spark.createDataFrame(signed, "fp long"), distance, limit).collect()]
    assert all((a ^ b).bit_count() <= distance for a, b in got)
    assert classes(got) == classes([(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= distance])


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 100 + i) for i in range(1, 40)] + [(7, 7), (200, 199), (199, 200)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 1 for i in range(1, 61)} | {i: 100 for i in range(100, 140)} | {199: 199, 200: 199}


def test_different_texts_without_or_with_the_same_id_all_stay(spark):
    rng = random.Random(8)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(12)]
    ids = [None] * 5 + [7] * 4 + [8, 9, 10]
    rows = list(zip(ids, texts)) + [(None, texts[0]), (20, texts[1]), (21, texts[5]), (6, texts[9])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(map(tuple, one_of_each_group(docs).collect()), key=str)
    assert kept == sorted([*zip(ids[:9], texts[:9]), (6, texts[9]), (9, texts[10]), (10, texts[11])], key=str)
    component = {(r["doc_id"], r["fingerprint"]): r["component_id"] for r in near_duplicates(docs).collect()}
    assert component == {(i, f"{fingerprint(t):016x}"): {20: None, 21: 7, 8: 6}.get(i, i) for i, t in rows}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
