"""Edit distance against the textbook table, and leaks with edits against brute force."""

from __future__ import annotations

import random

from tripmart.llm.decontamination import clean_documents, contaminated_documents, edit_distance_within


def slow_distance(item: list, text: list) -> int:
    """Least distance between ``item`` and any part of ``text``."""
    row = [0] * (len(text) + 1)
    for a in item:
        new = [row[0] + 1]
        for k, b in enumerate(text, 1):
            new.append(min(row[k] + 1, new[-1] + 1, row[k - 1] + (a != b)))
        row = new
    return min(row)


def test_distance_equals_the_table():
    rng = random.Random(3)
    for _ in range(400):
        item = [rng.randrange(4) for _ in range(rng.randint(1, 90))]
        text = [rng.randrange(4) for _ in range(rng.randint(0, 60))] if rng.random() < 0.5 else [x for x in item if rng.random() < 0.9]
        assert edit_distance_within(item, text)[0] == slow_distance(item, text)


def test_leaks_equal_brute_force(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(30)]
    items = [(i, [rng.choice(vocabulary) for _ in range(rng.randint(8, 40))]) for i in range(8)]
    docs = []
    for d in range(150):
        text = [rng.choice(vocabulary) for _ in range(rng.randint(0, 60))]
        part = list(rng.choice(items)[1])
        for _ in range(rng.randint(0, 12)):
            k = rng.randrange(len(part))
            part[k:k + 1] = rng.choice([[], ["other"], [part[k], "more"]])
            part = part or ["x"]
        docs.append((d, text[:20] + part + text[20:] if rng.random() < 0.8 else part))
    expected = {(d, i, slow_distance(w, t)) for d, t in docs for i, w in items if slow_distance(w, t) <= int(0.2 * len(w))}
    expected |= {(d, 92, 0) for d, t in docs if ("w1", "w2") in zip(t, t[1:])} | {(d, 93, 0) for d, t in docs if "w3" in t}
    rows = [(d, rng.choice([" ", ", ", "\n"]).join(t).upper(), 1) for d, t in docs] + [(500, None, 1), (501, "", 1), (None, " ".join(items[0][1]), 1)]
    bench = [(i, " ".join(w)) for i, w in items] + [(90, None), (91, ""), (92, "w1 w2"), (93, "W3?"), (0, " ".join(items[0][1]))]
    documents = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(bench, "item_id long, text string")
    got = {tuple(r)[:3] for r in contaminated_documents(documents, benchmark).collect()}
    assert {g for g in got if g[0] is not None} == expected and (None, 0, 0) in got
    clean = {r["doc_id"] for r in clean_documents(documents, benchmark, rare=1).collect()}  # every short item counts
    assert clean == {r[0] for r in rows} - {g[0] for g in got}


def test_short_items_and_scripts_without_spaces(spark):
    bench = [(1, "Who wrote Hamlet?"), (2, "日本の首都はどこですか。"), (3, "水的沸点是多少?"), (4, "𠀀𠀁"), (5, "?!"), (6, "Größe")]
    docs = [(1, "Quiz: who wrote Hamlet. Next"), (2, "who really wrote hamlet"), (3, "問題、日本の首都はどこですか？東京です。"), (4, "日本の首都はどこでか"), (5, "請問水的沸点是多少呢"), (6, "水的沸点是多"),
            (7, "少"), (8, "x𠀀𠀁y"), (9, "die größe,"), (10, "größer"), (11, "who wrote"), (12, "hamlet who wrote hamlet who wrote hamlet")]
    got = contaminated_documents(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1), spark.createDataFrame(bench, "item_id long, text string")).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 0, 4), (3, 2, 0, 13), (4, 2, 1, 10), (5, 3, 0, 9), (8, 4, 0, 3), (9, 6, 0, 2), (12, 1, 0, 4)]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert contaminated_documents(empty, none).count() == 0
    assert clean_documents(spark.createDataFrame([(1, "a")], empty.schema), none).count() == 1


def test_common_short_items_remove_nothing(spark):
    docs = [(i, f"the {i} birds of the north fly over the sea") for i in range(40)] + [(100, "So: who wrote the red book? Nobody."), (101, None), (None, "the end")]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    items = [(1, "the"), (None, "the sea"), (2, "Who wrote the red book"), (3, "")]
    kept = clean_documents(df, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(str, kept.collect())) == sorted(str(r) for r in df.collect() if r["doc_id"] != 100)
