"""The whole corpus pipeline on a few built documents with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_good_documents_once(spark, scratch):
    rng = random.Random(5)
    words = ["rain", "town", "river", "stone", "light", "paper", "garden", "winter", "music", "bread", "the", "a", "of", "and", "old", "new"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    item = text(30)
    good = [(i, text(120), "en", f"s{i % 3}", 0, i) for i in range(60)]
    bad = [(100, good[0][1], "en", "s0", 0, 0), (101, text(40) + " " + item + " " + text(40), "en", "s1", 0, 0), (102, "too short", "en", "s1", 0, 0),
           (103, None, None, None, None, None), (None, "", "de", None, 1, 2), (5, good[5][1], "en", "s2", 0, 5)]
    spark.createDataFrame(good + bad, "doc_id long, text string, lang string, source string, n_chars long, id long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 60, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = corpus_pipeline.read_table(spark, scratch, "documents")
    for name, stage in corpus_pipeline.STAGES[:3]:
        after = stage(spark, docs, scratch)
        assert after.columns == docs.columns
        docs = spark.createDataFrame(after.collect(), docs.schema)
    assert sorted(r["doc_id"] for r in docs.collect()) == list(range(60))
    rows = corpus_pipeline.run(spark, scratch).collect()
    assert {r["doc_id"] for r in rows} <= set(range(60)) and {"shard", "slot", "text"} <= set(rows[0].asDict())


def test_empty_tables(spark, scratch):
    tables = {"documents": "doc_id long, text string, lang string, source string, n_chars long", "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string"}
    for name, columns in tables.items():
        spark.createDataFrame([], columns).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
