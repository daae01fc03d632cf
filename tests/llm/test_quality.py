"""Measures of the quality rules against a plain count, and the likelihood ratio on built texts."""

from __future__ import annotations

import re
from collections import Counter

from tripmart.llm.quality_rules import judge_documents

GOOD = "the cat sat on the warm mat while a small dog looked at the rain over the old town"
JUNK = "BUY!! NOW!! CHEAP!! PILLS!! ONLINE!! BEST!! PRICE!! TODAY!! FREE!! OFFER!! CLICK!! HERE!!"


def measures(text: str | None) -> tuple:
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    times = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
    repeated = {i + k for i in range(len(w) - 4) if times[tuple(w[i:i + 5])] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated), len(w) < 10 or 100 * len(repeated) > 20 * len(w)


def test_measures_and_verdict(spark):
    texts = [None, "", " \n\t", "a", "a b c d e", "a b c d e f a b c d e", "x x x x x x x x x x x x", "é #* $ %&|<>\x0bz\n\nline\nline \nline\n" * 3, GOOD, GOOD + "\n" + JUNK, JUNK, "a b c d e " * 3000]
    rows = [(i, t, 1.0, "kept") for i, t in enumerate(texts)] + [(8, GOOD, 2.0, "x"), (None, GOOD, 0.0, "y")]
    rows += [(100 + i, f"{GOOD} {i} {i * 7}", 0.0, "") for i in range(40)] + [(200 + i, f"{JUNK} {i}!!", 0.0, "") for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double, hashes string")
    trusted = spark.createDataFrame([(100 + i,) for i in range(0, 40, 2)] + [(None,), (100,)], "doc_id int")
    got = judge_documents(docs, trusted, buckets=1 << 12).collect()
    text = {r[0]: r[1] for r in rows}
    assert Counter(r["doc_id"] for r in got) == Counter(r[0] for r in rows)
    for r in got:
        assert tuple(r)[1:7] == measures(text[r["doc_id"]])
        assert not (r["base_failed"] and r["kept"])
    # The long text would outweigh all others in the raw corpus.
    kept = {r["doc_id"] for r in judge_documents(docs.where("doc_id is null or doc_id <> 11"), trusted, buckets=1 << 12).collect() if r["kept"]}
    assert {100 + i for i in range(40)} | {8, None} <= kept
    assert not kept & ({200 + i for i in range(10)} | {10})


def test_few_toxic_words_in_a_long_text_are_enough(spark):
    # Made-up words stand for insults.
    text = lambda i: " ".join([GOOD, str(i)] + [f"w{i}x{k}" for k in range(150)])
    rows = [(i, text(i)) for i in range(60)] + [(100 + i, f"{text(100 + i)} {'grolk' if i % 2 else 'snarp'} {GOOD[:30]}") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    trusted, toxic = (spark.createDataFrame([(i,) for i in ids], "doc_id long") for ids in (range(40), range(100, 130)))
    kept = lambda **more: {r["doc_id"] for r in judge_documents(docs, trusted, buckets=1 << 12, **more).collect() if r["kept"]}
    assert kept(toxic=toxic) == set(range(60))
    assert kept(toxic=toxic.limit(0)) == kept() == {r[0] for r in rows}


def test_empty_table(spark):
    assert judge_documents(spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "doc_id long")).count() == 0
