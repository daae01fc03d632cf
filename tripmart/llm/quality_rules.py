"""Quality rules for documents, and a likelihood ratio that tells trusted text from raw text.

Words and pairs of neighbouring words are hashed into a fixed number of buckets.
The share of each bucket among trusted documents, over its share in the whole
corpus, gives a log ratio. A document's score is the mean ratio of its words and
pairs, so length does not matter, and a fixed threshold decides on every document.

A few toxic words hardly move such a mean. Words that are far more common in documents
labelled toxic than in trusted ones are therefore looked for one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.corpus import NO_ID, SPACES, by_key, saved, text_or_empty

#: Words in windows of this length count as repeated if the text has the window twice.
REPEAT_WINDOW = 5
#: Added to the counts of a bucket before they are compared.
PRIOR = 5.0
#: The same for the documents that hold a word, when toxic and trusted ones are compared.
TOXIC_PRIOR = 3.0


def _repeated_words(hashes: Column, ordered: Column) -> Column:
    """Words covered by windows whose hash occurs again; ``ordered`` holds (hash, place), sorted."""
    same = lambda x, i, by: F.coalesce(F.get(ordered, i + by)["h"] == x["h"], F.lit(False))
    places = F.filter(F.transform(ordered, lambda x, i: F.when(((i > 0) & same(x, i, -1)) | same(x, i, 1), x["i"])), lambda p: p.isNotNull())
    start = F.struct(F.lit(-REPEAT_WINDOW).alias("last"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate(F.sort_array(places), start, lambda a, p: F.struct(p.alias("last"), (a["n"] + F.least(F.lit(REPEAT_WINDOW), p - a["last"])).alias("n")), lambda a: a["n"])
    return F.when(ordered.isNull(), F.lit(0).cast("long")).otherwise(covered)


def text_measures(docs: DataFrame) -> DataFrame:
    """``docs`` (row, doc_id, text, ...) with its measures, base_failed and ``hashes``, one for each word."""
    text, words, hashes, windows = F.col("text"), F.col("words"), F.col("hashes"), F.col("windows")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACES}]"))
    kept = [c for c in docs.columns if c != "text"]
    df = docs.select(*kept, "text", F.array_remove(F.split(text, f"[{SPACES}]+"), "").alias("words"), lines.alias("lines"))
    df = df.select(*kept, F.size(words).cast("long").alias("n_words"), F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
                   F.char_length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
                   (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                   F.transform(words, lambda w: F.xxhash64(w)).alias("hashes"))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines"]
    window = lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(REPEAT_WINDOW)))
    df = df.select(*kept, *measures, "hashes", F.when(F.col("n_words") >= REPEAT_WINDOW, F.transform(F.sequence(F.lit(0), F.size(hashes) - REPEAT_WINDOW), window)).alias("windows"))
    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    df = df.select(*kept, *measures, "hashes", F.when(repeats, F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("ordered"))
    df = df.select(*kept, *measures, "hashes", _repeated_words(hashes, F.col("ordered")).alias("n_repeat_words"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return df.withColumn("base_failed", failed)


def _buckets(hashes: Column, size: int) -> Column:
    """The bucket of every word and of every pair of neighbouring words."""
    bucket = lambda h: F.pmod(h, F.lit(size)).cast("int")
    pairs = F.when(F.size(hashes) > 1, F.transform(F.sequence(F.lit(0), F.size(hashes) - 2), lambda i: bucket(F.xxhash64(F.get(hashes, i), F.get(hashes, i + 1)))))
    return F.concat(F.transform(hashes, bucket), F.coalesce(pairs, F.array().cast("array<int>")))


def bucket_ratios(docs: DataFrame, trusted: DataFrame, buckets: int) -> DataFrame:
    """(bucket, ratio): log of the bucket's count in trusted documents over the count expected from all documents.

    Both counts are raised by ``PRIOR``, so that a rare word says little whether or not a trusted document has it.
    """
    words = docs.select("doc_id", F.array_remove(F.split(text_or_empty(), f"[{SPACES}]+"), "").alias("words"))
    words = words.select("doc_id", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    flagged = words.join(F.broadcast(trusted.select("doc_id", F.lit(1).alias("good"))), "doc_id", "left")
    counts = (flagged.select(F.coalesce("good", F.lit(0)).alias("good"), F.explode(_buckets(F.col("hashes"), buckets)).alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("all"), F.sum("good").alias("good")))
    counts = saved(counts, "bucket-counts")
    total, good = counts.agg(F.coalesce(F.sum("all"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0))).first()
    expected = F.col("all") * F.lit(good / total if total else 0.0)
    return counts.select("bucket", F.log((F.col("good") + PRIOR) / (expected + PRIOR)).alias("ratio"))


def toxic_words(docs: DataFrame, trusted: DataFrame, toxic: DataFrame, toxic_ratio: float) -> DataFrame:
    """(word): hashes of words whose share of toxic documents is far above their share of trusted ones.

    A word counts once for each document. Its log ratio must exceed ``toxic_ratio``, which
    no word reaches that only a few toxic documents have. Without documents of both kinds there are none.
    """
    labelled = F.broadcast(trusted.select("doc_id", F.lit(0).alias("toxic")).unionByName(toxic.select("doc_id", F.lit(1).alias("toxic"))))
    sizes = dict(map(tuple, docs.select("doc_id").join(labelled, "doc_id").groupBy("toxic").count().collect()))
    scale = sizes.get(1, 0) / sizes[0] if sizes.get(0) else float("inf")
    words = F.array_distinct(F.array_remove(F.split(text_or_empty(), f"[{SPACES}]+"), ""))
    found = docs.join(labelled, "doc_id").select("toxic", F.explode(words).alias("w")).select("toxic", F.xxhash64("w").alias("word"))
    counts = found.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("good"))
    ratio = F.log((F.col("toxic") + TOXIC_PRIOR) / (F.col("good") * F.lit(scale) + TOXIC_PRIOR))
    return counts.where((ratio > toxic_ratio) & F.lit(bool(sizes.get(0)))).select("word")


def _some_ids(ids: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` ids with the least hashes."""
    return ids.where("doc_id is not null").select(F.col("doc_id").cast("long")).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def _judged(docs: DataFrame, trusted: DataFrame, toxic: DataFrame | None, threshold: float, toxic_ratio: float, buckets: int, trusted_limit: int) -> DataFrame:
    """(doc_id, th, measures, base_failed, toxic, score, kept) for every row of ``docs``; th is the text's hash."""
    ids = _some_ids(trusted, trusted_limit)
    ratios = saved(bucket_ratios(docs, ids, buckets), "bucket-ratios")
    rows = docs.select("doc_id", F.xxhash64(text_or_empty()).alias("th"), text_or_empty().alias("text")).withColumn("row", F.monotonically_increasing_id())
    measured = text_measures(rows)
    if toxic is None:
        measured = measured.withColumn("toxic", F.lit(False))
    else:
        clear = saved(toxic_words(docs, ids, _some_ids(toxic, trusted_limit), toxic_ratio), "toxic-words")
        measured = measured.withColumn("toxic", F.arrays_overlap("hashes", clear.agg(F.collect_list("word")).scalar()))
    facts = [c for c in measured.columns if c not in ("row", "hashes")]
    parts = measured.select("row", *facts, F.explode_outer(_buckets(F.col("hashes"), buckets)).alias("bucket"))
    # At most ``buckets`` rows, whatever the size of the corpus.
    scored = parts.join(F.broadcast(ratios), "bucket", "left").groupBy("row").agg(*(F.first(c).alias(c) for c in facts), F.coalesce(F.avg("ratio"), F.lit(0.0)).alias("score"))
    return scored.withColumn("kept", ~F.col("base_failed") & ~F.col("toxic") & (F.col("score") >= threshold))


def judge_documents(docs: DataFrame, trusted: DataFrame, threshold: float = -0.2, buckets: int = 1 << 17, trusted_limit: int = 20_000,
                    toxic: DataFrame | None = None, toxic_ratio: float = 1.6) -> DataFrame:
    """(doc_id, measures, base_failed, toxic, score, kept) for every row of ``docs`` (doc_id, text).

    ``trusted`` holds doc_ids of trusted documents; the ``trusted_limit`` of them
    with the least hashes are used, so that the list stays small enough for
    every executor. Shares in the raw corpus are counted over all documents. A
    document is kept if no base rule fails, its score reaches ``threshold`` and it has no toxic word.

    ``toxic`` holds doc_ids of toxic documents, limited likewise. A word is toxic if the log
    ratio of its shares of toxic and trusted documents exceeds ``toxic_ratio``.

    A missing or empty text has no words and fails the base rules. Repeated rows
    are judged alike. Without trusted documents every score is close to 0, so the
    base rules alone decide. Other columns are ignored.
    """
    return _judged(docs, trusted, toxic, threshold, toxic_ratio, buckets, trusted_limit).drop("row", "th")


def good_documents(docs: DataFrame, trusted: DataFrame, threshold: float = -0.2, buckets: int = 1 << 17, trusted_limit: int = 20_000,
                   toxic: DataFrame | None = None, toxic_ratio: float = 1.6) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_documents` keeps."""
    rejected = _judged(docs, trusted, toxic, threshold, toxic_ratio, buckets, trusted_limit).where("not kept")
    rejected = rejected.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), "th").distinct()
    return by_key(docs, saved(rejected, "rejected"), "left_anti").select(*docs.columns)
