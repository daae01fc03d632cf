"""Finding personal data: strict patterns, and boosted trees over looser candidates.

Strict patterns find e-mail addresses, IP addresses, card and phone numbers, and
checks drop what only looks like them. Loose generators propose many more spans,
which may overlap. Gradient-boosted trees learn from the format and context of those
that strict patterns confirm, and from the same spans written as people write them to
each other: phone numbers without the country, addresses with "[at]". A threshold
calibrated on held-out candidates decides which others count as personal data too.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.corpus import saved, text_or_empty

KINDS = ("email", "ip", "card", "phone")
#: What a strict span looks like. Lookbehinds keep the search linear: a match can only begin where a run of its first characters does.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Loose candidates: numbers in groups, and addresses written to hide from strict patterns.
LOOSE = {
    "number": r"(?<![0-9])[+(]?[0-9][\x20().0-9-]{5,}[0-9]",
    "address": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++\x20?(?:@|[(\[]at[)\]])\x20?[a-z0-9-]+(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[a-z0-9-]+)+",
}
CONTEXT = 24


def _matches(kind: str) -> Column:
    """Every match of a text with the length of the gap before it and the characters around it."""
    gaps, found = F.col(f"{kind}_gaps"), F.col(f"{kind}_found")
    around = lambda m, i: F.struct(F.lit(kind).alias("kind"), i.alias("k"), F.char_length(F.get(gaps, i)).alias("gap"), m.alias("match"),
                                   F.right(F.get(gaps, i), F.lit(CONTEXT)).alias("before"), F.left(F.get(gaps, i + 1), F.lit(CONTEXT)).alias("after"))
    return F.transform(found, around)


def _passes(match: Column) -> Column:
    """Whether a strict match holds what its kind needs."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    return (F.when(F.col("kind") == "ip", match.rlike(r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$"))
            .when(F.col("kind") == "card", F.expr("luhn_check(regexp_replace(match, '[^0-9]', ''))"))
            .when(F.col("kind") == "phone", F.char_length(digits).between(10, 15)).otherwise(F.lit(True)))


def _all_matches(docs: DataFrame) -> DataFrame:
    """(row, doc_id, matches) for every row of ``docs``; row is a number of its own."""
    patterns = STRICT | LOOSE
    text = docs.select("doc_id", text_or_empty().alias("text"))
    split = text.select("doc_id", *(c for k, p in patterns.items() for c in (F.split("text", p).alias(f"{k}_gaps"), F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(f"{k}_found"))))
    return saved(split.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.concat(*(_matches(k) for k in patterns)).alias("matches")), "matches")


def candidates(matched: DataFrame) -> DataFrame:
    """(row, kind, match, before, after, start, end) of all strict and loose matches."""
    found = matched.select("row", F.explode("matches").alias("m")).select("row", "m.*")
    so_far = Window.partitionBy("row", "kind").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.char_length("match")).over(so_far)
    return found.withColumn("end", end).select("row", "kind", "match", "before", "after", (F.col("end") - F.char_length("match")).alias("start"), "end")


def _features() -> list[Column]:
    """Numbers that describe a candidate's format and context, but not whether a check passes."""
    match, before, after = F.col("match"), F.col("before"), F.col("after")
    flag = lambda c: c.cast("double")
    count = lambda chars: F.char_length(F.regexp_replace(match, f"[^{chars}]+", "")).cast("double")
    near = lambda words: flag(F.lower(before).rlike(rf"(?:{words})[^a-z]*$"))
    return [count("0-9"), F.char_length(match).cast("double"), count(r"\x20"), count("."), count("()"), count("-"), flag(match.startswith("+")), flag(match.contains("@")),
            F.size(F.split(match, "[^0-9]+")).cast("double"), flag(before.rlike("[A-Za-z0-9]$")), flag(after.rlike("^[A-Za-z0-9]")), flag(before.rlike("[\"'=_/]$")),
            near("tel|phone|call|fax|mobile"), near("card|visa|account|iban"), near("mail|contact|write to"), near("ip|host|server|address")]


def _teaching(loose: DataFrame) -> DataFrame:
    """The candidates to learn from, and rewritten copies of the confirmed ones.

    An unconfirmed candidate after a word such as "call" or "write to" may well be
    personal data, so it is no example of the opposite.
    """
    match = F.col("match")
    invited = F.lower("before").rlike(r"(?:tel|phone|call|fax|mobile|mail|contact|write to)[^a-z]*$")
    rewritten = {
        "national": F.regexp_replace(match, r"^\+[0-9]{1,3}[\x20.-]+", ""),
        "disguised": F.when(match.contains("@"), F.replace(F.replace(match, F.lit("@"), F.lit(" [at] ")), F.lit("."), F.lit(" [dot] "))),
    }
    forms = F.array(match, *(F.when((F.col("label") == 1) & (new != match), new) for new in rewritten.values()))
    known = loose.where((F.col("label") == 1) | ~invited)
    return known.select("before", "after", "label", F.explode(F.array_compact(forms)).alias("match"))


def _added(loose: DataFrame, training_limit: int, precision: float, seed: int) -> DataFrame | None:
    """(row, kind, start, end) of loose candidates that the trees take for personal data; None if there is nothing to learn from.

    ``loose`` tells by ``label`` whether strict patterns confirm a candidate.
    """
    part = F.pmod(F.xxhash64("match", F.lit(seed)), F.lit(4)) == 0
    # Copies count once here, or those of one document could fill the sample.
    known = _teaching(loose)
    different = known.where(~part).select("match", "before", "after", "label").distinct()
    sample = saved(different.orderBy(F.xxhash64(F.lit(seed), "match", "before"), "match", "before", "after", "label").limit(training_limit), "candidate-sample")
    if sample.select("label").distinct().count() < 2 or known.where(part).select("label").distinct().count() < 2:
        return None
    inputs = [f"f{k}" for k in range(len(_features()))]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    described = lambda df: assembler.transform(df.withColumns(dict(zip(inputs, _features()))))
    model = GBTClassifier(maxIter=10, maxDepth=3, stepSize=0.3, seed=seed).fit(described(sample).select("features", F.col("label").cast("double").alias("label")))
    chance = F.floor(100 * vector_to_array("probability")[1]).cast("int")
    judged = lambda df: model.transform(described(df)).withColumn("chance", chance)
    held_out = judged(known.where(part)).groupBy("chance").agg(F.count("*").alias("n"), F.sum("label").alias("good")).orderBy(F.desc("chance")).collect()
    threshold, n, good = 101, 0, 0
    for r, lower in zip(held_out, [*(r["chance"] for r in held_out[1:]), 0], strict=True):
        n, good = n + r["n"], good + r["good"]
        if good >= precision * n:
            threshold = (r["chance"] + lower) // 2 + 1  # halfway to the next lower chance that occurs
    match = F.col("match")
    digits = F.char_length(F.regexp_replace(match, "[^0-9]", ""))
    kind = F.when(F.col("kind") == "address", "email").when(match.rlike(STRICT["ip"]), "ip").when(digits >= 14, "card").otherwise("phone")
    return judged(loose.where("label = 0")).where(F.col("chance") >= threshold).select("row", kind.alias("kind"), "start", "end")


def find_personal_data(docs: DataFrame, training_limit: int = 20_000, precision: float = 0.95, seed: int = 0) -> DataFrame:
    """(doc_id, base, spans) for every row of ``docs`` (doc_id, text).

    Both are lists of (kind, start, end), in code points with the end exclusive,
    ordered by start and then kind. ``base`` holds what strict patterns find and
    checks confirm, ``spans`` these and the spans that the trees add. The trees learn from
    ``training_limit`` different candidates with the least hashes among three quarters of them. All
    candidates of the last quarter set the threshold at which ``precision`` of the chosen ones are confirmed.
    Rewritten copies of confirmed spans count as confirmed in both.

    A missing or empty text has no spans. Repeated rows get equal results. If no
    candidate is confirmed, or all are, nothing is added. Other columns are ignored.
    """
    rows = _all_matches(docs)
    found = saved(candidates(rows), "candidates")
    base = found.where(F.col("kind").isin(*KINDS)).where(_passes(F.col("match"))).select("row", "kind", "start", "end")
    order = F.struct("start", F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("rank"), "kind", "end")
    by_row = base.groupBy("row").agg(F.sort_array(F.collect_list(order)).alias("base"))
    loose = found.where(F.col("kind").isin(*LOOSE)).join(by_row, "row", "left")
    overlaps = F.exists("base", lambda b: (b["start"] < F.col("end")) & (b["end"] > F.col("start")))
    loose = saved(loose.withColumn("label", F.coalesce(overlaps, F.lit(False)).cast("int")).drop("base"), "loose-candidates")
    added = _added(loose, training_limit, precision, seed)
    every = base if added is None else base.unionByName(added)
    spans = every.groupBy("row").agg(F.sort_array(F.collect_set(order)).alias("spans"))
    plain = lambda c: F.transform(F.coalesce(F.col(c), F.array()), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return rows.select("row", "doc_id").join(by_row, "row", "left").join(spans, "row", "left").select("doc_id", plain("base").alias("base"), plain("spans").alias("spans"))
