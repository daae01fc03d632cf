"""Mixing sources to target weights by repeating each document a Poisson number of times.

A source's rate is its target bytes over its bytes. The hash of a document is a
uniform number; inverting the Poisson distribution of its source's rate at that
number gives the document's copies, the same in every run. The copies are then
spread over the whole output by hashes of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.corpus import saved, text_or_empty


def poisson_steps(rate: Column) -> Column:
    """P(X <= 0), P(X <= 1), ... of a Poisson number with mean ``rate``, until the rest is below double precision."""
    last = F.ceil(rate + 10 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("all"))

    def step(a: Column, k: Column) -> Column:
        log = a["log"] + F.log(rate) - F.log(k)
        total = a["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.concat(a["all"], F.array(total)).alias("all"))
    steps = F.aggregate(F.sequence(F.lit(1), last), start, step, lambda a: a["all"])
    return F.when(rate > 0, steps).otherwise(F.array(F.lit(1.0)))


def source_rates(docs: DataFrame, weights: dict[str, float] | None, temperature: float, total_bytes: int | None) -> DataFrame:
    """(source, rate, steps): how often a document of each source is repeated on average."""
    sizes = saved(docs.groupBy("source").agg(F.sum(F.octet_length(text_or_empty()).cast("double")).alias("bytes")), "source-sizes")
    if weights is None:
        wanted = F.pow(F.col("bytes"), F.lit(temperature))
    else:
        pairs = [F.struct(F.lit(k).alias("key"), F.lit(float(v)).alias("value")) for k, v in weights.items()]
        wanted = F.coalesce(F.map_from_entries(F.array(*pairs))[F.col("source")], F.lit(0.0)) if pairs else F.lit(0.0)
    sizes = sizes.select("source", "bytes", F.when(F.col("bytes") > 0, wanted).otherwise(0.0).alias("wanted"))
    all_bytes, all_wanted = sizes.agg(F.coalesce(F.sum("bytes"), F.lit(0.0)), F.coalesce(F.sum("wanted"), F.lit(0.0))).first()
    goal = F.lit(float(all_bytes if total_bytes is None else total_bytes))
    rate = F.when(F.col("wanted") > 0, goal * F.col("wanted") / F.lit(all_wanted or 1.0) / F.col("bytes")).otherwise(0.0)
    rates = sizes.select("source", rate.alias("rate"))
    return saved(rates.select("source", "rate", poisson_steps(F.col("rate")).alias("steps")), "source-rates")


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.7, total_bytes: int | None = None, seed: int = 0) -> DataFrame:
    """The rows of ``docs``, each repeated by its Poisson number, in global random order, with their copy number from 1.

    ``weights`` gives each source's share of the output bytes; a source without
    a weight gets none. By default shares follow the sources' bytes to the power
    ``temperature``, which lifts small sources. The output has about
    ``total_bytes``, by default as many as the input.

    A missing source is a source of its own (it has no entry in ``weights``). Rows
    that repeat doc_id and text get equal numbers of copies. Sources without any
    text are left out, since no repetition gives them weight. Columns named ``copy`` are replaced.
    """
    names = [c for c in docs.columns if c.lower() != "copy"]
    rates = source_rates(docs, weights, temperature, total_bytes)
    key = F.struct(F.lit(seed).alias("seed"), F.col("d.doc_id").alias("doc_id"), text_or_empty("d.text").alias("text"))
    uniform = F.shiftrightunsigned(F.xxhash64(key), 11) / F.lit(float(1 << 53))
    # The rates are read from a table, so Spark knows their size and broadcasts them only if they are small.
    rated = docs.select(*names).alias("d").join(rates.alias("r"), F.col("d.source").eqNullSafe(F.col("r.source")))
    counted = rated.select(*(F.col(f"d.`{c}`") for c in names), F.size(F.filter("r.steps", lambda s: s <= uniform)).alias("__copies"))
    copies = counted.where("__copies > 0").select(*names, F.explode(F.sequence(F.lit(1), F.col("__copies"))).alias("copy"))
    order = F.xxhash64(F.lit(seed + 1), F.col("doc_id"), F.xxhash64(text_or_empty()), F.col("copy"))
    return copies.withColumn("__order", order).repartition("__order").sortWithinPartitions("__order").drop("__order")
