"""Jobs over the corpus tables: each reads its whole table and returns one compact row per document or page.

Every job takes a session and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.corpus import read_table
from tripmart.llm.decontamination import contaminated_documents
from tripmart.llm.fill_in_middle import fill_in_middle, restored
from tripmart.llm.html_extraction import extract_text
from tripmart.llm.kd_sharding import shard_documents
from tripmart.llm.language_model import score_texts
from tripmart.llm.personal_data import find_personal_data
from tripmart.llm.poisson_mixing import mix_sources
from tripmart.llm.quality_rules import judge_documents
from tripmart.llm.simhash_dedup import near_duplicates
from tripmart.llm.substring_dedup import remove_repeated_words
from tripmart.llm.suffix_dedup import remove_repeated_bytes
from tripmart.llm.top_k_search import nearest
from tripmart.llm.vectors import complete, on_grid
from tripmart.llm.whitening import fit_whitening, identity_error, whitened


def repeated_word_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left in each document after passages of 50 words that an earlier document holds are removed."""
    kept = remove_repeated_words(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes left in each document after strings of 100 bytes that occurred earlier are removed."""
    kept = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents labelled good and not toxic."""
    return read_table(spark, data_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def toxic_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents labelled toxic."""
    return read_table(spark, data_dir, "labels").where("toxic = 1").select("doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for each document."""
    judged = judge_documents(read_table(spark, data_dir, "documents"), trusted_ids(spark, data_dir), toxic=toxic_ids(spark, data_dir))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, word for word or with small edits."""
    return contaminated_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document in 24 shards of nearly equal bytes."""
    placed = shard_documents(read_table(spark, data_dir, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate class of each document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus with each source at its target weight, every copy of a document a row of its own."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return extract_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document under word counts and under the interpolated model."""
    return score_texts(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")), F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight leading whitened components of each embedding, a row for each, with measures of the fit.

    ``deviation`` is the squared distance from the mean times n squared, an exact whole number; it is NULL where that exceeds a long.
    """
    vectors = read_table(spark, data_dir, "embeddings").where(complete("embedding")).select("vec_id", on_grid("embedding", 1024, 100_000).alias("x"))
    fitted = fit_whitening(vectors, "x", 8)
    n = F.lit(fitted.n).cast("long")
    off = F.zip_with("x", F.lit(fitted.sums).cast("array<long>"), lambda x, total: F.try_subtract(F.try_multiply(n, x), total))
    deviation = F.aggregate(off, F.lit(0).cast("long"), lambda all, d: F.try_add(all, F.try_multiply(d, d)))
    rows = vectors.select("vec_id", n.alias("n"), deviation.alias("deviation"), F.posexplode(whitened(vectors, "x", fitted)).alias("place", "whitened"))
    explained = F.element_at(F.lit(fitted.explained).cast("array<double>"), F.col("place") + 1)
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened",
                       explained.alias("explained"), F.lit(identity_error(vectors, "x", fitted)).alias("identity_error"))


def infilling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's fill-in-the-middle text and of the text restored from it."""
    made = fill_in_middle(read_table(spark, data_dir, "documents"))
    return made.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth embedding, found among all."""
    vectors = read_table(spark, data_dir, "embeddings").where(complete("embedding")).select("vec_id", on_grid("embedding", 256).alias("x"))
    return nearest(vectors.where("vec_id % 50 = 0"), vectors, k=5)
