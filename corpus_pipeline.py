"""From raw documents to shards ready for training.

Low-quality documents go first, then near-duplicates and documents that hold
benchmark items; the rest is mixed to the target weight of each source and
dealt out to shards. Each stage's result is written before the next one reads it.

Documents without text go in the first stage, as too short. Missing ids, languages
and sources are values like any other, and repeated rows are near-duplicates, of
which one stays. Further columns are carried along. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.llm.corpus import read_table
from tripmart.llm.decontamination import clean_documents
from tripmart.llm.jobs import toxic_ids, trusted_ids
from tripmart.llm.kd_sharding import shard_documents
from tripmart.llm.poisson_mixing import mix_sources
from tripmart.llm.quality_rules import good_documents
from tripmart.llm.simhash_dedup import one_of_each_group
from tripmart.session import new_run_folder


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return good_documents(docs, trusted_ids(spark, sf_dir), toxic=toxic_ids(spark, sf_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return clean_documents(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that sources reach their target weights."""
    return mix_sources(docs).select(*docs.columns)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every remaining copy with its shard and slot."""
    return shard_documents(docs)


STAGES = [("quality", quality), ("near_duplicates", near_duplicates), ("decontamination", decontamination), ("mixing", mixing), ("sharding", sharding)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; the last stage's rows are returned."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
