"""Shared steps of the corpus operators: reading tables, keys of documents and tables saved for reuse."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.session import new_run_folder

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = "\\x20\\x09-\\x0D"
#: Stands for a missing doc_id, which sorts before every other.
NO_ID = -(2**63)


def let_workers_import(spark: SparkSession) -> None:
    """Python workers find this package where the driver has it, whatever folder they start in.

    On a cluster without a common installation, pass the package with ``--py-files`` as usual.
    """
    root, known = str(Path(__file__).resolve().parents[2]), spark.sparkContext.environment
    paths = [p for p in known.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        known["PYTHONPATH"] = os.pathsep.join([*paths, root])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the cluster's shared folder and read it back, so that later steps neither
    repeat the work nor depend on any one executor."""
    spark = df.sparkSession
    path = f"{new_run_folder(spark, name)}/rows"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def keyed(docs: DataFrame) -> DataFrame:
    """(id, th, th2, text): a document's key is its id and a hash of its text.

    Rows that repeat both are one document and get the same result. Both
    hashes together identify a text.
    """
    let_workers_import(docs.sparkSession)
    text = text_or_empty()
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
                       F.xxhash64(text).alias("th"), F.xxhash64(F.lit(1), text).alias("th2"), text.alias("text"))


def original_id(name: str = "id") -> Column:
    return F.when(F.col(name) != NO_ID, F.col(name)).alias("doc_id")


#: Two-number keys that may be broadcast: about 60 MB in an executor's memory.
KEYS_BROADCAST = 1_000_000


def by_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """The rows of ``docs`` whose key is (how = "left_semi") or is not ("left_anti") among ``keys`` (id, th).

    ``keys`` must be a saved table. It is broadcast if it is counted as small;
    otherwise both sides are shuffled by key.
    """
    few = keys.count() <= KEYS_BROADCAST
    keys = keys.select(F.col("id").alias("__id"), F.col("th").alias("__th"))
    keyed_docs = docs.withColumns({"__id": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), "__th": F.xxhash64(text_or_empty())})
    return keyed_docs.join(F.broadcast(keys) if few else keys, ["__id", "__th"], how)
