"""Stored layers as named tables of Spark's catalogue.

The tables are external: the catalogue knows where their files lie, and dropping a
name leaves the files. With a shared metastore every session of the cluster sees
them; otherwise the names last as long as the session.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def name_tables(spark: SparkSession, paths: dict[str, str]) -> None:
    """Make each stored Parquet table known by its name, with the columns and partitions it has now.

    An earlier table of that name is replaced, its columns included. Run it again
    after an update, so that new partitions are found. A table whose files the
    catalogue itself owns is not replaced, since that would delete them.
    """
    for name, path in paths.items():
        if spark.catalog.tableExists(name):
            if spark.catalog.getTable(name).tableType == "MANAGED":
                raise ValueError(f"{name} is a managed table; drop or rename it first")
            spark.sql(f"DROP TABLE {name}")
        table = spark.catalog.createTable(name, path=path, source="parquet")
        if any(c.isPartition for c in spark.catalog.listColumns(name)):
            spark.catalog.recoverPartitions(name)
        assert table.columns


def describe_tables(spark: SparkSession, names: list[str]) -> DataFrame:
    """table_name, column_name, data_type, is_partition, records, null_records for every column of the named tables.

    One pass over a table counts its rows and the NULLs of all its columns.
    """
    parts = []
    for name in names:
        columns = spark.catalog.listColumns(name)
        counts = spark.table(name).agg(F.count("*").alias("records"), *[F.count_if(F.col(f"`{c.name}`").isNull()).alias(f"nulls{i}") for i, c in enumerate(columns)])
        rows = F.array(*[F.struct(F.lit(c.name).alias("column_name"), F.lit(c.dataType).alias("data_type"), F.lit(c.isPartition).alias("is_partition"),
                                  F.col("records"), F.col(f"nulls{i}").alias("null_records")) for i, c in enumerate(columns)])
        parts.append(counts.select(F.inline(rows)).select(F.lit(name.rpartition(".")[2]).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)
