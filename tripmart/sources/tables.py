"""Writing and reading layered tables stored as partitioned Parquet folders.

A *full replace* rewrites the whole table, schema and partitioning included.
A *partition replace* rewrites only the partitions present in the written
rows (dynamic overwrite) and leaves the others as they were; a *month replace*
rewrites the listed months, those without rows included. A table is
never rewritten in place while it is being read: compaction and clustering
write to a new folder.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@contextmanager
def _short_timestamps(spark: SparkSession) -> Iterator[None]:
    """Store timestamps as 64-bit numbers, quicker to write and read than the 96-bit form; the session's own choice returns after."""
    key = "spark.sql.parquet.outputTimestampType"
    chosen = spark.conf.get(key)
    spark.conf.set(key, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        spark.conf.set(key, chosen)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet", rows_per_file: int | None = None) -> None:
    """Fully replace the table at ``path`` with ``df``."""
    writer = df.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "static")
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with _short_timestamps(df.sparkSession):
        writer.save(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Replace only the partitions that ``df`` has rows for; other partitions keep their files."""
    writer = df.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    with _short_timestamps(df.sparkSession):
        writer.save(path)


def in_months(months: list[tuple[int, int]]) -> Column:
    """Whether a row's year and month are among ``months``; on partition columns only those folders are read."""
    return (F.col("year") * 100 + F.col("month")).isin([100 * year + month for year, month in months])


def _files_of_months(spark: SparkSession, path: str, months: list[tuple[int, int]]) -> set[str]:
    try:
        listed = spark.read.schema("unread int").option("recursiveFileLookup", "true").parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error):
            return set()
        raise
    folders = tuple(f"/year={year}/month={month}/" for year, month in months)
    return {file for file in listed.inputFiles() if any(folder in file for folder in folders)}


def replace_months(df: DataFrame, path: str, months: list[tuple[int, int]], partition_by: list[str]) -> None:
    """Replace all partitions of ``months`` with the months' rows of ``df``; other months keep their files.

    One job writes every partition that has rows. Partitions that have none any
    more still hold their old files after it and are then emptied, so days and
    months that lost all rows become empty. ``partition_by`` starts with year and
    month. ``months`` is a short list, not data.
    """
    if not months:
        return
    before = _files_of_months(df.sparkSession, path, months)
    replace_partitions(df.where(in_months(months)), path, partition_by)
    left = before & _files_of_months(df.sparkSession, path, months)
    nothing = df.limit(0).drop(*partition_by)
    for folder in sorted({file.rpartition("/")[0] for file in left}):
        nothing.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder)


def require_new_folder(spark: SparkSession, path: str) -> None:
    """Fail if ``path`` holds any file, so that a run never replaces tables it did not write."""
    try:
        found = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
                 .select("path").head(1))
    except AnalysisException:  # no such folder yet
        return
    if found:
        raise FileExistsError(f"{path} holds files already; name a new folder")


def append_rows(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    writer = df.write.format(fmt).mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_table(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """Read a stored table; with ``schema`` the columns come back in that order and type."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    return df.select(*schema.fieldNames()) if schema is not None else df


def read_partition(spark: SparkSession, path: str, schema, **values: int) -> DataFrame:
    """Rows of one partition, e.g. ``year=2024, month=3`` (given in partitioning order).

    Only that partition's folder is listed and read: the reader is pointed at
    ``path/year=2024/month=3`` with ``basePath`` set to the table, so the
    partition columns still come from the folder names. A partition that does
    not exist reads as no rows.
    """
    folder = "/".join([path.rstrip("/")] + [f"{name}={value}" for name, value in values.items()])
    reader = spark.read.format("parquet").schema(schema).option("basePath", path)
    try:
        df = reader.load(folder).select(*schema.fieldNames())
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)
    for name, value in values.items():
        df = df.where(F.col(name) == F.lit(value))
    return df


def files_in(spark: SparkSession, folder: str) -> DataFrame:
    """(path, file_name) of every Parquet file in ``folder``, files without content included."""
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(folder).inputFiles()
    paths = [unquote(path) for path in listed]
    return spark.createDataFrame([(path, path.rpartition("/")[2]) for path in paths], "path string, file_name string")


def export_parquet(df: DataFrame, path: str) -> None:
    """Unpartitioned export for a warehouse load: date parts stay ordinary columns."""
    df.write.mode("overwrite").parquet(path)
