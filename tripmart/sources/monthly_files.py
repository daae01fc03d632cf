"""Monthly trip files as their publisher names them, imported from one flat folder.

Files of different years have different columns and types. Files with the same
columns and types are read together; the groups are then brought to common types
and joined by column name, so the result does not depend on which file is read first.
"""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, DataType, DoubleType, FloatType, IntegerType, LongType, ShortType, StringType, StructType

from tripmart.session import pin_utc
from tripmart.sources.tables import files_in, read_table, write_table

#: The first year and month in a file's name, such as 2024-03.
MONTH_IN_NAME = r"(\d{4})-(0[1-9]|1[0-2])"
WHOLE, FRACTIONAL = (ByteType, ShortType, IntegerType, LongType), (FloatType, DoubleType)
#: Footers read at the same time.
READERS = 16


def common_type(types: set[DataType]) -> DataType:
    """The type that holds a column's values from all files: whole numbers become long, different kinds text."""
    if all(isinstance(t, WHOLE) for t in types):
        return LongType()
    if all(isinstance(t, WHOLE + FRACTIONAL) for t in types):
        return DoubleType()
    return next(iter(types)) if len(types) == 1 else StringType()


def read_monthly_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Every row of the files at ``paths`` with all columns that any of them has, and year and month from their names.

    A column that a file lacks is NULL in its rows. Names that differ only in case
    are one column. A file's own columns ``year`` and ``month`` are kept as
    ``stored_year`` and ``stored_month``.
    """
    pin_utc(spark)
    with ThreadPoolExecutor(READERS) as readers:  # a few files a month; each call reads one footer
        schemas = list(readers.map(lambda path: spark.read.parquet(path).schema, paths))
    groups: dict[str, tuple[StructType, list[str]]] = defaultdict(lambda: (StructType(), []))
    types: dict[str, set[DataType]] = defaultdict(set)
    spelled: dict[str, str] = {}
    for path, schema in sorted(zip(paths, schemas, strict=True), key=lambda x: x[0].rpartition("/")[2]):
        groups[schema.json()] = (schema, [*groups[schema.json()][1], path])
        for field in schema:
            types[field.name.lower()].add(field.dataType)
            spelled.setdefault(field.name.lower(), field.name)
    stored = {"year": "stored_year", "month": "stored_month"}
    parts = []
    for schema, files in groups.values():
        rows = spark.read.schema(schema).parquet(*files)
        part = lambda group: F.regexp_extract(F.col("_metadata.file_name"), MONTH_IN_NAME, group).cast("int")
        columns = [F.col(f.name).cast(common_type(types[f.name.lower()])).alias(stored.get(f.name.lower(), spelled[f.name.lower()])) for f in schema]
        parts.append(rows.select(*columns, part(1).alias("year"), part(2).alias("month")))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.select(*[stored.get(name, spelled[name]) for name in types], "year", "month")


def import_monthly_files(spark: SparkSession, folder: str, output: str) -> tuple[DataFrame, DataFrame]:
    """Import a flat folder of monthly files into a bronze table; (its rows read back, the refused files).

    The table goes to ``output``/trips, partitioned by the year and month in each
    file's name. Files whose name has no month are refused whole and listed in
    ``output``/refused (file_name). ``ValueError`` if no file can be imported.
    """
    files, named = files_in(spark, folder), F.col("file_name").rlike(MONTH_IN_NAME)
    accepted = [r["path"] for r in files.where(named).collect()]  # names of files, not their rows
    write_table(files.where(~named).select("file_name"), f"{output}/refused")
    if not accepted:
        raise ValueError(f"{folder} has no file named after a month")
    rows = read_monthly_files(spark, accepted)
    write_table(rows.hint("rebalance", "year", "month"), f"{output}/trips", ["year", "month"])
    return read_table(spark, f"{output}/trips", rows.schema), read_table(spark, f"{output}/refused")
