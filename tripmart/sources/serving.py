"""Warehouse-side loads of the exported marts into typed serving tables.

A serving table is created empty (or replaced) before each load, so a rerun
never doubles rows. Loads map exported columns to serving columns by
position or by name ignoring case, convert each value, and carry on past
rows that cannot be loaded: such a row is returned as rejected, with the
serving columns that caused it, instead of failing the load.
"""

from __future__ import annotations

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tripmart.operators.sizing import materialize_and_count
from tripmart.sources.tables import append_rows, files_in, write_table

NUMBER = LongType()
N12 = DecimalType(12, 2)
N10 = DecimalType(10, 2)


@dataclass(frozen=True)
class ServingColumn:
    name: str
    dtype: DataType
    max_length: int | None = None  # declared text length, None for unbounded


@dataclass(frozen=True)
class ServingTable:
    name: str
    columns: tuple[ServingColumn, ...]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c.name, c.dtype, True) for c in self.columns])


def _table(name: str, cols: list[tuple]) -> ServingTable:
    return ServingTable(name, tuple(ServingColumn(*c) for c in cols))


# Serving tables: column names, types and declared text lengths.
SERVING_BOROUGH = _table("DAILY_BOROUGH", [
    ("TRIP_DATE", DateType()), ("DAY_OF_WEEK", StringType()), ("IS_WEEKEND", StringType()),
    ("PICKUP_BOROUGH", StringType()), ("DROPOFF_BOROUGH", StringType()), ("TRIP_COUNT", NUMBER),
    ("TOTAL_REVENUE", N12), ("TOTAL_FARE", N12), ("TOTAL_TIPS", N12), ("TOTAL_DRIVER_PAY", N12),
    ("TOTAL_DISTANCE", N12), ("AVG_TRIP_DISTANCE", N10), ("AVG_TRIP_DURATION", N10),
    ("AVG_FARE_PER_TRIP", N10), ("YEAR", NUMBER), ("MONTH", NUMBER),
])
SERVING_ZONE = _table("DAILY_ZONE", [
    ("TRIP_DATE", DateType()), ("PULOCATIONID", NUMBER), ("DOLOCATIONID", NUMBER),
    ("IS_AIRPORT_TRIP", StringType(), 10), ("TRIP_COUNT", NUMBER), ("TOTAL_REVENUE", N12),
    ("AVG_TRIP_DISTANCE", N10), ("AVG_TRIP_DURATION", N10), ("AVG_FARE_PER_TRIP", N10),
    ("TOTAL_DRIVER_PAY", N12), ("PICKUP_ZONE", StringType(), 100), ("PICKUP_BOROUGH", StringType(), 50),
    ("PICKUP_SERVICE_ZONE", StringType(), 50), ("DROPOFF_ZONE", StringType(), 100),
    ("DROPOFF_BOROUGH", StringType(), 50), ("DROPOFF_SERVICE_ZONE", StringType(), 50),
    ("YEAR", NUMBER), ("MONTH", NUMBER), ("DAY", NUMBER),
])
SERVING_SERVICE = _table("DAILY_SERVICE", [
    ("TRIP_DATE", DateType()), ("DAY_OF_WEEK", StringType(), 20), ("IS_WEEKEND", StringType(), 10),
    ("SHARED_REQUEST_FLAG", StringType(), 10), ("WAV_REQUEST_FLAG", StringType(), 10),
    ("TRIP_COUNT", NUMBER), ("TOTAL_REVENUE", N12), ("AVG_FARE_PER_TRIP", N10),
    ("SHARED_MATCHED_COUNT", NUMBER), ("WAV_MATCHED_COUNT", NUMBER), ("AVG_TRIP_DISTANCE", N10),
    ("AVG_TRIP_DURATION", N10), ("YEAR", NUMBER), ("MONTH", NUMBER),
])
SERVING_TABLES = {"daily_borough": SERVING_BOROUGH, "daily_zone": SERVING_ZONE,
                  "daily_service": SERVING_SERVICE}

DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"
WHOLE_TEXT = r"^\s*[+-]?\d+\s*$"
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"


def list_staged_files(spark: SparkSession, path: str) -> DataFrame:
    """Data files below ``path`` with their sizes (path, length), without reading their content."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(path))
    return files.select("path", "length", "modificationTime")


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """Read exported Parquet from a stage folder."""
    return spark.read.parquet(path)


def check_staged_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, file_name, staged_records) of every Parquet file in ``folder``; the count is NULL if the file is damaged.

    A file is whole if reading all its columns gives as many rows as its footer
    states. Spark does both counts for all files at once and stops reading a file
    at its first damaged page.
    """
    spark_reads = spark.read.option("ignoreCorruptFiles", "true").option("pathGlobFilter", "*.parquet")
    files = files_in(spark, folder)
    try:
        rows = spark_reads.option("mergeSchema", "true").parquet(folder)
    except AnalysisException as error:  # not one footer can be read
        if "UNABLE_TO_INFER_SCHEMA" not in str(error):
            raise
        return files.withColumn("staged_records", F.lit(None).cast("long"))
    name = F.col("_metadata.file_name").alias("file_name")
    stated = rows.select(name).groupBy("file_name").agg(F.count("*").alias("stated"))
    found = rows.select(name, F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]).alias("all")).groupBy("file_name").agg(F.count("*").alias("found"), F.bit_xor("all").alias("read"))
    # Asking for the combined hash makes Spark read the columns and not only count rows.
    whole = F.when((F.col("stated") == F.col("found")) & F.col("read").isNotNull(), F.col("stated"))
    counted, _ = materialize_and_count(files.join(stated, "file_name", "left").join(found, "file_name", "left").select("path", "file_name", "stated", whole.alias("staged_records")))
    # Files without rows are in neither count, and nor are those without a footer.
    empty = [r["path"] for r in counted.where("stated is null").select("path").collect() if _has_footer(spark, r["path"])]
    return counted.select("path", "file_name", F.when(F.col("path").isin(empty), 0).otherwise(F.col("staged_records")).alias("staged_records"))


def _has_footer(spark: SparkSession, path: str) -> bool:
    try:
        return bool(spark.read.parquet(path).columns)
    except (PySparkException, Py4JJavaError):
        return False


def create_serving_table(spark: SparkSession, table: ServingTable, path: str) -> None:
    """Create the serving table empty, replacing any earlier one."""
    write_table(spark.createDataFrame([], table.schema), path)


def convert(value: Column, source_type: DataType, target: DataType) -> Column:
    """One value converted to a serving type; NULL where it cannot be.

    Booleans become 'true'/'false'; text becomes a date only as a real
    YYYY-MM-DD day, a number only when written plainly.
    """
    if isinstance(target, StringType):
        return value.cast("string")
    if isinstance(source_type, StringType):
        if isinstance(target, DateType):
            return F.when(value.rlike(DATE_TEXT), F.try_to_date(value, "yyyy-MM-dd"))
        if isinstance(target, LongType):
            return F.when(value.rlike(WHOLE_TEXT), F.trim(value).try_cast(target))
        if isinstance(target, DecimalType):
            return F.when(value.rlike(DECIMAL_TEXT), F.trim(value).try_cast(target))
    if isinstance(source_type, BooleanType) and not isinstance(target, StringType):
        return F.lit(None).cast(target)
    return value.try_cast(target)


def _problems(source: DataFrame, table: ServingTable, mapping: dict[str, str | None]) -> tuple[list[Column], Column]:
    """Converted serving columns and an array of the serving column names that failed."""
    types = {f.name: f.dataType for f in source.schema.fields}
    converted, failures = [], []
    for col in table.columns:
        src = mapping.get(col.name)
        if src is None:
            converted.append(F.lit(None).cast(col.dtype).alias(col.name))
            continue
        raw = F.col(f"`{src}`")
        value = convert(raw, types[src], col.dtype)
        bad = raw.isNotNull() & value.isNull()
        if col.max_length is not None:
            bad = bad | (F.length(value) > col.max_length)
        converted.append(value.alias(col.name))
        failures.append(F.when(bad, F.lit(col.name)))
    failed = F.filter(F.array(*failures), lambda x: x.isNotNull()) if failures else F.array().cast("array<string>")
    return converted, failed


def match_by_position(source: DataFrame, table: ServingTable) -> dict[str, str | None]:
    """Serving column i takes source column i."""
    return {col.name: (source.columns[i] if i < len(source.columns) else None)
            for i, col in enumerate(table.columns)}


def match_by_name(source: DataFrame, table: ServingTable) -> dict[str, str | None]:
    """Serving columns take the source column of the same name ignoring case.

    A missing column loads as NULL; extra source columns are dropped; two
    source columns differing only in case are an error.
    """
    by_lower: dict[str, str] = {}
    for name in source.columns:
        key = name.lower()
        if key in by_lower:
            raise ValueError(f"ambiguous columns {by_lower[key]!r} and {name!r}")
        by_lower[key] = name
    return {col.name: by_lower.get(col.name.lower()) for col in table.columns}


def tolerant_load(source: DataFrame, table: ServingTable, mapping: dict[str, str | None]) -> tuple[DataFrame, DataFrame]:
    """(loaded, rejected): converted rows, and the source rows that failed with ``rejected_columns``.

    Both come from one pass that tags every row; a row is rejected when a
    non-NULL value fails to convert or a text exceeds its declared length.
    """
    converted, failed = _problems(source, table, mapping)
    tagged = source.select(
        F.struct(*[F.col(f"`{c}`") for c in source.columns]).alias("_src"),
        *converted,
        failed.alias("rejected_columns"),
    )
    ok = F.size("rejected_columns") == 0
    loaded = tagged.where(ok).select(*[c.name for c in table.columns])
    rejected = tagged.where(~ok).select("_src.*", "rejected_columns")
    return loaded, rejected


def load_serving(spark: SparkSession, source: DataFrame, table: ServingTable, path: str,
                 by_name: bool = True) -> tuple[DataFrame, DataFrame]:
    """Recreate the serving table at ``path`` empty, load ``source`` into it, return (loaded, rejected).

    ``loaded`` is read back from the table.
    """
    mapping = match_by_name(source, table) if by_name else match_by_position(source, table)
    create_serving_table(spark, table, path)
    loaded, rejected = tolerant_load(source, table, mapping)
    append_rows(loaded, path)
    back = spark.read.schema(table.schema).parquet(path)
    return back, rejected


def load_damaged_stage(spark: SparkSession, folder: str, table: ServingTable, path: str, by_name: bool = True) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load a stage folder whose files may be damaged; (report, loaded, rejected).

    The serving table goes to ``path``/table, the refused rows to ``path``/rejected.
    A damaged file adds no row, not even from its whole parts. The report has
    file_name, readable, staged_records, loaded_records and rejected_records for
    every staged file, the counts NULL for damaged ones. ``rejected`` names each
    row's file in ``staged_file``.
    """
    files, _ = materialize_and_count(check_staged_files(spark, folder))
    whole = [r["path"] for r in files.where("staged_records > 0").select("path").collect()]  # names of files, not their rows
    if whole:
        staged = spark.read.option("mergeSchema", "true").parquet(*whole)
        staged = staged.select("*", F.col("_metadata.file_name").alias("staged_file"))
    else:
        staged = spark.createDataFrame([], StructType([*table.schema, StructField("staged_file", StringType())]))
    loaded, rejected = load_serving(spark, staged, table, f"{path}/table", by_name)
    rejected.write.parquet(f"{path}/rejected")
    rejected = spark.read.schema(rejected.schema).parquet(f"{path}/rejected")
    refused = rejected.groupBy(F.col("staged_file").alias("file_name")).agg(F.count("*").alias("refused"))
    refused_records = F.when(F.col("staged_records").isNotNull(), F.coalesce("refused", F.lit(0)))
    report = files.join(refused, "file_name", "left").select(
        "file_name", F.col("staged_records").isNotNull().alias("readable"), "staged_records",
        (F.col("staged_records") - refused_records).alias("loaded_records"), refused_records.alias("rejected_records"))
    return report, loaded, rejected
