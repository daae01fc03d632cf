"""Reading landed trip files and the zone reference.

Two landing layouts are supported:

* a landing *folder* ``<root>/year=YYYY/month=MM/<file>.parquet``, where the
  folder gives ``year``/``month``, the file name gives ``source_file`` and the
  file's modification time gives ``file_landed_at``;
* a landing *table* that already carries those four columns (one row per
  landed row, every landing of a file included).

Both are read with the declared feed schema rather than inferred from
footers, so a month whose files carry an extra column still reads. Integer
columns that some months store as 64-bit are read as long and narrowed to
the declared int afterwards (a value that does not fit becomes NULL).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.schemas import (
    BRONZE_COLUMNS,
    BRONZE_TRIPS_READ,
    LANDED_TRIPS,
    LANDED_TRIPS_READ,
    RAW_ZONES,
    WIDE_ON_READ,
)


def narrow(df: DataFrame, schema=LANDED_TRIPS) -> DataFrame:
    """Columns read with wider types, back to the declared feed types, in declared order."""
    return df.select(*[
        F.col(f.name).try_cast(f.dataType).alias(f.name) if f.name in WIDE_ON_READ else F.col(f.name)
        for f in schema.fields
    ])


def read_landing_table(spark: SparkSession, path: str) -> DataFrame:
    """A landing table with source and landing columns, read with the declared schema."""
    return narrow(spark.read.schema(LANDED_TRIPS_READ).parquet(path))


def read_landing_folder(spark: SparkSession, path: str) -> DataFrame:
    """A ``year=/month=`` landing folder; file name and modification time become landing columns."""
    df = spark.read.schema(BRONZE_TRIPS_READ).option("basePath", path).parquet(path)
    return narrow(df.select(
        *BRONZE_COLUMNS,
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("file_landed_at"),
    ))


def read_zone_csv(spark: SparkSession, path: str, infer: bool = True) -> DataFrame:
    """The raw zone CSV with a header; ``infer`` types the id, otherwise the declared schema applies."""
    reader = spark.read.option("header", "true")
    if infer:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(RAW_ZONES).csv(path)
