"""File layout of stored tables: compaction and Z-order clustering.

Both rewrite a table into a new folder with the same rows and partitioning.

Compaction numbers the rows of every partition by their place in the stored
files. A row's number tells which output file it belongs to, so a partition gets
exactly ceil(rows / rows_per_file) files, and the files of a large partition are
written by as many tasks.

Z-order maps each clustering column to an order-preserving integer, then
interleaves their bits into one key. Rows are range-partitioned and sorted
on (partition columns, key), so every file covers a narrow range of each
clustering column and min/max statistics skip most files for a point filter
on either column.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, StringType, TimestampType

from tripmart.operators.sizing import DEFAULT_BROADCAST_ROWS, hint_broadcast, materialize_and_count, writer_tasks
from tripmart.sources.tables import write_table

# Bits per clustering column in the interleaved key.
KEY_BITS = 10


def compact_files(source: DataFrame, path: str, partition_by: list[str], rows_per_file: int) -> None:
    """Rewrite a stored Parquet table into ``path`` with as few files as ``rows_per_file`` allows.

    ``source`` is the table as read from its files, with neither rows nor files left out.
    """
    if rows_per_file <= 0:
        raise ValueError("rows_per_file must be positive")
    placed = source.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_index"))
    sizes = placed.groupBy(*partition_by, "_file").agg(F.count("*").alias("_rows"))
    files, n = materialize_and_count(sizes)
    earlier = Window.partitionBy(*partition_by).orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("_file", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    numbered = placed.join(hint_broadcast(offsets, n <= DEFAULT_BROADCAST_ROWS), "_file")
    target = F.floor((F.col("_offset") + F.col("_index")) / rows_per_file)
    tasks = max(writer_tasks(source), math.ceil((files.agg(F.sum("_rows")).first()[0] or 0) / rows_per_file))
    # A task may get several files of a partition. All but one in a partition are full, so cutting by rows restores them.
    routed = numbered.withColumn("_target", target).repartition(tasks, *partition_by, "_target")
    write_table(routed.select(*source.columns), path, partition_by, rows_per_file=rows_per_file)


def _ordinal_key(df: DataFrame, name: str, partition_by: list[str] | None = None) -> tuple[DataFrame, Column]:
    """An order-preserving integer in [0, 2**KEY_BITS] for column ``name``; NULL sorts first.

    Dates and numbers are scaled between their minimum and maximum within each
    partition (one small aggregate row per partition, broadcast), so that every
    clustering column spreads over the whole key range inside a partition.
    """
    top = (1 << KEY_BITS) - 1
    dtype = df.schema[name].dataType
    if isinstance(dtype, BooleanType):
        return df, F.when(F.col(name), F.lit(top)).otherwise(F.lit(0))
    if isinstance(dtype, StringType):
        # Sorted ranges of the distinct texts: the number of a text's range keeps their order.
        values, n = materialize_and_count(df.select(name).distinct().where(F.col(name).isNotNull()))
        ranges = max(1, min(n, top))
        ranks, n = materialize_and_count(values.repartitionByRange(ranges, name).select(name, F.spark_partition_id().alias(f"_rank_{name}")))
        joined = df.join(hint_broadcast(ranks, n <= DEFAULT_BROADCAST_ROWS), [name], "left")
        key = F.floor(F.col(f"_rank_{name}") * F.lit(top / ranges)) + 1
        return joined, F.coalesce(key, F.lit(0)).cast("long")
    if isinstance(dtype, (DateType, TimestampType)):
        value = F.unix_date(F.col(name)) if isinstance(dtype, DateType) else F.unix_seconds(F.col(name))
    elif isinstance(dtype, NumericType):
        value = F.col(name).cast("double")
    else:
        raise TypeError(f"cannot cluster on {name}: {dtype}")
    lo, hi = f"_lo_{name}", f"_hi_{name}"
    keys = partition_by or []
    if keys:
        bounds = df.groupBy(*keys).agg(F.min(value).cast("double").alias(lo), F.max(value).cast("double").alias(hi))
        bounds, n = materialize_and_count(bounds)
        joined = df.join(hint_broadcast(bounds, n <= DEFAULT_BROADCAST_ROWS), keys, "left")
        low, high = F.col(lo), F.col(hi)
    else:
        # Unpartitioned: the two bounds are read once and used as literals.
        row = df.agg(F.min(value).cast("double").alias(lo), F.max(value).cast("double").alias(hi)).first()
        joined = df
        low, high = F.lit(row[lo]).cast("double"), F.lit(row[hi]).cast("double")
    span = high - low
    scaled = F.when(span > 0, F.floor((value.cast("double") - low) * F.lit(float(top)) / span)).otherwise(F.lit(0))
    # NULL goes below every value.
    return joined, F.coalesce(scaled + F.lit(1), F.lit(0)).cast("long")


def interleave_bits(keys: list[Column], bits: int = KEY_BITS + 1) -> Column:
    """Morton key: bit b of key i lands at position b * len(keys) + i."""
    z = F.lit(0).cast("long")
    for b in range(bits):
        for i, key in enumerate(keys):
            bit = F.shiftright(key, b).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(bit, b * len(keys) + i))
    return z


def zorder_cluster(df: DataFrame, path: str, partition_by: list[str], cols: list[str],
                   rows_per_file: int) -> None:
    """Rewrite ``df`` into ``path``, clustered by a Z-order on ``cols`` within each partition."""
    keyed = df
    keys = []
    for name in cols:
        keyed, key = _ordinal_key(keyed, name, partition_by)
        keys.append(key)
    z = interleave_bits(keys) if len(keys) > 1 else keys[0]
    keyed = keyed.withColumn("_z", z)
    total = df.count()
    # At least one range per writing task, so partitions are written in parallel;
    # maxRecordsPerFile still cuts any range above rows_per_file.
    files = max(writer_tasks(df), math.ceil(total / rows_per_file))
    # The raw columns break ties between rows that share a key bucket.
    ordered = (keyed.repartitionByRange(files, *[F.col(c) for c in partition_by], F.col("_z"))
               .sortWithinPartitions(*partition_by, "_z", *cols))
    write_table(ordered.select(*df.columns), path, partition_by, rows_per_file=rows_per_file)
