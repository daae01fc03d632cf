import glob
import os
from datetime import date

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tripmart.operators.layout import compact_files, zorder_cluster


def files_under(path):
    return sorted(glob.glob(os.path.join(path, "**", "*.parquet"), recursive=True))


def test_compaction_bounds_rows_per_file(spark, scratch):
    df = spark.range(0, 1000, numPartitions=10).select(
        (F.col("id") % 3).cast("int").alias("p"), F.col("id"), (F.col("id") * 2).alias("v"))
    df.repartition(10).write.partitionBy("p").parquet(f"{scratch}/scattered")
    compact_files(spark.read.parquet(f"{scratch}/scattered"), f"{scratch}/c", ["p"], rows_per_file=100)
    back = spark.read.parquet(f"{scratch}/c")
    assert sorted(map(tuple, back.select("p", "id", "v").collect())) == sorted(map(tuple, df.collect()))
    for p in range(3):
        files = files_under(f"{scratch}/c/p={p}")
        rows = [pq.ParquetFile(f).metadata.num_rows for f in files]
        assert max(rows) <= 100
        needed = -(-sum(rows) // 100)
        assert len(files) == needed


def test_hot_partition_is_spread_over_tasks(spark, scratch):
    rows = spark.range(0, 3050).select((F.col("id") >= 3040).cast("int").alias("p"), F.col("id"))
    rows.repartition(7).write.partitionBy("p").parquet(f"{scratch}/rows")
    compact_files(spark.read.parquet(f"{scratch}/rows"), f"{scratch}/h", ["p"], rows_per_file=100)
    files = [pq.ParquetFile(f).metadata.num_rows for f in files_under(f"{scratch}/h")]
    assert sorted(files) == [10, 40] + [100] * 30
    assert spark.read.parquet(f"{scratch}/h").distinct().count() == 3050


def test_compaction_of_an_empty_table(spark, scratch):
    spark.range(0).select("id", F.lit(1).alias("p")).write.parquet(f"{scratch}/rows")
    compact_files(spark.read.parquet(f"{scratch}/rows"), f"{scratch}/out", ["p"], rows_per_file=100)
    assert spark.read.schema("id long, p int").parquet(f"{scratch}/out").count() == 0


def _files_touched(path, column, value):
    touched = 0
    for f in files_under(path):
        meta = pq.ParquetFile(f).metadata
        idx = meta.schema.to_arrow_schema().get_field_index(column)
        for g in range(meta.num_row_groups):
            stats = meta.row_group(g).column(idx).statistics
            if stats.min <= value <= stats.max:
                touched += 1
                break
    return touched


def test_zorder_reads_fewer_files_than_a_one_column_sort(spark, scratch):
    grid = spark.range(0, 256 * 256).select(
        F.lit(1).alias("part"), (F.col("id") / 256).cast("int").alias("x"), (F.col("id") % 256).cast("int").alias("y"))
    zorder_cluster(grid, f"{scratch}/z", ["part"], ["x", "y"], rows_per_file=4096)
    back = spark.read.parquet(f"{scratch}/z")
    assert back.count() == 256 * 256 and back.distinct().count() == 256 * 256
    (grid.repartitionByRange(16, "x").sortWithinPartitions("x")
     .write.partitionBy("part").parquet(f"{scratch}/sorted"))
    z_x, z_y = _files_touched(f"{scratch}/z", "x", 100), _files_touched(f"{scratch}/z", "y", 100)
    s_x, s_y = _files_touched(f"{scratch}/sorted", "x", 100), _files_touched(f"{scratch}/sorted", "y", 100)
    assert max(z_x, z_y) < max(s_x, s_y)
    assert z_x + z_y < s_x + s_y


def test_zorder_on_text_and_boolean_keeps_rows(spark, scratch):
    df = spark.createDataFrame(
        [("2024-01-01", "A", True), ("2024-01-02", None, False), ("2024-01-02", "B", None)],
        "d string, b string, f boolean").select(F.to_date("d").alias("d"), "b", "f", F.lit(1).alias("part"))
    zorder_cluster(df, f"{scratch}/t", ["part"], ["d", "b"], rows_per_file=2)
    zorder_cluster(df, f"{scratch}/u", ["part"], ["d", "f"], rows_per_file=2)
    for path in ("t", "u"):
        back = spark.read.parquet(f"{scratch}/{path}").select("d", "b", "f", "part")
        assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_text_key_keeps_the_order_of_many_long_texts(spark):
    from tripmart.operators import layout

    texts = [f"B{i:05d}" for i in range(300)] + ["a", "zz"]
    keyed, key = layout._ordinal_key(spark.createDataFrame([(t,) for t in texts] + [(None,)], "t string"), "t")
    got = {r["t"]: r["k"] for r in keyed.select("t", key.alias("k")).collect()}
    in_order = [got[t] for t in sorted(texts)]
    assert got[None] == 0 < in_order[0] and in_order == sorted(in_order) and len(set(in_order)) > 100


def test_zorder_balances_columns_inside_each_partition(spark, scratch):
    # Two months whose dates cover a small part of the whole date range.
    rows = spark.range(0, 2 * 30 * 256).select(
        (F.col("id") / (30 * 256)).cast("int").alias("month"),
        F.expr("date_add(date'2024-01-01', cast(id / (30 * 256) as int) * 400 + cast(id / 256 as int) % 30)")
        .alias("trip_date"),
        (F.col("id") % 256).cast("int").alias("zone"))
    zorder_cluster(rows, f"{scratch}/m", ["month"], ["trip_date", "zone"], rows_per_file=480)
    one_day = _files_touched(f"{scratch}/m/month=0", "trip_date", date(2024, 1, 10))
    one_zone = _files_touched(f"{scratch}/m/month=0", "zone", 100)
    total = len(files_under(f"{scratch}/m/month=0"))
    assert total >= 16
    # A point filter on either column skips most of the partition's files.
    assert one_day <= total // 2 and one_zone <= total // 2
