"""Loading a stage folder with damaged files. The damage is made up for these tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripmart.sources.serving import SERVING_ZONE, load_damaged_stage


def test_damaged_files_are_named_and_add_no_rows(spark, tmp_path):
    stage = tmp_path / "stage"
    stage.mkdir()

    def put(name, rows, change=lambda data: data):
        # Several row groups, so that a damaged file has whole parts too.
        df = spark.range(rows).select((F.col("id") % 7).alias("PULocationID"), F.when(F.col("id") == 3, "Z" * 101).otherwise(F.concat(F.lit("zone "), "id")).alias("pickup_zone"), F.rand(1).cast("decimal(10,2)").alias("avg_fare_per_trip"))
        df.coalesce(1).write.option("parquet.block.size", 20_000).option("parquet.page.row.count.limit", 500).parquet(str(tmp_path / f"of {name}"))
        data = next((tmp_path / f"of {name}").glob("part-*.parquet")).read_bytes()
        (stage / f"{name}.parquet").write_bytes(change(data))

    put("whole", 5000)
    put("empty", 0)
    put("half", 5000, lambda data: data[:len(data) // 2])
    put("nothing", 5000, lambda data: b"")
    put("zeros", 5000, lambda data: data[:4] + bytes(len(data) // 4 - 4) + data[len(data) // 4:])
    put("late", 5000, lambda data: data[:len(data) // 2] + bytes(len(data) // 4) + data[len(data) // 2 + len(data) // 4:])
    report, loaded, rejected = load_damaged_stage(spark, str(stage), SERVING_ZONE, str(tmp_path / "out"))
    assert {r["file_name"]: tuple(r)[1:] for r in report.collect()} == {
        "whole.parquet": (True, 5000, 4999, 1), "empty.parquet": (True, 0, 0, 0),
        **{f"{name}.parquet": (False, None, None, None) for name in ("half", "nothing", "zeros", "late")}}
    assert loaded.count() == 4999 and loaded.where("PICKUP_ZONE is null").count() == 0
    assert [(r["staged_file"], r["rejected_columns"]) for r in rejected.collect()] == [("whole.parquet", ["PICKUP_ZONE"])]


def test_only_damaged_files(spark, tmp_path):
    (tmp_path / "stage").mkdir()
    (tmp_path / "stage/a.parquet").write_bytes(b"nonsense")
    report, loaded, _ = load_damaged_stage(spark, str(tmp_path / "stage"), SERVING_ZONE, str(tmp_path / "out"))
    assert [tuple(r) for r in report.collect()] == [("a.parquet", False, None, None, None)] and loaded.count() == 0
