"""Importing monthly files whose columns and types differ."""

from __future__ import annotations

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tripmart.sources.monthly_files import import_monthly_files


def put(folder, name, **columns):
    pq.write_table(pa.table(columns), f"{folder}/{name}")


def test_columns_and_types_of_all_files_survive(spark, tmp_path):
    when = pa.array([datetime(2024, 3, 10, 2, 30)] * 2, pa.timestamp("us"))
    folder = tmp_path / "files"
    folder.mkdir()
    put(folder, "trips_2024-03_000.parquet", id=pa.array([1, 1], pa.int32()), at=when, fee=pa.array([0.5, None], pa.float32()), code=pa.array([7, 8], pa.int32()))
    put(folder, "2024-13 2025-01.parquet", ID=pa.array([2**40], pa.int64()), Fee=pa.array([1.25]), code=pa.array(["x"]), entry_fee=pa.array([3.0]), month=pa.array(["own"]))
    put(folder, "a 2024-03.parquet", id=pa.array([], pa.int32()))
    put(folder, "trips_2024.parquet", id=pa.array([9], pa.int32()), other=pa.array([1]))
    (folder / "notes.txt").write_text("2024-05")
    rows, refused = import_monthly_files(spark, str(folder), str(tmp_path / "out"))
    assert dict(rows.dtypes) == {"ID": "bigint", "at": "timestamp_ntz", "Fee": "double", "code": "string", "entry_fee": "double",
                                 "stored_month": "string", "year": "int", "month": "int"}
    assert sorted(map(str, map(tuple, rows.select("id", "at", "fee", "code", "entry_fee", "stored_month", "year", "month").collect()))) == sorted(map(str, [
        (1, datetime(2024, 3, 10, 2, 30), 0.5, "7", None, None, 2024, 3), (1, datetime(2024, 3, 10, 2, 30), None, "8", None, None, 2024, 3),
        (2**40, None, 1.25, "x", 3.0, "own", 2025, 1)]))
    assert [tuple(r) for r in refused.collect()] == [("trips_2024.parquet",)]
    assert (tmp_path / "out/trips/year=2025/month=1").is_dir()


def test_no_usable_file(spark, tmp_path):
    put(tmp_path, "trips.parquet", id=pa.array([1]))
    with pytest.raises(ValueError):
        import_monthly_files(spark, str(tmp_path), str(tmp_path / "out"))
