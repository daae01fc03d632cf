"""The monthly update of all layers against a full rebuild."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from tests.conftest import landed_df, trip, zones_df
from tripmart.plans.layers import Inputs
from tripmart.plans.refresh import refresh_all, table_paths, update_all

EARLY, SINCE, LATE = datetime(2024, 5, 1), datetime(2024, 6, 1), datetime(2024, 7, 1)


def at(month, day, file_month, landed, **changes):
    hours = {name: datetime(2024, month, day, *time) for name, time in
             (("request_datetime", (9, 55)), ("pickup_datetime", (10,)), ("dropoff_datetime", (10, 16, 40)))}
    return trip(**hours, month=file_month, source_file=f"trips_2024-{file_month:02d}.parquet", file_landed_at=landed, **changes)


def inputs_of(spark, rows):
    return Inputs(spark, landed_df(spark, rows), zones_df(spark, [(1, "A", "a", "x"), (2, "B", "b", "y"), (2, "B", "c", "y")]))


def stored(spark, root):
    exports = {f"export/{name}": os.path.join(root, "export", name) for name in ("daily_borough", "daily_zone", "daily_service")}
    out = {}
    for name, path in (table_paths(root) | exports).items():
        df = spark.read.parquet(path)
        out[name] = sorted(map(repr, df.select(*sorted(c for c in df.columns if c != "processing_timestamp")).collect()))
    return out


def changed_files(root, before):
    return {os.path.relpath(os.path.join(d, f), root) for d, _, files in os.walk(root) for f in files if f.endswith(".parquet")} ^ before


@pytest.fixture()
def rows():
    first = [at(1, 5, 1, EARLY), at(1, 5, 1, EARLY), at(2, 1, 1, EARLY), at(4, 2, 4, EARLY), at(4, 3, 4, EARLY), at(3, 9, 3, EARLY)]
    # April lands again without its second day; a new May file holds a late March trip and one without a pickup time.
    later = [at(4, 2, 4, LATE, tips=9.0), at(5, 1, 5, LATE), at(3, 31, 5, LATE, trip_miles=-1.0), trip(pickup_datetime=None, month=5, source_file="trips_2024-05.parquet", file_landed_at=LATE)]
    return first, later


def test_update_equals_a_full_rebuild_and_leaves_other_months(spark, scratch, rows):
    first, later = rows
    refresh_all(inputs_of(spark, first), f"{scratch}/a")
    before = changed_files(f"{scratch}/a", set())
    after = inputs_of(spark, first + later)
    got = {tuple(r) for r in update_all(after, f"{scratch}/a", SINCE).collect()}
    refresh_all(after, f"{scratch}/b")
    assert stored(spark, f"{scratch}/a") == stored(spark, f"{scratch}/b")
    # A repeated zone id gives each trip of the zone mart one row still, with a doubled count.
    assert got == {("bronze_trips", 2024, 4, 1), ("bronze_trips", 2024, 5, 3)} | {
        (name, 2024, month, 1) for name in ("silver_trips", "daily_borough", "daily_zone", "daily_service") for month in (3, 4, 5)}
    assert not [f for f in changed_files(f"{scratch}/a", before) if "month=1/" in f or "month=2/" in f or "zones" in f]


def test_update_without_news_changes_nothing(spark, scratch, rows):
    inputs = inputs_of(spark, [*rows[0], *rows[1]])
    refresh_all(inputs, scratch)
    before = changed_files(scratch, set())
    assert update_all(inputs, scratch, LATE).count() == 0
    assert changed_files(scratch, before) == set()


def test_months_left_without_rows_are_reported(spark, scratch):
    first = [at(1, 5, 1, EARLY), at(2, 6, 1, EARLY)]
    refresh_all(inputs_of(spark, first), f"{scratch}/a")
    after = inputs_of(spark, [*first, at(1, 5, 1, LATE)])
    got = {tuple(r) for r in update_all(after, f"{scratch}/a", SINCE).collect()}
    assert ("silver_trips", 2024, 2, 0) in got and ("daily_zone", 2024, 2, 0) in got and ("bronze_trips", 2024, 1, 1) in got
    refresh_all(after, f"{scratch}/b")
    assert stored(spark, f"{scratch}/a") == stored(spark, f"{scratch}/b")
