"""Waiting times, forecasts, the executive summary and named tables on built rows."""

from __future__ import annotations

import os
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import landed_df, trip, zones_df
from tripmart.operators.analytics import exact_percentiles
from tripmart.operators.demand import forecast_zone_demand
from tripmart.operators.enrich import ZoneDimension
from tripmart.operators.normalize import clean_zones, normalize_trips
from tripmart.operators.reports import executive_summary, zone_wait_times
from tripmart.plans import catalog, jobs
from tripmart.schemas import MART_SCHEMAS


def test_percentiles_are_values_that_occur(spark):
    df = spark.createDataFrame([("a", v) for v in (10, 20, 30, 40, None)] + [("b", 5)] * 9 + [("b", 7)], "k string, v int")
    got = {r["k"]: tuple(r)[1:] for r in exact_percentiles(df, ["k"], "v", {"half": 50, "most": 90, "all": 100}).collect()}
    assert got == {"a": (4, 20, 40, 40), "b": (10, 5, 5, 7)}


def test_wait_times(spark):
    asked = datetime(2024, 1, 6, 10, 0, 0, 900_000)
    rows = [trip(request_datetime=asked, pickup_datetime=asked + timedelta(seconds=s, microseconds=-1), PULocationID=zone)
            for zone, waits in ((1, (11, 21, 31, 41)), (7, (1,))) for s in waits]
    zones = zones_df(spark, [(1, "B", None, "x"), (1, "A", "north", "x"), (2, "C", "c", "x")])
    silver = normalize_trips(landed_df(spark, rows))
    got = zone_wait_times(silver, ZoneDimension.of(clean_zones(zones))).collect()
    assert sorted(map(tuple, got)) == [(1, 10, "north", "B", 4, 20, 40), (7, 10, None, None, 1, 0, 0)]


def demand(first, weeks, seed=1):
    """Made-up trips: busy evenings in zone 1, a few trips in zone 2, more at weekends."""
    rng = random.Random(seed)
    rows = []
    for n in range(7 * weeks):
        day = first + timedelta(days=n)
        for zone, hour, mean in ((1, 18, 9 if day.weekday() > 4 else 4), (1, 4, 1), (2, 12, 0.4)):
            rows += [(zone, day, hour)] * sum(rng.random() < mean / 12 for _ in range(12))
    return rows


def test_forecast_beats_the_count_of_four_weeks_earlier(spark):
    first, start = date(2024, 5, 6), date(2024, 1, 1)
    schema = "PULocationID int, trip_date date, pickup_hour int"
    rows = demand(start, 22) + [(3, first, 1)]
    silver = spark.createDataFrame(rows, schema)
    got = forecast_zone_demand(silver, first).collect()
    assert len(got) == 2 * 28 * 24 and sum(r["actual_trips"] for r in got) == sum(first <= r[1] < first + timedelta(28) and r[0] < 3 for r in rows)
    before = lambda r: rows.count((r["PULocationID"], r["trip_date"] - timedelta(28), r["pickup_hour"]))
    squares = lambda guess: sum((guess(r) - r["actual_trips"]) ** 2 for r in got)
    assert squares(lambda r: r["predicted_trips"]) < 0.75 * squares(before)
    total, last = sum(r["predicted_trips"] for r in got), sum(before(r) for r in got)
    assert abs(total - last) < last / 4
    only_history = forecast_zone_demand(silver.where(F.col("trip_date") < first), first).drop("actual_trips").collect()
    assert sorted(map(tuple, only_history)) == sorted((r[0], r[1], r[2], r[4]) for r in got)


def test_forecast_of_short_or_no_history(spark):
    schema = "PULocationID int, trip_date date, pickup_hour int"
    one = spark.createDataFrame([(1, date(2024, 5, 5), 3)], schema)
    got = forecast_zone_demand(one, date(2024, 5, 6)).collect()
    assert len(got) == 28 * 24 and all(r["predicted_trips"] >= 0 for r in got) and max(r["predicted_trips"] for r in got) > 0.5
    assert forecast_zone_demand(one, date(2024, 5, 5)).count() == 0


def mart(spark, name, rows):
    names = MART_SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], MART_SCHEMAS[name])


def test_summary_of_hand_worked_marts(spark):
    d = Decimal
    borough = [
        dict(day_of_week="Fri", pickup_borough="B", trip_count=4, total_revenue=d(100), total_driver_pay=d(40), avg_trip_duration=d(10), year=2024, month=1),
        dict(day_of_week="Fri", pickup_borough="A", trip_count=2, total_revenue=d(50), total_driver_pay=d(20), avg_trip_duration=d(10), year=2024, month=2),
        dict(day_of_week="Sat", pickup_borough=None, trip_count=6, total_revenue=d(50), total_driver_pay=d(900), avg_trip_duration=d(99), year=2024, month=3)]
    zone = [dict(is_airport_trip=a, trip_count=1, total_revenue=d(1), avg_fare_per_trip=d(f)) for a, f in ((True, 30), (True, 31), (False, 24))]
    service = [dict(year=2024, month=m, shared_request_flag=s, wav_request_flag=w, trip_count=n, shared_matched_count=0, wav_matched_count=0)
               for m, s, w, n in ((1, True, False, 8), (2, True, True, 1), (3, True, True, 5))]
    marts = {"daily_borough": borough, "daily_zone": zone, "daily_service": service}
    got = {r["insight"]: (r["subject"], r["value"]) for r in executive_summary({n: mart(spark, n, rows) for n, rows in marts.items()}).collect()}
    assert got == {
        "best_earning_spot": ("Fri A", d("10.00")), "lowest_month": ("2024-02", d("50.00")), "highest_month": ("2024-01", d("100.00")),
        "underserved_borough": ("A", d("10.00")), "airport_premium": (None, d("27.08")), "peak_day": ("Fri", d("6.00")),
        "shared_demand_change": (None, d("-37.50")), "wav_demand_change": (None, None)}
    nothing = executive_summary({name: mart(spark, name, []) for name in marts}).collect()
    assert len(nothing) == 8 and all((r["subject"], r["value"]) == (None, None) for r in nothing)


def test_summary_and_names_of_stored_tables(spark, data_root, scratch):
    tables = f"{scratch}/tables"
    counts = {r["table_name"]: r["records"] for r in jobs.refresh_all_layers(spark, os.path.join(data_root, "sf0.001"), tables=tables).collect()}
    summary = {r["insight"]: r["value"] for r in jobs.executive_summary(spark, f"{scratch}/missing", tables=tables).collect()}
    assert len(summary) == 8 and summary["highest_month"] > summary["lowest_month"] > 0
    for _ in range(2):
        found = jobs.named_layer_tables(spark, f"{scratch}/missing", tables=tables).collect()
        assert {r["table_name"]: r["records"] for r in found} == counts
    assert {n: spark.table(n).count() for n in counts} == counts
    kinds = {(r["table_name"], r["column_name"]): (r["data_type"], r["is_partition"]) for r in found}
    assert kinds["bronze_trips", "pickup_datetime"] == ("timestamp_ntz", False) and kinds["daily_zone", "day"] == ("int", True)
    assert kinds["silver_trips", "total_amount"] == ("decimal(10,2)", False) and kinds["bronze_zones", "LocationID"] == ("int", False)
    nulls = {r["column_name"]: r["null_records"] for r in found if r["table_name"] == "bronze_trips"}
    assert nulls["tips"] == spark.table("bronze_trips").where("tips is null").count()


def test_names_of_managed_tables_are_left_alone(spark, scratch):
    spark.range(3).write.format("parquet").saveAsTable("theirs")
    try:
        spark.range(1).write.parquet(f"{scratch}/t")
        with pytest.raises(ValueError):
            catalog.name_tables(spark, {"theirs": f"{scratch}/t"})
        assert spark.table("theirs").count() == 3
    finally:
        spark.sql("DROP TABLE theirs")
