from datetime import date
from decimal import Decimal

from tripmart.sources import serving


def test_load_by_name_ignores_case_fills_missing_drops_extra(spark, scratch):
    # Made-up staged rows for the test: columns reordered, in mixed case, one missing, one extra.
    staged = spark.createDataFrame(
        [
            ("2024-01-05", "12", "15", "TRUE", "3", "20.10", "1.50", "2.00", "6.70", "14.65", "Zone A", "Boro",
             "Zone B", "Boro", "Core", "2024", "1", "5", "batch-1"),
            ("2024-01-05", "abc", "15", "false", "3", "20.10", "1.50", "2.00", "6.70", "14.65", "Zone A", "Boro",
             "Zone B", "Boro", "Core", "2024", "1", "5", "batch-1"),
            ("2024-01-05", "12", "15", "false", "3", "20.10", "1.50", "2.00", "6.70", "14.65", "Z" * 101, "Boro",
             "Zone B", "Boro", "Core", "2024", "1", "5", "batch-1"),
            ("2025-02-30", "12", "15", "false", "n/a", "12,50", "1.50", "2.00", "6.70", "1.5e40", "Zone A", "B",
             "Zone B", "Boro", "Core", "2024", "1", "5", "batch-2"),
            (None, None, None, None, None, None, None, None, None, None, None, None, None, None, None, None, None,
             None, "batch-3"),
        ],
        "TRIP_DATE string, pulocationid string, DOLocationID string, Is_Airport_Trip string, trip_count string, "
        "Total_Revenue string, avg_trip_distance string, AVG_TRIP_DURATION string, avg_fare_per_trip string, "
        "total_driver_pay string, pickup_zone string, PICKUP_BOROUGH string, dropoff_zone string, "
        "Dropoff_Borough string, dropoff_service_zone string, year string, month string, day string, "
        "export_batch string",
    )
    path = f"{scratch}/DAILY_ZONE"
    loaded, rejected = serving.load_serving(spark, staged, serving.SERVING_ZONE, path, by_name=True)
    rows = loaded.collect()
    assert loaded.columns == [c.name for c in serving.SERVING_ZONE.columns]
    assert len(rows) == 2
    good = [r for r in rows if r["TRIP_DATE"] is not None][0]
    assert good["TRIP_DATE"] == date(2024, 1, 5) and good["PULOCATIONID"] == 12
    assert good["IS_AIRPORT_TRIP"] == "TRUE" and good["PICKUP_SERVICE_ZONE"] is None
    assert good["TOTAL_REVENUE"] == Decimal("20.10") and good["DAY"] == 5
    bad = {r["export_batch"] + r["pulocationid"] if r["pulocationid"] else r["export_batch"]: r["rejected_columns"]
           for r in rejected.collect()}
    assert sorted(map(tuple, bad.values())) == sorted([
        ("PULOCATIONID",),
        ("PICKUP_ZONE",),
        ("TRIP_DATE", "TRIP_COUNT", "TOTAL_REVENUE", "TOTAL_DRIVER_PAY"),
    ])
    assert len(rows) + rejected.count() == staged.count()
    # A rerun replaces the table instead of adding to it.
    again, _ = serving.load_serving(spark, staged, serving.SERVING_ZONE, path, by_name=True)
    assert again.count() == 2


def test_load_by_position_turns_booleans_into_text(spark, scratch):
    mart = spark.createDataFrame(
        [(date(2024, 1, 6), "Saturday", True, "A", None, 3, Decimal("1.00"), Decimal("1.00"), Decimal("0.00"),
          Decimal("0.50"), Decimal("2.00"), Decimal("0.67"), Decimal("3.00"), Decimal("0.33"), 2024, 1)],
        "trip_date date, day_of_week string, is_weekend boolean, pickup_borough string, dropoff_borough string, "
        "trip_count long, total_revenue decimal(12,2), total_fare decimal(12,2), total_tips decimal(12,2), "
        "total_driver_pay decimal(12,2), total_distance decimal(12,2), avg_trip_distance decimal(10,2), "
        "avg_trip_duration decimal(10,2), avg_fare_per_trip decimal(10,2), year int, month int",
    )
    loaded, rejected = serving.load_serving(spark, mart, serving.SERVING_BOROUGH, f"{scratch}/B", by_name=False)
    row = loaded.first()
    assert row["IS_WEEKEND"] == "true" and row["DROPOFF_BOROUGH"] is None and row["YEAR"] == 2024
    assert rejected.count() == 0


def test_ambiguous_names_are_an_error(spark):
    staged = spark.createDataFrame([("1", "2")], "trip_count string, x string").toDF("trip_count", "TRIP_COUNT")
    try:
        serving.match_by_name(staged, serving.SERVING_ZONE)
    except ValueError:
        return
    raise AssertionError("expected an error")
