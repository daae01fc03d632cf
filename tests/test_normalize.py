from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tests.conftest import landed_df, trip
from tripmart.operators.normalize import clean_zones, normalize_trips
from tripmart.operators.quality import all_rules_pass, validate_trips
from tripmart.schemas import SILVER_TRIPS
from tests.conftest import zones_df

def pinned():
    return F.lit(datetime(2025, 1, 1)).cast("timestamp")


def one(spark, **changes):
    df = normalize_trips(landed_df(spark, [trip(**changes)]), pinned())
    row = df.withColumn("_ok", all_rules_pass()).first()
    return row


def test_schema_is_the_silver_shape(spark):
    df = normalize_trips(landed_df(spark, [trip()]), pinned())
    assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in SILVER_TRIPS]


def test_base_row(spark):
    r = one(spark)
    assert r["_ok"]
    assert r["day_of_week"] == "Saturday" and r["is_weekend"] and r["pickup_hour"] == 10
    assert r["trip_duration_minutes"] == Decimal("16.67")
    assert r["avg_speed_mph"] == Decimal("18.00")
    assert r["total_fare"] == Decimal("27.58")
    assert r["total_amount"] == Decimal("31.58")
    assert r["is_airport_trip"] is True
    assert r["tolls"] == Decimal("0.00")
    assert r["trip_date"].isoformat() == "2024-01-06"
    assert r["processing_timestamp"] == datetime(2025, 1, 1)


def test_null_miles_is_zero_and_speed_null(spark):
    r = one(spark, trip_miles=None)
    assert r["_ok"] and r["trip_miles"] == Decimal("0.00") and r["avg_speed_mph"] is None


def test_mile_rounding_boundaries(spark):
    for miles in (-0.004, 0.0, 500.0, 500.004):
        assert one(spark, trip_miles=miles)["_ok"], miles
    for miles in (-0.005, 500.005, float("nan"), 1e9):
        assert not one(spark, trip_miles=miles)["_ok"], miles


def test_half_up_from_shortest_text(spark):
    assert one(spark, trip_miles=1.005)["trip_miles"] == Decimal("1.01")


def test_fare_boundaries(spark):
    for fare in (None, 0.0, 10000.0):
        assert one(spark, base_passenger_fare=fare)["_ok"], fare
    for fare in (-0.01, 10000.01):
        assert not one(spark, base_passenger_fare=fare)["_ok"], fare


def test_totals_round_once(spark):
    r = one(spark, base_passenger_fare=1.004, tolls=0.004, bcf=None, sales_tax=None,
            congestion_surcharge=None, airport_fee=None, tips=None)
    assert r["base_passenger_fare"] == Decimal("1.00") and r["tolls"] == Decimal("0.00")
    assert r["total_fare"] == Decimal("1.01")


def test_trip_time_zero_and_null(spark):
    r = one(spark, trip_time=0)
    assert r["_ok"] and r["trip_duration_minutes"] == Decimal("0.00") and r["avg_speed_mph"] is None
    r = one(spark, trip_time=None)
    assert r["_ok"] and r["trip_duration_minutes"] is None and r["avg_speed_mph"] is None


def test_time_order_rules(spark):
    t = datetime(2024, 1, 6, 10, 0, 0)
    assert not one(spark, dropoff_datetime=t)["_ok"]
    assert one(spark, request_datetime=t)["_ok"]
    assert not one(spark, request_datetime=None)["_ok"]


def test_null_pickup(spark):
    r = one(spark, pickup_datetime=None)
    assert r["day_of_week"] == "Unknown" and r["is_weekend"] is False and not r["_ok"]


def test_licences(spark):
    for licence in (None, "hv0003", "HV0001", " HV0005"):
        assert not one(spark, hvfhs_license_num=licence)["_ok"], licence


def test_flags_only_exact_y(spark):
    for flag in ("y", " ", None):
        assert one(spark, shared_request_flag=flag)["shared_request_flag"] is False
    assert one(spark, shared_request_flag="Y")["shared_request_flag"] is True


def test_negative_tips(spark):
    assert one(spark, tips=-1.0)["total_amount"] == Decimal("26.58")


def test_month_from_pickup_not_folder(spark):
    r = one(spark, month=2)
    assert r["month"] == 1


def test_repeated_rows_kept(spark):
    df = validate_trips(normalize_trips(landed_df(spark, [trip(), trip()]), pinned()))
    assert df.count() == 2


def test_clean_zones_trims_only_spaces(spark):
    raw = zones_df(spark, [(1, " Queens ", "Zone ", None), (None, "harbor point", "  A  B ", "N/A")])
    rows = clean_zones(raw).collect()
    assert rows[0]["borough"] == "Queens" and rows[0]["zone"] == "Zone " and rows[0]["service_zone"] is None
    assert rows[1]["LocationID"] is None and rows[1]["borough"] == "harbor point" and rows[1]["zone"] == "A  B"


def test_zone_csv_keeps_text_and_types_the_id(spark, scratch):
    from tripmart.sources.feed import read_zone_csv

    path = f"{scratch}/zones.csv"
    with open(path, "w") as f:
        f.write('LocationID,Borough,Zone,service_zone\n1, Northfield ,Dun Junction,N/A\n2,,NA,Core Zone\n,Unknown,,\n')
    rows = read_zone_csv(spark, path).collect()
    assert [r["LocationID"] for r in rows] == [1, 2, None]
    assert rows[0]["Borough"] == " Northfield " and rows[0]["service_zone"] == "N/A"
    assert rows[1]["Borough"] is None and rows[1]["Zone"] == "NA"
    assert dict(read_zone_csv(spark, path).dtypes)["LocationID"] == "int"
