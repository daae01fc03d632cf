from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tests.conftest import landed_df, trip, zones_df
from tripmart.operators import reports
from tripmart.operators.enrich import ZoneDimension, enrich_trips
from tripmart.operators.marts import build_marts
from tripmart.operators.normalize import clean_zones, normalize_trips
from tripmart.operators.quality import validate_trips
from tripmart.schemas import DAILY_BOROUGH, DAILY_SERVICE, DAILY_ZONE


def silver_of(spark, rows):
    return validate_trips(normalize_trips(landed_df(spark, rows)))


def brute_force_marts(enriched):
    """The marts computed straight from enriched rows, one aggregate each."""
    def mean(c):
        return F.avg(c).cast("decimal(14,6)").cast("decimal(10,2)")

    b = enriched.groupBy("trip_date", "day_of_week", "is_weekend", "pickup_borough", "dropoff_borough").agg(
        F.count(F.lit(1)).alias("trip_count"), F.sum("total_amount").cast("decimal(12,2)").alias("total_revenue"),
        F.sum("total_fare").cast("decimal(12,2)").alias("total_fare"),
        F.sum("tips").cast("decimal(12,2)").alias("total_tips"),
        F.sum("driver_pay").cast("decimal(12,2)").alias("total_driver_pay"),
        F.sum("trip_miles").cast("decimal(12,2)").alias("total_distance"),
        mean("trip_miles").alias("avg_trip_distance"), mean("trip_duration_minutes").alias("avg_trip_duration"),
        mean("total_amount").alias("avg_fare_per_trip"))
    z = enriched.groupBy("trip_date", "PULocationID", "DOLocationID", "is_airport_trip").agg(
        F.count(F.lit(1)).alias("trip_count"), F.sum("total_amount").cast("decimal(12,2)").alias("total_revenue"),
        mean("trip_miles").alias("avg_trip_distance"), mean("trip_duration_minutes").alias("avg_trip_duration"),
        mean("total_amount").alias("avg_fare_per_trip"),
        F.sum("driver_pay").cast("decimal(12,2)").alias("total_driver_pay"),
        *[F.max(f"{side}_{n}").alias(f"{side}_{n}") for side in ("pickup", "dropoff")
          for n in ("zone", "borough", "service_zone")])
    s = enriched.groupBy("trip_date", "day_of_week", "is_weekend", "shared_request_flag", "wav_request_flag").agg(
        F.count(F.lit(1)).alias("trip_count"), F.sum("total_amount").cast("decimal(12,2)").alias("total_revenue"),
        mean("total_amount").alias("avg_fare_per_trip"),
        F.count_if("shared_match_flag").alias("shared_matched_count"),
        F.count_if("wav_match_flag").alias("wav_matched_count"),
        mean("trip_miles").alias("avg_trip_distance"), mean("trip_duration_minutes").alias("avg_trip_duration"))
    return {"daily_borough": b, "daily_zone": z, "daily_service": s}


def bag(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_marts_equal_brute_force_with_repeated_zone_ids(spark):
    rows = [
        trip(),
        trip(),  # repeated trip
        trip(PULocationID=56, tips=None, trip_time=None, shared_request_flag="Y", shared_match_flag="Y"),
        trip(PULocationID=999, DOLocationID=56, wav_match_flag="Y", trip_miles=2.345),
        trip(pickup_datetime=datetime(2024, 1, 7, 23, 0), dropoff_datetime=datetime(2024, 1, 7, 23, 30),
             request_datetime=datetime(2024, 1, 7, 22, 55), airport_fee=None, DOLocationID=264),
    ]
    zones = zones_df(spark, [
        (1, " Northfield ", "One  ", "Core Zone"),
        (2, "Eastgate", "Two", None),
        (56, "Riverbend", "Fifty-six A", "Outer Zone"),
        (56, "Stone Isle", "Fifty-six B", None),
        (264, "Unknown", "NA", "N/A"),
        (264, "Unknown", "NA", "N/A"),
        (None, "Unknown", "Unassigned", None),
    ])
    silver = silver_of(spark, rows)
    silver_zones = clean_zones(zones)
    enriched = enrich_trips(silver, silver_zones)
    assert enriched.count() == 1 + 1 + 2 + 2 + 2
    built = build_marts(silver, ZoneDimension.of(silver_zones))
    expected = brute_force_marts(enriched)
    for name, schema in (("daily_borough", DAILY_BOROUGH), ("daily_zone", DAILY_ZONE),
                         ("daily_service", DAILY_SERVICE)):
        cols = [c for c in schema.fieldNames() if c not in ("year", "month", "day")]
        assert bag(built[name], cols) == bag(expected[name], cols), name
        assert built[name].columns == schema.fieldNames()
        total = built[name].agg(F.sum("trip_count")).first()[0]
        assert total == 8


def test_unique_zone_ids_reconcile_with_silver(spark):
    rows = [trip(), trip(tips=3.0), trip(PULocationID=2)]
    silver = silver_of(spark, rows)
    zones = clean_zones(zones_df(spark, [(1, "A", "a", "x"), (2, "B", "b", "y")]))
    built = build_marts(silver, ZoneDimension.of(zones))
    revenue = silver.agg(F.sum("total_amount")).first()[0]
    for mart in built.values():
        r = mart.agg(F.sum("trip_count"), F.sum("total_revenue")).first()
        assert r[0] == 3 and r[1] == revenue


def test_average_rounds_twice(spark):
    # Three trips of 0.01, 0.00, 0.00 ... mean 0.003333 -> 0.00; mean of 0.005 exactly rounds up.
    rows = [trip(trip_miles=0.01), trip(trip_miles=0.0)]
    silver = silver_of(spark, rows)
    zones = clean_zones(zones_df(spark, [(1, "A", "a", "x"), (2, "B", "b", "y")]))
    mart = build_marts(silver, ZoneDimension.of(zones))["daily_borough"]
    assert mart.first()["avg_trip_distance"] == Decimal("0.01")


def test_growth_and_shares(spark):
    schema = "year int, month int, trip_count long, total_revenue decimal(12,2), day_of_week string, " \
             "avg_fare_per_trip decimal(10,2), pickup_borough string, total_driver_pay decimal(12,2), " \
             "avg_trip_duration decimal(10,2)"
    mart = spark.createDataFrame([
        (2024, 1, 100, Decimal("1000.00"), "Monday", Decimal("100.00"), "A", Decimal("10.00"), Decimal("1.00")),
        (2024, 3, 110, Decimal("3000.00"), "Monday", Decimal("10.00"), "B", Decimal("10.00"), None),
    ], schema)
    growth = reports.market_growth(mart).collect()
    assert [(r["prev_month_trips"], r["growth_pct"]) for r in growth] == [(None, None), (100, Decimal("10.00"))]
    weekday = reports.weekday_revenue(mart).first()
    assert weekday["avg_fare"] == Decimal("55.000000") and weekday["revenue_share_pct"] == Decimal("100.00")
    weighted = reports.weekday_revenue_weighted(mart).first()
    assert weighted["avg_fare"] == Decimal("19.05")
    demand = {r["pickup_borough"]: r for r in reports.borough_demand(mart).collect()}
    assert demand["B"]["avg_duration_mins"] is None


def test_match_rate_without_requests(spark):
    schema = "year int, month int, trip_count long, shared_request_flag string, shared_matched_count long, " \
             "wav_request_flag boolean, wav_matched_count long"
    mart = spark.createDataFrame([(2024, 6, 5, "false", 1, False, 0)], schema)
    r = reports.shared_ride_match_rate(mart).first()
    assert (r["shared_requests"], r["shared_matched"], r["match_rate_pct"]) == (0, 0, None)
    r = reports.wav_match_rate(mart).first()
    assert (r["wav_requests"], r["wav_matched"], r["match_rate_pct"]) == (0, 0, None)


def test_top_ten_ties_break_by_keys(spark):
    rows = [(f"Day{i:02d}", None if i == 0 else f"B{i}", 1, Decimal("5.00")) for i in range(11)]
    mart = spark.createDataFrame(rows, "day_of_week string, pickup_borough string, trip_count long, "
                                       "total_driver_pay decimal(12,2)")
    top = reports.driver_earnings(mart, 10).collect()
    assert [r["day_of_week"] for r in top] == [f"Day{i:02d}" for i in range(10)]
    assert all(r["earnings_per_trip"] == Decimal("5.00") for r in top)


def test_mean_of_means_unweighted_and_weighted(spark):
    from tripmart.operators.analytics import distinct_by_key, mean_of_means

    mart = spark.createDataFrame([(1, Decimal("100.00")), (9, Decimal("10.00"))],
                                 "trip_count long, avg_fare_per_trip decimal(10,2)")
    r = mart.agg(mean_of_means("avg_fare_per_trip").alias("u"),
                 mean_of_means("avg_fare_per_trip", "trip_count").alias("w")).first()
    assert r["u"] == Decimal("55.000000") and r["w"] == Decimal("19.000000")
    keys = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (None, "d"), (2, "e")], "k int, v string")
    assert distinct_by_key(keys, ["k"]).count() == 3


def test_shuffle_fallbacks_give_the_same_results(spark):
    from tripmart.operators.landings import current_landings

    rows = [trip(), trip(PULocationID=56), trip(DOLocationID=999),
            trip(file_landed_at=datetime(2024, 2, 1), tips=1.0)]
    landed = landed_df(spark, rows)
    broadcast_rows = sorted(map(repr, current_landings(landed).collect()))
    shuffled_rows = sorted(map(repr, current_landings(landed, max_broadcast_rows=0).collect()))
    assert broadcast_rows == shuffled_rows
    zones = clean_zones(zones_df(spark, [(1, "A", "a", "x"), (56, "B", "b", None), (56, "C", "c", "y"),
                                         (2, "D", "d", "z")]))
    silver = validate_trips(normalize_trips(current_landings(landed)))
    small = build_marts(silver, ZoneDimension.of(zones))
    large = build_marts(silver, ZoneDimension.of(zones, max_broadcast_rows=0))
    for name in small:
        assert sorted(map(repr, small[name].collect())) == sorted(map(repr, large[name].collect())), name
