"""Each job, run on the smallest scale of the shared tables, equals its DuckDB statement."""

import os
from collections import Counter

import duckdb
import pytest

from tripmart.plans import duckdb_sql as sql
from tripmart.plans import jobs

TABLES = ["trip_records", "zone_lookup", "ingest_schedule", "staged_zone_summary"]

CASES = [
    (jobs.current_trip_landings, sql.CURRENT_TRIP_LANDINGS_SQL),
    (jobs.raw_trip_shape, sql.RAW_TRIP_SHAPE_SQL),
    (jobs.build_bronze_trips, sql.BRONZE_TRIPS_SQL),
    (jobs.backfill_trip_months, sql.BACKFILL_TRIP_MONTHS_SQL),
    (jobs.land_trip_month, sql.LAND_TRIP_MONTH_SQL),
    (jobs.misfiled_trip_counts, sql.MISFILED_TRIP_COUNTS_SQL),
    (jobs.trip_rejection_summary, sql.TRIP_REJECTION_SUMMARY_SQL),
    (jobs.trip_rejection_reasons, sql.TRIP_REJECTION_REASONS_SQL),
    (jobs.monthly_rejection_rates, sql.MONTHLY_REJECTION_RATES_SQL),
    (jobs.silver_monthly_counts, sql.SILVER_MONTHLY_COUNTS_SQL),
    (jobs.build_silver_zones, sql.SILVER_ZONES_SQL),
    (jobs.zone_key_quality, sql.ZONE_KEY_QUALITY_SQL),
    (jobs.enriched_trips, sql.ENRICHED_TRIPS_SQL),
    (jobs.unmatched_zone_trips, sql.UNMATCHED_ZONE_TRIPS_SQL),
    (jobs.build_daily_borough, sql.DAILY_BOROUGH_SQL),
    (jobs.build_daily_service, sql.DAILY_SERVICE_SQL),
    (jobs.reconcile_marts_with_silver, sql.RECONCILE_MARTS_SQL),
    (jobs.driver_earnings_top10, sql.DRIVER_EARNINGS_TOP10_SQL),
    (jobs.monthly_market_growth, sql.MONTHLY_MARKET_GROWTH_SQL),
    (jobs.borough_demand, sql.BOROUGH_DEMAND_SQL),
    (jobs.airport_revenue_share, sql.AIRPORT_REVENUE_SHARE_SQL),
    (jobs.shared_ride_match_rate, sql.SHARED_RIDE_MATCH_RATE_SQL),
    (jobs.weekday_revenue_share, sql.WEEKDAY_REVENUE_SHARE_SQL),
    (jobs.wav_match_rate, sql.WAV_MATCH_RATE_SQL),
    (jobs.borough_demand_weighted, sql.BOROUGH_DEMAND_WEIGHTED_SQL),
    (jobs.airport_revenue_weighted, sql.AIRPORT_REVENUE_WEIGHTED_SQL),
    (jobs.weekday_revenue_weighted, sql.WEEKDAY_REVENUE_WEIGHTED_SQL),
    (jobs.load_serving_service, sql.SERVING_SERVICE_SQL),
    (jobs.load_staged_zone_summary, sql.LOAD_STAGED_ZONE_SUMMARY_SQL),
    (jobs.staged_load_rejects, sql.STAGED_LOAD_REJECTS_SQL),
    (jobs.export_gold_marts, sql.GOLD_MART_COUNTS_SQL),
    (jobs.landing_audit, sql.LANDING_AUDIT_SQL),
    (jobs.hourly_pickup_demand, sql.HOURLY_PICKUP_DEMAND_SQL),
    (jobs.base_dispatch_volume, sql.BASE_DISPATCH_VOLUME_SQL),
    (jobs.top_routes_by_month, sql.TOP_ROUTES_BY_MONTH_SQL),
    (jobs.zone_wait_times, sql.ZONE_WAIT_TIMES_SQL),
    (jobs.landing_row_diff, sql.LANDING_ROW_DIFF_SQL),
    (jobs.restated_month_figures, sql.RESTATED_MONTH_FIGURES_SQL),
]


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normalise(value):
    return tuple(value) if isinstance(value, list) else value


@pytest.mark.parametrize("job,statement", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_equals_statement(spark, folder, duck, job, statement):
    df = job(spark, folder)
    got = Counter(tuple(normalise(v) for v in r) for r in df.collect())
    res = duck.sql(statement)
    want = Counter(tuple(normalise(v) for v in r) for r in res.fetchall())
    assert list(df.columns) == list(res.columns)
    assert got == want


def test_ordered_reports_keep_their_order(spark, folder, duck):
    for job, statement in [(jobs.monthly_market_growth, sql.MONTHLY_MARKET_GROWTH_SQL),
                           (jobs.borough_demand, sql.BOROUGH_DEMAND_SQL),
                           (jobs.driver_earnings_top10, sql.DRIVER_EARNINGS_TOP10_SQL),
                           (jobs.weekday_revenue_share, sql.WEEKDAY_REVENUE_SHARE_SQL),
                           (jobs.hourly_pickup_demand, sql.HOURLY_PICKUP_DEMAND_SQL),
                           (jobs.top_routes_by_month, sql.TOP_ROUTES_BY_MONTH_SQL)]:
        assert [tuple(r) for r in job(spark, folder).collect()] == [tuple(r) for r in duck.sql(statement).fetchall()]


def test_odd_tables_run(spark, data_root):
    odd = os.path.join(data_root, "..", "odd") if not os.path.isdir(os.path.join(data_root, "odd")) else \
        os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    marts = jobs.reconcile_marts_with_silver(spark, odd).collect()
    assert len(marts) == 3 and len({(r["mart_trips"], r["mart_revenue"]) for r in marts}) == 1
