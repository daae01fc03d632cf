"""The business reports.

Reports read the marts (or their serving copies), never the trips, except
the trip-weighted variants, which read the trip cube with zone names. Output columns are in
the order listed in each docstring.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tripmart.functions.decimals import exact_mean, from_cents, percent_of
from tripmart.operators.analytics import (
    conditional_sum,
    exact_percentiles,
    is_true,
    mean_of_means,
    period_growth,
    rounded_ratio,
    share_of_total,
    top_k,
)
from tripmart.operators.enrich import ZoneDimension

D22 = DecimalType(22, 2)


def driver_earnings(daily_borough: DataFrame, k: int | None = 10) -> DataFrame:
    """day_of_week, pickup_borough, driver_earnings, total_trips, earnings_per_trip.

    The ``k`` day and pickup-borough groups where drivers earn most per trip;
    ties go to the smaller keys, NULL last. No minimum volume applies. Without
    ``k`` all groups are returned.
    """
    g = daily_borough.groupBy("day_of_week", "pickup_borough").agg(
        F.sum("total_driver_pay").cast(D22).alias("driver_earnings"),
        F.sum("trip_count").cast("long").alias("total_trips"),
    )
    g = g.withColumn("earnings_per_trip", rounded_ratio("driver_earnings", "total_trips"))
    order = [
        F.col("earnings_per_trip").desc_nulls_last(),
        F.col("day_of_week").asc_nulls_last(),
        F.col("pickup_borough").asc_nulls_last(),
    ]
    return top_k(g, order, k) if k else g


def market_growth(daily_borough: DataFrame) -> DataFrame:
    """year, month, total_trips, total_revenue, prev_month_trips, growth_pct (growth in trips)."""
    g = daily_borough.groupBy("year", "month").agg(
        F.sum("trip_count").cast("long").alias("total_trips"),
        F.sum("total_revenue").cast(D22).alias("total_revenue"),
    )
    return period_growth(g, ["year", "month"], "total_trips", "prev_month_trips", "growth_pct") \
        .orderBy("year", "month")


def borough_demand(daily_borough: DataFrame) -> DataFrame:
    """pickup_borough, total_demand, avg_duration_mins (mean of daily averages), total_revenue."""
    g = daily_borough.groupBy("pickup_borough").agg(
        F.sum("trip_count").cast("long").alias("total_demand"),
        mean_of_means("avg_trip_duration").alias("avg_duration_mins"),
        F.sum("total_revenue").cast(D22).alias("total_revenue"),
    )
    return g.orderBy(F.col("total_demand").desc(), F.col("pickup_borough").asc_nulls_last())


def airport_revenue(daily_zone: DataFrame) -> DataFrame:
    """is_airport_trip, total_trips, total_revenue, revenue_pct, avg_fare, avg_distance_miles.

    Averages are unweighted means of the mart's daily averages.
    """
    g = daily_zone.groupBy("is_airport_trip").agg(
        F.sum("trip_count").cast("long").alias("total_trips"),
        F.sum("total_revenue").cast(D22).alias("total_revenue"),
        mean_of_means("avg_fare_per_trip").alias("avg_fare"),
        mean_of_means("avg_trip_distance").alias("avg_distance_miles"),
    )
    g = share_of_total(g, "total_revenue", "revenue_pct")
    return g.select("is_airport_trip", "total_trips", "total_revenue", "revenue_pct", "avg_fare",
                    "avg_distance_miles")


def _match_rate(daily_service: DataFrame, request: str, matched: str, prefix: str) -> DataFrame:
    requested = is_true(daily_service, request)
    g = daily_service.groupBy("year", "month").agg(
        conditional_sum(requested, "trip_count").cast("long").alias(f"{prefix}_requests"),
        conditional_sum(requested, matched).cast("long").alias(f"{prefix}_matched"),
    )
    rate = percent_of(f"{prefix}_matched", f"{prefix}_requests", DecimalType(12, 2),
                      num_type=DecimalType(20, 0), den_type=DecimalType(20, 0))
    return g.withColumn("match_rate_pct", rate).orderBy("year", "month")


def shared_ride_match_rate(daily_service: DataFrame) -> DataFrame:
    """year, month, shared_requests, shared_matched, match_rate_pct; requested rides only."""
    return _match_rate(daily_service, "shared_request_flag", "shared_matched_count", "shared")


def wav_match_rate(daily_service: DataFrame) -> DataFrame:
    """year, month, wav_requests, wav_matched, match_rate_pct; requested rides only."""
    return _match_rate(daily_service, "wav_request_flag", "wav_matched_count", "wav")


def weekday_revenue(daily_borough: DataFrame) -> DataFrame:
    """day_of_week, total_trips, total_revenue, avg_fare (mean of daily averages), revenue_share_pct."""
    g = daily_borough.groupBy("day_of_week").agg(
        F.sum("trip_count").cast("long").alias("total_trips"),
        F.sum("total_revenue").cast(D22).alias("total_revenue"),
        mean_of_means("avg_fare_per_trip").alias("avg_fare"),
    )
    g = share_of_total(g, "total_revenue", "revenue_share_pct")
    return g.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("day_of_week").asc())


def weekday_revenue_weighted(daily_borough: DataFrame) -> DataFrame:
    """day_of_week, total_trips, total_revenue, avg_fare (revenue per trip), revenue_share_pct."""
    g = daily_borough.groupBy("day_of_week").agg(
        F.sum("trip_count").cast("long").alias("total_trips"),
        F.sum("total_revenue").cast(D22).alias("total_revenue"),
    )
    g = g.withColumn("avg_fare", rounded_ratio("total_revenue", "total_trips"))
    g = share_of_total(g, "total_revenue", "revenue_share_pct")
    return g.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("day_of_week").asc())


def borough_demand_weighted(zoned_cube: DataFrame) -> DataFrame:
    """pickup_borough, total_demand, avg_duration_mins (trip-weighted), total_revenue."""
    g = zoned_cube.groupBy("pickup_borough").agg(
        F.sum("trips").alias("total_demand"),
        from_cents(F.sum("duration_sum")).alias("_dur"),
        F.sum("duration_n").alias("_dur_n"),
        from_cents(F.sum("amount_sum")).cast(D22).alias("total_revenue"),
    )
    return g.select(
        "pickup_borough",
        "total_demand",
        exact_mean("_dur", "_dur_n", 2, DecimalType(10, 2)).alias("avg_duration_mins"),
        "total_revenue",
    ).orderBy(F.col("total_demand").desc(), F.col("pickup_borough").asc_nulls_last())


def airport_revenue_weighted(zoned_cube: DataFrame) -> DataFrame:
    """is_airport_trip, total_trips, total_revenue, revenue_pct, avg_fare, avg_distance_miles (trip-weighted)."""
    g = zoned_cube.groupBy("is_airport_trip").agg(
        F.sum("trips").alias("total_trips"),
        from_cents(F.sum("amount_sum")).cast(D22).alias("total_revenue"),
        from_cents(F.sum("amount_sum")).alias("_amt"),
        F.sum("amount_n").alias("_amt_n"),
        from_cents(F.sum("miles_sum")).alias("_mi"),
        F.sum("miles_n").alias("_mi_n"),
    )
    g = share_of_total(g, "total_revenue", "revenue_pct")
    return g.select(
        "is_airport_trip",
        "total_trips",
        "total_revenue",
        "revenue_pct",
        exact_mean("_amt", "_amt_n", 2, DecimalType(10, 2)).alias("avg_fare"),
        exact_mean("_mi", "_mi_n", 2, DecimalType(10, 2)).alias("avg_distance_miles"),
    )


INSIGHT_REPORTS = {
    "driver_earnings": ("daily_borough", driver_earnings),
    "market_growth": ("daily_borough", market_growth),
    "borough_demand": ("daily_borough", borough_demand),
    "airport_revenue": ("daily_zone", airport_revenue),
    "shared_ride_match_rate": ("daily_service", shared_ride_match_rate),
    "weekday_revenue": ("daily_borough", weekday_revenue),
    "wav_match_rate": ("daily_service", wav_match_rate),
}


def run_insight_reports(marts: dict[str, DataFrame]) -> DataFrame:
    """All seven reports over the given marts, as (report, row) with each row as JSON text.

    Works on gold marts or on their serving copies (upper-case names, text flags).
    """
    parts = []
    for name, (mart_name, report) in INSIGHT_REPORTS.items():
        mart = marts[mart_name]
        mart = mart.toDF(*[c.lower() for c in mart.columns])
        result = report(mart)
        parts.append(result.select(F.lit(name).alias("report"),
                                   F.to_json(F.struct(*result.columns), {"ignoreNullFields": "false"}).alias("row")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def hourly_pickup_demand(silver: DataFrame) -> DataFrame:
    """day_of_week, pickup_hour, trips, total_revenue, avg_duration_mins (trip-weighted).

    Monday first, then by hour.
    """
    g = silver.groupBy("day_of_week", "pickup_hour").agg(
        F.min(F.dayofweek("trip_date")).alias("_dow"),
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").cast(D22).alias("total_revenue"),
        F.sum("trip_duration_minutes").alias("_dur"),
        F.count("trip_duration_minutes").alias("_dur_n"),
    )
    monday_first = (F.col("_dow") + F.lit(5)) % F.lit(7)
    return g.orderBy(monday_first, "pickup_hour").select(
        "day_of_week", "pickup_hour", "trips", "total_revenue",
        exact_mean("_dur", "_dur_n", 2, DecimalType(10, 2)).alias("avg_duration_mins"))


def base_dispatch_volume(silver: DataFrame) -> DataFrame:
    """dispatching_base_num, year, month, trips, total_revenue, total_driver_pay, trip_share_pct.

    A few bases carry most trips; the partial aggregate per task keeps each
    base to one row per task before the shuffle. The share is of the month's
    trips, computed over the per-base rows of each month.
    """
    g = silver.groupBy("dispatching_base_num", "year", "month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").cast(D22).alias("total_revenue"),
        F.sum("driver_pay").cast(D22).alias("total_driver_pay"),
    )
    month_total = F.sum("trips").over(Window.partitionBy("year", "month"))
    return g.withColumn("trip_share_pct", percent_of("trips", month_total, DecimalType(12, 2),
                                                     num_type=DecimalType(20, 0), den_type=DecimalType(20, 0)))


def top_routes_by_month(daily_zone: DataFrame, k: int = 10) -> DataFrame:
    """year, month, route_rank, PULocationID, DOLocationID, pickup_zone, dropoff_zone, trips, total_revenue.

    The ``k`` busiest pickup-dropoff zone pairs of each month, by trips, then
    revenue, then the ids. The window runs over one row per zone pair and
    month, so a month's partition is bounded by the number of zone pairs.
    """
    pairs = daily_zone.groupBy("year", "month", "PULocationID", "DOLocationID").agg(
        F.max("pickup_zone").alias("pickup_zone"),
        F.max("dropoff_zone").alias("dropoff_zone"),
        F.sum("trip_count").cast("long").alias("trips"),
        F.sum("total_revenue").cast(D22).alias("total_revenue"),
    )
    order = Window.partitionBy("year", "month").orderBy(
        F.col("trips").desc(), F.col("total_revenue").desc_nulls_last(),
        F.col("PULocationID").asc_nulls_last(), F.col("DOLocationID").asc_nulls_last())
    ranked = pairs.withColumn("route_rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("route_rank") <= k).select(
        "year", "month", "route_rank", "PULocationID", "DOLocationID", "pickup_zone", "dropoff_zone",
        "trips", "total_revenue").orderBy("year", "month", "route_rank")


def zone_wait_times(silver: DataFrame, zones: ZoneDimension) -> DataFrame:
    """PULocationID, pickup_hour, pickup_zone, pickup_borough, trips, median_wait_seconds, p90_wait_seconds.

    A wait lasts from request to pickup, in whole seconds. Names are attached to
    the groups, so a zone id that several zone rows hold does not multiply trips.
    """
    waits = silver.select("PULocationID", "pickup_hour", F.timestamp_diff("SECOND", "request_datetime", "pickup_datetime").alias("wait"))
    groups = exact_percentiles(waits, ["PULocationID", "pickup_hour"], "wait", {"median_wait_seconds": 50, "p90_wait_seconds": 90}, "trips")
    names = zones.summary("pickup", "_zone_id")
    return groups.join(names, F.col("PULocationID") == F.col("_zone_id"), "left").select(
        "PULocationID", "pickup_hour", "pickup_zone", "pickup_borough", "trips", "median_wait_seconds", "p90_wait_seconds")


def restated_month_figures(valid: DataFrame) -> DataFrame:
    """Trips and revenue per pickup month from first copies of files against current copies, with the change in revenue.

    ``valid`` holds valid silver trips with the flags ``is_first`` and ``is_current``.
    """
    versions = {"first": F.col("is_first"), "current": F.col("is_current")}
    g = valid.groupBy("year", "month").agg(
        *[F.count_if(flag).alias(f"{name}_trips") for name, flag in versions.items()],
        *[F.coalesce(conditional_sum(flag, "total_amount"), F.lit(0)).cast(D22).alias(f"{name}_revenue") for name, flag in versions.items()])
    g = g.withColumn("revenue_change", (F.col("current_revenue") - F.col("first_revenue")).cast(D22))
    return g.withColumn("revenue_change_pct", percent_of("revenue_change", "first_revenue"))


def _greatest(report: DataFrame, insight: str, subject: str | Column, value: str, least: bool = False) -> DataFrame:
    """The subject with the greatest (or least) value; of several, the smallest. Rows without either are passed over."""
    rows = report.select((F.col(subject) if isinstance(subject, str) else subject).alias("subject"), F.col(value).alias("value"))
    order = F.col("value") if least else -F.col("value")
    best = rows.where("subject is not null and value is not null").agg(F.min(F.struct(order.alias("order"), "subject", "value")).alias("best"))
    return best.select(F.lit(insight).alias("insight"), "best.subject", F.round("best.value", 2).cast(D22).alias("value"))


def _change(one_row: DataFrame, insight: str, old: str, new: str) -> DataFrame:
    """The change from ``old`` to ``new`` in percent of ``old``."""
    kind = DecimalType(14, 6)
    change = percent_of(F.col(new).cast(kind) - F.col(old).cast(kind), old, D22, num_type=kind, den_type=kind)
    return one_row.select(F.lit(insight).alias("insight"), F.lit(None).cast("string").alias("subject"), change.alias("value"))


def executive_summary(marts: dict[str, DataFrame]) -> DataFrame:
    """Eight headline figures of the reports, as (insight, subject, value): where drivers earn most, the months with
    the lowest and highest revenue, the borough with the longest trips, the extra fare of airport trips, the busiest
    day, and how shared and wheelchair requests changed from the first month to the last.

    A figure that cannot be worked out is NULL; its row stays.
    """
    borough, zone, service = (marts[name] for name in ("daily_borough", "daily_zone", "daily_service"))
    spot = F.when(F.col("pickup_borough").isNotNull(), F.concat_ws(" ", "day_of_week", "pickup_borough"))
    month = F.format_string("%04d-%02d", "year", "month")
    growth, fares = market_growth(borough), airport_revenue(zone)
    airport = is_true(fares, "is_airport_trip")
    fares = fares.agg(F.max(F.when(~airport, F.col("avg_fare"))).alias("other"), F.max(F.when(airport, F.col("avg_fare"))).alias("airport"))
    def ends(report: DataFrame, measure: str) -> DataFrame:
        at = F.struct("year", "month")
        return report.agg(F.min_by(measure, at).alias("first"), F.max_by(measure, at).alias("last"))
    parts = [
        _greatest(driver_earnings(borough, None), "best_earning_spot", spot, "earnings_per_trip"),
        _greatest(growth, "lowest_month", month, "total_revenue", least=True),
        _greatest(growth, "highest_month", month, "total_revenue"),
        _greatest(borough_demand(borough), "underserved_borough", "pickup_borough", "avg_duration_mins"),
        _change(fares, "airport_premium", "other", "airport"),
        _greatest(weekday_revenue(borough), "peak_day", "day_of_week", "total_trips"),
        _change(ends(shared_ride_match_rate(service), "shared_requests"), "shared_demand_change", "first", "last"),
        _change(ends(wav_match_rate(service), "wav_requests"), "wav_demand_change", "first", "last"),
    ]
    return reduce(DataFrame.unionByName, parts)
