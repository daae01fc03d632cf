"""What the jobs return, stated as SQL for DuckDB over the input tables.

Each constant is a self-contained statement over views named after the input
tables (``trip_records``, ``zone_lookup``, ``ingest_schedule``,
``staged_zone_summary``). Tests run them next to the Spark jobs and compare
the results row for row.

The statements reproduce Spark's exact decimal behaviour in DuckDB:
doubles become cents through their shortest text form, rounded half-up;
means and ratios are computed on integers (cents or counts) and rounded
half-up explicitly, because DuckDB's decimal averages and divisions return
doubles.
"""

from __future__ import annotations


def money(expr: str) -> str:
    """A double as cents, half-up from its shortest text form; NULL if not representable."""
    return f"TRY_CAST(TRY_CAST({expr} AS VARCHAR) AS DECIMAL(10,2))"


def nz(col: str) -> str:
    return f"coalesce({col}, 0.0::DOUBLE)"


def half_up(num: str, den: str, factor: int) -> str:
    """round_half_up(num * factor / den) as an integer, for integer num and den; NULL when den is 0."""
    return (f"(CASE WHEN ({den}) = 0 OR ({den}) IS NULL OR ({num}) IS NULL THEN NULL ELSE "
            f"sign({num}) * sign({den}) * ((2 * abs(CAST({num} AS HUGEINT)) * {factor} + abs({den})) "
            f"// (2 * abs(CAST({den} AS HUGEINT)))) END)")


def cents(expr: str) -> str:
    """A decimal with 2 places as integer cents."""
    return f"CAST(({expr}) * 100 AS HUGEINT)"


def mean6(col: str) -> str:
    """Exact mean of a 2-place decimal column, half-up to 6 places, as DECIMAL(14,6)."""
    units = half_up(cents(f"sum({col})"), f"count({col})", 10000)
    return f"CAST(CAST({units} AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(14,6))"


def mean62(col: str) -> str:
    """A mart average: exact mean half-up to 6 places, then half-up to cents, as DECIMAL(10,2)."""
    units = half_up(cents(f"sum({col})"), f"count({col})", 10000)
    two = half_up(units, "10000", 1)
    return f"CAST(CAST({two} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2))"


def mean2(col: str) -> str:
    """Exact mean of a 2-place decimal column, half-up to cents, as DECIMAL(10,2)."""
    c = half_up(cents(f"sum({col})"), f"count({col})", 1)
    return f"CAST(CAST({c} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2))"


def ratio2(num_cents: str, den: str, out: str = "DECIMAL(12,2)") -> str:
    """num_cents / den (den a count), half-up to cents."""
    return f"CAST(CAST({half_up(num_cents, den, 1)} AS DECIMAL(38,0)) * 0.01 AS {out})"


def pct2(num: str, den: str, out: str = "DECIMAL(12,2)") -> str:
    """num * 100 / den half-up to 2 places, for integers (counts or cents) num and den."""
    return f"CAST(CAST({half_up(num, den, 10000)} AS DECIMAL(38,0)) * 0.01 AS {out})"


SOURCE_COLUMNS = """hvfhs_license_num, dispatching_base_num, originating_base_num, request_datetime,
  on_scene_datetime, pickup_datetime, dropoff_datetime, "PULocationID", "DOLocationID", trip_miles,
  trip_time, base_passenger_fare, tolls, bcf, sales_tax, congestion_surcharge, airport_fee, tips,
  driver_pay, shared_request_flag, shared_match_flag, access_a_ride_flag, wav_request_flag, wav_match_flag"""

CURRENT_CTE = """current_rows AS (
  SELECT t.* FROM trip_records t
  JOIN (SELECT source_file, max(file_landed_at) AS latest FROM trip_records GROUP BY source_file) l
    ON t.source_file = l.source_file AND t.file_landed_at = l.latest
)"""

_FARE = ["base_passenger_fare", "tolls", "bcf", "sales_tax", "congestion_surcharge", "airport_fee"]

NORMALIZED_CTE = f"""normalized AS (
  SELECT
    hvfhs_license_num, dispatching_base_num, originating_base_num,
    request_datetime, on_scene_datetime, pickup_datetime, dropoff_datetime,
    "PULocationID", "DOLocationID",
    {money(nz('trip_miles'))} AS trip_miles,
    trip_time AS trip_time_seconds,
    {', '.join(f"{money(nz(c))} AS {c}" for c in _FARE + ['tips', 'driver_pay'])},
    {', '.join(f"coalesce({c} = 'Y', false) AS {c}" for c in
               ['shared_request_flag', 'shared_match_flag', 'access_a_ride_flag', 'wav_request_flag',
                'wav_match_flag'])},
    CAST(pickup_datetime AS DATE) AS trip_date,
    CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
    coalesce(dayname(pickup_datetime), 'Unknown') AS day_of_week,
    coalesce(dayofweek(pickup_datetime) IN (0, 6), false) AS is_weekend,
    {money('trip_time / 60.0::DOUBLE')} AS trip_duration_minutes,
    {money(' + '.join(nz(c) for c in _FARE))} AS total_fare,
    {money(' + '.join(nz(c) for c in _FARE + ['tips']))} AS total_amount,
    {money('CASE WHEN trip_time > 0 THEN trip_miles / (trip_time / 3600.0::DOUBLE) END')} AS avg_speed_mph,
    {nz('airport_fee')} > 0 AS is_airport_trip,
    CAST(year(pickup_datetime) AS INTEGER) AS year,
    CAST(month(pickup_datetime) AS INTEGER) AS month,
    CAST(day(pickup_datetime) AS INTEGER) AS day,
    year AS file_year, month AS file_month
  FROM current_rows
),
checked AS (
  SELECT *,
    coalesce(pickup_datetime IS NOT NULL, false) AS r1,
    coalesce(dropoff_datetime IS NOT NULL, false) AS r2,
    coalesce("PULocationID" IS NOT NULL, false) AS r3,
    coalesce("DOLocationID" IS NOT NULL, false) AS r4,
    coalesce(trip_miles >= 0, false) AS r5,
    coalesce(trip_miles <= 500, false) AS r6,
    coalesce(base_passenger_fare >= 0, false) AS r7,
    coalesce(base_passenger_fare <= 10000, false) AS r8,
    coalesce(dropoff_datetime > pickup_datetime, false) AS r9,
    coalesce(pickup_datetime >= request_datetime, false) AS r10,
    coalesce(hvfhs_license_num IN ('HV0002', 'HV0003', 'HV0004', 'HV0005'), false) AS r11
  FROM normalized
),
validated AS (
  SELECT *, r1 AND r2 AND r3 AND r4 AND r5 AND r6 AND r7 AND r8 AND r9 AND r10 AND r11 AS ok FROM checked
)"""

SILVER_CTE = """silver AS (SELECT * FROM validated WHERE ok)"""

ZONES_CTE = """zones AS (
  SELECT CAST("LocationID" AS INTEGER) AS "LocationID", trim("Borough", ' ') AS borough,
         trim("Zone", ' ') AS zone, trim(service_zone, ' ') AS service_zone
  FROM zone_lookup
)"""

ENRICHED_CTE = """enriched AS (
  SELECT s.trip_date, s.day_of_week, s.is_weekend, s."PULocationID", s."DOLocationID",
         s.shared_request_flag, s.shared_match_flag, s.wav_request_flag, s.wav_match_flag,
         s.is_airport_trip, s.total_amount, s.total_fare, s.trip_miles, s.trip_duration_minutes,
         s.driver_pay, s.tips,
         pz.borough AS pickup_borough, pz.zone AS pickup_zone, pz.service_zone AS pickup_service_zone,
         dz.borough AS dropoff_borough, dz.zone AS dropoff_zone, dz.service_zone AS dropoff_service_zone
  FROM silver s
  LEFT JOIN zones pz ON s."PULocationID" = pz."LocationID"
  LEFT JOIN zones dz ON s."DOLocationID" = dz."LocationID"
)"""

DAILY_BOROUGH_CTE = f"""daily_borough AS (
  SELECT trip_date, day_of_week, is_weekend, pickup_borough, dropoff_borough,
    CAST(count(*) AS BIGINT) AS trip_count,
    CAST(sum(total_amount) AS DECIMAL(12,2)) AS total_revenue,
    CAST(sum(total_fare) AS DECIMAL(12,2)) AS total_fare,
    CAST(sum(tips) AS DECIMAL(12,2)) AS total_tips,
    CAST(sum(driver_pay) AS DECIMAL(12,2)) AS total_driver_pay,
    CAST(sum(trip_miles) AS DECIMAL(12,2)) AS total_distance,
    {mean62('trip_miles')} AS avg_trip_distance,
    {mean62('trip_duration_minutes')} AS avg_trip_duration,
    {mean62('total_amount')} AS avg_fare_per_trip,
    CAST(year(trip_date) AS INTEGER) AS year, CAST(month(trip_date) AS INTEGER) AS month
  FROM enriched
  GROUP BY trip_date, day_of_week, is_weekend, pickup_borough, dropoff_borough
)"""

DAILY_ZONE_CTE = f"""daily_zone AS (
  SELECT trip_date, "PULocationID", "DOLocationID", is_airport_trip,
    CAST(count(*) AS BIGINT) AS trip_count,
    CAST(sum(total_amount) AS DECIMAL(12,2)) AS total_revenue,
    {mean62('trip_miles')} AS avg_trip_distance,
    {mean62('trip_duration_minutes')} AS avg_trip_duration,
    {mean62('total_amount')} AS avg_fare_per_trip,
    CAST(sum(driver_pay) AS DECIMAL(12,2)) AS total_driver_pay,
    max(pickup_zone) AS pickup_zone, max(pickup_borough) AS pickup_borough,
    max(pickup_service_zone) AS pickup_service_zone, max(dropoff_zone) AS dropoff_zone,
    max(dropoff_borough) AS dropoff_borough, max(dropoff_service_zone) AS dropoff_service_zone,
    CAST(year(trip_date) AS INTEGER) AS year, CAST(month(trip_date) AS INTEGER) AS month,
    CAST(day(trip_date) AS INTEGER) AS day
  FROM enriched
  GROUP BY trip_date, "PULocationID", "DOLocationID", is_airport_trip
)"""

DAILY_SERVICE_CTE = f"""daily_service AS (
  SELECT trip_date, day_of_week, is_weekend, shared_request_flag, wav_request_flag,
    CAST(count(*) AS BIGINT) AS trip_count,
    CAST(sum(total_amount) AS DECIMAL(12,2)) AS total_revenue,
    {mean62('total_amount')} AS avg_fare_per_trip,
    CAST(count(*) FILTER (WHERE shared_match_flag) AS BIGINT) AS shared_matched_count,
    CAST(count(*) FILTER (WHERE wav_match_flag) AS BIGINT) AS wav_matched_count,
    {mean62('trip_miles')} AS avg_trip_distance,
    {mean62('trip_duration_minutes')} AS avg_trip_duration,
    CAST(year(trip_date) AS INTEGER) AS year, CAST(month(trip_date) AS INTEGER) AS month
  FROM enriched
  GROUP BY trip_date, day_of_week, is_weekend, shared_request_flag, wav_request_flag
)"""


def with_(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


TRIP_CTES = (CURRENT_CTE, NORMALIZED_CTE)
SILVER_CTES = (CURRENT_CTE, NORMALIZED_CTE, SILVER_CTE)
ENRICHED_CTES = SILVER_CTES + (ZONES_CTE, ENRICHED_CTE)

BRONZE_SELECT = f"SELECT {SOURCE_COLUMNS}, year, month FROM current_rows"

CURRENT_TRIP_LANDINGS_SQL = with_(CURRENT_CTE) + "SELECT * EXCLUDE (source_file, file_landed_at), source_file, file_landed_at FROM current_rows"

RAW_TRIP_SHAPE_SQL = with_(CURRENT_CTE) + "SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(26 AS INTEGER) AS column_count FROM current_rows"

BRONZE_TRIPS_SQL = with_(CURRENT_CTE) + BRONZE_SELECT

LAND_TRIP_MONTH_SQL = with_(CURRENT_CTE) + BRONZE_SELECT + " WHERE year = 2026 AND month = 4"

BACKFILL_TRIP_MONTHS_SQL = with_(CURRENT_CTE) + BRONZE_SELECT + """
 WHERE (year, month) IN (SELECT DISTINCT (CAST(year AS INTEGER), CAST(month AS INTEGER)) FROM ingest_schedule)"""

EARLIEST_LANDINGS_SQL = f"""WITH first_rows AS (
  SELECT t.* FROM trip_records t
  JOIN (SELECT source_file, min(file_landed_at) AS first FROM trip_records GROUP BY source_file) l
    ON t.source_file = l.source_file AND t.file_landed_at = l.first
)
SELECT {SOURCE_COLUMNS}, year, month FROM first_rows"""

BRONZE_ZONES_SQL = 'SELECT "LocationID", "Borough", "Zone", service_zone FROM zone_lookup'

MISFILED_TRIP_COUNTS_SQL = with_(CURRENT_CTE) + """SELECT year AS file_year, month AS file_month,
  CAST(year(pickup_datetime) AS INTEGER) AS pickup_year, CAST(month(pickup_datetime) AS INTEGER) AS pickup_month,
  CAST(count(*) AS BIGINT) AS trips
FROM current_rows GROUP BY ALL"""

TRIP_REJECTION_SUMMARY_SQL = with_(*TRIP_CTES) + f"""SELECT initial_count, valid_count,
  initial_count - valid_count AS rejected_count,
  {pct2('initial_count - valid_count', 'initial_count', 'DECIMAL(5,2)')} AS rejection_pct
FROM (SELECT CAST(count(*) AS BIGINT) AS initial_count, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS valid_count
      FROM validated)"""

MONTHLY_REJECTION_RATES_SQL = with_(*TRIP_CTES) + f"""SELECT year, month, initial_count, valid_count,
  initial_count - valid_count AS rejected_count,
  {pct2('initial_count - valid_count', 'initial_count', 'DECIMAL(5,2)')} AS rejection_pct
FROM (SELECT file_year AS year, file_month AS month, CAST(count(*) AS BIGINT) AS initial_count,
             CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS valid_count
      FROM validated GROUP BY file_year, file_month)
ORDER BY year, month"""

_RULES = ["pickup_not_null", "dropoff_not_null", "pickup_zone_not_null", "dropoff_zone_not_null",
          "miles_at_least_0", "miles_at_most_500", "fare_at_least_0", "fare_at_most_10000",
          "dropoff_after_pickup", "pickup_not_before_request", "licence_known"]

TRIP_REJECTION_REASONS_SQL = with_(*TRIP_CTES) + "SELECT rule, failed FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT {i} AS pos, '{name}' AS rule, CAST(count(*) FILTER (WHERE NOT r{i + 1}) AS BIGINT) AS failed FROM validated"
    for i, name in enumerate(_RULES)) + "\n) ORDER BY pos"

SILVER_MONTHLY_COUNTS_SQL = with_(*SILVER_CTES) + """SELECT year, month, CAST(count(*) AS BIGINT) AS trips
FROM silver GROUP BY year, month ORDER BY year, month"""

ZONE_KEY_QUALITY_SQL = """SELECT CAST(count(*) AS BIGINT) AS total_rows,
  CAST(count(*) FILTER (WHERE "LocationID" IS NULL) AS BIGINT) AS null_ids,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT "LocationID" FROM zone_lookup)) AS BIGINT) AS duplicate_ids
FROM zone_lookup"""

SILVER_ZONES_SQL = with_(ZONES_CTE) + "SELECT * FROM zones"

ENRICHED_TRIPS_SQL = with_(*ENRICHED_CTES) + "SELECT * FROM enriched"

UNMATCHED_ZONE_TRIPS_SQL = with_(*SILVER_CTES) + """, ids AS (SELECT DISTINCT "LocationID" AS id FROM zone_lookup WHERE "LocationID" IS NOT NULL)
SELECT side, location_id, CAST(count(*) AS BIGINT) AS trips FROM (
  SELECT 'pickup' AS side, "PULocationID" AS location_id FROM silver
  UNION ALL SELECT 'dropoff', "DOLocationID" FROM silver)
WHERE location_id NOT IN (SELECT id FROM ids)
GROUP BY side, location_id"""

MART_CTES = ENRICHED_CTES + (DAILY_BOROUGH_CTE, DAILY_ZONE_CTE, DAILY_SERVICE_CTE)

DAILY_BOROUGH_SQL = with_(*ENRICHED_CTES, DAILY_BOROUGH_CTE) + "SELECT * FROM daily_borough"
DAILY_ZONE_SQL = with_(*ENRICHED_CTES, DAILY_ZONE_CTE) + "SELECT * FROM daily_zone"
DAILY_SERVICE_SQL = with_(*ENRICHED_CTES, DAILY_SERVICE_CTE) + "SELECT * FROM daily_service"

GOLD_MART_COUNTS_SQL = with_(*MART_CTES) + """SELECT 'daily_borough' AS table_name, CAST(count(*) AS BIGINT) AS records FROM daily_borough
UNION ALL SELECT 'daily_zone', CAST(count(*) AS BIGINT) FROM daily_zone
UNION ALL SELECT 'daily_service', CAST(count(*) AS BIGINT) FROM daily_service"""

RECONCILE_MARTS_SQL = with_(*MART_CTES) + """, totals AS (
  SELECT 'daily_borough' AS table_name, sum(trip_count) AS t, sum(total_revenue) AS r FROM daily_borough
  UNION ALL SELECT 'daily_zone', sum(trip_count), sum(total_revenue) FROM daily_zone
  UNION ALL SELECT 'daily_service', sum(trip_count), sum(total_revenue) FROM daily_service
), s AS (SELECT CAST(count(*) AS BIGINT) AS silver_trips, CAST(sum(total_amount) AS DECIMAL(38,2)) AS silver_revenue FROM silver)
SELECT table_name, CAST(t AS BIGINT) AS mart_trips, CAST(r AS DECIMAL(38,2)) AS mart_revenue,
  silver_trips, silver_revenue, CAST(t AS BIGINT) - silver_trips AS extra_trips
FROM totals, s"""

DRIVER_EARNINGS_TOP10_SQL = with_(*ENRICHED_CTES, DAILY_BOROUGH_CTE) + f"""SELECT day_of_week, pickup_borough,
  CAST(e AS DECIMAL(22,2)) AS driver_earnings, CAST(n AS BIGINT) AS total_trips,
  {ratio2(cents('e'), 'n')} AS earnings_per_trip
FROM (SELECT day_of_week, pickup_borough, sum(total_driver_pay) AS e, sum(trip_count) AS n
      FROM daily_borough GROUP BY day_of_week, pickup_borough)
ORDER BY earnings_per_trip DESC NULLS LAST, day_of_week ASC NULLS LAST, pickup_borough ASC NULLS LAST
LIMIT 10"""

MONTHLY_MARKET_GROWTH_SQL = with_(*ENRICHED_CTES, DAILY_BOROUGH_CTE) + f"""SELECT year, month, total_trips, total_revenue,
  prev_month_trips, {pct2('total_trips - prev_month_trips', 'prev_month_trips')} AS growth_pct
FROM (SELECT year, month, total_trips, total_revenue,
        lag(total_trips) OVER (ORDER BY year, month) AS prev_month_trips
      FROM (SELECT year, month, CAST(sum(trip_count) AS BIGINT) AS total_trips,
                   CAST(sum(total_revenue) AS DECIMAL(22,2)) AS total_revenue
            FROM daily_borough GROUP BY year, month))
ORDER BY year, month"""

BOROUGH_DEMAND_SQL = with_(*ENRICHED_CTES, DAILY_BOROUGH_CTE) + f"""SELECT pickup_borough,
  CAST(sum(trip_count) AS BIGINT) AS total_demand, {mean6('avg_trip_duration')} AS avg_duration_mins,
  CAST(sum(total_revenue) AS DECIMAL(22,2)) AS total_revenue
FROM daily_borough GROUP BY pickup_borough
ORDER BY total_demand DESC, pickup_borough ASC NULLS LAST"""

AIRPORT_REVENUE_SHARE_SQL = with_(*ENRICHED_CTES, DAILY_ZONE_CTE) + f"""SELECT is_airport_trip, total_trips, total_revenue,
  {pct2(cents('total_revenue'), cents('sum(total_revenue) OVER ()'))} AS revenue_pct, avg_fare, avg_distance_miles
FROM (SELECT is_airport_trip, CAST(sum(trip_count) AS BIGINT) AS total_trips,
        CAST(sum(total_revenue) AS DECIMAL(22,2)) AS total_revenue,
        {mean6('avg_fare_per_trip')} AS avg_fare, {mean6('avg_trip_distance')} AS avg_distance_miles
      FROM daily_zone GROUP BY is_airport_trip)"""


def _match_rate_sql(request: str, matched: str, prefix: str) -> str:
    return with_(*ENRICHED_CTES, DAILY_SERVICE_CTE) + f"""SELECT year, month, r AS {prefix}_requests, m AS {prefix}_matched,
  {pct2('m', 'r')} AS match_rate_pct
FROM (SELECT year, month,
        CAST(sum(CASE WHEN {request} THEN trip_count ELSE 0 END) AS BIGINT) AS r,
        CAST(sum(CASE WHEN {request} THEN {matched} ELSE 0 END) AS BIGINT) AS m
      FROM daily_service GROUP BY year, month)
ORDER BY year, month"""


SHARED_RIDE_MATCH_RATE_SQL = _match_rate_sql("shared_request_flag", "shared_matched_count", "shared")
WAV_MATCH_RATE_SQL = _match_rate_sql("wav_request_flag", "wav_matched_count", "wav")

WEEKDAY_REVENUE_SHARE_SQL = with_(*ENRICHED_CTES, DAILY_BOROUGH_CTE) + f"""SELECT day_of_week, total_trips, total_revenue,
  avg_fare, {pct2(cents('total_revenue'), cents('sum(total_revenue) OVER ()'))} AS revenue_share_pct
FROM (SELECT day_of_week, CAST(sum(trip_count) AS BIGINT) AS total_trips,
        CAST(sum(total_revenue) AS DECIMAL(22,2)) AS total_revenue, {mean6('avg_fare_per_trip')} AS avg_fare
      FROM daily_borough GROUP BY day_of_week)
ORDER BY total_revenue DESC, day_of_week ASC"""

WEEKDAY_REVENUE_WEIGHTED_SQL = with_(*ENRICHED_CTES, DAILY_BOROUGH_CTE) + f"""SELECT day_of_week, total_trips, total_revenue,
  {ratio2(cents('total_revenue'), 'total_trips')} AS avg_fare,
  {pct2(cents('total_revenue'), cents('sum(total_revenue) OVER ()'))} AS revenue_share_pct
FROM (SELECT day_of_week, CAST(sum(trip_count) AS BIGINT) AS total_trips,
        CAST(sum(total_revenue) AS DECIMAL(22,2)) AS total_revenue
      FROM daily_borough GROUP BY day_of_week)
ORDER BY total_revenue DESC, day_of_week ASC"""

BOROUGH_DEMAND_WEIGHTED_SQL = with_(*ENRICHED_CTES) + f"""SELECT pickup_borough, CAST(count(*) AS BIGINT) AS total_demand,
  {mean2('trip_duration_minutes')} AS avg_duration_mins,
  CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue
FROM enriched GROUP BY pickup_borough
ORDER BY total_demand DESC, pickup_borough ASC NULLS LAST"""

AIRPORT_REVENUE_WEIGHTED_SQL = with_(*ENRICHED_CTES) + f"""SELECT is_airport_trip, total_trips, total_revenue,
  {pct2(cents('total_revenue'), cents('sum(total_revenue) OVER ()'))} AS revenue_pct, avg_fare, avg_distance_miles
FROM (SELECT is_airport_trip, CAST(count(*) AS BIGINT) AS total_trips,
        CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
        {mean2('total_amount')} AS avg_fare, {mean2('trip_miles')} AS avg_distance_miles
      FROM enriched GROUP BY is_airport_trip)"""

SERVING_BOROUGH_SQL = with_(*ENRICHED_CTES, DAILY_BOROUGH_CTE) + """SELECT trip_date AS "TRIP_DATE",
  day_of_week AS "DAY_OF_WEEK", CAST(is_weekend AS VARCHAR) AS "IS_WEEKEND",
  pickup_borough AS "PICKUP_BOROUGH", dropoff_borough AS "DROPOFF_BOROUGH", trip_count AS "TRIP_COUNT",
  total_revenue AS "TOTAL_REVENUE", total_fare AS "TOTAL_FARE", total_tips AS "TOTAL_TIPS",
  total_driver_pay AS "TOTAL_DRIVER_PAY", total_distance AS "TOTAL_DISTANCE",
  avg_trip_distance AS "AVG_TRIP_DISTANCE", avg_trip_duration AS "AVG_TRIP_DURATION",
  avg_fare_per_trip AS "AVG_FARE_PER_TRIP", CAST(year AS BIGINT) AS "YEAR", CAST(month AS BIGINT) AS "MONTH"
FROM daily_borough"""

SERVING_ZONE_SQL = with_(*ENRICHED_CTES, DAILY_ZONE_CTE) + """SELECT trip_date AS "TRIP_DATE",
  CAST("PULocationID" AS BIGINT) AS "PULOCATIONID", CAST("DOLocationID" AS BIGINT) AS "DOLOCATIONID",
  CAST(is_airport_trip AS VARCHAR) AS "IS_AIRPORT_TRIP", trip_count AS "TRIP_COUNT",
  total_revenue AS "TOTAL_REVENUE", avg_trip_distance AS "AVG_TRIP_DISTANCE",
  avg_trip_duration AS "AVG_TRIP_DURATION", avg_fare_per_trip AS "AVG_FARE_PER_TRIP",
  total_driver_pay AS "TOTAL_DRIVER_PAY", pickup_zone AS "PICKUP_ZONE", pickup_borough AS "PICKUP_BOROUGH",
  pickup_service_zone AS "PICKUP_SERVICE_ZONE", dropoff_zone AS "DROPOFF_ZONE",
  dropoff_borough AS "DROPOFF_BOROUGH", dropoff_service_zone AS "DROPOFF_SERVICE_ZONE",
  CAST(year AS BIGINT) AS "YEAR", CAST(month AS BIGINT) AS "MONTH", CAST(day AS BIGINT) AS "DAY"
FROM daily_zone
WHERE coalesce(length(pickup_zone) <= 100, true) AND coalesce(length(dropoff_zone) <= 100, true)
  AND coalesce(length(pickup_borough) <= 50, true) AND coalesce(length(dropoff_borough) <= 50, true)
  AND coalesce(length(pickup_service_zone) <= 50, true) AND coalesce(length(dropoff_service_zone) <= 50, true)"""

SERVING_SERVICE_SQL = with_(*ENRICHED_CTES, DAILY_SERVICE_CTE) + """SELECT trip_date AS "TRIP_DATE",
  day_of_week AS "DAY_OF_WEEK", CAST(is_weekend AS VARCHAR) AS "IS_WEEKEND",
  CAST(shared_request_flag AS VARCHAR) AS "SHARED_REQUEST_FLAG", CAST(wav_request_flag AS VARCHAR) AS "WAV_REQUEST_FLAG",
  trip_count AS "TRIP_COUNT", total_revenue AS "TOTAL_REVENUE", avg_fare_per_trip AS "AVG_FARE_PER_TRIP",
  shared_matched_count AS "SHARED_MATCHED_COUNT", wav_matched_count AS "WAV_MATCHED_COUNT",
  avg_trip_distance AS "AVG_TRIP_DISTANCE", avg_trip_duration AS "AVG_TRIP_DURATION",
  CAST(year AS BIGINT) AS "YEAR", CAST(month AS BIGINT) AS "MONTH"
FROM daily_service"""

SERVING_ROW_COUNTS_SQL = f"""WITH b AS ({SERVING_BOROUGH_SQL}), z AS ({SERVING_ZONE_SQL}), s AS ({SERVING_SERVICE_SQL})
SELECT 'DAILY_BOROUGH' AS table_name, CAST(count(*) AS BIGINT) AS records FROM b
UNION ALL SELECT 'DAILY_ZONE', CAST(count(*) AS BIGINT) FROM z
UNION ALL SELECT 'DAILY_SERVICE', CAST(count(*) AS BIGINT) FROM s"""

_WHOLE = r"'^\s*[+-]?[0-9]+\s*$'"
_DEC = r"'^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$'"


def _staged_value(col: str, kind: str) -> str:
    if kind == "date":
        return f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({col} AS DATE) END"
    if kind == "whole":
        return f"CASE WHEN regexp_matches({col}, {_WHOLE}) THEN TRY_CAST(trim({col}) AS BIGINT) END"
    if kind.startswith("DECIMAL"):
        return f"CASE WHEN regexp_matches({col}, {_DEC}) THEN TRY_CAST(trim({col}) AS {kind}) END"
    return col


# (serving column, staged column or None, kind, max length)
_STAGED_COLUMNS = [
    ("TRIP_DATE", '"TRIP_DATE"', "date", None),
    ("PULOCATIONID", '"pulocationid"', "whole", None),
    ("DOLOCATIONID", '"DOLocationID"', "whole", None),
    ("IS_AIRPORT_TRIP", '"Is_Airport_Trip"', "text", 10),
    ("TRIP_COUNT", '"trip_count"', "whole", None),
    ("TOTAL_REVENUE", '"Total_Revenue"', "DECIMAL(12,2)", None),
    ("AVG_TRIP_DISTANCE", '"avg_trip_distance"', "DECIMAL(10,2)", None),
    ("AVG_TRIP_DURATION", '"AVG_TRIP_DURATION"', "DECIMAL(10,2)", None),
    ("AVG_FARE_PER_TRIP", '"avg_fare_per_trip"', "DECIMAL(10,2)", None),
    ("TOTAL_DRIVER_PAY", '"total_driver_pay"', "DECIMAL(12,2)", None),
    ("PICKUP_ZONE", '"pickup_zone"', "text", 100),
    ("PICKUP_BOROUGH", '"PICKUP_BOROUGH"', "text", 50),
    ("PICKUP_SERVICE_ZONE", None, "text", 50),
    ("DROPOFF_ZONE", '"dropoff_zone"', "text", 100),
    ("DROPOFF_BOROUGH", '"Dropoff_Borough"', "text", 50),
    ("DROPOFF_SERVICE_ZONE", '"dropoff_service_zone"', "text", 50),
    ("YEAR", '"year"', "whole", None),
    ("MONTH", '"month"', "whole", None),
    ("DAY", '"day"', "whole", None),
]


def _staged_checked() -> str:
    values = []
    fails = []
    for name, src, kind, limit in _STAGED_COLUMNS:
        if src is None:
            values.append(f'CAST(NULL AS VARCHAR) AS "v_{name}"')
            continue
        value = _staged_value(src, kind)
        values.append(f'{value} AS "v_{name}"')
        bad = f"({src} IS NOT NULL AND ({value}) IS NULL)"
        if limit:
            bad = f"({bad} OR coalesce(length({src}) > {limit}, false))"
        fails.append(f"CASE WHEN {bad} THEN '{name}' END")
    return (f"checked AS (SELECT *, {', '.join(values)}, "
            f"list_filter([{', '.join(fails)}], lambda x: x IS NOT NULL) AS rejected_columns FROM staged_zone_summary)")


LOAD_STAGED_ZONE_SUMMARY_SQL = "WITH " + _staged_checked() + "\nSELECT " + ", ".join(
    f'"v_{name}" AS "{name}"' for name, *_ in _STAGED_COLUMNS) + " FROM checked WHERE len(rejected_columns) = 0"

_STAGED_ORIGINAL = ['"TRIP_DATE"', '"pulocationid"', '"DOLocationID"', '"Is_Airport_Trip"', '"trip_count"',
                    '"Total_Revenue"', '"avg_trip_distance"', '"AVG_TRIP_DURATION"', '"avg_fare_per_trip"',
                    '"total_driver_pay"', '"pickup_zone"', '"PICKUP_BOROUGH"', '"dropoff_zone"',
                    '"Dropoff_Borough"', '"dropoff_service_zone"', '"year"', '"month"', '"day"', '"export_batch"']

STAGED_LOAD_REJECTS_SQL = "WITH " + _staged_checked() + "\nSELECT " + ", ".join(_STAGED_ORIGINAL) + \
    ", rejected_columns FROM checked WHERE len(rejected_columns) > 0"

_RELANDED_MONTHS_CTE = """relanded AS (
  SELECT source_file FROM (
    SELECT source_file, count(DISTINCT file_landed_at) AS landings, max(file_landed_at) AS last
    FROM trip_records GROUP BY source_file)
  WHERE landings > 1 ORDER BY last DESC, source_file LIMIT 1
),
affected AS (
  SELECT DISTINCT CAST(year(pickup_datetime) AS INTEGER) AS y, CAST(month(pickup_datetime) AS INTEGER) AS m
  FROM trip_records WHERE source_file IN (SELECT source_file FROM relanded) AND pickup_datetime IS NOT NULL
)"""

GOLD_MONTH_REFRESH_SQL = with_(*ENRICHED_CTES, DAILY_BOROUGH_CTE, _RELANDED_MONTHS_CTE) + \
    "SELECT * FROM daily_borough WHERE (year, month) IN (SELECT (y, m) FROM affected)"

REFRESH_ALL_LAYERS_SQL = with_(*MART_CTES) + """SELECT 'bronze_trips' AS table_name, CAST(count(*) AS BIGINT) AS records FROM current_rows
UNION ALL SELECT 'bronze_zones', CAST(count(*) AS BIGINT) FROM zone_lookup
UNION ALL SELECT 'silver_trips', CAST(count(*) AS BIGINT) FROM silver
UNION ALL SELECT 'silver_zones', CAST(count(*) AS BIGINT) FROM zones
UNION ALL SELECT 'daily_borough', CAST(count(*) AS BIGINT) FROM daily_borough
UNION ALL SELECT 'daily_zone', CAST(count(*) AS BIGINT) FROM daily_zone
UNION ALL SELECT 'daily_service', CAST(count(*) AS BIGINT) FROM daily_service"""

LANDING_AUDIT_SQL = """SELECT source_file, file_landed_at, year, month,
  CAST(row_number() OVER (PARTITION BY source_file ORDER BY file_landed_at) AS INTEGER) AS landing_number,
  rows, file_landed_at = max(file_landed_at) OVER (PARTITION BY source_file) AS is_current,
  rows - lag(rows) OVER (PARTITION BY source_file ORDER BY file_landed_at) AS row_change
FROM (SELECT source_file, file_landed_at, min(year) AS year, min(month) AS month, CAST(count(*) AS BIGINT) AS rows
      FROM trip_records GROUP BY source_file, file_landed_at)"""

HOURLY_PICKUP_DEMAND_SQL = with_(*SILVER_CTES) + f"""SELECT day_of_week, pickup_hour, trips, total_revenue, avg_duration_mins
FROM (SELECT day_of_week, pickup_hour, min(isodow(trip_date)) AS iso, CAST(count(*) AS BIGINT) AS trips,
        CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
        {mean2('trip_duration_minutes')} AS avg_duration_mins
      FROM silver GROUP BY day_of_week, pickup_hour)
ORDER BY iso, pickup_hour"""

BASE_DISPATCH_VOLUME_SQL = with_(*SILVER_CTES) + f"""SELECT dispatching_base_num, year, month, trips, total_revenue,
  total_driver_pay, {pct2('trips', 'sum(trips) OVER (PARTITION BY year, month)')} AS trip_share_pct
FROM (SELECT dispatching_base_num, year, month, CAST(count(*) AS BIGINT) AS trips,
        CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
        CAST(sum(driver_pay) AS DECIMAL(22,2)) AS total_driver_pay
      FROM silver GROUP BY dispatching_base_num, year, month)"""

TOP_ROUTES_BY_MONTH_SQL = with_(*ENRICHED_CTES, DAILY_ZONE_CTE) + """SELECT year, month, route_rank, "PULocationID",
  "DOLocationID", pickup_zone, dropoff_zone, trips, total_revenue
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY trips DESC, total_revenue DESC NULLS LAST,
        "PULocationID" ASC NULLS LAST, "DOLocationID" ASC NULLS LAST) AS INTEGER) AS route_rank
      FROM (SELECT year, month, "PULocationID", "DOLocationID", max(pickup_zone) AS pickup_zone,
              max(dropoff_zone) AS dropoff_zone, CAST(sum(trip_count) AS BIGINT) AS trips,
              CAST(sum(total_revenue) AS DECIMAL(22,2)) AS total_revenue
            FROM daily_zone GROUP BY year, month, "PULocationID", "DOLocationID"))
WHERE route_rank <= 10
ORDER BY year, month, route_rank"""

ZONE_WAIT_TIMES_SQL = with_(*SILVER_CTES, ZONES_CTE) + """SELECT "PULocationID", pickup_hour, any_value(z.zone) AS pickup_zone,
  any_value(z.borough) AS pickup_borough, CAST(count(*) AS BIGINT) AS trips,
  min(wait) FILTER (WHERE place * 2 >= n) AS median_wait_seconds, min(wait) FILTER (WHERE place * 10 >= n * 9) AS p90_wait_seconds
FROM (SELECT *, row_number() OVER (PARTITION BY "PULocationID", pickup_hour ORDER BY wait) AS place,
        count(*) OVER (PARTITION BY "PULocationID", pickup_hour) AS n
      FROM (SELECT *, date_sub('second', request_datetime, pickup_datetime) AS wait FROM silver))
LEFT JOIN (SELECT "LocationID", max(zone) AS zone, max(borough) AS borough FROM zones GROUP BY "LocationID") z ON "PULocationID" = z."LocationID"
GROUP BY "PULocationID", pickup_hour"""

LANDING_ROW_DIFF_SQL = """WITH copies AS (
  SELECT source_file, file_landed_at, lag(file_landed_at) OVER (PARTITION BY source_file ORDER BY file_landed_at) AS previous_landed_at
  FROM (SELECT DISTINCT source_file, file_landed_at FROM trip_records)
), new_copy AS (
  SELECT c.file_landed_at AS landed, t.* EXCLUDE (file_landed_at) FROM trip_records t
  JOIN copies c ON t.source_file = c.source_file AND t.file_landed_at = c.file_landed_at WHERE c.previous_landed_at IS NOT NULL
), old_copy AS (
  SELECT c.file_landed_at AS landed, t.* EXCLUDE (file_landed_at) FROM trip_records t
  JOIN copies c ON t.source_file = c.source_file AND t.file_landed_at = c.previous_landed_at
), same AS (SELECT * FROM new_copy INTERSECT ALL SELECT * FROM old_copy),
new_rest AS (SELECT landed, source_file, hvfhs_license_num, dispatching_base_num, request_datetime, pickup_datetime, dropoff_datetime, "PULocationID", "DOLocationID"
             FROM (SELECT * FROM new_copy EXCEPT ALL SELECT * FROM old_copy)),
old_rest AS (SELECT landed, source_file, hvfhs_license_num, dispatching_base_num, request_datetime, pickup_datetime, dropoff_datetime, "PULocationID", "DOLocationID"
             FROM (SELECT * FROM old_copy EXCEPT ALL SELECT * FROM new_copy)),
altered AS (SELECT * FROM new_rest INTERSECT ALL SELECT * FROM old_rest),
counts AS (
  SELECT source_file, file_landed_at, previous_landed_at,
    (SELECT count(*) FROM old_copy x WHERE x.source_file = c.source_file AND x.landed = c.file_landed_at) AS previous_rows,
    (SELECT count(*) FROM new_copy x WHERE x.source_file = c.source_file AND x.landed = c.file_landed_at) AS new_rows,
    (SELECT count(*) FROM same x WHERE x.source_file = c.source_file AND x.landed = c.file_landed_at) AS unchanged,
    (SELECT count(*) FROM altered x WHERE x.source_file = c.source_file AND x.landed = c.file_landed_at) AS changed
  FROM copies c WHERE previous_landed_at IS NOT NULL
)
SELECT *, previous_rows - unchanged - changed AS dropped, new_rows - unchanged - changed AS added FROM counts"""

#: Silver from the first copy of every file instead of the latest.
FIRST_SILVER_CTES = [cte.replace("max(file_landed_at)", "min(file_landed_at)") for cte in SILVER_CTES]
_MONTH_FIGURES = "SELECT year, month, count(*) AS trips, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue FROM silver GROUP BY year, month"

RESTATED_MONTH_FIGURES_SQL = f"""WITH figures AS (
  SELECT year, month, CAST(coalesce(f.trips, 0) AS BIGINT) AS first_trips, CAST(coalesce(c.trips, 0) AS BIGINT) AS current_trips,
    CAST(coalesce(f.revenue, 0) AS DECIMAL(22,2)) AS first_revenue, CAST(coalesce(c.revenue, 0) AS DECIMAL(22,2)) AS current_revenue
  FROM ({with_(*FIRST_SILVER_CTES)} {_MONTH_FIGURES}) f FULL JOIN ({with_(*SILVER_CTES)} {_MONTH_FIGURES}) c USING (year, month)
)
SELECT *, CAST(current_revenue - first_revenue AS DECIMAL(22,2)) AS revenue_change,
  {pct2(cents('current_revenue - first_revenue'), cents('first_revenue'))} AS revenue_change_pct FROM figures"""
