"""The three daily marts.

All three are rolled up from one pre-aggregate of silver trips, the *trip
cube*: one row per (day, pickup id, dropoff id, airport flag, shared request,
WAV request) with row counts, exact sums in whole cents and counts of non-NULL
values. Its size is bounded by days x zone pairs x flags, not by trips, so
it is computed with map-side partial aggregation and a small shuffle, and
the marts never touch trips again.

Zone names enter after that:

* ``daily_borough`` joins the cube to every matching zone row (a repeated id
  multiplies its trips, as enrichment does) and groups by borough pair;
* ``daily_zone`` groups by id pair and then joins one summary row per id:
  the number of zone rows holding it (a multiplier for counts and sums) and
  the greatest of each name; averages are unchanged by a multiplier that is
  constant over a group;
* ``daily_service`` needs no names, only the multipliers, which weight each
  cube row.

Averages are exact means of non-NULL values, rounded half-up to 6 places and
then to cents, as the mart schema stores them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.columns import day_name, weekend_flag
from tripmart.functions.decimals import from_cents, mean6_then_cents, to_cents
from tripmart.operators.analytics import with_date_parts
from tripmart.operators.enrich import ZoneDimension, join_zone
from tripmart.operators.sizing import writer_tasks
from tripmart.schemas import D12, DAILY_BOROUGH, DAILY_SERVICE, DAILY_ZONE, MART_PARTITIONS

# Day name and weekend flag are functions of trip_date (pickup time is never
# NULL in silver), so they are left out of the per-trip grouping and derived
# from the date after the roll-up.
CUBE_KEYS = [
    "trip_date",
    "PULocationID",
    "DOLocationID",
    "is_airport_trip",
    "shared_request_flag",
    "wav_request_flag",
]

# (cube column, silver column) for summed measures and their non-NULL counts.
SUMMED = {
    "amount_sum": "total_amount",
    "fare_sum": "total_fare",
    "tips_sum": "tips",
    "pay_sum": "driver_pay",
    "miles_sum": "trip_miles",
    "duration_sum": "trip_duration_minutes",
}
COUNTED = {
    "amount_n": "total_amount",
    "miles_n": "trip_miles",
    "duration_n": "trip_duration_minutes",
}


def trip_cube(silver: DataFrame) -> DataFrame:
    """Pre-aggregate silver (or enriched) trips at the finest grain any mart needs; sums are in cents."""
    return silver.groupBy(*CUBE_KEYS).agg(
        F.count(F.lit(1)).alias("trips"),
        *[F.sum(to_cents(src)).alias(name) for name, src in SUMMED.items()],
        *[F.count(src).alias(name) for name, src in COUNTED.items()],
        F.count_if(F.col("shared_match_flag")).alias("shared_matched"),
        F.count_if(F.col("wav_match_flag")).alias("wav_matched"),
    )


def by_day(df: DataFrame) -> DataFrame:
    """All rows of a day in one task, several tasks per core so that days of unequal size even out."""
    return df.repartition(4 * writer_tasks(df), "trip_date")


def gathered(mart: DataFrame, name: str) -> DataFrame:
    """The mart with each of its partitions in one task, ready for writing one file per partition.

    A mart holds days x zone pairs at most, so a partition fits a task. The zone
    mart is built day by day already; Spark then leaves this shuffle out.
    """
    return by_day(mart) if name == "daily_zone" else mart.repartition(writer_tasks(mart), *MART_PARTITIONS[name])


def _date_parts(df: DataFrame, parts: list[str]) -> DataFrame:
    return with_date_parts(df, "trip_date", parts)


def _with_day(df: DataFrame) -> DataFrame:
    """day_of_week and is_weekend of trip_date, right after it."""
    rest = [c for c in df.columns if c != "trip_date"]
    return df.select("trip_date", day_name("trip_date").alias("day_of_week"),
                     weekend_flag("trip_date").alias("is_weekend"), *rest)


def _weighted(col: str, weight: Column | None) -> Column:
    return F.col(col) if weight is None else F.col(col) * weight


def _rollup(df: DataFrame, keys: list[str], weight: Column | None = None) -> DataFrame:
    """Sum cube measures over ``keys``, each cube row counted ``weight`` times; cents become decimals."""
    return df.groupBy(*keys).agg(
        F.sum(_weighted("trips", weight)).cast("long").alias("trips"),
        *[from_cents(F.sum(_weighted(name, weight))).alias(name) for name in SUMMED],
        *[F.sum(_weighted(name, weight)).cast("long").alias(name) for name in COUNTED],
        F.sum(_weighted("shared_matched", weight)).cast("long").alias("shared_matched"),
        F.sum(_weighted("wav_matched", weight)).cast("long").alias("wav_matched"),
    )


def _mean(total: str, count: str) -> Column:
    return mean6_then_cents(total, count)


def daily_borough(cube: DataFrame, zones: ZoneDimension) -> DataFrame:
    """Day x day name x weekend x pickup borough x dropoff borough; 16 columns."""
    named = join_zone(join_zone(cube, zones, "PULocationID", "pickup"), zones, "DOLocationID", "dropoff")
    out = borough_rows(_rollup(named, ["trip_date", "pickup_borough", "dropoff_borough"]))
    assert out.columns == DAILY_BOROUGH.fieldNames()
    return out


def borough_rows(rolled: DataFrame, *also: str) -> DataFrame:
    """Rows of the borough mart from sums per day and borough pair; columns of ``also`` are kept beside them."""
    keys = ["trip_date", "day_of_week", "is_weekend", "pickup_borough", "dropoff_borough"]
    out = _with_day(rolled).select(
        *keys,
        F.col("trips").alias("trip_count"),
        F.col("amount_sum").cast(D12).alias("total_revenue"),
        F.col("fare_sum").cast(D12).alias("total_fare"),
        F.col("tips_sum").cast(D12).alias("total_tips"),
        F.col("pay_sum").cast(D12).alias("total_driver_pay"),
        F.col("miles_sum").cast(D12).alias("total_distance"),
        _mean("miles_sum", "miles_n").alias("avg_trip_distance"),
        _mean("duration_sum", "duration_n").alias("avg_trip_duration"),
        _mean("amount_sum", "amount_n").alias("avg_fare_per_trip"),
        *also,
    )
    return _date_parts(out, ["year", "month"])


def daily_zone(cube: DataFrame, zones: ZoneDimension) -> DataFrame:
    """Day x pickup id x dropoff id x airport flag, with both zones' names; 19 columns."""
    keys = ["trip_date", "PULocationID", "DOLocationID", "is_airport_trip"]
    rolled = _rollup(by_day(cube), keys)
    pu = zones.summary("pickup", "_pu_id")
    do = zones.summary("dropoff", "_do_id")
    named = (
        rolled.join(pu, rolled["PULocationID"] == pu["_pu_id"], "left")
        .join(do, rolled["DOLocationID"] == do["_do_id"], "left")
    )
    # A trip whose id has no zone row is kept once, with NULL names.
    mult = F.coalesce(F.col("pickup_matches"), F.lit(1)) * F.coalesce(F.col("dropoff_matches"), F.lit(1))
    out = named.select(
        *keys,
        (F.col("trips") * mult).cast("long").alias("trip_count"),
        (F.col("amount_sum") * mult).cast(D12).alias("total_revenue"),
        _mean("miles_sum", "miles_n").alias("avg_trip_distance"),
        _mean("duration_sum", "duration_n").alias("avg_trip_duration"),
        _mean("amount_sum", "amount_n").alias("avg_fare_per_trip"),
        (F.col("pay_sum") * mult).cast(D12).alias("total_driver_pay"),
        "pickup_zone",
        "pickup_borough",
        "pickup_service_zone",
        "dropoff_zone",
        "dropoff_borough",
        "dropoff_service_zone",
    )
    out = _date_parts(out, ["year", "month", "day"])
    assert out.columns == DAILY_ZONE.fieldNames()
    return out


def daily_service(cube: DataFrame, zones: ZoneDimension) -> DataFrame:
    """Day x day name x weekend x shared request x WAV request; 14 columns.

    Names play no part, but a repeated zone id still multiplies its trips.
    """
    pu = zones.summary("pickup", "_pu_id").select("_pu_id", "pickup_matches")
    do = zones.summary("dropoff", "_do_id").select("_do_id", "dropoff_matches")
    weighted = (
        cube.join(pu, cube["PULocationID"] == pu["_pu_id"], "left")
        .join(do, cube["DOLocationID"] == do["_do_id"], "left")
    )
    weight = F.coalesce(F.col("pickup_matches"), F.lit(1)) * F.coalesce(F.col("dropoff_matches"), F.lit(1))
    rolled = _with_day(_rollup(weighted, ["trip_date", "shared_request_flag", "wav_request_flag"], weight))
    keys = ["trip_date", "day_of_week", "is_weekend", "shared_request_flag", "wav_request_flag"]
    out = rolled.select(
        *keys,
        F.col("trips").alias("trip_count"),
        F.col("amount_sum").cast(D12).alias("total_revenue"),
        _mean("amount_sum", "amount_n").alias("avg_fare_per_trip"),
        F.col("shared_matched").alias("shared_matched_count"),
        F.col("wav_matched").alias("wav_matched_count"),
        _mean("miles_sum", "miles_n").alias("avg_trip_distance"),
        _mean("duration_sum", "duration_n").alias("avg_trip_duration"),
    )
    out = _date_parts(out, ["year", "month"])
    assert out.columns == DAILY_SERVICE.fieldNames()
    return out


MART_BUILDERS = {
    "daily_borough": daily_borough,
    "daily_zone": daily_zone,
    "daily_service": daily_service,
}


def build_marts(silver: DataFrame, zones: DataFrame | ZoneDimension,
                cube: DataFrame | None = None, names: list[str] | None = None) -> dict[str, DataFrame]:
    """The marts (lazy) from silver trips and silver zones: all three, or only ``names``."""
    dim = zones if isinstance(zones, ZoneDimension) else ZoneDimension.of(zones)
    base = cube if cube is not None else trip_cube(silver)
    return {name: build(base, dim) for name, build in MART_BUILDERS.items() if names is None or name in names}


def mart_totals(mart: DataFrame) -> DataFrame:
    """Sum of trip_count and total_revenue of a mart, as one row."""
    return mart.agg(
        F.coalesce(F.sum("trip_count"), F.lit(0)).cast("long").alias("mart_trips"),
        F.sum("total_revenue").cast("decimal(38,2)").alias("mart_revenue"),
    )
