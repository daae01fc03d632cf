"""Typing and derivation of silver trips and silver zones.

``normalize_trips`` is one projection over raw columns (every derived field
reads the raw values, not other derived fields), so Catalyst fuses it with
the scan and the validation filter into one code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.columns import (
    airport_flag,
    average_speed,
    day_name,
    duration_minutes,
    flag_is_yes,
    money,
    sum_of,
    weekend_flag,
)
from tripmart.schemas import FARE_COMPONENTS, FLAG_COLUMNS, MONEY_COLUMNS, SILVER_COLUMNS


def normalized_columns(processed_at: Column | None = None) -> list[Column]:
    """The 37 silver columns as expressions over raw trip columns, in order."""
    pickup = F.col("pickup_datetime")
    stamp = processed_at if processed_at is not None else F.current_timestamp()
    cols: list[Column] = [
        F.col("hvfhs_license_num"),
        F.col("dispatching_base_num"),
        F.col("originating_base_num"),
    ]
    cols += [F.col(c).cast("timestamp").alias(c) for c in
             ("request_datetime", "on_scene_datetime", "pickup_datetime", "dropoff_datetime")]
    cols += [
        F.col("PULocationID").cast("int").alias("PULocationID"),
        F.col("DOLocationID").cast("int").alias("DOLocationID"),
        money("trip_miles").alias("trip_miles"),
        F.col("trip_time").cast("int").alias("trip_time_seconds"),
    ]
    cols += [money(c).alias(c) for c in MONEY_COLUMNS]
    cols += [flag_is_yes(c).alias(c) for c in FLAG_COLUMNS]
    # Calendar fields read the zoneless pickup time directly, so they do not
    # depend on the session time zone.
    cols += [
        F.to_date(pickup).alias("trip_date"),
        F.hour(pickup).alias("pickup_hour"),
        day_name(pickup).alias("day_of_week"),
        weekend_flag(pickup).alias("is_weekend"),
        duration_minutes("trip_time").alias("trip_duration_minutes"),
        sum_of(FARE_COMPONENTS).alias("total_fare"),
        sum_of(FARE_COMPONENTS + ["tips"]).alias("total_amount"),
        average_speed("trip_miles", "trip_time").alias("avg_speed_mph"),
        airport_flag("airport_fee").alias("is_airport_trip"),
        F.year(pickup).alias("year"),
        F.month(pickup).alias("month"),
        F.dayofmonth(pickup).alias("day"),
        stamp.cast("timestamp").alias("processing_timestamp"),
    ]
    return cols


def normalize_trips(raw: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Raw (or bronze) trip rows -> 37 typed silver columns, one row per input row.

    Money and miles: NULL becomes 0, then rounded half-up to cents; values
    that cannot be cents (NaN, infinite, too large) become NULL. Flags are
    true only for exactly ``'Y'``. Calendar fields come from pickup time.
    Totals add the raw doubles in a fixed order and round once. Speed uses
    raw miles. ``processed_at`` pins the audit time (default: run time).
    """
    out = raw.select(*normalized_columns(processed_at))
    assert out.columns == SILVER_COLUMNS
    return out


def clean_zones(raw_zones: DataFrame) -> DataFrame:
    """Silver zones: id as int; names with ordinary spaces trimmed at both ends.

    Only U+0020 is trimmed: other white space, case and accents are kept.
    No row is dropped or deduplicated.
    """
    def trim_spaces(name: str) -> Column:
        return F.trim(F.col(name), F.lit(" "))

    return raw_zones.select(
        F.col("LocationID").cast("int").alias("LocationID"),
        trim_spaces("Borough").alias("borough"),
        trim_spaces("Zone").alias("zone"),
        trim_spaces("service_zone").alias("service_zone"),
    )
