"""Declared schemas of every layer.

The feed is read with an explicit schema so that a month whose files carry an
extra column still reads, and so that nothing depends on footer inference.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    DoubleType,
    DataType,
)

D10 = DecimalType(10, 2)
D12 = DecimalType(12, 2)


def _struct(fields: list[tuple[str, DataType]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The 24 columns a monthly trip file holds, in file order.
SOURCE_FIELDS: list[tuple[str, DataType]] = [
    ("hvfhs_license_num", StringType()),
    ("dispatching_base_num", StringType()),
    ("originating_base_num", StringType()),
    ("request_datetime", TimestampNTZType()),
    ("on_scene_datetime", TimestampNTZType()),
    ("pickup_datetime", TimestampNTZType()),
    ("dropoff_datetime", TimestampNTZType()),
    ("PULocationID", IntegerType()),
    ("DOLocationID", IntegerType()),
    ("trip_miles", DoubleType()),
    ("trip_time", IntegerType()),
    ("base_passenger_fare", DoubleType()),
    ("tolls", DoubleType()),
    ("bcf", DoubleType()),
    ("sales_tax", DoubleType()),
    ("congestion_surcharge", DoubleType()),
    ("airport_fee", DoubleType()),
    ("tips", DoubleType()),
    ("driver_pay", DoubleType()),
    ("shared_request_flag", StringType()),
    ("shared_match_flag", StringType()),
    ("access_a_ride_flag", StringType()),
    ("wav_request_flag", StringType()),
    ("wav_match_flag", StringType()),
]
SOURCE_COLUMNS = [name for name, _ in SOURCE_FIELDS]

# Integer columns some months store as 64-bit. Files are read with these wider
# types (Parquet readers widen int to long, never the reverse), then narrowed.
WIDE_ON_READ = {"PULocationID": LongType(), "DOLocationID": LongType(), "trip_time": LongType()}

# Folder-derived partition columns of the landing area and of bronze.
FOLDER_FIELDS: list[tuple[str, DataType]] = [("year", IntegerType()), ("month", IntegerType())]

# Landing metadata: which file a row came from and when that copy landed.
LANDING_FIELDS: list[tuple[str, DataType]] = [
    ("source_file", StringType()),
    ("file_landed_at", TimestampNTZType()),
]

BRONZE_TRIPS = _struct(SOURCE_FIELDS + FOLDER_FIELDS)
LANDED_TRIPS = _struct(SOURCE_FIELDS + FOLDER_FIELDS + LANDING_FIELDS)
_WIDE_SOURCE = [(name, WIDE_ON_READ.get(name, dtype)) for name, dtype in SOURCE_FIELDS]
BRONZE_TRIPS_READ = _struct(_WIDE_SOURCE + FOLDER_FIELDS)
LANDED_TRIPS_READ = _struct(_WIDE_SOURCE + FOLDER_FIELDS + LANDING_FIELDS)
BRONZE_COLUMNS = BRONZE_TRIPS.fieldNames()

RAW_ZONES = _struct(
    [
        ("LocationID", IntegerType()),
        ("Borough", StringType()),
        ("Zone", StringType()),
        ("service_zone", StringType()),
    ]
)

SILVER_ZONES = _struct(
    [
        ("LocationID", IntegerType()),
        ("borough", StringType()),
        ("zone", StringType()),
        ("service_zone", StringType()),
    ]
)

MONEY_COLUMNS = [
    "base_passenger_fare",
    "tolls",
    "bcf",
    "sales_tax",
    "congestion_surcharge",
    "airport_fee",
    "tips",
    "driver_pay",
]
# Charges that make up the fare, in the order they are added.
FARE_COMPONENTS = [
    "base_passenger_fare",
    "tolls",
    "bcf",
    "sales_tax",
    "congestion_surcharge",
    "airport_fee",
]
FLAG_COLUMNS = [
    "shared_request_flag",
    "shared_match_flag",
    "access_a_ride_flag",
    "wav_request_flag",
    "wav_match_flag",
]
TIME_COLUMNS = ["request_datetime", "on_scene_datetime", "pickup_datetime", "dropoff_datetime"]

SILVER_TRIPS = _struct(
    [
        ("hvfhs_license_num", StringType()),
        ("dispatching_base_num", StringType()),
        ("originating_base_num", StringType()),
        ("request_datetime", TimestampType()),
        ("on_scene_datetime", TimestampType()),
        ("pickup_datetime", TimestampType()),
        ("dropoff_datetime", TimestampType()),
        ("PULocationID", IntegerType()),
        ("DOLocationID", IntegerType()),
        ("trip_miles", D10),
        ("trip_time_seconds", IntegerType()),
    ]
    + [(name, D10) for name in MONEY_COLUMNS]
    + [(name, BooleanType()) for name in FLAG_COLUMNS]
    + [
        ("trip_date", DateType()),
        ("pickup_hour", IntegerType()),
        ("day_of_week", StringType()),
        ("is_weekend", BooleanType()),
        ("trip_duration_minutes", D10),
        ("total_fare", D10),
        ("total_amount", D10),
        ("avg_speed_mph", D10),
        ("is_airport_trip", BooleanType()),
        ("year", IntegerType()),
        ("month", IntegerType()),
        ("day", IntegerType()),
        ("processing_timestamp", TimestampType()),
    ]
)
SILVER_COLUMNS = SILVER_TRIPS.fieldNames()

DAILY_BOROUGH = _struct(
    [
        ("trip_date", DateType()),
        ("day_of_week", StringType()),
        ("is_weekend", BooleanType()),
        ("pickup_borough", StringType()),
        ("dropoff_borough", StringType()),
        ("trip_count", LongType()),
        ("total_revenue", D12),
        ("total_fare", D12),
        ("total_tips", D12),
        ("total_driver_pay", D12),
        ("total_distance", D12),
        ("avg_trip_distance", D10),
        ("avg_trip_duration", D10),
        ("avg_fare_per_trip", D10),
        ("year", IntegerType()),
        ("month", IntegerType()),
    ]
)

DAILY_ZONE = _struct(
    [
        ("trip_date", DateType()),
        ("PULocationID", IntegerType()),
        ("DOLocationID", IntegerType()),
        ("is_airport_trip", BooleanType()),
        ("trip_count", LongType()),
        ("total_revenue", D12),
        ("avg_trip_distance", D10),
        ("avg_trip_duration", D10),
        ("avg_fare_per_trip", D10),
        ("total_driver_pay", D12),
        ("pickup_zone", StringType()),
        ("pickup_borough", StringType()),
        ("pickup_service_zone", StringType()),
        ("dropoff_zone", StringType()),
        ("dropoff_borough", StringType()),
        ("dropoff_service_zone", StringType()),
        ("year", IntegerType()),
        ("month", IntegerType()),
        ("day", IntegerType()),
    ]
)

DAILY_SERVICE = _struct(
    [
        ("trip_date", DateType()),
        ("day_of_week", StringType()),
        ("is_weekend", BooleanType()),
        ("shared_request_flag", BooleanType()),
        ("wav_request_flag", BooleanType()),
        ("trip_count", LongType()),
        ("total_revenue", D12),
        ("avg_fare_per_trip", D10),
        ("shared_matched_count", LongType()),
        ("wav_matched_count", LongType()),
        ("avg_trip_distance", D10),
        ("avg_trip_duration", D10),
        ("year", IntegerType()),
        ("month", IntegerType()),
    ]
)

MART_SCHEMAS = {
    "daily_borough": DAILY_BOROUGH,
    "daily_zone": DAILY_ZONE,
    "daily_service": DAILY_SERVICE,
}
MART_PARTITIONS = {
    "daily_borough": ["year", "month"],
    "daily_zone": ["year", "month", "day"],
    "daily_service": ["year", "month"],
}
