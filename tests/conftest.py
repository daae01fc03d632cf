from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import SparkSession

from tripmart.schemas import LANDED_TRIPS, RAW_ZONES
from tripmart.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[4]",
        **{
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.default.parallelism": "4",
            "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="tripmart-test-warehouse-"),
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tripmart-test-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="tripmart-test-")


BASE_TRIP = {
    "hvfhs_license_num": "HV0003",
    "dispatching_base_num": "B00001",
    "originating_base_num": "B00001",
    "request_datetime": datetime(2024, 1, 6, 9, 55, 0),
    "on_scene_datetime": None,
    "pickup_datetime": datetime(2024, 1, 6, 10, 0, 0),
    "dropoff_datetime": datetime(2024, 1, 6, 10, 16, 40),
    "PULocationID": 1,
    "DOLocationID": 2,
    "trip_miles": 5.0,
    "trip_time": 1000,
    "base_passenger_fare": 20.0,
    "tolls": None,
    "bcf": 0.55,
    "sales_tax": 1.78,
    "congestion_surcharge": 2.75,
    "airport_fee": 2.5,
    "tips": 4.0,
    "driver_pay": 15.0,
    "shared_request_flag": "N",
    "shared_match_flag": "N",
    "access_a_ride_flag": "N",
    "wav_request_flag": "N",
    "wav_match_flag": "N",
    "year": 2024,
    "month": 1,
    "source_file": "trips_2024-01_000.parquet",
    "file_landed_at": datetime(2024, 3, 1, 0, 0, 0),
}


def trip(**changes) -> dict:
    row = dict(BASE_TRIP)
    row.update(changes)
    return row


def landed_df(spark: SparkSession, rows: list[dict]):
    names = LANDED_TRIPS.fieldNames()
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], LANDED_TRIPS)


def zones_df(spark: SparkSession, rows: list[tuple]):
    return spark.createDataFrame(rows, RAW_ZONES)
