"""Fast paths for many trips: rounding to cents, sums in cents, and how the zone mart is gathered."""

import random
import re

from pyspark.sql import functions as F

from tests.conftest import BASE_TRIP
from tripmart.functions.columns import to_money
from tripmart.operators.enrich import ZoneDimension
from tripmart.operators.marts import build_marts, gathered, trip_cube
from tripmart.operators.normalize import clean_zones, normalize_trips
from tripmart.plans.layers import Inputs
from tripmart.schemas import D10, LANDED_TRIPS, RAW_ZONES
from tripmart.session import save_point
from tripmart.sources.tables import replace_partitions, write_table


def test_cents_equal_the_written_out_value(spark):
    rng = random.Random(3)
    values = [rng.randint(-10**7, 10**7) / 1000 for _ in range(3000)] + [rng.uniform(-2e5, 2e5) for _ in range(3000)]
    values += [rng.randint(0, 10**6) / 100 + rng.randint(0, 10**6) / 100 for _ in range(3000)]
    values += [0.005, -0.005, 1.005, 1.015, 2.675, -2.675, 99998.995, 99999.0, 99999.995, 1e7, 99999999.99, 99999999.995, 1e9,
               -0.0, -0.004, 5e-324, float("nan"), float("inf"), float("-inf"), None]
    df = spark.createDataFrame([(v,) for v in values], "v double").select("v", to_money("v").alias("got"), F.col("v").try_cast(D10).alias("exact"))
    assert df.schema["got"].dataType == D10
    assert df.where(~F.col("got").eqNullSafe(F.col("exact"))).collect() == []


def test_zone_mart_is_shuffled_once_after_the_cube(spark):
    trip = {**dict.fromkeys(LANDED_TRIPS.fieldNames()), **BASE_TRIP}
    landed = spark.createDataFrame([tuple(trip[name] for name in LANDED_TRIPS.fieldNames())], LANDED_TRIPS)
    zones = ZoneDimension.of(clean_zones(spark.createDataFrame([(1, "A", "a", "s"), (2, "B", "b", "s")], RAW_ZONES)))
    cube = save_point(trip_cube(normalize_trips(landed)))
    mart = gathered(build_marts(None, zones, cube=cube)["daily_zone"], "daily_zone")
    assert [(r["trip_count"], r["pickup_zone"], r["dropoff_zone"]) for r in mart.collect()] == [(1, "a", "b")]
    plan = mart._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len(re.findall(r"Exchange hashpartitioning\(trip_date", plan)) == 1


def test_written_timestamps_leave_the_session_as_it_was(spark, scratch):
    key = "spark.sql.parquet.outputTimestampType"
    chosen = spark.conf.get(key)
    times = spark.sql("SELECT timestamp'2024-03-10 02:30:00' AS at, 1 AS part")
    write_table(times, f"{scratch}/t", ["part"])
    replace_partitions(times, f"{scratch}/t", ["part"])
    assert spark.conf.get(key) == chosen
    assert spark.read.parquet(f"{scratch}/t").collect() == times.collect()


def test_reading_inputs_tunes_the_session(spark, data_root):
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "65535")
    Inputs.from_folder(spark, f"{data_root}/sf0.001")
    assert spark.conf.get("spark.sql.codegen.hugeMethodLimit") == "8000"
