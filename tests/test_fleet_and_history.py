"""Fleet peaks, publishing of trusted landings and the history of the borough mart on built rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tests.conftest import landed_df, trip, zones_df
from tripmart.operators.enrich import ZoneDimension
from tripmart.operators.fleet import fleet_peak_load
from tripmart.operators.history import borough_mart_history
from tripmart.operators.marts import build_marts, trip_cube
from tripmart.operators.normalize import clean_zones, normalize_trips
from tripmart.plans import layers
from tripmart.plans.layers import Inputs
from tripmart.plans.refresh import publish_trusted, refresh_all, table_paths


def between(start, end, **more):
    return trip(request_datetime=start, pickup_datetime=start, dropoff_datetime=end, **more)


def test_peaks_of_worked_days(spark):
    at = lambda day, hour, minute=0: datetime(2024, 1, day, hour, minute)
    rows = [between(at(6, 10), at(6, 10, 10)), between(at(6, 10, 5), at(6, 10, 20), wav_match_flag="Y"), between(at(6, 10, 10), at(6, 10, 30)),
            between(at(6, 23), at(7, 0)), between(at(6, 23), at(9, 1)), between(at(6, 23, 59), at(7, 0, 1)), between(at(7, 5), at(7, 6)),
            between(at(9, 1), at(9, 2), hvfhs_license_num="HV0005"), between(at(9, 1), at(9, 2))]
    got = fleet_peak_load(normalize_trips(landed_df(spark, rows))).collect()
    assert sorted(map(tuple, got)) == [
        ("HV0003", at(6, 0).date(), 3, at(6, 23, 59), 1), ("HV0003", at(7, 0).date(), 2, at(7, 0), 0),
        ("HV0003", at(9, 0).date(), 1, at(9, 0), 0), ("HV0005", at(9, 0).date(), 1, at(9, 1), 0)]


def test_peaks_equal_a_count_at_every_moment(spark):
    rng, start = random.Random(3), datetime(2024, 1, 6)
    spans = [(a, a + rng.choice((1, 7, 40, 2000))) for a in (rng.randrange(4 * 1440) for _ in range(300))]
    minute = lambda m: start + timedelta(minutes=m)
    got = {r["trip_date"]: tuple(r)[2:4] for r in fleet_peak_load(normalize_trips(landed_df(spark, [between(minute(a), minute(z)) for a, z in spans]))).collect()}
    for day in range(4):
        load = [(sum(a <= m < z for a, z in spans), -m) for m in range(day * 1440, (day + 1) * 1440)]
        most, at = max(load)
        assert got[minute(day * 1440).date()] == (most, minute(-at))


ZONES = [(1, "Queens", "a", "x"), (2, "Bronx", "b", "x"), (2, "Bronx", "c", "x")]
TIMES = [datetime(2024, m, 1) for m in (3, 4, 5, 6)]


def landings():
    """Four landings of two files: one file gains a bad row, loses a day and gets it back."""
    first, second = {"source_file": "a"}, {"source_file": "b", "DOLocationID": 9}
    other_day = {"request_datetime": datetime(2024, 1, 7), "pickup_datetime": datetime(2024, 1, 7, 1), "dropoff_datetime": datetime(2024, 1, 7, 2)}
    return [trip(**first, file_landed_at=TIMES[0]), trip(**first, **other_day, file_landed_at=TIMES[0], tips=float("nan")),
            trip(**second, file_landed_at=TIMES[1]),
            trip(**first, file_landed_at=TIMES[2]), trip(**first, file_landed_at=TIMES[2], trip_miles=-9.0),
            trip(**first, file_landed_at=TIMES[3]), trip(**first, **other_day, file_landed_at=TIMES[3], tips=float("nan"))]


def test_history_holds_the_mart_of_every_moment(spark):
    landed, zones = landed_df(spark, landings()), ZoneDimension.of(clean_zones(zones_df(spark, ZONES)))
    history = borough_mart_history(landed, zones).collect()
    for moment in TIMES:
        inputs = Inputs(spark, landed.where(F.col("file_landed_at") <= F.lit(moment).cast("timestamp_ntz")), zones_df(spark, ZONES))
        mart = build_marts(None, zones, cube=trip_cube(layers.silver_trips(inputs)), names=["daily_borough"])["daily_borough"]
        then = [tuple(r)[:-2] for r in history if r["valid_from"] <= moment and (r["valid_to"] is None or r["valid_to"] > moment)]
        assert sorted(then, key=str) == sorted(map(tuple, mart.collect()), key=str)
    assert len(history) == 4  # the unchanged day has one period, the lost and regained day two


def test_failing_copies_are_held_back(spark, scratch):
    inputs = Inputs(spark, landed_df(spark, landings()), zones_df(spark, ZONES))
    status = lambda judged: {(r["source_file"], r["file_landed_at"]): r["status"] for r in judged.collect()}
    judged = publish_trusted(inputs, f"{scratch}/trusted", 50)
    assert status(judged) == {("a", TIMES[0]): "superseded", ("b", TIMES[1]): "published", ("a", TIMES[2]): "held_back", ("a", TIMES[3]): "published"}

    # Without the last landing, the first copy stays published.
    earlier = Inputs(spark, inputs.landed.where(F.col("file_landed_at") < F.lit(TIMES[3]).cast("timestamp_ntz")), inputs.zones)
    assert status(publish_trusted(earlier, f"{scratch}/earlier", 50))["a", TIMES[0]] == "published"
    refresh_all(inputs, f"{scratch}/all")
    rows = lambda root, name: sorted(map(str, spark.read.parquet(table_paths(f"{scratch}/{root}")[name]).drop("processing_timestamp").collect()))
    for name in ("silver_trips", "daily_borough", "daily_zone", "daily_service"):
        assert rows("trusted", name) == rows("all", name) == rows("earlier", name) != []
