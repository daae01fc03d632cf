import glob
import os
import shutil
from datetime import datetime

from pyspark.sql import functions as F

from tests.conftest import landed_df, trip, zones_df
from tripmart.operators.landings import current_landings
from tripmart.plans import jobs, layers
from tripmart.plans.layers import Inputs
from tripmart.plans.refresh import affected_months, before_relanding, refresh_gold_months, refresh_silver_months
from tripmart.schemas import BRONZE_TRIPS
from tripmart.sources import landing
from tripmart.sources.tables import read_table

JAN = "trips_2024-01_000.parquet"
FEB = "trips_2024-02_000.parquet"


def rows_of(df):
    return sorted(map(repr, df.collect()))


def sample(spark):
    feb = datetime(2024, 2, 3, 8, 0)
    rows = [
        trip(), trip(),
        trip(source_file=FEB, month=2, pickup_datetime=feb, dropoff_datetime=datetime(2024, 2, 3, 8, 20),
             request_datetime=datetime(2024, 2, 3, 7, 58)),
        # Filed late: a January pickup in the February file.
        trip(source_file=FEB, month=2, tips=9.0),
    ]
    return landed_df(spark, rows)


def test_land_month_replaces_only_that_month_and_is_idempotent(spark, scratch):
    current = current_landings(sample(spark))
    path = f"{scratch}/bronze"
    landing.land_month(current, path, 2024, 1)
    landing.land_month(current, path, 2024, 2)
    landing.land_month(current, path, 2024, 2)
    bronze = read_table(spark, path, BRONZE_TRIPS)
    assert bronze.where("month = 1").count() == 2
    assert bronze.where("month = 2").count() == 2  # the late row stays in its file's month
    assert bronze.columns == BRONZE_TRIPS.fieldNames()


def test_backfill_equals_month_by_month(spark, scratch):
    current = current_landings(sample(spark))
    schedule = spark.createDataFrame([("2024", "02"), ("2024", "01"), ("2024", "02")], "year string, month string")
    landing.backfill_months(current, schedule, f"{scratch}/once")
    landing.backfill_months(current, schedule, f"{scratch}/seq", sequential=True)
    once = read_table(spark, f"{scratch}/once", BRONZE_TRIPS)
    seq = read_table(spark, f"{scratch}/seq", BRONZE_TRIPS)
    assert rows_of(once) == rows_of(seq) and once.count() == 4


def _inputs(spark, landed):
    zones = zones_df(spark, [(1, "A", "a", "x"), (2, "B", "b", "y")])
    return Inputs(spark, landed, zones)


def test_month_refresh_equals_full_rebuild(spark, scratch):
    before = sample(spark)
    relanded = before.unionByName(
        sample(spark).where(F.col("source_file") == FEB).withColumn("file_landed_at", F.lit(datetime(2024, 5, 1)))
        .withColumn("tips", F.lit(1.5)))
    silver_path = f"{scratch}/silver"
    layers.write_silver_trips(_inputs(spark, before), silver_path)
    gold = layers.write_marts(layers.marts(_inputs(spark, before)), f"{scratch}/gold")
    after = _inputs(spark, relanded)
    months = affected_months(relanded, FEB)
    assert sorted((r["year"], r["month"]) for r in months.collect()) == [(2024, 1), (2024, 2)]
    refresh_silver_months(after, silver_path, months)
    refresh_gold_months(after, gold, months)
    full = f"{scratch}/full"
    layers.write_silver_trips(after, full)
    drop = ["processing_timestamp"]
    assert rows_of(layers.read_silver(spark, silver_path).drop(*drop)) == \
        rows_of(layers.read_silver(spark, full).drop(*drop))
    rebuilt = layers.marts(after)
    for name, path in gold.items():
        assert rows_of(layers.read_mart(spark, path, name)) == rows_of(rebuilt[name].select(
            *layers.read_mart(spark, path, name).columns)), name


def test_refresh_clears_days_and_months_that_lost_their_rows(spark, scratch):
    early, late = datetime(2024, 5, 1), datetime(2024, 6, 1)
    at = lambda m, d: dict(request_datetime=datetime(2024, m, d, 9, 55), pickup_datetime=datetime(2024, m, d, 10), dropoff_datetime=datetime(2024, m, d, 10, 16, 40))
    old = [trip(**at(2, 3), source_file=FEB, file_landed_at=early), trip(**at(2, 4), source_file=FEB, file_landed_at=early), trip(**at(3, 1), source_file=FEB, file_landed_at=early)]
    new = [trip(**at(2, 4), source_file=FEB, file_landed_at=late)]
    landed = landed_df(spark, old + new)
    after = _inputs(spark, landed)
    before = before_relanding(after, FEB)
    layers.write_silver_trips(before, f"{scratch}/silver")
    gold = layers.write_marts(layers.marts(before), f"{scratch}/gold")
    assert layers.read_silver(spark, f"{scratch}/silver").count() == 3
    months = affected_months(landed, FEB)
    refresh_silver_months(after, f"{scratch}/silver", months)
    refresh_gold_months(after, gold, months)
    assert layers.read_silver(spark, f"{scratch}/silver").count() == 1
    for name, path in gold.items():
        assert [r["total_trips"] for r in layers.read_mart(spark, path, name).withColumn("total_trips", F.lit(1)).collect()] == [1], name


def test_rejection_percentage_rounds_half_up():
    assert layers.half_up_percentage(1, 800) == 0.13 and layers.half_up_percentage(0, 0) is None


def test_a_second_run_sees_new_files_and_zones(spark, scratch):
    path, zones = f"{scratch}/trip_records.parquet", f"{scratch}/zone_lookup.parquet"
    landed_df(spark, [trip()]).write.parquet(path)
    zones_df(spark, [(1, "A", "a", "x")]).write.parquet(zones)
    assert jobs.enriched_trips(spark, scratch).select("pickup_zone").collect() == [("a",)]
    landed_df(spark, [trip(source_file=FEB), trip(source_file=FEB)]).coalesce(1).write.parquet(f"{scratch}/new")
    for f in glob.glob(f"{scratch}/new/part-*.parquet"):
        shutil.copy(f, path)  # Spark is not told of the new file
    zones_df(spark, [(1, "A", "b", "x")]).write.parquet(f"{scratch}/zones")
    for f in glob.glob(f"{scratch}/zones/part-*.parquet"):
        shutil.copy(f, zones)
    assert jobs.current_trip_landings(spark, scratch).count() == 3
    assert jobs.enriched_trips(spark, scratch).count() == 6


def test_silver_write_reports_figures(spark, scratch):
    figures = layers.write_silver_trips(_inputs(spark, sample(spark)), f"{scratch}/s")
    assert figures == {"initial_count": 4, "valid_count": 4, "rejected_count": 0, "rejection_pct": 0.0}
    assert os.path.isdir(f"{scratch}/s/year=2024/month=1")


def test_landing_folder_reads_months_with_wider_and_extra_columns(spark, scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from tripmart.schemas import LANDED_TRIPS
    from tripmart.sources.feed import read_landing_folder

    from tripmart.schemas import SOURCE_FIELDS

    arrow_type = {"StringType()": pa.string(), "TimestampNTZType()": pa.timestamp("us"),
                  "IntegerType()": pa.int32(), "DoubleType()": pa.float64()}
    base = {name: pa.array([None], arrow_type[repr(dtype)]) for name, dtype in SOURCE_FIELDS}
    jan = dict(base, PULocationID=pa.array([7], pa.int32()), trip_time=pa.array([60], pa.int32()))
    feb = dict(base, PULocationID=pa.array([8], pa.int64()), trip_time=pa.array([90], pa.int64()),
               extra_note=pa.array(["added later"], pa.string()))
    for month, cols in ((1, jan), (2, feb)):
        folder = f"{scratch}/landing/year=2024/month={month:02d}"
        os.makedirs(folder)
        pq.write_table(pa.table(cols), f"{folder}/trips_2024-{month:02d}_000.parquet")
    df = read_landing_folder(spark, f"{scratch}/landing")
    rows = sorted((r["month"], r["PULocationID"], r["trip_time"], r["source_file"]) for r in df.collect())
    assert rows == [(1, 7, 60, "trips_2024-01_000.parquet"), (2, 8, 90, "trips_2024-02_000.parquet")]
    assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in LANDED_TRIPS]


def test_read_partition_opens_only_that_folder(spark, scratch):
    from tripmart.sources.tables import read_partition

    current = current_landings(sample(spark))
    path = f"{scratch}/bronze"
    landing.backfill_months(current, spark.createDataFrame([("2024", "01"), ("2024", "02")],
                                                           "year string, month string"), path)
    feb = read_partition(spark, path, BRONZE_TRIPS, year=2024, month=2)
    assert feb.count() == 2 and feb.columns == BRONZE_TRIPS.fieldNames()
    assert {(r["year"], r["month"]) for r in feb.collect()} == {(2024, 2)}
    assert "month=2" in feb.inputFiles()[0]
    assert read_partition(spark, path, BRONZE_TRIPS, year=2023, month=5).count() == 0
