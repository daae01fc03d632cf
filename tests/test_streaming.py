import os
import shutil
import glob
import time

from tests.conftest import landed_df, trip
from tripmart.schemas import BRONZE_COLUMNS, BRONZE_TRIPS
from tripmart.streaming import ingest

NAME = "trips_2024-01_000.parquet"


def land(spark, df, landing_dir, scratch, name, year=2024, month=1):
    """Write one landed file at its place in the landing folder (replacing an earlier copy)."""
    out = os.path.join(scratch, f"w-{len(os.listdir(scratch))}")
    df.select(*BRONZE_COLUMNS).drop("year", "month").coalesce(1).write.parquet(out)
    dest = os.path.join(landing_dir, f"year={year}", f"month={month:02d}")
    os.makedirs(dest, exist_ok=True)
    shutil.move(glob.glob(os.path.join(out, "part-*.parquet"))[0], os.path.join(dest, name))


def test_each_file_taken_once_and_reruns_add_nothing(spark, scratch):
    landing_dir, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "out", "ckpt"))
    work = os.path.join(scratch, "work")
    os.makedirs(work)
    land(spark, landed_df(spark, [trip(), trip()]), landing_dir, work, NAME)
    assert ingest.incremental_ingest(spark, landing_dir, out, ckpt) == 2
    assert ingest.incremental_ingest(spark, landing_dir, out, ckpt) == 0
    # A re-landing under the same name is not taken again.
    land(spark, landed_df(spark, [trip(tips=7.0)]), landing_dir, work, NAME)
    land(spark, landed_df(spark, [trip(month=2)]), landing_dir, work, "trips_2024-02_000.parquet", month=2)
    ingest.incremental_ingest(spark, landing_dir, out, ckpt)
    result = spark.read.schema(BRONZE_TRIPS).parquet(out)
    assert result.count() == 3
    assert sorted((r["year"], r["month"]) for r in result.collect()) == [(2024, 1), (2024, 1), (2024, 2)]
    assert result.where("tips = 7.0").count() == 0


def test_stopped_run_resumes_without_loss_or_duplicates(spark, scratch):
    landing_dir, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "out", "ckpt"))
    work = os.path.join(scratch, "work")
    os.makedirs(work)
    for m in range(1, 5):
        land(spark, landed_df(spark, [trip(month=m)] * m), landing_dir, work, f"trips_2024-{m:02d}_000.parquet",
             month=m)
    query = ingest.start_incremental_ingest(spark, landing_dir, out, ckpt, max_files_per_trigger=1)
    while query.isActive and not query.recentProgress:
        query.awaitTermination(0.05)
    query.stop()
    ingest.incremental_ingest(spark, landing_dir, out, ckpt)
    result = spark.read.schema(BRONZE_TRIPS).parquet(out)
    assert sorted(r["month"] for r in result.collect()) == [1, 2, 2, 3, 3, 3, 4, 4, 4, 4]


def test_streaming_silver_keeps_valid_rows_by_pickup_month(spark, scratch):
    landing_dir, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "out", "ckpt"))
    work = os.path.join(scratch, "work")
    os.makedirs(work)
    land(spark, landed_df(spark, [trip(), trip(hvfhs_license_num="HV0001"), trip(month=2)]),
         landing_dir, work, NAME, month=2)
    ingest.streaming_silver(spark, landing_dir, out, ckpt)
    assert os.path.isdir(os.path.join(out, "year=2024", "month=1"))
    assert spark.read.parquet(out).count() == 2


def test_files_weeks_apart_are_taken_once(spark, scratch):
    landing_dir, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "out", "ckpt"))
    work = os.path.join(scratch, "work")
    os.makedirs(work)

    def landed(name, days_ago, **changes):
        land(spark, landed_df(spark, [trip(**changes)]), landing_dir, work, name)
        when = time.time() - days_ago * 86400
        os.utime(os.path.join(landing_dir, "year=2024", "month=01", name), (when, when))

    landed("a.parquet", 60)
    landed("b.parquet", 1)
    assert ingest.incremental_ingest(spark, landing_dir, out, ckpt) == 2
    landed("c.parquet", 40)  # an old file that arrives late
    landed("a.parquet", 0, tips=7.0)  # a re-landing
    assert ingest.incremental_ingest(spark, landing_dir, out, ckpt) == 1
    assert spark.read.schema(BRONZE_TRIPS).parquet(out).where("tips = 7.0").count() == 0
