"""Tables built once in a named folder, and reports that read them there."""

import glob
import os

import pytest

from tripmart.plans import jobs


def test_reports_read_the_tables_of_a_refresh(spark, data_root, scratch):
    data, tables = os.path.join(data_root, "sf0.001"), f"{scratch}/tables"
    counts = {r["table_name"]: r["records"] for r in jobs.refresh_all_layers(spark, data, tables=tables).collect()}
    assert counts["silver_trips"] > 0 and counts["daily_borough"] > 0
    # No trips are read: the input folder does not exist.
    stored = jobs.monthly_market_growth(spark, f"{scratch}/missing", tables=tables).collect()
    assert stored == jobs.monthly_market_growth(spark, data).collect()
    before = sorted(glob.glob(f"{tables}/**", recursive=True))
    with pytest.raises(FileExistsError):
        jobs.refresh_all_layers(spark, data, tables=tables)
    assert before == sorted(glob.glob(f"{tables}/**", recursive=True))


def test_builds_keep_their_figures(spark, data_root):
    built = jobs.build_silver_trips(spark, os.path.join(data_root, "sf0.001"))
    path = built.inputFiles()[0].split("/silver_trips/")[0]
    figures = {r["figure"]: r["value"] for r in spark.read.parquet(f"{path}/figures").collect()}
    assert figures["valid_count"] == built.count() == figures["initial_count"] - figures["rejected_count"]
