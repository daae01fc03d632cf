"""Differences between landings of a file, counted on built rows."""

from __future__ import annotations

from datetime import datetime

from tests.conftest import landed_df, trip
from tripmart.operators.landings import first_and_current, landing_row_diff

MAY, JUNE, JULY = datetime(2024, 5, 1), datetime(2024, 6, 1), datetime(2024, 7, 1)
NAN = float("nan")


def test_rows_pair_off_once(spark):
    copies = {
        MAY: [trip(), trip(), trip(tips=NAN), trip(tips=None, on_scene_datetime=None), trip(PULocationID=None), trip(PULocationID=9)],
        # One of two equal rows goes, the NaN row stays, the NULL tip gets a value, the missing zone is filled in.
        JUNE: [trip(), trip(tips=NAN), trip(tips=1.0), trip(PULocationID=5), trip(PULocationID=9, driver_pay=1.0), trip(PULocationID=9, driver_pay=2.0)],
        JULY: [trip(hvfhs_license_num="HV0003 ")],
    }
    rows = [dict(row, file_landed_at=at) for at, some in copies.items() for row in some]
    rows += [trip(source_file="once.parquet"), trip(source_file="same.parquet", file_landed_at=MAY), trip(source_file="same.parquet", file_landed_at=JULY)]
    got = {(r["source_file"][:4], r["file_landed_at"]): tuple(r)[2:] for r in landing_row_diff(landed_df(spark, rows)).collect()}
    assert got == {
        ("trip", JUNE): (MAY, 6, 6, 2, 2, 2, 2),
        ("trip", JULY): (JUNE, 6, 1, 0, 0, 6, 1),
        ("same", JULY): (MAY, 1, 1, 1, 0, 0, 0),
    }


def test_no_relanded_file(spark):
    assert landing_row_diff(landed_df(spark, [trip(), trip()])).count() == 0
    assert landing_row_diff(landed_df(spark, [])).count() == 0


def test_first_and_current_copies(spark):
    rows = [trip(file_landed_at=at, tips=tips) for at, tips in ((MAY, 1.0), (JUNE, 2.0), (JULY, 3.0))] + [trip(source_file="once.parquet", tips=4.0)]
    got = sorted((r["tips"], r["is_first"], r["is_current"]) for r in first_and_current(landed_df(spark, rows)).collect())
    assert got == [(1.0, True, False), (3.0, False, True), (4.0, True, True)]
