"""Landing monthly trip files into the bronze trip table.

Bronze holds the 24 source columns plus the *folder* year and month, and is
partitioned by them. Landing a month replaces that month's partition only;
landing it again gives the same partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.analytics import distinct_by_key
from tripmart.operators.sizing import broadcast_if_small
from tripmart.schemas import BRONZE_COLUMNS
from tripmart.sources.tables import replace_months, replace_partitions


def bronze_rows(current: DataFrame) -> DataFrame:
    """Current landed rows as bronze: source columns and folder year/month, nothing else."""
    return current.select(*BRONZE_COLUMNS)


def land_month(current: DataFrame, bronze_path: str, year: int, month: int) -> DataFrame:
    """Replace partition (year, month) of bronze with that month's current rows.

    Returns the rows landed (lazily). Other months' partitions keep their files.
    """
    rows = bronze_rows(current).where((F.col("year") == year) & (F.col("month") == month))
    replace_months(rows, bronze_path, [(year, month)], ["year", "month"])
    return rows


def schedule_months(schedule: DataFrame) -> DataFrame:
    """Distinct (year, month) ints from a schedule of four-digit year and two-digit month text."""
    months = schedule.select(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))
    return distinct_by_key(months.where("year is not null and month is not null"), ["year", "month"])


def backfill_months(current: DataFrame, schedule: DataFrame, bronze_path: str,
                    sequential: bool = False) -> None:
    """Land every month listed in ``schedule``; a month listed twice is landed once.

    By default all listed months are landed by one job that replaces exactly
    their partitions (a single scan of the landing data). ``sequential=True``
    lands them one after another in list order; the result is the same.
    """
    if sequential:
        ordered = schedule.select(
            F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
            F.monotonically_increasing_id().alias("_pos"))
        seen: set[tuple[int, int]] = set()
        # The schedule is a short list of months, not trip data.
        for row in ordered.orderBy("_pos").collect():
            key = (row["year"], row["month"])
            if None in key or key in seen:
                continue
            seen.add(key)
            land_month(current, bronze_path, *key)
        return
    months = broadcast_if_small(schedule_months(schedule))
    rows = bronze_rows(current).join(months, ["year", "month"], "left_semi").select(*BRONZE_COLUMNS)
    replace_partitions(rows, bronze_path, ["year", "month"])
    # Listed months without any row are not touched by that write.
    empty = months.join(current.select("year", "month").distinct(), ["year", "month"], "left_anti").collect()
    replace_months(rows, bronze_path, [(r["year"], r["month"]) for r in empty], ["year", "month"])
