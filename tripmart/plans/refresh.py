"""Refreshes: the whole layered rebuild, the monthly update of all layers, and rebuilds of single months.

A re-landed file can change rows of any pickup month its old or new copy
touches (rows filed late sit in the next month's file), so month-scoped
refreshes rebuild exactly those pickup months, from all current rows, and
replace only their partitions.
"""

from __future__ import annotations

import os
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.analytics import table_row_counts
from tripmart.operators.enrich import ZoneDimension
from tripmart.operators.marts import build_marts, gathered, trip_cube
from tripmart.operators.normalize import clean_zones, normalize_trips
from tripmart.operators.landings import rows_of_landings
from tripmart.operators.quality import all_rules_pass, judged_landings
from tripmart.operators.sizing import broadcast_if_small
from tripmart.plans import layers
from tripmart.plans.layers import MART_NAMES, Inputs
from tripmart.schemas import BRONZE_TRIPS, MART_PARTITIONS, MART_SCHEMAS, SILVER_TRIPS
from tripmart.session import save_point
from tripmart.sources.landing import bronze_rows
from tripmart.sources.tables import export_parquet, in_months, read_table, replace_months, write_table


def latest_relanded_file(landed: DataFrame) -> str | None:
    """Name of the file whose latest re-landing is the most recent (None if no file re-landed)."""
    per_file = landed.groupBy("source_file").agg(
        F.countDistinct("file_landed_at").alias("landings"), F.max("file_landed_at").alias("last"))
    row = per_file.where(F.col("landings") > 1).orderBy(F.col("last").desc(), "source_file").first()
    return row["source_file"] if row else None


def affected_months(landed: DataFrame, source_file: str | None) -> DataFrame:
    """Distinct pickup (year, month) of rows in any landing of ``source_file``, size-checked for broadcast."""
    rows = landed.where(F.col("source_file") == F.lit(source_file)).where(F.col("pickup_datetime").isNotNull())
    months = rows.select(F.year("pickup_datetime").alias("year"),
                         F.month("pickup_datetime").alias("month")).distinct()
    return broadcast_if_small(months)


def _picked_up_in(raw: DataFrame, months: list[tuple[int, int]]) -> DataFrame:
    """Raw rows whose pickup falls in one of ``months``.

    A pickup-time range filter first lets the scan skip row groups outside the
    window from the earliest to the latest month.
    """
    if not months:
        return raw.where(F.lit(False))
    (year, month), (last_year, last_month) = min(months), max(months)
    after = (last_year + last_month // 12, last_month % 12 + 1)
    start = lambda year, month: F.make_date(F.lit(year), F.lit(month), F.lit(1)).cast("timestamp_ntz")
    picked_up = F.col("pickup_datetime")
    exact = (F.year(picked_up) * 100 + F.month(picked_up)).isin([100 * y + m for y, m in months])
    return raw.where((picked_up >= start(year, month)) & (picked_up < start(*after)) & exact)


def _listed(months: DataFrame) -> list[tuple[int, int]]:
    return [(r["year"], r["month"]) for r in months.orderBy("year", "month").collect()]


def before_relanding(inputs: Inputs, source_file: str | None) -> Inputs:
    """The inputs as they were before the latest landing of ``source_file``."""
    named = F.col("source_file").eqNullSafe(F.lit(source_file))
    last = inputs.landed.where(named).agg(F.max("file_landed_at")).first()[0]
    return Inputs(inputs.spark, inputs.landed.where(~(named & F.col("file_landed_at").eqNullSafe(F.lit(last)))), inputs.zones, inputs.folder)


def _replace_silver(raw: DataFrame, silver_path: str, months: list[tuple[int, int]]) -> None:
    valid = normalize_trips(_picked_up_in(raw, months)).filter(all_rules_pass())
    replace_months(valid.hint("rebalance", "year", "month"), silver_path, months, ["year", "month"])


def _replace_marts(silver: DataFrame, zones: ZoneDimension, mart_paths: dict[str, str], months: list[tuple[int, int]]) -> None:
    """Rebuild ``months`` of every mart from ``silver``, which holds at least these months."""
    built = build_marts(None, zones, cube=save_point(trip_cube(silver.where(in_months(months)))))
    for name, mart in built.items():
        replace_months(gathered(mart, name), mart_paths[name], months, MART_PARTITIONS[name])


def refresh_silver_months(inputs: Inputs, silver_path: str, months: DataFrame) -> None:
    """Rebuild the silver partitions of ``months`` from all current rows; other months keep their files."""
    _replace_silver(layers.current_rows(inputs), silver_path, _listed(months))


def refresh_gold_months(inputs: Inputs, mart_paths: dict[str, str], months: DataFrame) -> None:
    """Rebuild the partitions of ``months`` in all three marts from current trips."""
    silver = normalize_trips(_picked_up_in(layers.current_rows(inputs), _listed(months))).filter(all_rules_pass())
    _replace_marts(silver, layers.zone_dimension(inputs), mart_paths, _listed(months))


def months_of_new_landings(landed: DataFrame, since: datetime) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """(filed months, pickup months) of every file that landed after ``since``.

    All landings of such a file count, so months that only an earlier copy held
    are listed too. Rows without a pickup time touch no pickup month.
    """
    files = broadcast_if_small(landed.where(F.col("file_landed_at") > F.lit(since).cast("timestamp_ntz")).select("source_file").distinct())
    months = landed.join(files, "source_file", "left_semi").select(
        "year", "month", F.year("pickup_datetime").alias("pickup_year"), F.month("pickup_datetime").alias("pickup_month")).distinct().collect()
    return sorted({(r["year"], r["month"]) for r in months}), sorted({(r["pickup_year"], r["pickup_month"]) for r in months if r["pickup_year"] is not None})


def update_all(inputs: Inputs, root: str, since: datetime) -> DataFrame:
    """Bring every table that ``refresh_all`` wrote below ``root`` up to date with the files that landed after ``since``.

    Only months that these files touch are rewritten: the months they are filed
    under in bronze, those of their pickups in silver and the marts. Silver is
    rebuilt from bronze and the marts from silver, so neither reads the landed
    files again. The exports have no partitions and are written anew if a mart
    changed. Running the update twice gives the same tables.

    Returns (table_name, year, month, records) for every table and touched month, 0 for a month left without rows.
    """
    spark = inputs.spark
    paths = table_paths(root)
    filed, picked_up = months_of_new_landings(inputs.landed, since)
    replace_months(bronze_rows(layers.current_rows(inputs)).hint("rebalance", "year", "month"), paths["bronze_trips"], filed, ["year", "month"])
    if picked_up:
        _replace_silver(layers.read_bronze(spark, paths["bronze_trips"]), paths["silver_trips"], picked_up)
        zones = ZoneDimension.of(layers.read_silver_zones(spark, paths["silver_zones"]))
        _replace_marts(layers.read_silver(spark, paths["silver_trips"]), zones, {name: paths[name] for name in MART_NAMES}, picked_up)
        _export(spark, paths, root)
    touched = {"bronze_trips": filed} | {name: picked_up for name in ("silver_trips", *MART_NAMES)}
    listed = spark.createDataFrame([(name, *month) for name, months in touched.items() for month in months], "table_name string, year int, month int")
    schemas = {"bronze_trips": BRONZE_TRIPS, "silver_trips": SILVER_TRIPS, **MART_SCHEMAS}
    counts = [read_table(spark, paths[name], schemas[name]).where(in_months(months)).groupBy("year", "month").agg(F.count("*").alias("records"))
              .select(F.lit(name).alias("table_name"), "*") for name, months in touched.items()]
    found = listed.join(reduce(DataFrame.unionByName, counts), ["table_name", "year", "month"], "left")
    return found.select("table_name", "year", "month", F.coalesce("records", F.lit(0)).cast("long").alias("records"))


def table_paths(root: str) -> dict[str, str]:
    """Where the seven tables of a refresh lie below its folder."""
    plain = ["bronze_trips", "bronze_zones", "silver_trips", "silver_zones"]
    return {name: os.path.join(root, name) for name in plain} | {name: os.path.join(root, "gold", name) for name in MART_NAMES}


def _export(spark: SparkSession, paths: dict[str, str], root: str) -> None:
    for name in MART_NAMES:
        export_parquet(spark.read.parquet(paths[name]), os.path.join(root, "export", name))


def refresh_all(inputs: Inputs, root: str) -> DataFrame:
    """Bronze -> silver -> gold -> export, each step reading the table the previous one wrote.

    A failing step raises and stops the rest. Returns (table_name, records)
    for the seven written tables.
    """
    spark = inputs.spark
    paths = table_paths(root)

    write_table(bronze_rows(layers.current_rows(inputs)), paths["bronze_trips"], ["year", "month"])
    write_table(inputs.zones, paths["bronze_zones"])
    bronze = layers.read_bronze(spark, paths["bronze_trips"])
    layers.write_silver(bronze, paths["silver_trips"])
    write_table(clean_zones(spark.read.parquet(paths["bronze_zones"])), paths["silver_zones"])

    _write_marts(spark, paths["silver_trips"], ZoneDimension.of(layers.read_silver_zones(spark, paths["silver_zones"])), root)
    _export(spark, paths, root)
    return table_row_counts({name: spark.read.parquet(path) for name, path in paths.items()})


def _write_marts(spark: SparkSession, silver_path: str, zones: ZoneDimension, root: str) -> None:
    cube = save_point(trip_cube(layers.read_silver(spark, silver_path)))
    layers.write_marts(build_marts(None, zones, cube=cube), os.path.join(root, "gold"))


def publish_trusted(inputs: Inputs, root: str, max_rejection_pct: float) -> DataFrame:
    """Write silver trips and the three marts from the published landings only (see ``judged_landings``, which is returned).

    A file whose new copy is held back keeps its last good copy in all tables; one without a good copy is left out.
    """
    judged = save_point(judged_landings(inputs.landed, max_rejection_pct))
    silver_path = table_paths(root)["silver_trips"]
    layers.write_silver(rows_of_landings(inputs.landed, judged.where("status = 'published'")), silver_path)
    _write_marts(inputs.spark, silver_path, layers.zone_dimension(inputs), root)
    return judged
