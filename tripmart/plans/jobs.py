"""Runnable jobs, one per question or maintenance task.

Each job takes a session and the folder holding the input tables
(``trip_records``, ``zone_lookup``, ``ingest_schedule``,
``staged_zone_summary`` as Parquet) and returns a DataFrame. Jobs that write
tables write them below a new folder in the cluster's shared checkpoint
folder and return what they wrote, read back.
"""

from __future__ import annotations

import os
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import quality, reports
from tripmart.operators.analytics import table_row_counts
from tripmart.operators.demand import forecast_zone_demand as forecast
from tripmart.operators.enrich import unmatched_zone_trips as unmatched_ids
from tripmart.operators.fleet import fleet_peak_load as peak_load
from tripmart.operators.history import borough_mart_history as mart_history
from tripmart.operators.landings import first_and_current
from tripmart.operators.landings import landing_row_diff as row_diff
from tripmart.operators.layout import compact_files, zorder_cluster
from tripmart.operators.marts import mart_totals, trip_cube, build_marts
from tripmart.plans import catalog, layers
from tripmart.plans.layers import Inputs, MART_NAMES
from tripmart.operators.normalize import normalized_columns
from tripmart.schemas import BRONZE_TRIPS, MART_PARTITIONS, SILVER_TRIPS
from tripmart.session import new_run_folder, save_point
from tripmart.sources import landing, serving
from tripmart.sources.tables import export_parquet, read_partition, require_new_folder, write_table


def _inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs.from_folder(spark, data_dir)


def _keep_figures(spark: SparkSession, table_path: str, figures: dict) -> None:
    """Write the figures of a build to ``figures`` beside the table, one row each."""
    rows = [(name, None if value is None else float(value)) for name, value in figures.items()]
    path = os.path.join(os.path.dirname(table_path), "figures")
    spark.createDataFrame(rows, "figure string, value double").coalesce(1).write.parquet(path)


# ------------------------------------------------------------ raw and bronze


def current_trip_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows of the latest copy of every file; all 28 columns unchanged."""
    return layers.current_rows(_inputs(spark, data_dir))


def raw_trip_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column count of the current landed rows seen as bronze (26 columns)."""
    inputs = _inputs(spark, data_dir)
    return quality.table_shape(landing.bronze_rows(layers.current_rows(inputs)))


def build_bronze_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bronze trip table (full replace) and return it read back."""
    inputs = _inputs(spark, data_dir)
    path = os.path.join(new_run_folder(spark, "bronze"), "bronze_trips")
    _keep_figures(spark, path, layers.write_bronze_trips(inputs, path))
    return layers.read_bronze(spark, path)


def build_bronze_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw zone reference unchanged as bronze and return it read back."""
    inputs = _inputs(spark, data_dir)
    path = os.path.join(new_run_folder(spark, "bronze"), "bronze_zones")
    _keep_figures(spark, path, layers.write_bronze_zones(inputs, path))
    return spark.read.parquet(path).select(*inputs.zones.columns)


def land_trip_month(spark: SparkSession, data_dir: str, year: int = 2026, month: int = 4) -> DataFrame:
    """Land one month's current files into its bronze partition."""
    inputs = _inputs(spark, data_dir)
    path = os.path.join(new_run_folder(spark, "landing"), "bronze_trips")
    current = layers.current_rows(inputs)
    landing.land_month(current, path, year, month)
    return read_partition(spark, path, BRONZE_TRIPS, year=year, month=month)


def backfill_trip_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every month of the backfill schedule into bronze and return the table."""
    inputs = _inputs(spark, data_dir)
    path = os.path.join(new_run_folder(spark, "backfill"), "bronze_trips")
    landing.backfill_months(layers.current_rows(inputs), inputs.table("ingest_schedule"), path)
    return layers.read_bronze(spark, path)


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landing of every file with its rows, order and whether it is the current copy."""
    return quality.landing_audit(_inputs(spark, data_dir).landed)


def landing_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that each re-landed copy of a file added, dropped, changed or left alone against the copy before."""
    return row_diff(_inputs(spark, data_dir).landed)


def misfiled_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips by filed month against pickup month."""
    return quality.misfiled_counts(layers.current_rows(_inputs(spark, data_dir)))


# -------------------------------------------------------------------- silver


def normalize_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows in the 37-column silver shape, every row kept."""
    return layers.normalized_trips(_inputs(spark, data_dir))


def build_silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and write silver (full replace, by pickup month); return it read back."""
    inputs = _inputs(spark, data_dir)
    path = os.path.join(new_run_folder(spark, "silver"), "silver_trips")
    _keep_figures(spark, path, layers.write_silver_trips(inputs, path))
    return layers.read_silver(spark, path)


def trip_rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial, valid and rejected counts and the rejection percentage."""
    return quality.rejection_counts(layers.normalized_trips(_inputs(spark, data_dir)))


def monthly_rejection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejection figures per filed month (folder year and month)."""
    return _monthly_rejections(layers.current_rows(_inputs(spark, data_dir)))


def _monthly_rejections(current: DataFrame) -> DataFrame:
    filed = current.select(F.col("year").alias("file_year"), F.col("month").alias("file_month"),
                           *normalized_columns())
    counted = quality.rejection_counts(filed, by=["file_year", "file_month"])
    return counted.select(F.col("file_year").alias("year"), F.col("file_month").alias("month"),
                          "initial_count", "valid_count", "rejected_count", "rejection_pct")


def trip_rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures per validation rule."""
    return quality.rejection_reasons(layers.normalized_trips(_inputs(spark, data_dir)))


def rejected_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejected rows with their failed rules to a quarantine table; return it read back."""
    inputs = _inputs(spark, data_dir)
    path = os.path.join(new_run_folder(spark, "quarantine"), "rejected_trips")
    rejected = quality.rejected_with_reasons(layers.normalized_trips(inputs))
    rejected.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*rejected.columns)


def silver_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver trips per pickup year and month, in calendar order."""
    return quality.monthly_row_counts(layers.silver_trips(_inputs(spark, data_dir)))


def build_silver_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and write the silver zone table; return it read back."""
    inputs = _inputs(spark, data_dir)
    path = os.path.join(new_run_folder(spark, "silver"), "silver_zones")
    _keep_figures(spark, path, layers.write_silver_zones(inputs, path))
    return layers.read_silver_zones(spark, path)


def zone_key_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone rows in total, with a NULL id, and repeating an id."""
    return quality.zone_key_quality(_inputs(spark, data_dir).zones)


def _built_silver(spark: SparkSession, inputs: Inputs, name: str) -> str:
    path = os.path.join(new_run_folder(spark, name), "silver_trips")
    layers.write_silver_trips(inputs, path)
    return path


def read_trip_month(spark: SparkSession, data_dir: str, year: int = 2024, month: int = 3) -> DataFrame:
    """Build silver, then read one pickup month of it through partition pruning."""
    inputs = _inputs(spark, data_dir)
    path = _built_silver(spark, inputs, "silver")
    return read_partition(spark, path, SILVER_TRIPS, year=year, month=month)


def compact_silver_files(spark: SparkSession, data_dir: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Build silver, rewrite it into fewer files in a new folder, return the rewrite read back."""
    inputs = _inputs(spark, data_dir)
    src = _built_silver(spark, inputs, "silver")
    dest = os.path.join(new_run_folder(spark, "compacted"), "silver_trips")
    compact_files(layers.read_silver(spark, src), dest, ["year", "month"], rows_per_file)
    return layers.read_silver(spark, dest)


def cluster_silver_trips(spark: SparkSession, data_dir: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Build silver, rewrite it Z-ordered on trip date and pickup zone within each month."""
    inputs = _inputs(spark, data_dir)
    src = _built_silver(spark, inputs, "silver")
    dest = os.path.join(new_run_folder(spark, "clustered"), "silver_trips")
    zorder_cluster(layers.read_silver(spark, src), dest, ["year", "month"], ["trip_date", "PULocationID"],
                   rows_per_file)
    return layers.read_silver(spark, dest)


# ---------------------------------------------------------------------- gold


def enriched_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips with pickup and dropoff zone names."""
    return layers.enriched_trips(_inputs(spark, data_dir))


def unmatched_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips per side and zone id that no zone row holds."""
    inputs = _inputs(spark, data_dir)
    return unmatched_ids(layers.silver_trips(inputs), inputs.zones)


def _write_one_mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    inputs = _inputs(spark, data_dir)
    built = layers.marts(inputs, names=[name])
    root = new_run_folder(spark, "gold")
    paths = layers.write_marts(built, root, [name])
    return layers.read_mart(spark, paths[name], name)


def build_daily_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily borough-pair mart (full replace) and return it read back."""
    return _write_one_mart(spark, data_dir, "daily_borough")


def build_daily_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily zone-pair mart (full replace) and return it read back."""
    return _write_one_mart(spark, data_dir, "daily_zone")


def build_daily_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily service mart (full replace) and return it read back."""
    return _write_one_mart(spark, data_dir, "daily_service")


def _gold(spark: SparkSession, data_dir: str) -> tuple[Inputs, dict[str, str]]:
    inputs = _inputs(spark, data_dir)
    built = layers.marts(inputs, checkpoint_cube=True)
    paths = layers.write_marts(built, new_run_folder(spark, "gold"))
    return inputs, paths


def _counts(spark: SparkSession, paths: dict[str, str], upper: bool = False) -> DataFrame:
    tables = {(n.upper() if upper else n): spark.read.parquet(p) for n, p in paths.items()}
    return table_row_counts(tables)


def build_gold_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all three marts from one scan of the trips; (table_name, records) per mart."""
    _, paths = _gold(spark, data_dir)
    return _counts(spark, paths)


def reconcile_marts_with_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each mart's trips and revenue against silver's; extra trips expose repeated zone ids."""
    inputs = _inputs(spark, data_dir)
    trips = layers.silver_trips(inputs)
    built = build_marts(None, layers.zone_dimension(inputs), cube=save_point(trip_cube(trips)))
    # Silver's totals come from the trips themselves, so a fault of the cube shows up as a difference.
    silver = trips.agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").cast("decimal(38,2)").alias("revenue")).first()
    parts = [mart_totals(built[name]).select(F.lit(name).alias("table_name"), "*") for name in MART_NAMES]
    totals = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return totals.select(
        "table_name", "mart_trips", "mart_revenue",
        F.lit(silver["trips"]).cast("long").alias("silver_trips"),
        F.lit(silver["revenue"]).cast("decimal(38,2)").alias("silver_revenue"),
        (F.col("mart_trips") - F.lit(silver["trips"])).cast("long").alias("extra_trips"))


def gold_month_refresh(spark: SparkSession, data_dir: str, source_file: str | None = None) -> DataFrame:
    """Build gold as it was before a re-landing, then rebuild only the months a re-landed file touches; return those borough rows."""
    from tripmart.plans.refresh import affected_months, before_relanding, latest_relanded_file, refresh_gold_months

    inputs = _inputs(spark, data_dir)
    name = source_file or latest_relanded_file(inputs.landed)
    earlier = layers.marts(before_relanding(inputs, name), checkpoint_cube=True)
    paths = layers.write_marts(earlier, new_run_folder(spark, "gold"))
    months = affected_months(inputs.landed, name)
    refresh_gold_months(inputs, paths, months)
    mart = layers.read_mart(spark, paths["daily_borough"], "daily_borough")
    return mart.join(months, ["year", "month"], "left_semi").select(*mart.columns)


def silver_month_refresh(spark: SparkSession, data_dir: str, source_file: str | None = None) -> DataFrame:
    """Build silver as it was before a re-landing, then rebuild only the pickup months a re-landed file touches; return those rows."""
    from tripmart.plans.refresh import affected_months, before_relanding, latest_relanded_file, refresh_silver_months

    inputs = _inputs(spark, data_dir)
    name = source_file or latest_relanded_file(inputs.landed)
    path = _built_silver(spark, before_relanding(inputs, name), "silver")
    months = affected_months(inputs.landed, name)
    refresh_silver_months(inputs, path, months)
    silver = layers.read_silver(spark, path)
    return silver.join(months, ["year", "month"], "left_semi").select(*silver.columns)


def _clustered_mart(spark: SparkSession, data_dir: str, name: str, cols: list[str],
                    rows_per_file: int) -> DataFrame:
    inputs = _inputs(spark, data_dir)
    paths = layers.write_marts(layers.marts(inputs, names=[name]), new_run_folder(spark, "gold"), [name])
    dest = os.path.join(new_run_folder(spark, "clustered"), name)
    zorder_cluster(layers.read_mart(spark, paths[name], name), dest, MART_PARTITIONS[name], cols, rows_per_file)
    return layers.read_mart(spark, dest, name)


def cluster_daily_borough(spark: SparkSession, data_dir: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Rewrite daily_borough Z-ordered on trip date and pickup borough."""
    return _clustered_mart(spark, data_dir, "daily_borough", ["trip_date", "pickup_borough"], rows_per_file)


def cluster_daily_zone(spark: SparkSession, data_dir: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Rewrite daily_zone ordered by pickup zone within each day."""
    return _clustered_mart(spark, data_dir, "daily_zone", ["PULocationID"], rows_per_file)


def cluster_daily_service(spark: SparkSession, data_dir: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Rewrite daily_service Z-ordered on trip date and shared-ride request flag."""
    return _clustered_mart(spark, data_dir, "daily_service", ["trip_date", "shared_request_flag"], rows_per_file)


def compact_daily_zone(spark: SparkSession, data_dir: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Rewrite daily_zone into fewer, larger files in a new folder."""
    inputs = _inputs(spark, data_dir)
    paths = layers.write_marts(layers.marts(inputs, names=["daily_zone"]), new_run_folder(spark, "gold"),
                               ["daily_zone"])
    dest = os.path.join(new_run_folder(spark, "compacted"), "daily_zone")
    compact_files(layers.read_mart(spark, paths["daily_zone"], "daily_zone"), dest,
                  MART_PARTITIONS["daily_zone"], rows_per_file)
    return layers.read_mart(spark, dest, "daily_zone")


# ------------------------------------------------------------------- reports


def _mart(spark: SparkSession, data_dir: str, name: str, tables: str | None) -> DataFrame:
    """The mart that ``refresh_all_layers`` stored below ``tables``, or one built from the trips."""
    if tables:
        return layers.read_mart(spark, os.path.join(tables, "gold", name), name)
    return layers.marts(_inputs(spark, data_dir), names=[name])[name]


def driver_earnings_top10(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """The ten day and pickup-borough groups where drivers earn most per trip."""
    return reports.driver_earnings(_mart(spark, data_dir, "daily_borough", tables), 10)


def monthly_market_growth(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Trips and revenue per month with month-over-month growth in trips."""
    return reports.market_growth(_mart(spark, data_dir, "daily_borough", tables))


def borough_demand(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Pickup boroughs by trip demand, with mean daily duration and revenue."""
    return reports.borough_demand(_mart(spark, data_dir, "daily_borough", tables))


def airport_revenue_share(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Trips, revenue, revenue share and mean daily fare and distance, airport against other trips."""
    return reports.airport_revenue(_mart(spark, data_dir, "daily_zone", tables))


def shared_ride_match_rate(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Shared rides requested and matched per month, with the match rate."""
    return reports.shared_ride_match_rate(_mart(spark, data_dir, "daily_service", tables))


def weekday_revenue_share(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Days of the week by revenue, with trips, mean daily fare and revenue share."""
    return reports.weekday_revenue(_mart(spark, data_dir, "daily_borough", tables))


def wav_match_rate(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Wheelchair-accessible vehicle requests and matches per month, with the match rate."""
    return reports.wav_match_rate(_mart(spark, data_dir, "daily_service", tables))


def borough_demand_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup boroughs by demand with the trip-weighted mean duration."""
    return reports.borough_demand_weighted(layers.zoned_cube(_inputs(spark, data_dir)))


def airport_revenue_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport against other trips with trip-weighted mean fare and distance."""
    return reports.airport_revenue_weighted(layers.zoned_cube(_inputs(spark, data_dir)))


def weekday_revenue_weighted(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Days of the week by revenue with revenue per trip as the average fare."""
    return reports.weekday_revenue_weighted(_mart(spark, data_dir, "daily_borough", tables))


def hourly_pickup_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips, revenue and mean duration per weekday and pickup hour."""
    return reports.hourly_pickup_demand(layers.silver_trips(_inputs(spark, data_dir)))


def base_dispatch_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips, revenue and driver pay per dispatching base and pickup month, with the base's share."""
    return reports.base_dispatch_volume(layers.silver_trips(_inputs(spark, data_dir)))


def top_routes_by_month(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """The ten busiest pickup-dropoff zone pairs of each month, with trips and revenue."""
    return reports.top_routes_by_month(_mart(spark, data_dir, "daily_zone", tables), 10)


def zone_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th-percentile wait from request to pickup, per pickup zone and hour."""
    inputs = _inputs(spark, data_dir)
    return reports.zone_wait_times(layers.silver_trips(inputs), layers.zone_dimension(inputs))


def restated_month_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's trips and revenue from first copies of files against current copies."""
    rows = first_and_current(_inputs(spark, data_dir).landed)
    return reports.restated_month_figures(rows.select("is_first", "is_current", *normalized_columns()).where(quality.all_rules_pass()))


def forecast_zone_demand(spark: SparkSession, data_dir: str, first_day: str = "2026-04-03") -> DataFrame:
    """Trips expected per pickup zone and hour in the four weeks from ``first_day``, beside what happened."""
    return forecast(layers.silver_trips(_inputs(spark, data_dir)), date.fromisoformat(first_day))


def fleet_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips under way at once at each licence's busiest moment of every day."""
    return peak_load(layers.silver_trips(_inputs(spark, data_dir)))


def executive_summary(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Eight headline figures from the marts stored below ``tables``; without it the marts are built and stored first."""
    paths = {name: os.path.join(tables, "gold", name) for name in MART_NAMES} if tables else _gold(spark, data_dir)[1]
    return reports.executive_summary({name: layers.read_mart(spark, path, name) for name, path in paths.items()})


def run_insight_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """All seven reports over the serving copies of freshly built marts."""
    exports, root = _export(spark, data_dir), new_run_folder(spark, "serving")
    return reports.run_insight_reports({name: _load(spark, exports[name], name, root) for name in MART_NAMES})


# ------------------------------------------------------------ export, serving


def _export(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> dict[str, str]:
    """Export marts built from one checkpointed trip cube straight to unpartitioned folders."""
    inputs = _inputs(spark, data_dir)
    # The cube is saved only when several marts are built from it.
    built = layers.marts(inputs, checkpoint_cube=not names or len(names) > 1, names=names)
    stage = new_run_folder(spark, "stage")
    exports = {}
    for name in names or MART_NAMES:
        exports[name] = os.path.join(stage, name)
        export_parquet(built[name], exports[name])
    return exports


def export_gold_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three marts unpartitioned; (table_name, records) read back from each export."""
    return _counts(spark, _export(spark, data_dir))


def list_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the marts, then list the staged Parquet files with their sizes."""
    exports = _export(spark, data_dir)
    stage = os.path.dirname(next(iter(exports.values())))
    files = serving.list_staged_files(spark, stage)
    return files.select(
        F.regexp_extract("path", r"/(daily_[a-z]+)/[^/]+$", 1).alias("table_name"),
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
        F.col("length").alias("bytes"),
    )


def _load(spark: SparkSession, export: str, name: str, root: str) -> DataFrame:
    """Load one export into its serving table below ``root``: the borough mart by position, the others by name.

    Refused rows are kept below ``root/rejected``, with the columns that caused each refusal.
    """
    table = serving.SERVING_TABLES[name]
    loaded, rejected = serving.load_serving(spark, serving.read_staged(spark, export), table,
                                            os.path.join(root, table.name), by_name=name != "daily_borough")
    rejected.write.parquet(os.path.join(root, "rejected", table.name))
    return loaded


def _export_and_load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return _load(spark, _export(spark, data_dir, [name])[name], name, new_run_folder(spark, "serving"))


def load_serving_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate DAILY_BOROUGH and load the exported borough mart by position."""
    return _export_and_load(spark, data_dir, "daily_borough")


def load_serving_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate DAILY_ZONE and load the exported zone mart by name ignoring case."""
    return _export_and_load(spark, data_dir, "daily_zone")


def load_serving_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate DAILY_SERVICE and load the exported service mart by name ignoring case."""
    return _export_and_load(spark, data_dir, "daily_service")


def _staged(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    staged = spark.read.parquet(os.path.join(data_dir, "staged_zone_summary.parquet"))
    root = new_run_folder(spark, "serving")
    loaded, rejected = serving.load_serving(spark, staged, serving.SERVING_ZONE, os.path.join(root, "DAILY_ZONE"), by_name=True)
    kept = os.path.join(root, "rejected", "DAILY_ZONE")
    rejected.write.parquet(kept)
    return loaded, spark.read.schema(rejected.schema).parquet(kept)


def load_staged_zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the text-typed staged zone summary into DAILY_ZONE, carrying on past bad rows."""
    return _staged(spark, data_dir)[0]


def staged_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows the tolerant load refuses, with the serving columns that caused it."""
    return _staged(spark, data_dir)[1]


def publish_serving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staged exports, recreate and load the three serving tables; loaded counts."""
    exports = _export(spark, data_dir)
    serving.list_staged_files(spark, os.path.dirname(next(iter(exports.values())))).count()
    root = new_run_folder(spark, "serving")
    return table_row_counts({serving.SERVING_TABLES[name].name: _load(spark, exports[name], name, root) for name in MART_NAMES})


def serving_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded into each serving table."""
    return publish_serving_tables(spark, data_dir)


def refresh_all_layers(spark: SparkSession, data_dir: str, tables: str | None = None, zone_file: str | None = None) -> DataFrame:
    """Rebuild bronze, silver, gold and the export in order; rows per written table.

    The tables go below ``tables``, a folder without files, where report jobs find
    them; without it a new folder of the shared checkpoint folder is taken.
    """
    from tripmart.plans.refresh import refresh_all

    if tables:
        require_new_folder(spark, tables)
    inputs = Inputs.from_folder(spark, data_dir, zone_file)
    return refresh_all(inputs, tables or new_run_folder(spark, "refresh"))


def update_after_landings(spark: SparkSession, data_dir: str, tables: str | None = None, since: str = "2026-01-01 00:00:00") -> DataFrame:
    """The monthly run: rewrite the months of every layer that files landed after ``since`` touch; rows per table and month.

    ``tables`` is the folder ``refresh_all_layers`` wrote, holding the state as of
    ``since``. Without it that state is built first, in a new folder, which shows
    what the update would change.
    """
    from tripmart.plans.refresh import refresh_all, update_all

    inputs, start = _inputs(spark, data_dir), datetime.fromisoformat(since)
    if not tables:
        tables = new_run_folder(spark, "refresh")
        earlier = inputs.landed.where(F.col("file_landed_at") <= F.lit(start).cast("timestamp_ntz"))
        refresh_all(Inputs(spark, earlier, inputs.zones, data_dir), tables)
    return update_all(inputs, tables, start)


def named_layer_tables(spark: SparkSession, data_dir: str, tables: str | None = None, database: str | None = None) -> DataFrame:
    """Name the seven tables that ``refresh_all_layers`` stored below ``tables``; their columns with types and NULL counts.

    Without ``tables`` all layers are built first in a new folder. The names belong to ``database``, else to the current one.
    """
    from tripmart.plans.refresh import refresh_all, table_paths

    if not tables:
        tables = new_run_folder(spark, "refresh")
        refresh_all(_inputs(spark, data_dir), tables)
    paths = {f"{database}.{name}" if database else name: path for name, path in table_paths(tables).items()}
    catalog.name_tables(spark, paths)
    return catalog.describe_tables(spark, list(paths))


def publish_trusted_landings(spark: SparkSession, data_dir: str, tables: str | None = None, max_rejection_pct: float = 5) -> DataFrame:
    """Write silver trips and marts below ``tables`` from landings with few rejected rows only; a verdict per landing.

    ``tables`` must be a folder without files; without it a new folder of the shared checkpoint folder is taken.
    """
    from tripmart.plans.refresh import publish_trusted

    if tables:
        require_new_folder(spark, tables)
    return publish_trusted(_inputs(spark, data_dir), tables or new_run_folder(spark, "trusted"), max_rejection_pct)


def borough_mart_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every state the daily borough mart ever had, a row per unchanged period, and read it back."""
    inputs = _inputs(spark, data_dir)
    history = mart_history(inputs.landed, layers.zone_dimension(inputs))
    path = f"{new_run_folder(spark, 'history')}/daily_borough_history"
    write_table(history.hint("rebalance", "year", "month"), path, ["year", "month"])
    return spark.read.schema(history.schema).parquet(path).select(*history.columns)
