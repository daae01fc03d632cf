"""Building each layer from the landed inputs.

``Inputs`` names the four input tables; every function here is lazy except
the ``write_*`` and ``build_*`` functions, which write tables and return
them read back.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.enrich import ZoneDimension, enrich_trips, join_zone
from tripmart.operators.landings import current_landings
from tripmart.operators.marts import build_marts, gathered, trip_cube
from tripmart.operators.normalize import clean_zones, normalize_trips
from tripmart.operators.quality import all_rules_pass, zone_key_quality
from tripmart.schemas import (
    BRONZE_TRIPS,
    MART_PARTITIONS,
    MART_SCHEMAS,
    RAW_ZONES,
    SILVER_TRIPS,
    SILVER_ZONES,
)
from tripmart.session import pin_utc, save_point, tune_for_wide_rows
from tripmart.sources.feed import read_landing_table, read_zone_csv
from tripmart.sources.landing import bronze_rows
from tripmart.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

MART_NAMES = ["daily_borough", "daily_zone", "daily_service"]


@dataclass
class Inputs:
    """The landed trips (every landing), the raw zone reference, the backfill schedule and a staged export."""

    spark: SparkSession
    landed: DataFrame
    zones: DataFrame
    folder: str | None = None
    _current: DataFrame | None = None
    _zones: ZoneDimension | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, zone_file: str | None = None) -> "Inputs":
        """Read ``trip_records`` and ``zone_lookup`` from ``folder``.

        ``zone_file`` names another zone reference: Parquet, or a raw CSV with a
        header, whose types are then inferred.
        """
        pin_utc(spark)
        tune_for_wide_rows(spark)
        landed = read_landing_table(spark, os.path.join(folder, "trip_records.parquet"))
        zone_file = zone_file or os.path.join(folder, "zone_lookup.parquet")
        zones = read_zone_csv(spark, zone_file) if zone_file.endswith(".csv") else spark.read.parquet(zone_file)
        return cls(spark, landed, zones.select(*RAW_ZONES.fieldNames()), folder)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.folder, f"{name}.parquet"))


def current_rows(inputs: Inputs) -> DataFrame:
    """Rows of the latest landing of every file, all 28 landed columns."""
    if inputs._current is None:
        inputs._current = current_landings(inputs.landed)
    return inputs._current


def normalized_trips(inputs: Inputs, processed_at: Column | None = None) -> DataFrame:
    return normalize_trips(current_rows(inputs), processed_at)


def silver_trips(inputs: Inputs, processed_at: Column | None = None) -> DataFrame:
    """Valid normalised trips (lazy)."""
    return normalized_trips(inputs, processed_at).filter(all_rules_pass())


def silver_zones(inputs: Inputs) -> DataFrame:
    return clean_zones(inputs.zones)


def zone_dimension(inputs: Inputs) -> ZoneDimension:
    """Silver zones measured once per set of inputs."""
    if inputs._zones is None:
        inputs._zones = ZoneDimension.of(silver_zones(inputs))
    return inputs._zones


def enriched_trips(inputs: Inputs) -> DataFrame:
    return enrich_trips(silver_trips(inputs), zone_dimension(inputs))


def zoned_cube(inputs: Inputs) -> DataFrame:
    """The trip cube with zone names: the joins meet sums per day and zone pair, not single trips."""
    dim = zone_dimension(inputs)
    return join_zone(join_zone(trip_cube(silver_trips(inputs)), dim, "PULocationID", "pickup"), dim, "DOLocationID", "dropoff")


def marts(inputs: Inputs, checkpoint_cube: bool = False, names: list[str] | None = None) -> dict[str, DataFrame]:
    """The three marts (lazy), all rolled up from one trip cube.

    With ``checkpoint_cube`` the cube is computed once and saved to the
    shared checkpoint folder, so writing three marts scans the trips once.
    """
    cube = trip_cube(silver_trips(inputs))
    if checkpoint_cube:
        cube = save_point(cube)
    return build_marts(None, zone_dimension(inputs), cube=cube, names=names)


# ---------------------------------------------------------------- writers


def write_bronze_trips(inputs: Inputs, path: str) -> dict[str, int]:
    """Full replace of bronze: current rows, 26 columns, partitioned by folder year and month."""
    rows = bronze_rows(current_rows(inputs))
    obs = Observation("bronze")
    write_table(rows.observe(obs, F.count(F.lit(1)).alias("rows")), path, ["year", "month"])
    figures = {"row_count": int(obs.get["rows"]), "column_count": len(rows.columns)}
    log.info("bronze trips: %s", figures)
    return figures


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, BRONZE_TRIPS)


def write_bronze_zones(inputs: Inputs, path: str) -> dict[str, int]:
    """Full replace of the unpartitioned bronze zone table, values unchanged."""
    obs = Observation("bronze_zones")
    write_table(inputs.zones.observe(obs, F.count(F.lit(1)).alias("rows")), path)
    figures = {"row_count": int(obs.get["rows"])}
    log.info("bronze zones: %s", figures)
    return figures


def write_silver_trips(inputs: Inputs, path: str, processed_at: Column | None = None) -> dict:
    """Normalise, validate and fully replace silver, partitioned by pickup year and month.

    The initial and valid counts are observed on the same pass that writes.
    """
    return write_silver(current_rows(inputs), path, processed_at)


def write_silver(raw: DataFrame, path: str, processed_at: Column | None = None) -> dict:
    """Silver from raw or bronze rows (see :func:`write_silver_trips`); returns the rejection figures."""
    normalized = normalize_trips(raw, processed_at)
    ok = all_rules_pass()
    obs = Observation("validation")
    observed = normalized.observe(obs, F.count(F.lit(1)).alias("initial"), F.count_if(ok).alias("valid"))
    # Gathers each month in few tasks; adaptive execution splits large months.
    write_table(observed.filter(ok).hint("rebalance", "year", "month"), path, ["year", "month"])
    initial, valid = int(obs.get["initial"]), int(obs.get["valid"])
    rejected = initial - valid
    figures = {
        "initial_count": initial,
        "valid_count": valid,
        "rejected_count": rejected,
        "rejection_pct": half_up_percentage(rejected, initial),
    }
    log.info("silver trips: %s", figures)
    return figures


def half_up_percentage(part: int, whole: int) -> float | None:
    """``part`` of ``whole`` in percent, rounded half-up to two places."""
    return float((Decimal(part * 100) / whole).quantize(Decimal("0.01"), ROUND_HALF_UP)) if whole else None


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, SILVER_TRIPS)


def write_silver_zones(inputs: Inputs, path: str) -> dict[str, int]:
    """Clean zones and fully replace the silver zone table; returns the key quality figures."""
    write_table(silver_zones(inputs), path)
    quality = zone_key_quality(inputs.zones).first().asDict()
    log.info("silver zones: %s", quality)
    return quality


def read_silver_zones(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, SILVER_ZONES)


def write_marts(built: dict[str, DataFrame], root: str, names: list[str] | None = None) -> dict[str, str]:
    """Fully replace each mart under ``root/<name>``, partitioned as its schema says."""
    paths = {}
    for name in names or MART_NAMES:
        path = os.path.join(root, name)
        write_table(gathered(built[name], name), path, MART_PARTITIONS[name])
        paths[name] = path
    return paths


def read_mart(spark: SparkSession, path: str, name: str) -> DataFrame:
    return read_table(spark, path, MART_SCHEMAS[name])
