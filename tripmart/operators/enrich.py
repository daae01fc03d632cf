"""Attaching zone names to trips.

The zone reference is small and does not grow with the trips, but its size
is still measured before it is broadcast. Joins are left joins: a trip whose
zone id has no row keeps NULL names, a NULL id matches nothing, and an id
held by k zone rows yields k matches (the reference is not deduplicated).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.sizing import DEFAULT_BROADCAST_ROWS, hint_broadcast, materialize_and_count

# Trip columns an enriched trip carries, in order.
ENRICHED_TRIP_COLUMNS = [
    "trip_date",
    "day_of_week",
    "is_weekend",
    "PULocationID",
    "DOLocationID",
    "shared_request_flag",
    "shared_match_flag",
    "wav_request_flag",
    "wav_match_flag",
    "is_airport_trip",
    "total_amount",
    "total_fare",
    "trip_miles",
    "trip_duration_minutes",
    "driver_pay",
    "tips",
]
NAME_FIELDS = ["borough", "zone", "service_zone"]


@dataclass(frozen=True)
class ZoneDimension:
    """Silver zones, materialised once, with the outcome of the size check."""

    rows: DataFrame
    small: bool

    @classmethod
    def of(cls, zones: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> "ZoneDimension":
        saved, n = materialize_and_count(zones.select("LocationID", *NAME_FIELDS))
        return cls(saved, n <= max_broadcast_rows)

    def side(self, prefix: str, id_alias: str) -> DataFrame:
        """All zone rows, names prefixed (``pickup_borough`` ...), id renamed."""
        return hint_broadcast(
            self.rows.select(
                F.col("LocationID").alias(id_alias),
                *[F.col(f).alias(f"{prefix}_{f}") for f in NAME_FIELDS],
            ),
            self.small,
        )

    def summary(self, prefix: str, id_alias: str) -> DataFrame:
        """One row per non-NULL id: how many zone rows hold it and the greatest of each name.

        ``max`` skips NULL and compares strings in code-point order.
        """
        per_id = (
            self.rows.where(F.col("LocationID").isNotNull())
            .groupBy("LocationID")
            .agg(
                F.count(F.lit(1)).alias(f"{prefix}_matches"),
                *[F.max(f).alias(f"{prefix}_{f}") for f in NAME_FIELDS],
            )
            .withColumnRenamed("LocationID", id_alias)
        )
        return hint_broadcast(per_id, self.small)


def join_zone(trips: DataFrame, zones: ZoneDimension, id_col: str, prefix: str) -> DataFrame:
    """Left-join every zone row matching ``id_col``; names arrive as ``{prefix}_borough`` ..."""
    alias = f"_{prefix}_zone_id"
    side = zones.side(prefix, alias)
    return trips.join(side, trips[id_col] == side[alias], "left").drop(alias)


def enrich_trips(silver: DataFrame, zones: DataFrame | ZoneDimension) -> DataFrame:
    """Silver trips with pickup and dropoff borough, zone and service zone names.

    One row per trip and (pickup match x dropoff match); 22 columns.
    """
    dim = zones if isinstance(zones, ZoneDimension) else ZoneDimension.of(zones)
    trips = silver.select(*ENRICHED_TRIP_COLUMNS)
    joined = join_zone(join_zone(trips, dim, "PULocationID", "pickup"), dim, "DOLocationID", "dropoff")
    return joined.select(
        *ENRICHED_TRIP_COLUMNS,
        *[f"pickup_{f}" for f in NAME_FIELDS],
        *[f"dropoff_{f}" for f in NAME_FIELDS],
    )


def unmatched_zone_trips(silver: DataFrame, raw_zones: DataFrame) -> DataFrame:
    """Valid trips per side and zone id where the id equals no zone row's id.

    An anti join against the distinct zone ids (a broadcast-sized list),
    after the trips are reduced to counts per id.
    """
    ids = raw_zones.where(F.col("LocationID").isNotNull()).select(
        F.col("LocationID").cast("int").alias("location_id")).distinct()
    ids, n = materialize_and_count(ids)
    ids = hint_broadcast(ids, n <= DEFAULT_BROADCAST_ROWS)
    pairs = silver.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("trips"))
    sides = F.array(F.struct(F.lit("pickup").alias("side"), F.col("PULocationID").alias("location_id")),
                    F.struct(F.lit("dropoff").alias("side"), F.col("DOLocationID").alias("location_id")))
    counts = (pairs.select("trips", F.explode(sides).alias("s")).groupBy("s.side", "s.location_id")
              .agg(F.sum("trips").alias("trips")))
    return counts.join(ids, "location_id", "left_anti").select("side", "location_id", "trips")
