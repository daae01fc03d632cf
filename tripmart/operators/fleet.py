"""How much of each operator's fleet is on the road at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fleet_peak_load(silver: DataFrame) -> DataFrame:
    """hvfhs_license_num, trip_date, peak_trips, peak_at, peak_wav_trips for every licence and day with pickups.

    A trip is under way from its pickup until just before its dropoff, on each
    day that it touches. ``peak_at`` is the day's earliest moment with the most
    trips; ``peak_wav_trips`` is the day's own peak of wheelchair-accessible trips.

    Trips become changes of the number under way, summed per licence and moment
    before the first shuffle. What a day carries over midnight is the sum of the
    earlier days' changes, so a running sum never spans more than one licence's day.
    """
    wav = F.when(F.col("wav_match_flag"), 1).otherwise(0)
    change = lambda at, trips, wav_trips, pickups: F.struct(at.alias("at"), F.lit(trips).alias("trips"), wav_trips.alias("wav"), F.lit(pickups).alias("pickups"))
    # Midnight has a row of its own, as the trips carried over it may be the day's peak.
    changes = F.array(change(F.col("pickup_datetime"), 1, wav, 1), change(F.col("dropoff_datetime"), -1, -wav, 0),
                      change(F.to_date("pickup_datetime").cast("timestamp"), 0, F.lit(0), 0))
    moments = silver.select("hvfhs_license_num", F.inline(changes)).groupBy("hvfhs_license_num", "at").agg(*[F.sum(c).alias(c) for c in ("trips", "wav", "pickups")])

    day = ["hvfhs_license_num", "trip_date"]
    so_far = Window.partitionBy(*day).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = moments.withColumn("trip_date", F.to_date("at")).withColumns({"under_way": F.sum("trips").over(so_far), "wav_under_way": F.sum("wav").over(so_far)})
    days = running.groupBy(*day).agg(
        F.max("under_way").alias("peak"), F.max_by("at", F.struct("under_way", -F.unix_micros("at"))).alias("peak_at"), F.max("wav_under_way").alias("wav_peak"),
        *[F.sum(c).alias(c) for c in ("trips", "wav", "pickups")])
    earlier = Window.partitionBy("hvfhs_license_num").orderBy("trip_date").rowsBetween(Window.unboundedPreceding, -1)
    carried = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0))
    return (days.select(*day, (F.col("peak") + carried("trips")).alias("peak_trips"), "peak_at", (F.col("wav_peak") + carried("wav")).alias("peak_wav_trips"), "pickups")
            .where("pickups > 0").drop("pickups"))
