"""Forecasts of pickup demand per zone and hour."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.session import save_point

#: Weeks of history that a forecast looks at, and after how many weeks a week counts half.
WEEKS, HALF_LIFE = 26, 6
#: How many weeks of evidence the zone's hour on any day is worth beside that hour on the same weekday.
POOLED_WEEKS = 3.0


def forecast_zone_demand(silver: DataFrame, first_day: date, days: int = 28) -> DataFrame:
    """PULocationID, trip_date, pickup_hour, actual_trips, predicted_trips for ``days`` days from ``first_day``.

    Every zone with a trip before ``first_day`` has a row for each day and hour,
    also without trips. The forecast is the mean of the same weekday and hour over
    the last weeks, recent weeks counting more, drawn towards the mean of that hour
    on all days where a zone has few trips. It learns from earlier trips only.

    Trips are counted per zone, day and hour first; all later steps work on these counts.
    """
    keys = ["PULocationID", "trip_date", "pickup_hour"]
    counts = save_point(silver.groupBy(*keys).agg(F.count("*").alias("trips")))
    first = F.lit(first_day)
    history = counts.where(F.col("trip_date") < first)
    begin = history.agg(F.min("trip_date")).first()[0] or first_day
    begin = max(begin, first_day - timedelta(weeks=WEEKS))

    weeks_ago = F.ceil(F.datediff(first, "trip_date") / 7)
    weight = F.pow(F.lit(0.5), weeks_ago / HALF_LIFE)
    # Days without trips have no counts but weigh as much, so the weights are added up over the calendar.
    past = [first_day - timedelta(days=n) for n in range(1, (first_day - begin).days + 1)]
    weigh = lambda some: sum(0.5 ** (-((day - first_day).days // 7) / HALF_LIFE) for day in some)
    weekday = lambda day: day.isoweekday() % 7 + 1  # Sunday is 1, as in Spark
    day_weights = {w: weigh(day for day in past if weekday(day) == w) for w in range(1, 8)}

    recent = history.where(F.col("trip_date") >= F.lit(begin)).groupBy("PULocationID", "pickup_hour", F.dayofweek("trip_date").alias("weekday")) \
        .agg(F.sum(F.col("trips") * weight).alias("weighted"))
    of_hour = recent.groupBy("PULocationID", "pickup_hour").agg((F.sum("weighted") / F.lit(sum(day_weights.values()) or 1.0)).alias("any_day"))

    dates = F.sequence(first, F.date_add(first, days - 1))
    grid = (history.select("PULocationID").distinct().select("PULocationID", F.explode(dates).alias("trip_date"))
            .select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("pickup_hour"), F.dayofweek("trip_date").alias("weekday")))
    known = F.create_map(*[F.lit(x) for pair in day_weights.items() for x in pair])[F.col("weekday")].cast("double")
    zero = lambda name: F.coalesce(F.col(name), F.lit(0))
    predicted = (zero("weighted") + POOLED_WEEKS * zero("any_day")) / (known + POOLED_WEEKS)
    joined = (grid.join(recent, ["PULocationID", "pickup_hour", "weekday"], "left").join(of_hour, ["PULocationID", "pickup_hour"], "left")
              .join(counts.where(F.col("trip_date") >= first), keys, "left"))
    return joined.select(*keys, zero("trips").cast("long").alias("actual_trips"), predicted.alias("predicted_trips"))
