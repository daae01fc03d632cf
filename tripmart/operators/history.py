"""Every state of the daily borough mart that was ever published."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.enrich import ZoneDimension, join_zone
from tripmart.operators.marts import SUMMED, borough_rows
from tripmart.operators.normalize import normalized_columns
from tripmart.operators.quality import all_rules_pass
from tripmart.operators.sizing import broadcast_if_small
from tripmart.schemas import DAILY_BOROUGH

KEY = ["trip_date", "pickup_borough", "dropoff_borough"]


def borough_mart_history(landed: DataFrame, zones: ZoneDimension) -> DataFrame:
    """The borough mart's rows with the period, ``valid_from`` to ``valid_to``, in which each stood unchanged.

    A row still standing has no ``valid_to``. A landing that leaves a row's values
    alone doesn't end its period; a row that vanishes and returns has two.

    The mart isn't rebuilt for each landing. A copy of a file adds its sums when it
    lands and takes them back when the next copy replaces it, so one scan gives
    all changes per day and borough pair, and their running sums are the states.
    """
    by_time = Window.partitionBy("source_file").orderBy("file_landed_at")
    copies = landed.select("source_file", "file_landed_at").distinct().withColumn("replaced_at", F.lead("file_landed_at").over(by_time))
    trips = (landed.join(broadcast_if_small(copies), ["source_file", "file_landed_at"])
             .select("file_landed_at", "replaced_at", *normalized_columns()).where(all_rules_pass()))
    # A sum is NULL if all its values are, so each needs its count to come back to that state.
    counted = {name: name.replace("_sum", "_n") for name in SUMMED}
    sums = trips.groupBy("file_landed_at", "replaced_at", "trip_date", "PULocationID", "DOLocationID").agg(
        F.count("*").alias("trips"), *[F.sum(source).alias(name) for name, source in SUMMED.items()], *[F.count(source).alias(counted[name]) for name, source in SUMMED.items()])
    named = join_zone(join_zone(sums, zones, "PULocationID", "pickup"), zones, "DOLocationID", "dropoff")

    measures = ["trips", *SUMMED, *counted.values()]
    turns = F.array(F.struct(F.col("file_landed_at").alias("valid_from"), F.lit(1).alias("sign")), F.struct(F.col("replaced_at").alias("valid_from"), F.lit(-1).alias("sign")))
    changes = (named.select(*KEY, *measures, F.inline(turns)).where("valid_from is not null")
               .groupBy(*KEY, "valid_from").agg(*[F.sum(F.col(m) * F.col("sign")).alias(m) for m in measures]))
    order = Window.partitionBy(*KEY).orderBy("valid_from")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    totals = changes.select(*KEY, "valid_from", *[F.sum(m).over(so_far).alias(m) for m in measures])
    states = borough_rows(totals.withColumns({name: F.when(F.col(n) > 0, F.col(name)) for name, n in counted.items()}), "valid_from")

    columns = DAILY_BOROUGH.fieldNames()
    state = F.when(F.col("trip_count") > 0, F.struct(*[c for c in columns if c not in KEY]))
    turned = states.withColumn("state", state).withColumn("before", F.lag("state").over(order)).where(~F.col("state").eqNullSafe(F.col("before")))
    return turned.withColumn("valid_to", F.lead("valid_from").over(order)).where("state is not null").select(*columns, "valid_from", "valid_to")
