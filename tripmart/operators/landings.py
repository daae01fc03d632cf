"""Which landed rows are current.

A monthly file can land more than once under the same name; the later copy
supersedes the earlier one, as it would in a landing folder where a new copy
replaces the old. Rows of superseded copies are dropped even where identical
to rows of the current copy; rows repeated within one copy are real trips
and are all kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_small


def latest_landings(landed: DataFrame) -> DataFrame:
    """One row per file name with the time of its latest landing.

    The aggregate is partial per task, so only one small row per file and task
    crosses the shuffle however large a file is.
    """
    return landed.groupBy("source_file").agg(F.max("file_landed_at").alias("file_landed_at"))


def earliest_landings(landed: DataFrame) -> DataFrame:
    """One row per file name with the time of its first landing."""
    return landed.groupBy("source_file").agg(F.min("file_landed_at").alias("file_landed_at"))


def rows_of_landings(landed: DataFrame, landings: DataFrame,
                     max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Rows of ``landed`` that belong to one of ``landings`` (source_file, file_landed_at).

    A semi join: columns and row multiplicity of ``landed`` are unchanged.
    The landing list grows with the number of files, not rows, and is
    broadcast after its size is checked.
    """
    keys = broadcast_if_small(landings.select("source_file", "file_landed_at"), max_broadcast_rows)
    kept = landed.join(keys, ["source_file", "file_landed_at"], "left_semi")
    return kept.select(*landed.columns)


def current_landings(landed: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every row of the latest landing of its file, as often as it occurs there."""
    return rows_of_landings(landed, latest_landings(landed), max_broadcast_rows)


def first_landings(landed: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every row of the first landing of its file (what an incremental reader takes)."""
    return rows_of_landings(landed, earliest_landings(landed), max_broadcast_rows)


#: A changed trip keeps these values; trips have no identifier.
TRIP_IDENTITY = ["hvfhs_license_num", "dispatching_base_num", "request_datetime", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID"]


def landing_row_diff(landed: DataFrame) -> DataFrame:
    """What each re-landed copy of a file added, dropped, changed or left alone against the copy before it.

    Rows of the two copies pair off one to one. Rows equal in every column pair
    first, as unchanged; of the rest, rows with equal ``TRIP_IDENTITY`` pair as
    changed. What remains was dropped or added. NULL equals NULL and NaN equals
    NaN, and a row counts as often as it occurs. Pairs are never formed: of equal
    rows, the lesser of the two counts pairs off.
    """
    copies = landed.select("source_file", "file_landed_at").distinct()
    by_time = Window.partitionBy("source_file").orderBy("file_landed_at")
    neighbours = copies.select("*", F.lag("file_landed_at").over(by_time).alias("previous"), F.lead("file_landed_at").over(by_time).alias("next"))
    compared = broadcast_if_small(neighbours.where("previous is not null or next is not null"))
    # A copy is the new side of one comparison and the old side of the next.
    side = lambda landed_at, previous, new: F.struct(F.col(landed_at).alias("file_landed_at"), F.col(previous).alias("previous_landed_at"),
                                                     F.lit(new).alias("new"), F.lit(1 - new).alias("old"))
    sides = F.array_compact(F.array(F.when(F.col("previous").isNotNull(), side("file_landed_at", "previous", 1)),
                                    F.when(F.col("next").isNotNull(), side("next", "file_landed_at", 0))))
    values = [c for c in landed.columns if c not in ("source_file", "file_landed_at")]
    rows = landed.join(compared, ["source_file", "file_landed_at"]).select("source_file", *values, F.explode(sides).alias("side"))
    pair = ["source_file", "file_landed_at", "previous_landed_at"]
    rows = rows.select("source_file", *values, "side.*")
    equal = rows.groupBy(*pair, *values).agg(F.sum("new").alias("new"), F.sum("old").alias("old"))
    alike = equal.groupBy(*pair, *TRIP_IDENTITY).agg(F.sum("new").alias("new"), F.sum("old").alias("old"), F.sum(F.least("new", "old")).alias("unchanged"))
    totals = alike.groupBy(*pair).agg(F.sum("old").alias("previous_rows"), F.sum("new").alias("new_rows"), F.sum("unchanged").alias("unchanged"),
                                      F.sum(F.least("new", "old") - F.col("unchanged")).alias("changed"))
    paired = F.col("unchanged") + F.col("changed")
    return totals.select(*pair, "previous_rows", "new_rows", "unchanged", "changed",
                         (F.col("previous_rows") - paired).alias("dropped"), (F.col("new_rows") - paired).alias("added"))


def first_and_current(landed: DataFrame) -> DataFrame:
    """Rows of the first and the latest landing of every file, with the flags ``is_first`` and ``is_current``.

    A file landed once has both flags in all its rows. One scan serves both versions.
    """
    times = landed.groupBy("source_file").agg(F.min("file_landed_at").alias("first_at"), F.max("file_landed_at").alias("last_at"))
    rows = landed.join(broadcast_if_small(times), "source_file")
    flagged = rows.withColumns({"is_first": F.col("file_landed_at") == F.col("first_at"), "is_current": F.col("file_landed_at") == F.col("last_at")})
    return flagged.where("is_first or is_current").select(*landed.columns, "is_first", "is_current")
