"""Size-checked broadcasts.

A side is broadcast only after its row count, measured on the data itself, is
below a limit; otherwise the join is left to a shuffle, where adaptive
execution splits skewed partitions. The counted side is saved first, so that
the count and the join read the same rows. It is never cached: a cached plan
would answer a later read of the same path, even after new files landed there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.session import save_point

# Dimension tables and per-file landing lists stay far below this.
DEFAULT_BROADCAST_ROWS = 200_000


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Save ``df`` in the shared folder and count its rows."""
    saved = save_point(df)
    return saved, saved.count()


def hint_broadcast(df: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(df) if small else df


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Return ``df`` (materialised) with a broadcast hint if it has at most ``max_rows`` rows."""
    saved, rows = materialize_and_count(df)
    return hint_broadcast(saved, rows <= max_rows)


def writer_tasks(df: DataFrame) -> int:
    """How many tasks should write a partitioned table: one per core of the cluster.

    Shuffles before a write are given this number explicitly. Adaptive
    execution would otherwise coalesce a small shuffle into one task, which
    then creates every partition folder and file of the table in turn.
    """
    return df.sparkSession.sparkContext.defaultParallelism
