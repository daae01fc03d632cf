"""tripmart: batch and streaming analytics for ride-hail trip records on Apache Spark.

Layers:
  raw      landed monthly trip files, re-landings included
  bronze   the current landing of every file, unchanged, partitioned by folder month
  silver   typed, filled and validated trips, partitioned by pickup month
  gold     daily marts by borough pair, zone pair and service flags
  serving  typed copies of the marts as a warehouse loads them

Every transformation is a lazy ``DataFrame -> DataFrame`` function; only the
writers in :mod:`tripmart.sources` touch storage.
"""

__version__ = "0.1.0"
