"""Incremental ingestion of a ``year=/month=`` landing folder.

The streaming file source remembers every file path it has taken, in its
checkpoint, so each landed file is read once; a later copy landed under the
same name is not read again (correcting a month is :func:`land_month`'s job).
The file sink writes each micro-batch and records it in its own log, so a
run stopped part-way and restarted from the same checkpoint neither loses
nor repeats a batch, and a partly written batch never shows to readers.

Runs use ``availableNow``: take everything landed so far, possibly in several
batches, then stop, which suits a scheduled job. A run with nothing new
appends nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.operators.normalize import normalize_trips
from tripmart.operators.quality import all_rules_pass
from tripmart.schemas import BRONZE_TRIPS, BRONZE_TRIPS_READ, LANDED_TRIPS_READ, SILVER_TRIPS
from tripmart.sources.feed import narrow
from tripmart.session import pin_utc


#: Files stay known for a century. By default the source forgets those a week older than the newest, and then
#: skips old files that land late and reads re-landed ones again.
REMEMBERED = "36500d"


def landed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the landed rows, 24 source columns plus folder year and month, oldest files first."""
    pin_utc(spark)
    reader = spark.readStream.schema(BRONZE_TRIPS_READ).option("basePath", landing_dir).option("maxFileAge", REMEMBERED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return narrow(reader.parquet(landing_dir), BRONZE_TRIPS)


def landing_copies_stream(spark: SparkSession, copies_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over a folder that keeps every landing of a file, partitioned by year, month, source_file and file_landed_at.

    Only the first landing of a file passes, however many files hold it.
    """
    pin_utc(spark)
    copies = spark.read.schema(LANDED_TRIPS_READ).parquet(copies_dir)
    first = copies.groupBy("source_file").agg(F.min("file_landed_at").alias("file_landed_at"))
    reader = spark.readStream.schema(LANDED_TRIPS_READ).option("maxFileAge", REMEMBERED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    taken = reader.parquet(copies_dir).join(first, ["source_file", "file_landed_at"], "left_semi")
    return narrow(taken, BRONZE_TRIPS)


def _stored_rows(spark: SparkSession, path: str, schema) -> int:
    """Rows a stream has appended to ``path`` so far."""
    try:
        return spark.read.schema(schema).parquet(path).count()
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error):
            return 0
        raise


def start_append(stream: DataFrame, output_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Start appending landed rows, unchanged, to a bronze copy partitioned by folder month."""
    return _start(stream, output_dir, checkpoint_dir, ["year", "month"])


def start_append_valid(stream: DataFrame, output_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Start normalising and validating landed rows into a silver copy by pickup month."""
    valid = normalize_trips(stream, F.current_timestamp()).filter(all_rules_pass())
    return _start(valid, output_dir, checkpoint_dir, ["year", "month"])


def _start(df: DataFrame, output_dir: str, checkpoint_dir: str, partition_by: list[str]) -> StreamingQuery:
    return (
        df.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy(*partition_by)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(output_dir)
    )


def start_incremental_ingest(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start appending newly landed files, unchanged, to a bronze copy partitioned by folder month."""
    stream = landed_stream(spark, landing_dir, max_files_per_trigger)
    return start_append(stream, output_dir, checkpoint_dir)


def incremental_ingest(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int | None = None) -> int:
    """Run the ingest until everything landed so far is appended; returns the rows appended."""
    before = _stored_rows(spark, output_dir, BRONZE_TRIPS)
    start_incremental_ingest(spark, landing_dir, output_dir, checkpoint_dir, max_files_per_trigger).awaitTermination()
    return _stored_rows(spark, output_dir, BRONZE_TRIPS) - before


def start_streaming_silver(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start normalising and validating newly landed rows into a silver copy by pickup month.

    ``processing_timestamp`` is the time of the micro-batch that wrote the row.
    """
    return start_append_valid(landed_stream(spark, landing_dir, max_files_per_trigger), output_dir, checkpoint_dir)


def streaming_silver(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int | None = None) -> int:
    """Run the silver stream until everything landed so far is processed; returns the rows appended."""
    before = _stored_rows(spark, output_dir, SILVER_TRIPS)
    start_streaming_silver(spark, landing_dir, output_dir, checkpoint_dir, max_files_per_trigger).awaitTermination()
    return _stored_rows(spark, output_dir, SILVER_TRIPS) - before
