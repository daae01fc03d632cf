"""Session settings and the shared folder that jobs write to.

Jobs write their tables below the folder the cluster names in
``spark.checkpoint.dir``: it is shared by every executor and survives the loss
of one. A fresh sub-folder is taken for every run so that a table a caller is
still reading is never overwritten underneath it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Setting that wide trip rows need to be fast. The JVM never compiles a method
# over 8,000 bytes; beyond that size Spark then evaluates a projection in many
# small methods instead. It has no effect on results.
WIDE_ROW_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# Settings the jobs rely on. Adaptive execution re-plans joins and coalesces
# shuffle partitions at run time and splits skewed partitions (one pickup zone
# or one file can hold a large share of all rows).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.ui.enabled": "false",
    **WIDE_ROW_CONF,
}


def build_session(master: str | None = None, app_name: str = "tripmart", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings above plus ``conf``.

    Without ``master`` the one given to ``spark-submit`` or in Spark's own settings is used.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def pin_utc(spark: SparkSession) -> None:
    """Read the feed's zoneless wall-clock times unshifted.

    Trip times carry no zone. Casting them to session-zoned timestamps keeps
    their wall-clock value only in a UTC session, and outside UTC a
    spring-forward gap would move some of them by an hour.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def tune_for_wide_rows(spark: SparkSession) -> None:
    """Apply ``WIDE_ROW_CONF`` to a session that was built without it."""
    for key, value in WIDE_ROW_CONF.items():
        if spark.conf.get(key) != value:
            spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; in local mode a temporary one if none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.split("[")[0] == "local":
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="tripmart-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder below the shared root for one run of a job."""
    path = os.path.join(shared_root(spark), "tripmart", f"{name}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def save_point(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the shared folder.

    Later jobs read the saved rows instead of recomputing them, and a lost
    executor does not force a recomputation from the trips.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
