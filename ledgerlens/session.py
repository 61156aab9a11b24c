"""Session settings the engine relies on.

The engine pins nothing about the session zone in its arithmetic (times are
parsed with an explicit UTC zone and dates are derived from the parsed
fields), but ANSI mode is assumed so that a bad cast fails loudly instead of
turning into a silent null.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "ledgerlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the engine's defaults.

    `conf` entries override the defaults.  On a cluster leave `master` unset
    so the launcher decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses `spark.checkpoint.dir` when the cluster names one, and a folder in the
    session's warehouse when it is unset.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    shared = spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:").rstrip("/") + "/_staging"
    spark.sparkContext.setCheckpointDir(shared)
    return shared


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unused sub-folder path of the checkpoint folder for one job's tables."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")


def materialize(df, name: str):
    """Write a DataFrame as Parquet under the checkpoint folder and read it back, cutting its lineage.

    Used where a plan is read more than once and must not be recomputed (its
    result could differ, or recomputing is costly).  Cheaper than RDD
    checkpointing, and it survives lost executors like any stored table.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
