"""Spark session settings and the shared folder for stored layers."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings the layered job relies on: UTC timestamps, adaptive execution for
# runtime re-planning (partition coalescing, skewed join splitting) and
# dynamic partition overwrite for idempotent per-batch writes.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def apply_job_settings(spark: SparkSession) -> None:
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)


def build_session(master: str = "local[*]", app_name: str = "strata_etl", **extra: str) -> SparkSession:
    """A session for running the job locally; clusters pass their own settings."""
    builder = SparkSession.builder.master(master).appName(app_name).config("spark.ui.enabled", "false")
    for key, value in {**JOB_SETTINGS, **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder, named by ``spark.checkpoint.dir``.

    Stored layers, streaming progress and dimension state live under it, so
    that any executor and any later run can read them.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for stored layers")
        # A single-machine session has no shared folder; this machine's disk is the only one.
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="strata-etl-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


# Bumped whenever the stored layout changes, so stored layers of another
# layout are never mixed with new ones.
LAYOUT_VERSION = "layout4"


def job_folder(spark: SparkSession, name: str) -> str:
    return os.path.join(shared_folder(spark), "strata_etl", LAYOUT_VERSION, name)
