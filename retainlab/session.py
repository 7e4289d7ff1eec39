"""Spark session settings the jobs rely on, and where they keep durable state."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every job wants: adaptive execution (partition coalescing,
# skew-join splitting, and splitting oversized partitions of the rebalanced
# writes at run time), UTC session time, no web UI.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "retainlab", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with :data:`JOB_CONF` applied (plus ``conf`` overrides)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**JOB_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state, from ``spark.checkpoint.dir``.

    The cluster names it; a job never invents a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their state")
    return root


def state_path(spark: SparkSession, *parts: str) -> str:
    """A path below the checkpoint root for a job's own durable tables."""
    return os.path.join(checkpoint_root(spark), *parts)


def materialize(df):
    """Cut the lineage of a frame that iterative jobs scan repeatedly.

    The rows are written to the session's checkpoint folder, so a lost
    executor costs a re-read, not a recomputation of the whole build.
    """
    return df.checkpoint(eager=True)
