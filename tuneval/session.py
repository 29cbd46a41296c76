"""Session helpers: a tuned SparkSession builder and the shared work folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

from tuneval import __version__

# Settings every job relies on. Timestamps are compared in UTC; AQE re-plans joins and
# coalesces small shuffles at run time; speculation stays off because some stages call
# paid backends and a speculative copy would repeat those calls.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.speculation": "false",
}


def build_session(app_name: str = "tuneval", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession, name: str, source: str | None = None) -> str:
    """A folder for tables a job writes, under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or the context's checkpoint dir). Jobs
    never fall back to a machine-local folder: on a cluster that would lose data when an
    executor goes away. When ``source`` is given (the input folder), each input gets its own
    subfolder, so tables landed from different inputs never mix.
    """
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise ValueError("spark.checkpoint.dir is not set; jobs that write tables need a shared folder")
    # Tables land under the library version: append-only sinks never mix rows landed by
    # versions whose rules differ.
    folder = f"{base.rstrip('/')}/tuneval-{__version__}/{name}"
    if source is not None:
        folder += "/" + hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return folder


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under ``work_dir`` for one run of a job."""
    return f"{work_dir(spark, name)}/{uuid.uuid4().hex}"
