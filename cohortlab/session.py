"""Spark session settings the jobs are written for, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Settings every job assumes: UTC calendar, adaptive execution (runtime join
# selection with measured sizes, skew-join splitting, partition coalescing).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "cohortlab", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


WORK_DIR_KEY = "cohortlab.work.dir"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts, models, stream checkpoints and sinks.

    It is the cluster's ``spark.checkpoint.dir``. Only when a session on one
    machine names none does this create a private folder and register it as
    the checkpoint folder; on a cluster that is an error, as executors would
    each write to their own disk. The choice is remembered on the session so every
    job of the session uses the same folder.
    """
    chosen = spark.conf.get(WORK_DIR_KEY, None)
    if chosen:
        return chosen
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="cohortlab-work-")
        spark.sparkContext.setCheckpointDir(configured)
    configured = configured.rstrip("/")
    spark.conf.set(WORK_DIR_KEY, configured)
    return configured


def fresh_subdir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work folder for one run of one job."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, whichever the cluster uses, and the path as that file system takes it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system the cluster uses."""
    fs, p = hadoop_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_folder(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The rows stored at ``path``; none if nothing has been stored there yet, or only empty results."""
    if folder_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
