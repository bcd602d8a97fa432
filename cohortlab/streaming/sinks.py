"""Idempotent sinks for micro-batches.

Each micro-batch is written to its own ``batch=<id>`` folder with overwrite,
so a batch replayed after a failure or restart replaces its own output
instead of adding to it. A keyed reader then takes, per key, the row of the
newest batch: an upsert table built from an append-only log, with snapshots of
the current rows from time to time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cohortlab.functions.columns import MICROS_PER_DAY
from cohortlab.session import folder_exists, read_folder

SNAPSHOTS = "_snapshots"  # a name that readers of the log pass over
SNAPSHOT_BATCHES = 20


def batch_folder(path: str, batch_id: int) -> str:
    return os.path.join(path, f"batch={batch_id}")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_folder(path, batch_id))


def _newest_snapshot(spark: SparkSession, path: str) -> int:
    """The last batch that a complete snapshot covers, or -1."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(path, SNAPSHOTS, "upto=*", "_SUCCESS"))
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(folder) or []
    return max((int(status.getPath().getParent().getName().removeprefix("upto=")) for status in found), default=-1)


def write_keyed(df: DataFrame, path: str, batch_id: int, keys: list[str], every: int = SNAPSHOT_BATCHES) -> None:
    """Append a batch's updated rows, and after every so many batches store the current row of each key as a snapshot.

    Readers start at the newest complete snapshot. A replayed batch writes the
    same snapshot again, and a reader goes on with the one before it meanwhile.
    """
    write_batch(df, path, batch_id)
    if (batch_id + 1) % every == 0:
        current = latest_per_key(df.sparkSession, path, keys, df.schema, batch_id)
        current.write.mode("overwrite").parquet(os.path.join(path, SNAPSHOTS, f"upto={batch_id}"))


def keyed_writer(path: str, keys: list[str]):
    """A ``foreachBatch`` function appending each batch's updated rows to ``path``."""

    def write(batch_df: DataFrame, batch_id: int) -> None:
        write_keyed(batch_df, path, batch_id, keys)

    return write


def append_new(events: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Append the events that no earlier batch has stored, and return them as stored.

    Copies of an event share its ``ts``, so only the event weeks of this batch
    are read back, however late a copy arrives. A batch that is replayed
    replaces its own folder and is compared with the batches before it only.
    """
    spark = events.sparkSession
    week = F.floor(F.unix_micros("ts") / F.lit(7 * MICROS_PER_DAY)).cast("long")
    fresh = events.dropDuplicates(["event_id"]).withColumn("week_id", week)
    if batch_id > 0 and folder_exists(spark, path):
        stored = spark.read.schema("event_id BIGINT, batch BIGINT, week_id BIGINT").parquet(path).filter(F.col("batch") < batch_id)
        touched = fresh.select("week_id").distinct()
        fresh = fresh.join(stored.join(touched, "week_id", "left_semi").select("week_id", "event_id"), ["week_id", "event_id"], "left_anti")
    # one file for a quiet week, several for a busy one
    folder = batch_folder(path, batch_id)
    fresh.select(*events.columns, "week_id").hint("rebalance", "week_id").write.mode("overwrite").partitionBy("week_id").parquet(folder)
    return spark.read.schema(events.schema).parquet(folder)


def latest_per_key(spark: SparkSession, path: str, keys: list[str], schema: StructType | str, upto: int | None = None) -> DataFrame:
    """The current table of a keyed update log: per key, the row of the newest batch, or of the newest up to ``upto``.

    Reads the newest snapshot and the batches after it, so the cost does not grow with the age of the stream.
    """
    fields = spark.createDataFrame([], schema).schema
    past = _newest_snapshot(spark, path)
    if upto is not None and past >= upto:  # a replay must not build on its own snapshot
        past = -1
    log = read_folder(spark, path, StructType([*fields, StructField("batch", LongType())])).where(F.col("batch") > past)
    if upto is not None:
        log = log.where(F.col("batch") <= upto)
    if past >= 0:
        log = log.union(spark.read.schema(fields).parquet(os.path.join(path, SNAPSHOTS, f"upto={past}")).withColumn("batch", F.lit(past).cast("long")))
    values = [c for c in fields.names if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in values])
