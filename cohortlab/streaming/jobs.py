"""Structured Streaming versions of the intake, profile, progress and tip jobs.

Every stream reads stored tables with their declared schema, keeps its state
in a checkpoint folder and writes through idempotent sinks, so it can be
stopped and restarted (or lose an executor) without losing or repeating
rows. Streams that keep a per-key current state use one aggregation in update
mode. Streams that deliver or count events compare each batch with the events
already stored for its event weeks, so a copy is recognised however late it comes.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortlab.functions.columns import MICROS_PER_HOUR, bmi
from cohortlab.operators.intake import check_submissions
from cohortlab.operators.progress import PLAN_DAYS, valid_checkins
from cohortlab.operators.tips import ROTATION
from cohortlab.schema import TABLE_SCHEMAS
from cohortlab.session import folder_exists, read_folder
from cohortlab.streaming.sinks import append_new, batch_folder, keyed_writer, latest_per_key, write_batch, write_keyed

def read_stream(spark: SparkSession, root: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a stored table (a folder of Parquet files, or one file under ``root``)."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder = os.path.join(root, f"{table}.parquet")
    if folder_exists(spark, folder):
        return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(root)


def _run(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


# --- current body metrics -----------------------------------------------------

def goal_overview_updates(submissions: DataFrame) -> DataFrame:
    """Per person, the accepted submission with the greatest (ts, event_id) and its metrics.

    A late, older submission loses the ``max_by`` and changes nothing; a
    re-sent copy is identical and changes nothing either, so no dedup is needed.
    """
    accepted = check_submissions(submissions).filter("accepted")
    latest = accepted.groupBy("person_id").agg(
        F.max_by(F.struct("event_id", "ts", "height", "weight", "desired_weight"), F.struct("ts", "event_id")).alias("r")
    )
    return latest.select(
        "person_id",
        F.col("r.event_id").alias("event_id"),
        F.col("r.ts").alias("ts"),
        bmi("r.weight", "r.height").alias("bmi"),
        (F.col("r.desired_weight") - F.col("r.weight")).alias("mass_change"),
        bmi("r.desired_weight", "r.height").alias("projected_bmi"),
    )


def start_goal_overview(submissions: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None):
    w = goal_overview_updates(submissions).writeStream.outputMode("update").foreachBatch(keyed_writer(sink, ["person_id"]))
    return _run(w, checkpoint, trigger)


GOAL_OVERVIEW_SCHEMA = "person_id BIGINT, event_id BIGINT, ts TIMESTAMP, bmi DOUBLE, mass_change DOUBLE, projected_bmi DOUBLE"


def read_goal_overview(spark: SparkSession, sink: str) -> DataFrame:
    return latest_per_key(spark, sink, ["person_id"], GOAL_OVERVIEW_SCHEMA)


# --- program progress ---------------------------------------------------------

def progress_updates(checkins: DataFrame, days: int = PLAN_DAYS) -> DataFrame:
    """Days done per person and track from the latest event of each day's box.

    One aggregation (update mode allows only one): each plan day's state is
    a ``max_by`` over that day's events only.
    """
    valid = valid_checkins(checkins, days)
    key = F.struct("ts", "event_id")
    per_day = [
        F.max_by("done", F.when(F.col("plan_day") == d, key)).alias(f"d{d}") for d in range(1, days + 1)
    ]
    agg = valid.groupBy("person_id", "track").agg(*per_day)
    done = sum((F.coalesce(F.col(f"d{d}"), F.lit(False)).cast("long") for d in range(1, days + 1)), F.lit(0).cast("long"))
    return agg.select("person_id", "track", done.alias("days_done"), (done / F.lit(float(days))).alias("completion_rate"))


def start_progress(checkins: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None):
    w = progress_updates(checkins).writeStream.outputMode("update").foreachBatch(keyed_writer(sink, ["person_id", "track"]))
    return _run(w, checkpoint, trigger)


PROGRESS_SCHEMA = "person_id BIGINT, track STRING, days_done BIGINT, completion_rate DOUBLE"


def read_progress(spark: SparkSession, sink: str) -> DataFrame:
    return latest_per_key(spark, sink, ["person_id", "track"], PROGRESS_SCHEMA)


# --- tip cursor ---------------------------------------------------------------

def start_tip_cursor(clicks: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None):
    """Log each click once, and add the new clicks of each batch to its people's counts."""
    events, counts = os.path.join(sink, "clicks"), os.path.join(sink, "counts")

    def write(batch: DataFrame, batch_id: int) -> None:
        new = append_new(batch, events, batch_id)
        write_batch(new.groupBy("person_id").agg(F.count(F.lit(1)).alias("clicks")), counts, batch_id)

    return _run(clicks.writeStream.outputMode("append").foreachBatch(write), checkpoint, trigger)


def read_tip_cursor(spark: SparkSession, sink: str, rotation: int = ROTATION) -> DataFrame:
    counts = read_folder(spark, os.path.join(sink, "counts"), "person_id BIGINT, clicks BIGINT")
    counted = counts.groupBy("person_id").agg(F.sum("clicks").alias("clicks"))
    return counted.withColumn("tip_index", F.pmod(F.col("clicks"), F.lit(rotation)).cast("int"))


# --- intake with quarantine ---------------------------------------------------

VERDICT_SCHEMA = "event_id BIGINT, person_id BIGINT, ts TIMESTAMP, accepted BOOLEAN, violations ARRAY<STRING>"


def start_intake_quarantine(
    submissions: DataFrame, accepted_sink: str, quarantine_sink: str, checkpoint: str, trigger: dict | None = None
):
    """Append accepted submissions (all fields) to one sink and rejected ones with reasons to another."""
    checked = check_submissions(submissions)

    def write(batch: DataFrame, batch_id: int) -> None:
        # copies are equal, so they get the same verdict and meet in the same sink
        batch.persist()
        append_new(batch.filter("accepted"), accepted_sink, batch_id)
        append_new(batch.filter(~F.col("accepted")), quarantine_sink, batch_id)
        batch.unpersist()

    return _run(checked.writeStream.outputMode("append").foreachBatch(write), checkpoint, trigger)


def read_intake_verdicts(spark: SparkSession, accepted_sink: str, quarantine_sink: str) -> DataFrame:
    accepted, rejected = (read_folder(spark, sink, VERDICT_SCHEMA) for sink in (accepted_sink, quarantine_sink))
    columns = ["event_id", "person_id", "ts", "accepted", "violations"]
    return accepted.select(columns).union(rejected.select(columns))


# --- hourly counts by event time ----------------------------------------------

HOURLY_SCHEMA = "window_start TIMESTAMP, submissions BIGINT, rejected BIGINT, people BIGINT"


def start_hourly_submissions(submissions: DataFrame, log: str, result: str, checkpoint: str, trigger: dict | None = None):
    """Exact hourly counts by event time, however late a row arrives.

    Each micro-batch appends its slim events to a log partitioned by event
    day, then recomputes the hours of the days it touched from that log and
    appends them to a keyed update log of hourly rows (the newest batch wins
    per hour). Replaying a batch rewrites the same folders, so counts are
    never doubled; a late row simply re-opens its day.
    """
    hour_id = F.floor(F.unix_micros("ts") / F.lit(MICROS_PER_HOUR)).cast("long")
    slim = check_submissions(submissions).select(
        "event_id",
        "person_id",
        hour_id.alias("hour_id"),
        F.floor(hour_id / F.lit(24)).cast("long").alias("day_id"),
        (~F.col("accepted")).alias("rejected"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        # One file per day folder instead of one per task and day; a busy day is split.
        batch.hint("rebalance", "day_id").write.mode("overwrite").partitionBy("day_id").parquet(batch_folder(log, batch_id))
        touched = batch.select("day_id").distinct()
        events = read_folder(batch.sparkSession, log, batch.schema).join(F.broadcast(touched), "day_id", "left_semi")
        per_event = events.groupBy("hour_id", "event_id").agg(
            F.max("person_id").alias("person_id"), F.max("rejected").alias("rejected")
        )
        counts = per_event.groupBy("hour_id").agg(
            F.count(F.lit(1)).alias("submissions"),
            F.count_if("rejected").alias("rejected"),
            F.count_distinct("person_id").alias("people"),
        )
        write_keyed(counts, result, batch_id, ["hour_id"])
        batch.unpersist()

    return _run(slim.writeStream.outputMode("append").foreachBatch(write), checkpoint, trigger)


HOURLY_RESULT_SCHEMA = "hour_id BIGINT, submissions BIGINT, rejected BIGINT, people BIGINT"


def read_hourly(spark: SparkSession, result: str) -> DataFrame:
    df = latest_per_key(spark, result, ["hour_id"], HOURLY_RESULT_SCHEMA)
    start = F.timestamp_micros(F.col("hour_id") * F.lit(MICROS_PER_HOUR))
    return df.select(start.alias("window_start"), "submissions", "rejected", "people")


# --- exactly-once check-in feed ------------------------------------------------

def start_checkin_dedup(checkins: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None):
    """Deliver each check-in event once, by event id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        append_new(batch, sink, batch_id)

    return _run(checkins.writeStream.outputMode("append").foreachBatch(write), checkpoint, trigger)


def read_checkin_feed(spark: SparkSession, sink: str) -> DataFrame:
    schema = TABLE_SCHEMAS["checkins"]
    return read_folder(spark, sink, schema).select(*schema.fieldNames())


# --- risk scoring -------------------------------------------------------------

def risk_updates(submissions: DataFrame, model: PipelineModel) -> DataFrame:
    """Score accepted submissions as they arrive; keep each person's latest by (ts, event_id)."""
    from cohortlab.operators.risk import score

    accepted = check_submissions(submissions).filter("accepted")
    scored = score(model, accepted)
    latest = scored.groupBy("person_id").agg(
        F.max_by(F.struct("event_id", "ts", "predicted_level", "risk_score"), F.struct("ts", "event_id")).alias("r")
    )
    return latest.select("person_id", "r.event_id", "r.ts", "r.predicted_level", "r.risk_score")


def start_risk_scoring(submissions: DataFrame, model: PipelineModel, sink: str, checkpoint: str, trigger: dict | None = None):
    w = risk_updates(submissions, model).writeStream.outputMode("update").foreachBatch(keyed_writer(sink, ["person_id"]))
    return _run(w, checkpoint, trigger)


RISK_SCHEMA = "person_id BIGINT, event_id BIGINT, ts TIMESTAMP, predicted_level INT, risk_score DOUBLE"


def read_risk(spark: SparkSession, sink: str) -> DataFrame:
    return latest_per_key(spark, sink, ["person_id"], RISK_SCHEMA)
