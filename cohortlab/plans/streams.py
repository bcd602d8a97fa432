"""Jobs that run each stream over a stored table to completion and return its final state.

Each run uses fresh sink and checkpoint folders under the session's shared
work folder, reads the whole table as a stream (``availableNow``), and then
reads the sink back. Long-running deployments call the ``start_*``
functions of ``cohortlab.streaming.jobs`` with their own folders and trigger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cohortlab.session import fresh_subdir
from cohortlab.streaming import jobs as S
from cohortlab.streaming import uploads


def _dirs(spark: SparkSession, name: str, *subs: str) -> list[str]:
    base = fresh_subdir(spark, name)
    return [os.path.join(base, s) for s in subs]


def stream_goal_overview(spark: SparkSession, root: str) -> DataFrame:
    """Current BMI, mass change and projected BMI kept up to date from the submission stream."""
    sink, cp = _dirs(spark, "stream_goal_overview", "sink", "checkpoint")
    S.start_goal_overview(S.read_stream(spark, root, "submissions"), sink, cp).awaitTermination()
    return S.read_goal_overview(spark, sink)


def stream_progress(spark: SparkSession, root: str) -> DataFrame:
    """Days done and completion rate per person and track, kept current from the check-in stream."""
    sink, cp = _dirs(spark, "stream_progress", "sink", "checkpoint")
    S.start_progress(S.read_stream(spark, root, "checkins"), sink, cp).awaitTermination()
    return S.read_progress(spark, sink)


def stream_intake_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every submission's verdict, from the accepted feed and the quarantine the stream appends to."""
    acc, quar, cp = _dirs(spark, "stream_intake_quarantine", "accepted", "quarantine", "checkpoint")
    S.start_intake_quarantine(S.read_stream(spark, root, "submissions"), acc, quar, cp).awaitTermination()
    return S.read_intake_verdicts(spark, acc, quar)


def stream_tip_cursor(spark: SparkSession, root: str) -> DataFrame:
    """Each person's click count and current tip, kept current from the click stream."""
    sink, cp = _dirs(spark, "stream_tip_cursor", "sink", "checkpoint")
    S.start_tip_cursor(S.read_stream(spark, root, "tip_clicks"), sink, cp).awaitTermination()
    return S.read_tip_cursor(spark, sink)


def stream_hourly_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Hourly submissions, rejections and people by event time, correct under late arrival."""
    log, result, cp = _dirs(spark, "stream_hourly_submissions", "log", "result", "checkpoint")
    S.start_hourly_submissions(S.read_stream(spark, root, "submissions"), log, result, cp).awaitTermination()
    return S.read_hourly(spark, result)


def stream_checkin_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The check-in feed delivered with each event exactly once."""
    sink, cp = _dirs(spark, "stream_checkin_dedup", "sink", "checkpoint")
    S.start_checkin_dedup(S.read_stream(spark, root, "checkins"), sink, cp).awaitTermination()
    return S.read_checkin_feed(spark, sink)


def stream_risk_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Each person's latest risk, scored with the stored classifier as submissions arrive."""
    from cohortlab.plans.risk import stored_model

    model = stored_model(spark, root)
    sink, cp = _dirs(spark, "stream_risk_scoring", "sink", "checkpoint")
    S.start_risk_scoring(S.read_stream(spark, root, "submissions"), model, sink, cp).awaitTermination()
    return S.read_risk(spark, sink)


def stream_study_uploads(spark: SparkSession, root: str) -> DataFrame:
    """The labelled study table, kept current as attribute and label files are uploaded."""
    sink, cp = _dirs(spark, "stream_study_uploads", "sink", "checkpoint")
    uploads.start_study_uploads(*[S.read_stream(spark, root, table) for table in ("attribute_csv", "outcome_csv")], sink, cp).awaitTermination()
    return uploads.read_study(spark, sink)


# --- reference SQL: the final state each stream must reach ----------------------

def _sql():
    from cohortlab.plans import activity, profiles
    from cohortlab.plans import sqltext as q

    goal = f"""
WITH {q.CURRENT_CTES}
SELECT person_id, event_id, ts, {q.bmi()} AS bmi, desired_weight - weight AS mass_change,
       {q.bmi('desired_weight')} AS projected_bmi FROM current_profiles
"""
    hourly = f"""
WITH {q.EVENTS_CTE}, {q.VERDICTS_CTE}
SELECT date_trunc('hour', ts) AS window_start, count(*) AS submissions, count(*) FILTER (WHERE NOT accepted) AS rejected,
       count(DISTINCT person_id) AS people FROM verdicts GROUP BY 1
"""
    cursor = """
SELECT person_id, count(*) AS clicks, CAST(count(*) % 20 AS INTEGER) AS tip_index
FROM (SELECT DISTINCT event_id, person_id FROM tip_clicks) GROUP BY person_id
"""
    return goal, hourly, cursor, activity.PROGRESS_SUMMARY_SQL, profiles.SUBMISSION_INTAKE_STRICT_SQL


(
    STREAM_GOAL_OVERVIEW_SQL,
    STREAM_HOURLY_SUBMISSIONS_SQL,
    STREAM_TIP_CURSOR_SQL,
    STREAM_PROGRESS_SQL,
    STREAM_INTAKE_QUARANTINE_SQL,
) = _sql()

STREAM_CHECKIN_DEDUP_SQL = "SELECT DISTINCT event_id, ts, received_at, person_id, track, plan_day, done FROM checkins"
