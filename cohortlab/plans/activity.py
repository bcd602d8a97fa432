"""Jobs over the check-in, tip-click and cross-log activity data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import activity, progress, tips
from cohortlab.operators.intake import accepted_submissions
from cohortlab.operators.journey import journey
from cohortlab.operators.wellness import MARKER
from cohortlab.plans import sqltext as q
from cohortlab.sources.tables import read_table


def _boxes(spark: SparkSession, root: str) -> DataFrame:
    return progress.box_states(read_table(spark, root, "checkins"))


def checkin_box_state(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every progress box: latest tick or untick by submit time."""
    return _boxes(spark, root).select("person_id", "track", "plan_day", "done", "last_ts", "events")


def progress_summary(spark: SparkSession, root: str) -> DataFrame:
    """Days done and completion rate per person and track."""
    return progress.progress_summary(_boxes(spark, root))


def program_day_completion(spark: SparkSession, root: str) -> DataFrame:
    """Completion rate of each program day and track across participants."""
    return progress.day_completion(_boxes(spark, root))


def checkin_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Longest run of done days and first day not done, per person and track."""
    return progress.streaks(_boxes(spark, root))


def tip_rotation(spark: SparkSession, root: str) -> DataFrame:
    """Every tip click labelled with the tip it served."""
    return tips.tip_rotation(read_table(spark, root, "tip_clicks"), read_table(spark, root, "tips"))


def tip_reach(spark: SparkSession, root: str) -> DataFrame:
    """Clicks and distinct people per tip."""
    t = read_table(spark, root, "tips")
    return tips.tip_reach(tips.tip_rotation(read_table(spark, root, "tip_clicks"), t), t)


def tip_click_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each person's tip clicks grouped into sessions split by 30 idle minutes."""
    return tips.click_sessions(read_table(spark, root, "tip_clicks"))


def _logs(spark: SparkSession, root: str):
    return (
        read_table(spark, root, "submissions"),
        read_table(spark, root, "checkins"),
        read_table(spark, root, "tip_clicks"),
    )


def daily_active_people(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct active people per day, overall and per log."""
    return activity.daily_active_people(*_logs(spark, root))


def daily_active_people_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct active people per day (HyperLogLog++)."""
    return activity.daily_active_people_approx(*_logs(spark, root))


def weekly_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Check-in retention by week of first submission."""
    return activity.weekly_retention(read_table(spark, root, "submissions"), read_table(spark, root, "checkins"))


def bmi_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate BMI percentiles per gender over accepted submissions."""
    return activity.bmi_quantiles_approx(read_table(spark, root, "submissions"))


BOXES_CTE = """boxes AS (
  SELECT person_id, lower(trim(track)) AS track, plan_day, arg_max(done, (ts, event_id)) AS done,
         max(ts) AS last_ts, count(DISTINCT event_id) AS events
  FROM checkins WHERE lower(trim(track)) IN ('stress', 'habit') AND plan_day BETWEEN 1 AND 7
  GROUP BY ALL)"""

CHECKIN_BOX_STATE_SQL = f"WITH {BOXES_CTE} SELECT person_id, track, plan_day, done, last_ts, events FROM boxes"

PROGRESS_SUMMARY_SQL = f"""
WITH {BOXES_CTE}
SELECT person_id, track, count(*) FILTER (WHERE done) AS days_done, count(*) FILTER (WHERE done) / 7.0 AS completion_rate
FROM boxes GROUP BY ALL
"""

PROGRAM_DAY_COMPLETION_SQL = f"""
WITH {BOXES_CTE},
p AS (SELECT track, count(DISTINCT person_id) AS participants FROM boxes GROUP BY track),
d AS (SELECT track, plan_day, count(*) AS done FROM boxes WHERE done GROUP BY ALL)
SELECT p.track, CAST(r.day AS INTEGER) AS plan_day, p.participants, coalesce(d.done, 0) AS done,
       coalesce(d.done, 0) / p.participants AS rate
FROM p CROSS JOIN range(1, 8) r(day) LEFT JOIN d ON d.track = p.track AND d.plan_day = r.day
"""

CHECKIN_STREAKS_SQL = f"""
WITH {BOXES_CTE},
pt AS (SELECT DISTINCT person_id, track FROM boxes),
grid AS (SELECT pt.person_id, pt.track, CAST(r.d AS INTEGER) AS d, coalesce(b.done, false) AS done
         FROM pt CROSS JOIN range(1, 8) r(d)
         LEFT JOIN boxes b ON b.person_id = pt.person_id AND b.track = pt.track AND b.plan_day = r.d),
g AS (SELECT *, d - row_number() OVER (PARTITION BY person_id, track, done ORDER BY d) AS grp FROM grid),
runs AS (SELECT person_id, track, count(*) AS len FROM g WHERE done GROUP BY person_id, track, grp)
SELECT pt.person_id, pt.track, CAST(coalesce((SELECT max(len) FROM runs r WHERE r.person_id = pt.person_id
         AND r.track = pt.track), 0) AS INTEGER) AS longest_streak,
       (SELECT min(d) FROM grid g WHERE g.person_id = pt.person_id AND g.track = pt.track AND NOT g.done)
         AS first_incomplete_day
FROM pt
"""

ROTATION_CTE = """rot AS (
  SELECT event_id, person_id, ts, row_number() OVER (PARTITION BY person_id ORDER BY ts, event_id) AS n
  FROM (SELECT DISTINCT event_id, person_id, ts FROM tip_clicks))"""

TIP_ROTATION_SQL = f"""
WITH {ROTATION_CTE}
SELECT event_id, person_id, ts, n, CAST(n % 20 AS INTEGER) AS tip_index, t.tip
FROM rot LEFT JOIN tips t ON t.tip_index = CAST(n % 20 AS INTEGER)
"""

TIP_REACH_SQL = f"""
WITH {ROTATION_CTE},
c AS (SELECT CAST(n % 20 AS INTEGER) AS tip_index, count(*) AS clicks, count(DISTINCT person_id) AS people
      FROM rot GROUP BY 1)
SELECT t.tip_index, coalesce(c.clicks, 0) AS clicks, coalesce(c.people, 0) AS people
FROM tips t LEFT JOIN c USING (tip_index)
"""

TIP_CLICK_SESSIONS_SQL = """
WITH c AS (SELECT DISTINCT event_id, person_id, ts FROM tip_clicks),
p AS (SELECT *, lag(ts) OVER (PARTITION BY person_id ORDER BY ts, event_id) AS prev FROM c),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
         OVER (PARTITION BY person_id ORDER BY ts, event_id) AS sid FROM p)
SELECT person_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS clicks FROM s GROUP BY person_id, sid
"""

_ACTIVITY = f"""act AS (
  SELECT {q.utc_date('ts')} AS day, person_id, 1 AS s, 0 AS c, 0 AS t FROM submissions
  UNION ALL SELECT {q.utc_date('ts')}, person_id, 0, 1, 0 FROM checkins
  UNION ALL SELECT {q.utc_date('ts')}, person_id, 0, 0, 1 FROM tip_clicks)"""

DAILY_ACTIVE_PEOPLE_SQL = f"""
WITH {_ACTIVITY}
SELECT day, count(DISTINCT person_id) AS people, count(DISTINCT person_id) FILTER (WHERE s = 1) AS submitters,
       count(DISTINCT person_id) FILTER (WHERE c = 1) AS checkers, count(DISTINCT person_id) FILTER (WHERE t = 1) AS clickers
FROM act GROUP BY day
"""

_WEEK = "CAST(date_trunc('week', timezone('UTC', {ts})) AS DATE)"

WEEKLY_RETENTION_COHORTS_SQL = f"""
WITH f AS (SELECT person_id, {_WEEK.format(ts='min(ts)')} AS cohort_week FROM submissions GROUP BY person_id),
sz AS (SELECT cohort_week, count(*) AS cohort_size FROM f GROUP BY 1),
w AS (SELECT DISTINCT person_id, {_WEEK.format(ts='ts')} AS week FROM checkins),
j AS (SELECT f.cohort_week, CAST((w.week - f.cohort_week) / 7 AS INTEGER) AS week_offset, w.person_id
      FROM w JOIN f USING (person_id) WHERE w.week >= f.cohort_week)
SELECT j.cohort_week, week_offset, cohort_size, count(*) AS retained FROM j JOIN sz USING (cohort_week) GROUP BY ALL
"""


def tip_engagement_vs_progress(spark: SparkSession, root: str) -> DataFrame:
    """Mean program completion per track by the number of tips a person has read."""
    clicks = tips.cursor_state(read_table(spark, root, "tip_clicks")).select("person_id", "clicks")
    return progress.progress_by_tip_engagement(progress.progress_summary(_boxes(spark, root)), clicks)


TIP_ENGAGEMENT_VS_PROGRESS_SQL = f"""
WITH {BOXES_CTE},
prog AS (SELECT person_id, track, count(*) FILTER (WHERE done) / 7.0 AS completion_rate FROM boxes GROUP BY ALL),
c AS (SELECT person_id, count(DISTINCT event_id) AS clicks FROM tip_clicks GROUP BY person_id),
j AS (SELECT p.track, p.completion_rate, coalesce(c.clicks, 0) AS clicks FROM prog p LEFT JOIN c USING (person_id))
SELECT CASE WHEN clicks >= 20 THEN '20+' WHEN clicks >= 5 THEN '5-19' WHEN clicks >= 1 THEN '1-4' ELSE '0' END
         AS engagement, track, count(*) AS people, avg(completion_rate) AS mean_completion
FROM j GROUP BY ALL
"""


def wellness_journey(spark: SparkSession, root: str) -> DataFrame:
    """How many people get from a profile to a survey, a plan, a first ticked box and a finished program."""
    checkins = read_table(spark, root, "checkins")
    finished = progress.progress_summary(progress.box_states(checkins)).filter(F.col("days_done") == progress.PLAN_DAYS)
    has_marker = F.exists(F.split("plan_text", "\n"), lambda line: line.rlike(MARKER))
    return journey(
        accepted_submissions(read_table(spark, root, "submissions"), distinct=False).select("person_id", F.col("ts").alias("at")),
        read_table(spark, root, "wellness").select("person_id", F.col("ts").alias("at")),
        read_table(spark, root, "plan_texts").filter(has_marker).select("person_id", F.col("created_at").alias("at")),
        progress.valid_checkins(checkins).filter("done").select("person_id", F.col("ts").alias("at")),
        finished,
    )


WELLNESS_JOURNEY_SQL = f"""
WITH {q.EVENTS_CTE}, {q.VERDICTS_CTE}, {q.ACCEPTED_CTE}, {BOXES_CTE},
s1 AS (SELECT person_id, min(ts) AS t FROM accepted GROUP BY 1),
s2 AS (SELECT person_id, min(ts) AS t, min(s1.t) AS b FROM s1 JOIN wellness USING (person_id) WHERE ts >= s1.t GROUP BY 1),
s3 AS (SELECT person_id, min(created_at) AS t, min(s2.t) AS b FROM s2 JOIN plan_texts USING (person_id)
       WHERE created_at >= s2.t AND regexp_matches(chr(10) || plan_text, chr(10) || 'Day [0-9]+:') GROUP BY 1),
s4 AS (SELECT person_id, min(ts) AS t, min(s3.t) AS b FROM s3 JOIN checkins USING (person_id)
       WHERE ts >= s3.t AND done AND lower(trim(track)) IN ('stress', 'habit') AND plan_day BETWEEN 1 AND 7 GROUP BY 1),
s5 AS (SELECT DISTINCT person_id FROM s4 JOIN boxes USING (person_id) WHERE boxes.done GROUP BY person_id, track HAVING count(*) = 7),
n AS (SELECT 1 AS stage, 'profile' AS name, count(*) AS people, NULL AS d FROM s1
  UNION ALL SELECT 2, 'survey', count(*), quantile_disc((epoch_us(t) - epoch_us(b)) // 86400000000, 0.5) FROM s2
  UNION ALL SELECT 3, 'plan', count(*), quantile_disc((epoch_us(t) - epoch_us(b)) // 86400000000, 0.5) FROM s3
  UNION ALL SELECT 4, 'start', count(*), quantile_disc((epoch_us(t) - epoch_us(b)) // 86400000000, 0.5) FROM s4
  UNION ALL SELECT 5, 'finish', count(*), NULL FROM s5)
SELECT stage, name, people, people / nullif(lag(people) OVER (ORDER BY stage), 0) AS share, CAST(d AS INTEGER) AS median_days FROM n
"""
