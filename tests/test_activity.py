import duckdb
import pytest
from pyspark.sql import functions as F

from cohortlab.plans import activity as P
from cohortlab.plans import sqltext as q
from tests.compare import assert_same, duck

CASES = [
    ("checkin_box_state", P.checkin_box_state, P.CHECKIN_BOX_STATE_SQL, ["person_id", "track", "plan_day"]),
    ("progress_summary", P.progress_summary, P.PROGRESS_SUMMARY_SQL, ["person_id", "track"]),
    ("program_day_completion", P.program_day_completion, P.PROGRAM_DAY_COMPLETION_SQL, ["track", "plan_day"]),
    ("checkin_streaks", P.checkin_streaks, P.CHECKIN_STREAKS_SQL, ["person_id", "track"]),
    ("tip_rotation", P.tip_rotation, P.TIP_ROTATION_SQL, ["event_id"]),
    ("tip_reach", P.tip_reach, P.TIP_REACH_SQL, ["tip_index"]),
    ("tip_click_sessions", P.tip_click_sessions, P.TIP_CLICK_SESSIONS_SQL, ["person_id", "session_start"]),
    ("daily_active_people", P.daily_active_people, P.DAILY_ACTIVE_PEOPLE_SQL, ["day"]),
    ("weekly_retention_cohorts", P.weekly_retention_cohorts, P.WEEKLY_RETENTION_COHORTS_SQL, ["cohort_week", "week_offset"]),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, folder, name, job, sql, key):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), duck(root), sql, key)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_daily_people_within_bounds(spark, request, folder):
    root = request.getfixturevalue(folder)
    exact = {r.day: r.people for r in P.daily_active_people(spark, root).collect()}
    approx = {r.day: r.people for r in P.daily_active_people_approx(spark, root).collect()}
    assert approx.keys() == exact.keys()
    close = sum(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    assert close >= 0.95 * len(exact)
    assert min(approx.values()) >= 1


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_bmi_quantile_ranks_within_one_percent(spark, request, folder):
    root = request.getfixturevalue(folder)

    con = duck(root)
    got = P.bmi_quantiles_approx(spark, root).collect()
    sql = f"""WITH {q.EVENTS_CTE}, {q.VERDICTS_CTE}
              SELECT gender, {q.bmi()} AS bmi FROM verdicts WHERE accepted"""
    values = {}
    for g, b in con.execute(sql).fetchall():
        values.setdefault(g, []).append(b)
    assert {r.gender for r in got} == set(values)
    for r in got:
        xs = sorted(values[r.gender])
        n = len(xs)
        assert r.n == n and r.value in xs
        lo = sum(x < r.value for x in xs)
        hi = sum(x <= r.value for x in xs)
        target = r.p * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_sessions_split_on_gaps_over_thirty_minutes(spark):
    from cohortlab.operators.tips import click_sessions

    rows = [
        (1, "2025-01-01 10:00:00", 7),
        (2, "2025-01-01 10:30:00", 7),  # exactly 30 minutes: same session
        (3, "2025-01-01 11:00:00.000001", 7),  # just over: new session
        (4, "2025-01-01 11:00:00.000001", 7),
        (4, "2025-01-01 11:00:00.000001", 7),  # re-sent copy
        (5, "2025-01-02 00:10:00", 8),
    ]
    df = spark.createDataFrame(rows, "event_id long, ts string, person_id long").withColumn("ts", F.to_timestamp("ts"))
    got = sorted((r.person_id, r.clicks) for r in click_sessions(df).collect())
    assert got == [(7, 2), (7, 2), (8, 1)]
