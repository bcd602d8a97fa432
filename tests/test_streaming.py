import os

import pytest
from pyspark.sql import functions as F

from cohortlab.plans import profiles
from cohortlab.plans import streams as P
from cohortlab.streaming import sinks
from cohortlab.streaming import jobs as S
from tests.compare import assert_same, duck

CASES = [
    ("stream_goal_overview", P.stream_goal_overview, P.STREAM_GOAL_OVERVIEW_SQL, ["person_id"]),
    ("stream_progress", P.stream_progress, P.STREAM_PROGRESS_SQL, ["person_id", "track"]),
    ("stream_intake_quarantine", P.stream_intake_quarantine, P.STREAM_INTAKE_QUARANTINE_SQL, ["event_id"]),
    ("stream_tip_cursor", P.stream_tip_cursor, P.STREAM_TIP_CURSOR_SQL, ["person_id"]),
    ("stream_hourly_submissions", P.stream_hourly_submissions, P.STREAM_HOURLY_SUBMISSIONS_SQL, ["window_start"]),
    ("stream_checkin_dedup", P.stream_checkin_dedup, P.STREAM_CHECKIN_DEDUP_SQL, ["event_id"]),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_final_state_matches_reference_sql(spark, request, folder, name, job, sql, key):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), duck(root), sql, key)


def _split_into_files(spark, root, table, out, parts, order):
    """Write a stored table as several files, in the given row order, to feed a stream piecewise."""
    df = spark.read.parquet(os.path.join(root, f"{table}.parquet"))
    ordered = df.withColumn("_part", F.ntile(parts).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(*order)))
    paths = []
    for i in range(1, parts + 1):
        p = os.path.join(out, f"part{i:03d}")
        ordered.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _feed(paths, folder, upto):
    import glob
    import shutil

    os.makedirs(folder, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for f in glob.glob(os.path.join(p, "*.parquet")):
            target = os.path.join(folder, f"f{i:03d}.parquet")
            if not os.path.exists(target):
                shutil.copy(f, target)


def test_restart_and_out_of_order_files(spark, odd, scratch):
    """Feed check-ins newest-first in pieces, stop, restart from the checkpoint, compare with batch."""
    from cohortlab.plans.activity import progress_summary

    paths = _split_into_files(spark, odd, "checkins", os.path.join(scratch, "parts"), 4, [F.desc("ts")])
    src = os.path.join(scratch, "in", "checkins.parquet")
    sink, cp = os.path.join(scratch, "sink"), os.path.join(scratch, "cp")
    dsink, dcp = os.path.join(scratch, "dsink"), os.path.join(scratch, "dcp")
    for upto in (2, 4, 4):  # the last run replays nothing new
        _feed(paths, src, upto)
        stream = S.read_stream(spark, os.path.join(scratch, "in"), "checkins", max_files_per_trigger=1)
        S.start_progress(stream, sink, cp).awaitTermination()
        stream = S.read_stream(spark, os.path.join(scratch, "in"), "checkins", max_files_per_trigger=1)
        S.start_checkin_dedup(stream, dsink, dcp).awaitTermination()
    got = sorted(map(tuple, S.read_progress(spark, sink).collect()))
    want = sorted(map(tuple, progress_summary(spark, odd).collect()))
    assert got == want
    feed = S.read_checkin_feed(spark, dsink)
    assert feed.count() == feed.select("event_id").distinct().count()
    assert feed.count() == spark.read.parquet(os.path.join(odd, "checkins.parquet")).select("event_id").distinct().count()


def test_quarantine_restart_has_no_duplicates_or_gaps(spark, odd, scratch):
    from cohortlab.plans.profiles import submission_intake_strict

    paths = _split_into_files(spark, odd, "submissions", os.path.join(scratch, "parts"), 3, ["received_at", "event_id"])
    root = os.path.join(scratch, "in")
    acc, quar, cp = (os.path.join(scratch, x) for x in ("acc", "quar", "cp"))
    log, res, hcp = (os.path.join(scratch, x) for x in ("log", "res", "hcp"))
    for upto in (1, 3):
        _feed(paths, os.path.join(root, "submissions.parquet"), upto)
        S.start_intake_quarantine(S.read_stream(spark, root, "submissions", 1), acc, quar, cp).awaitTermination()
        S.start_hourly_submissions(S.read_stream(spark, root, "submissions", 1), log, res, hcp).awaitTermination()
    got = S.read_intake_verdicts(spark, acc, quar)
    assert got.count() == got.select("event_id").distinct().count()
    want = submission_intake_strict(spark, odd)
    assert sorted(r.event_id for r in got.collect()) == sorted(r.event_id for r in want.collect())
    assert_same(S.read_hourly(spark, res), duck(odd), P.STREAM_HOURLY_SUBMISSIONS_SQL, ["window_start"])


def test_stream_risk_matches_batch_scores(spark, sf001):
    from cohortlab.plans.risk import level_model_score

    got = {r.person_id: (r.predicted_level, r.risk_score) for r in P.stream_risk_scoring(spark, sf001).collect()}
    want = {r.person_id: (r.predicted_level, r.risk_score) for r in level_model_score(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for k, (lv, rs) in want.items():
        assert got[k][0] == lv and got[k][1] == pytest.approx(rs, abs=1e-12)


def test_late_copies_change_nothing(spark, odd, scratch):
    """Every event arrives again in a later run, after a restart, as copies do that were held up for long."""
    checkins = spark.read.parquet(os.path.join(odd, "checkins.parquet"))
    clicks = spark.read.parquet(os.path.join(odd, "tip_clicks.parquet"))
    feed, cursor, cp1, cp2 = (os.path.join(scratch, x) for x in ("feed", "cursor", "cp1", "cp2"))
    for run in range(2):
        for table, rows in (("checkins", checkins), ("tip_clicks", clicks)):
            rows.coalesce(1).write.mode("append").parquet(os.path.join(scratch, "in", f"{table}.parquet"))
        S.start_checkin_dedup(S.read_stream(spark, os.path.join(scratch, "in"), "checkins"), feed, cp1).awaitTermination()
        S.start_tip_cursor(S.read_stream(spark, os.path.join(scratch, "in"), "tip_clicks"), cursor, cp2).awaitTermination()
        assert S.read_checkin_feed(spark, feed).count() == checkins.select("event_id").distinct().count()
        assert_same(S.read_tip_cursor(spark, cursor), duck(odd), P.STREAM_TIP_CURSOR_SQL, ["person_id"])


@pytest.mark.parametrize("rows", ["none", "accepted"])
def test_streams_without_rejected_rows(spark, odd, scratch, rows):
    root = os.path.join(scratch, rows)
    good = profiles.submission_intake_strict(spark, odd).filter("accepted").orderBy("event_id").limit(20 if rows == "accepted" else 0)
    few = profiles.submissions(spark, odd).join(good.select("event_id"), "event_id", "left_semi")
    few.write.parquet(os.path.join(root, "submissions.parquet"))
    accepted, rejected, log, hours = (os.path.join(root, name) for name in ("accepted", "rejected", "log", "hours"))
    S.start_intake_quarantine(S.read_stream(spark, root, "submissions"), accepted, rejected, os.path.join(root, "c1")).awaitTermination()
    S.start_hourly_submissions(S.read_stream(spark, root, "submissions"), log, hours, os.path.join(root, "c2")).awaitTermination()
    events = few.select("event_id").distinct().count()
    assert S.read_intake_verdicts(spark, accepted, rejected).filter("accepted").count() == events
    assert (S.read_hourly(spark, hours).agg(F.sum("submissions")).first()[0] or 0) == events


def test_snapshots_hold_the_newest_row_of_each_key(spark, scratch):
    path, schema = os.path.join(scratch, "log"), "id long, value long"
    for batch in (0, 1, 2, 3, 3, 4):  # batch 3 is replayed
        sinks.write_keyed(spark.createDataFrame([(batch % 2, batch), (7, 10 * batch)], schema), path, batch, ["id"], every=2)
        current = {row.id: row.value for row in sinks.latest_per_key(spark, path, ["id"], schema).collect()}
        assert current == {7: 10 * batch, batch % 2: batch} | ({1 - batch % 2: batch - 1} if batch else {})
    plan = sinks.latest_per_key(spark, path, ["id"], schema)._jdf.queryExecution().toString()
    assert "upto=3" in plan and "> 3)" in plan[plan.index("PartitionFilters") :]
