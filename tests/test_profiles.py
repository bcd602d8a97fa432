import pytest
from pyspark.sql import functions as F

from cohortlab.plans import profiles as P
from tests.compare import assert_same, duck

CASES = [
    ("submission_intake_strict", P.submission_intake_strict, P.SUBMISSION_INTAKE_STRICT_SQL, ["event_id"]),
    ("submission_intake_repair", P.submission_intake_repair, P.SUBMISSION_INTAKE_REPAIR_SQL, ["event_id"]),
    ("complete_profiles", P.complete_profiles, P.COMPLETE_PROFILES_SQL, ["event_id"]),
    ("profile_defaults_fill", P.profile_defaults_fill, P.PROFILE_DEFAULTS_FILL_SQL, ["event_id"]),
    ("rejection_reasons_daily", P.rejection_reasons_daily, P.REJECTION_REASONS_DAILY_SQL, ["day", "field"]),
    ("person_submission_activity", P.person_submission_activity, P.PERSON_SUBMISSION_ACTIVITY_SQL, ["person_id"]),
    ("replay_and_late_report", P.replay_and_late_report, P.REPLAY_AND_LATE_REPORT_SQL, ["day"]),
    ("current_profiles", P.current_profiles, P.CURRENT_PROFILES_SQL, ["person_id"]),
    ("body_metrics", P.body_metrics, P.BODY_METRICS_SQL, ["person_id"]),
    ("goal_overview_report", P.goal_overview_report, P.GOAL_OVERVIEW_REPORT_SQL, ["person_id"]),
    ("bmi_band_assignment", P.bmi_band_assignment, P.BMI_BAND_ASSIGNMENT_SQL, ["person_id"]),
    ("contradictory_goals", P.contradictory_goals, P.CONTRADICTORY_GOALS_SQL, ["person_id"]),
    ("weight_change_since_first", P.weight_change_since_first, P.WEIGHT_CHANGE_SINCE_FIRST_SQL, ["person_id"]),
    ("bmi_band_transitions", P.bmi_band_transitions, P.BMI_BAND_TRANSITIONS_SQL, None),
    ("monthly_bmi_trend", P.monthly_bmi_trend, P.MONTHLY_BMI_TREND_SQL, ["month", "gender"]),
    ("goal_mix_monthly", P.goal_mix_monthly, P.GOAL_MIX_MONTHLY_SQL, ["month", "goal"]),
    ("profile_history_scd2", P.profile_history_scd2, P.PROFILE_HISTORY_SCD2_SQL, ["person_id", "valid_from", "event_id"]),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, folder, name, job, sql, key):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), duck(root), sql, key)


def test_zero_as_missing_variant(spark, odd):
    df = P.profile_defaults_fill(spark, odd, zero_as_missing=True)
    assert_same(df, duck(odd), P.PROFILE_DEFAULTS_FILL_ZERO_AS_MISSING_SQL, ["event_id"])


def test_accepted_plus_rejected_is_every_event(spark, odd):
    v = P.submission_intake_strict(spark, odd)
    total = P.submissions(spark, odd).select("event_id").distinct().count()
    assert v.count() == total
    assert v.filter(F.col("accepted") != (F.size("violations") == 0)).count() == 0


def test_repair_is_idempotent(spark, odd):
    from cohortlab.operators.intake import repair_fields
    from cohortlab.schema import FORM_COLUMNS

    once = repair_fields(P.submissions(spark, odd)).select("event_id", *FORM_COLUMNS)
    twice = repair_fields(once)
    assert once.exceptAll(twice).count() == 0


def test_overview_examples(spark):
    from cohortlab.operators.profiles import goal_overview

    rows = [
        (1, "Male", 30, 170.0, 70.0, "Lose Weight", 65.0),
        (2, "Female", 40, 200.0, 89.0, "Gain Muscle", 97.8),
        (3, None, 40, 170.0, 70.0, "Maintain Weight", 70.0),
    ]
    df = spark.createDataFrame(rows, "person_id long, gender string, age int, height double, weight double, goal string, desired_weight double")
    got = {r.person_id: r for r in goal_overview(df).collect()}
    assert (got[1].bmi_label, got[1].change_label, got[1].projected_label) == ("24.2", "-5.0 kg", "22.5")
    assert (got[2].bmi_label, got[2].change_label, got[2].projected_label) == ("22.2", "8.8 kg", "24.4")
    assert got[1].headline == "Male, 30 yrs | Goal: Lose Weight"
    assert got[3].headline is None and got[3].change_label == "-0.0 kg"


def test_history_intervals_do_not_overlap(spark, sf001):
    h = P.profile_history_scd2(spark, sf001)
    per = h.groupBy("person_id").agg(F.count_if("is_current").alias("c"))
    assert per.filter("c != 1").count() == 0
    assert h.filter(F.col("valid_to").isNotNull() & (F.col("valid_to") < F.col("valid_from"))).count() == 0


def test_conform_records_failed_casts_and_missing_columns(spark):
    from cohortlab.operators.intake import conform_profiles

    # Raw rows made up for the test: text numbers, a fractional count, a missing column.
    raw = spark.createDataFrame(
        [(1, "Male", "31", "172.5", "2.7"), (2, "Female", "x", "abc", "3")],
        "event_id long, gender string, age string, height string, fcvc string",
    )
    got = {r.event_id: r for r in conform_profiles(raw, ["event_id"]).collect()}
    assert got[1].age == 31 and got[1].height == 172.5 and got[1].fcvc is None and got[1].goal is None
    assert got[1].cast_failures == ["fcvc"]
    assert got[2].cast_failures == ["age", "height"] and got[2].fcvc == 3


def test_history_orders_busy_accounts_alike(spark):
    from pyspark.sql import functions as F

    from cohortlab.operators.profiles import profile_history
    from cohortlab.schema import FIELD_BY_NAME, FORM_COLUMNS, TABLE_SCHEMAS

    # Submissions made up for the test: weights that often stay the same, and every ninth row sent again.
    rows = spark.range(400).withColumns({c: F.lit(FIELD_BY_NAME[c].default) for c in FORM_COLUMNS})
    rows = rows.withColumns({
        "event_id": F.col("id"), "person_id": F.col("id") % 3, "weight": 60.0 + F.floor(F.col("id") / 7) % 4,
        "ts": F.timestamp_seconds(F.lit(1735689600) + F.col("id") * 700), "received_at": F.timestamp_seconds(F.lit(1735689600) + F.col("id") * 700),
    })
    rows = rows.union(rows.where("id % 9 = 0")).select(*[F.col(f.name).cast(f.dataType) for f in TABLE_SCHEMAS["submissions"]])
    plain, bucketed = (sorted(map(tuple, profile_history(rows, busy).collect()), key=str) for busy in (1000, 2))
    assert plain == bucketed and 100 < len(plain) < 400
    assert sum(row[4] for row in plain) == 3
