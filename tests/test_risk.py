import pytest
from pyspark.sql import functions as F
from cohortlab.plans import cohorts, profiles
from cohortlab.plans import risk as P
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize(
    "job,sql,key",
    [
        (P.habit_recommendations, P.HABIT_RECOMMENDATIONS_SQL, ["person_id", "rank"]),
        (P.person_profile_360, P.PERSON_PROFILE_360_SQL, ["person_id"]),
    ],
    ids=["habit_recommendations", "person_profile_360"],
)
def test_matches_reference_sql(spark, request, folder, job, sql, key):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), duck(root), sql, key)


def test_scores_beat_majority_on_labelled_current_profiles(spark, sf001):
    from cohortlab.operators.cohorts import current_labels
    from cohortlab.sources.tables import read_table

    labels = current_labels(read_table(spark, sf001, "outcomes"))
    j = P.level_model_score(spark, sf001).join(labels, "person_id")
    n = j.count()
    if n < 20:
        pytest.skip("too few labelled current profiles")
    acc = j.filter(F.col("predicted_level") == F.col("obesity_level")).count() / n
    majority = j.groupBy("obesity_level").count().agg(F.max("count")).first()[0] / n
    assert acc > majority


def test_risk_assessment_exact_columns(spark, sf001):
    ra = P.risk_assessment(spark, sf001)
    bands = profiles.bmi_band_assignment(spark, sf001)
    recs = P.habit_recommendations(spark, sf001).groupBy("person_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "advice"))), lambda s: s["advice"]).alias("adv")
    )
    j = ra.join(bands.select("person_id", F.col("bmi").alias("b2"), F.col("band").alias("band2")), "person_id").join(
        recs, "person_id", "left"
    )
    assert j.count() == ra.count() == bands.count()
    bad = j.filter(
        ~F.col("bmi").eqNullSafe(F.col("b2"))
        | ~F.col("band").eqNullSafe(F.col("band2"))
        | ~F.col("advice").eqNullSafe(F.coalesce("adv", F.array().cast("array<string>")))
    )
    assert bad.count() == 0


def test_feature_importance_and_segments(spark, sf001):
    fi = P.level_feature_importance(spark, sf001).collect()
    assert len(fi) == 17 and abs(sum(r.importance for r in fi) - 1.0) < 1e-6
    seg = P.lifestyle_segments(spark, sf001).collect()
    assert 1 <= len(seg) <= 5
    from cohortlab.operators.intake import single_row_people

    assert sum(r.people for r in seg) == single_row_people(cohorts.cleaned_attributes(spark, sf001)).count()


def test_person_360_lists_people_seen_only_in_raw_rows(spark):
    from cohortlab.operators import people

    # Rows made up for the test: person 5 has only an unlabelled outcome, person 6 only an unrated survey.
    empty = spark.createDataFrame([], "person_id long")
    outcomes = spark.createDataFrame([(5, None)], "person_id long, obesity_level int")
    wellness = spark.createDataFrame([(6, None)], "person_id long, stress int")
    got = people.person_360(
        spark.createDataFrame([], "person_id long, bmi double"),
        spark.createDataFrame([], "person_id long, obesity_level int"),
        spark.createDataFrame([], "person_id long, diet string"),
        spark.createDataFrame([], "person_id long, latest_stress int"),
        spark.createDataFrame([], "person_id long, track string, days_done long"),
        empty, outcomes, wellness,
    )
    assert sorted(r.person_id for r in got.collect()) == [5, 6]


def test_habit_changes_are_ranked_by_what_they_save(spark, odd):
    rows = P.habit_change_effect(spark, odd).collect()
    before = {r.person_id: r.risk_score for r in P.level_model_score(spark, odd).collect()}
    assert rows and {r.rule_id for r in rows} <= {2, 3, 4, 5, 6}
    people = {}
    for r in rows:
        assert r.risk_before == before[r.person_id] and 0 <= r.risk_after <= 1
        assert r.reduction == r.risk_before - r.risk_after
        people.setdefault(r.person_id, []).append((r["rank"], -r.reduction, r.rule_id))
    for changes in people.values():
        changes.sort()
        assert [c[0] for c in changes] == list(range(1, len(changes) + 1))
        assert [c[1:] for c in changes] == sorted(c[1:] for c in changes)
