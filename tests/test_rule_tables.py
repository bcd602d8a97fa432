"""Rule tables: previews of edits, refused edits, and published versions that the jobs follow."""

import pytest

from cohortlab.plans import profiles, risk, wellness
from cohortlab.sources.rule_tables import DEFAULT_RULES, checked_rules, current_rules, publish_rules, rule_table
from tests.compare import assert_same, duck


@pytest.fixture()
def rules_folder(spark, scratch):
    spark.conf.set("cohortlab.rules.dir", scratch)
    yield scratch
    spark.conf.unset("cohortlab.rules.dir")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_preview_matches_reference_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(risk.rule_change_preview(spark, root), duck(root), risk.RULE_CHANGE_PREVIEW_SQL, ["person_id", "kind"])


def test_unchanged_rules_change_nobody(spark, odd):
    assert risk.rule_change_preview(spark, odd, DEFAULT_RULES).count() == 0


@pytest.mark.parametrize(
    "rows,fault",
    [
        ([("low", None, 40.0), ("high", 50.0, None)], "gap between .*low.*high"),
        ([("low", None, 60.0), ("high", 50.0, None)], "overlap between .*low.*high"),
        ([("low", None, None), ("high", 50.0, None)], "overlap"),
        ([("low", 0.0, 50.0), ("high", 50.0, None)], "gap below"),
        ([("low", None, 50.0), ("none", 50.0, 50.0), ("high", 50.0, None)], "holds no number"),
        ([], "1 to"),
    ],
)
def test_faulty_ranges_are_refused(rows, fault):
    with pytest.raises(ValueError, match=fault):
        checked_rules("tier", rows)


def test_jobs_follow_published_rules(spark, odd, rules_folder):
    preview = {(r.person_id, r.kind): (r.before, r.after) for r in risk.rule_change_preview(spark, odd).collect()}

    def told():
        bands = {(r.person_id, "band"): r.band for r in profiles.bmi_band_assignment(spark, odd).collect()}
        tiers = {(r.person_id, "tier"): r.tier for r in wellness.latest_wellness_response(spark, odd).collect()}
        advice = {}
        for r in risk.habit_recommendations(spark, odd).orderBy("person_id", "rank").collect():
            advice.setdefault((r.person_id, "advice"), []).append(r.advice)
        return bands | tiers | {key: ",".join(texts) for key, texts in advice.items()}

    before = told()
    edits = {
        "band": "CASE WHEN {0} = 25 THEN 23 ELSE {0} END",
        "tier": "CASE WHEN {0} = 65 THEN 60 ELSE {0} END",
        "advice": "CASE WHEN rule_id = 2 AND {0} = 2 THEN 3 ELSE {0} END",
    }
    for kind, edit in edits.items():
        table = rule_table(spark, kind)
        edited = table.selectExpr(*[f"CAST({edit.format(c)} AS DOUBLE) AS {c}" if c in ("lo", "hi") else c for c in table.columns])
        assert publish_rules(spark, kind, edited) == 1
    after = told()
    changed = {key: (before.get(key), after.get(key)) for key in before | after if before.get(key) != after.get(key)}
    assert changed == preview and preview
    assert publish_rules(spark, "tier", spark.createDataFrame([("all", None, None)], "label string, lo double, hi double")) == 2
    assert current_rules(spark, "tier") == (("all", None, None),)
