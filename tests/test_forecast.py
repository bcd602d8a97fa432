import pytest
from pyspark.sql import functions as F

from cohortlab.plans import forecast as P
from tests.compare import assert_same, duck

CASES = [
    ("weight_projection", P.weight_projection, P.WEIGHT_PROJECTION_SQL, ["person_id", "scenario", "day"]),
    ("scenario_comparison", P.scenario_comparison, P.SCENARIO_COMPARISON_SQL, ["person_id", "scenario"]),
    ("scenario_success_rates", P.scenario_success_rates, P.SCENARIO_SUCCESS_RATES_SQL, ["scenario", "goal"]),
    ("projected_band_day30", P.projected_band_day30, P.PROJECTED_BAND_DAY30_SQL, None),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, folder, name, job, sql, key):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), duck(root), sql, key)


def test_baseline_is_flat_and_full_horizon(spark, odd):
    proj = P.weight_projection(spark, odd)
    per = proj.groupBy("person_id").agg(F.count(F.lit(1)).alias("n"))
    assert per.filter("n != 155").count() == 0
    base = proj.filter("scenario = 'baseline'").groupBy("person_id").agg(
        (F.max("weight") - F.min("weight")).alias("spread"))
    assert base.filter("spread != 0").count() == 0
