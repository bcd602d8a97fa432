import numpy as np
import pytest

from cohortlab.plans import wellness as P
from tests.compare import assert_same, duck

CASES = [
    ("latest_wellness_response", P.latest_wellness_response, P.LATEST_WELLNESS_RESPONSE_SQL, ["person_id"]),
    ("stress_grid", P.stress_grid, P.STRESS_GRID_SQL, None),
    ("stress_drivers", P.stress_drivers, P.STRESS_DRIVERS_SQL, ["factor"]),
    ("stress_tier_distribution", P.stress_tier_distribution, P.STRESS_TIER_DISTRIBUTION_SQL, ["tier"]),
    ("stress_trend_per_person", P.stress_trend_per_person, P.STRESS_TREND_PER_PERSON_SQL, ["person_id"]),
    ("wellness_program", P.wellness_program, P.WELLNESS_PROGRAM_SQL, ["person_id", "track", "plan_day"]),
    ("plan_day_blocks", P.plan_day_blocks, P.PLAN_DAY_BLOCKS_SQL, ["plan_id", "seq"]),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, folder, name, job, sql, key):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), duck(root), sql, key)


def test_day_blocks_edge_cases(spark):
    from cohortlab.operators.wellness import day_blocks

    # Plan texts made up for the test.
    rows = [
        (1, 10, "Intro\r\nDay 1: Walk\r\nmore\r\n**Day 2:** not a marker\r\nDay 3:\tRest"),
        (2, 11, None),
        (3, 12, "no marker here"),
        (4, 13, "Day 2: a\nDay 2: b"),
    ]
    df = spark.createDataFrame(rows, "plan_id long, person_id long, plan_text string")
    got = sorted((r.plan_id, r.seq, r.plan_day, r.body) for r in day_blocks(df).collect())
    assert got == [
        (1, 1, 1, "Walk\nmore\n**Day 2:** not a marker"),
        (1, 2, 3, "Rest"),
        (4, 1, 2, "a"),
        (4, 2, 2, "b"),
    ]


def test_linear_model_matches_least_squares(spark, sf001):
    from cohortlab.operators.wellness import FACTORS, factor_ok
    from cohortlab.sources.tables import read_table
    from pyspark.sql import functions as F

    w = read_table(spark, sf001, "wellness")
    ok = F.col("stress").isNotNull()
    for f in FACTORS:
        ok = ok & factor_ok(f)
    pdf = w.filter(ok).select(*FACTORS, "stress").toPandas().astype(float)
    x = np.column_stack([np.ones(len(pdf))] + [pdf[f] for f in FACTORS])
    beta, *_ = np.linalg.lstsq(x, pdf["stress"].to_numpy(), rcond=None)
    resid = pdf["stress"].to_numpy() - x @ beta
    r2 = 1 - (resid @ resid) / ((pdf["stress"] - pdf["stress"].mean()) ** 2).sum()
    got = {r.term: r for r in P.stress_linear_model(spark, sf001).collect()}
    for term, b in zip(["intercept", *FACTORS], beta):
        assert got[term].coefficient == pytest.approx(b, rel=1e-6, abs=1e-8)
        assert got[term].n == len(pdf)
        assert got[term].r2 == pytest.approx(r2, rel=1e-6)
