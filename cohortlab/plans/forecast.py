"""Jobs forecasting weight for every current profile under the lifestyle scenarios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.operators import forecast as ops
from cohortlab.plans import sqltext as q
from cohortlab.operators.intake import accepted_submissions
from cohortlab.plans.profiles import current, submissions


def weight_projection(spark: SparkSession, root: str) -> DataFrame:
    """Weight and BMI for days 0-30 under each scenario, per person."""
    return ops.weight_projection(current(spark, root))


def scenario_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Per person and scenario: final weight, gap to baseline, reach day, rank."""
    return ops.scenario_outcomes(current(spark, root)).select(
        "person_id", "scenario", "final_weight", "vs_baseline", "reach_day", "rank"
    )


def scenario_success_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share reaching the desired weight within 30 days, per scenario and goal."""
    return ops.scenario_success_rates(ops.scenario_outcomes(current(spark, root)))


def projected_band_day30(spark: SparkSession, root: str) -> DataFrame:
    """Adults per scenario, band today and band on day 30."""
    return ops.projected_bands(current(spark, root))


def scenario_fit_by_goal(spark: SparkSession, root: str) -> DataFrame:
    """Which scenario most often ranks first for people with each stated goal."""
    return ops.scenario_fit(ops.scenario_outcomes(current(spark, root)))


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Error of past 30-day forecasts against the weights that people later reported."""
    return ops.backtest(accepted_submissions(submissions(spark, root)))


_SCENARIOS_VALUES = ", ".join(
    f"('{n}', {float(a)}::DOUBLE, {float(b)}::DOUBLE, {float(c)}::DOUBLE, {float(d)}::DOUBLE)" for n, a, b, c, d in ops.SCENARIOS
)

PROJECTION_CTES = f"""{q.CURRENT_CTES},
sc(scenario, intake, exercise, sleep, kcal_sleep) AS (VALUES {_SCENARIOS_VALUES}),
base AS (SELECT person_id, weight AS w0, height, desired_weight, goal, age,
         1.2::DOUBLE + 0.1::DOUBLE * faf AS p FROM current_profiles),
proj AS (
  WITH RECURSIVE r(person_id, scenario, day, weight, w0, p, net, height) AS (
    SELECT person_id, scenario, 0, w0, w0, p, intake - exercise + sleep * kcal_sleep, height FROM base, sc
    UNION ALL
    SELECT person_id, scenario, day + 1, weight + (net - 10.0::DOUBLE * p * (weight - w0)) / 7700.0::DOUBLE,
           w0, p, net, height FROM r WHERE day < 30)
  SELECT * FROM r)"""

WEIGHT_PROJECTION_SQL = f"""
WITH {PROJECTION_CTES}
SELECT person_id, scenario, CAST(day AS INTEGER) AS day, weight, {q.bmi('weight')} AS bmi FROM proj
"""

COMPARISON_CTES = f"""{PROJECTION_CTES},
fin AS (SELECT p.person_id, p.scenario, p.weight AS final_weight, b.desired_weight, b.w0, b.goal FROM proj p
        JOIN base b USING (person_id) WHERE p.day = 30),
reach AS (SELECT p.person_id, p.scenario, min(p.day) AS reach_day FROM proj p JOIN base b USING (person_id)
          WHERE (b.desired_weight <= b.w0 AND p.weight <= b.desired_weight)
             OR (b.desired_weight > b.w0 AND p.weight >= b.desired_weight) GROUP BY ALL),
cmp AS (SELECT f.person_id, f.scenario, f.final_weight, f.goal,
        f.final_weight - max(CASE WHEN f.scenario = 'baseline' THEN f.final_weight END)
            OVER (PARTITION BY f.person_id) AS vs_baseline,
        CAST(r.reach_day AS INTEGER) AS reach_day,
        CAST(row_number() OVER (PARTITION BY f.person_id ORDER BY abs(f.final_weight - f.desired_weight), f.scenario)
             AS INTEGER) AS rank
        FROM fin f LEFT JOIN reach r USING (person_id, scenario))"""

SCENARIO_COMPARISON_SQL = f"""
WITH {COMPARISON_CTES}
SELECT person_id, scenario, final_weight, vs_baseline, reach_day, rank FROM cmp
"""

SCENARIO_SUCCESS_RATES_SQL = f"""
WITH {COMPARISON_CTES}
SELECT scenario, goal, count(*) AS people, count(reach_day) AS reached, count(reach_day) / count(*) AS share,
       CAST(quantile_disc(reach_day, 0.5) AS INTEGER) AS median_reach_day
FROM cmp GROUP BY ALL
"""

PROJECTED_BAND_DAY30_SQL = f"""
WITH {PROJECTION_CTES},
e AS (SELECT p.scenario, p.person_id,
        max(CASE WHEN p.day = 0 THEN {q.bmi('p.weight', 'p.height')} END) AS b0,
        max(CASE WHEN p.day = 30 THEN {q.bmi('p.weight', 'p.height')} END) AS b30
      FROM proj p JOIN base b USING (person_id) WHERE b.age >= 18 GROUP BY ALL)
SELECT scenario, {q.band('b0', None)} AS band_now, {q.band('b30', None)} AS band_day30, count(*) AS people
FROM e GROUP BY ALL
"""

SCENARIO_FIT_BY_GOAL_SQL = f"""
WITH {COMPARISON_CTES},
f AS (SELECT goal, scenario, count(*) AS people, count(*) FILTER (WHERE rank = 1) AS ranked_first FROM cmp GROUP BY ALL)
SELECT goal, scenario, people, ranked_first, ranked_first / people AS share,
       row_number() OVER (PARTITION BY goal ORDER BY ranked_first DESC, scenario) = 1 AS suggested FROM f
"""

FORECAST_BACKTEST_SQL = f"""
WITH RECURSIVE {q.EVENTS_CTE}, {q.VERDICTS_CTE}, {q.ACCEPTED_CTE},
sc(scenario, intake, exercise, sleep, kcal_sleep) AS (VALUES {_SCENARIOS_VALUES}),
pairs AS (SELECT event_id, goal, weight, faf, ts, max(struct_pack(ts, event_id, weight)) OVER (
            PARTITION BY person_id ORDER BY epoch_us(ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 2592000000000 FOLLOWING) AS o
          FROM accepted),
starts AS (SELECT *, o.weight AS reported, (epoch_us(o.ts) - epoch_us(ts)) // 86400000000 AS d FROM pairs),
r(event_id, scenario, day, w, w0, p, net, d) AS (
  SELECT event_id, scenario, 0, weight, weight, 1.2::DOUBLE + 0.1::DOUBLE * faf, intake - exercise + sleep * kcal_sleep, d
  FROM starts, sc WHERE d > 0
  UNION ALL
  SELECT event_id, scenario, day + 1, w + (net - 10.0::DOUBLE * p * (w - w0)) / 7700.0::DOUBLE, w0, p, net, d FROM r WHERE day < d),
e AS (SELECT r.scenario, s.goal, r.w - s.reported AS error,
      row_number() OVER (PARTITION BY event_id ORDER BY abs(r.w - s.reported), r.scenario) = 1 AS nearest
      FROM r JOIN starts s USING (event_id) WHERE r.day = r.d)
SELECT scenario, goal, count(*) AS n, avg(error) AS mean_error, avg(abs(error)) AS mean_abs_error,
       quantile_disc(abs(error), 0.5) AS median_abs_error, count(*) FILTER (WHERE nearest) AS closest FROM e GROUP BY ALL
"""
