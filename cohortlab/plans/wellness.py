"""Jobs over stress surveys and generated wellness plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.operators import wellness as ops
from cohortlab.sources.rule_tables import current_rules
from cohortlab.sources.tables import read_table


def _wellness(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "wellness")


def latest(spark: SparkSession, root: str) -> DataFrame:
    return ops.latest_responses(_wellness(spark, root), current_rules(spark, "tier"))


def latest_wellness_response(spark: SparkSession, root: str) -> DataFrame:
    """Each person's latest rated survey answers and stress tier."""
    return latest(spark, root)


def stress_grid(spark: SparkSession, root: str) -> DataFrame:
    """Responses and mean stress per workload x support x relaxation cell."""
    return ops.stress_grid(_wellness(spark, root))


def stress_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Correlation and regression slope of stress on each factor."""
    return ops.stress_drivers(_wellness(spark, root))


def stress_tier_distribution(spark: SparkSession, root: str) -> DataFrame:
    """People per stress tier by latest survey, with the tier's factor means."""
    return ops.tier_distribution(latest(spark, root))


def stress_trend_per_person(spark: SparkSession, root: str) -> DataFrame:
    """Change in stress between each person's first and latest rated survey."""
    return ops.stress_trend(_wellness(spark, root))


def wellness_program(spark: SparkSession, root: str) -> DataFrame:
    """A seven-day stress and habit program per person, chosen by stress tier."""
    return ops.wellness_program(latest(spark, root))


def write_wellness_program(spark: SparkSession, root: str, out_path: str) -> None:
    wellness_program(spark, root).write.mode("overwrite").parquet(out_path)


def stress_linear_model(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares fit of stress on workload, support and relaxation time."""
    return ops.stress_linear_model(_wellness(spark, root))


def plan_day_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Each person's current generated plan split into day blocks."""
    return ops.day_blocks(ops.current_plans(read_table(spark, root, "plan_texts")))


def _ok(f: str) -> str:
    lo, hi = ops.FACTORS[f]
    return f"({f} IS NOT NULL AND {f} BETWEEN {lo} AND {hi})"


_TIER = "CASE WHEN stress < 40 THEN 'low' WHEN stress < 65 THEN 'medium' ELSE 'high' END"

LATEST_CTE = f"""latest AS (
  SELECT person_id, arg_max(struct_pack(response_id, ts, workload, social_support, relaxation_min, stress),
                            (ts, response_id)) FILTER (WHERE stress IS NOT NULL) AS r,
         count(*) AS responses
  FROM wellness GROUP BY person_id),
lr AS (SELECT person_id, r.response_id AS response_id, r.ts AS ts, r.workload AS workload,
       r.social_support AS social_support, r.relaxation_min AS relaxation_min, r.stress AS stress, responses
       FROM latest WHERE r IS NOT NULL)"""

LATEST_WELLNESS_RESPONSE_SQL = f"""
WITH {LATEST_CTE}
SELECT person_id, response_id, ts, workload, social_support, relaxation_min, stress AS latest_stress,
       {_TIER} AS tier, responses FROM lr
"""

STRESS_GRID_SQL = f"""
SELECT CAST(2 * floor(workload / 2) AS INTEGER) AS workload_bin, CAST(2 * floor(social_support / 2) AS INTEGER) AS support_bin,
       CAST(30 * floor(relaxation_min / 30) AS INTEGER) AS relax_bin, count(*) AS n, avg(stress) AS mean_stress
FROM wellness WHERE {_ok('workload')} AND {_ok('social_support')} AND {_ok('relaxation_min')} AND stress IS NOT NULL
GROUP BY ALL
"""

STRESS_DRIVERS_SQL = " UNION ALL ".join(
    f"""SELECT '{f}' AS factor, count(*) AS n,
  CASE WHEN count(*) >= 2 AND var_samp({f}) > 0 AND var_samp(stress) > 0
       THEN covar_samp({f}, stress) / sqrt(var_samp({f}) * var_samp(stress)) END AS correlation,
  CASE WHEN count(*) >= 2 AND var_samp({f}) > 0 AND var_samp(stress) > 0
       THEN covar_samp({f}, stress) / var_samp({f}) END AS slope
FROM wellness WHERE {_ok(f)} AND stress IS NOT NULL"""
    for f in ops.FACTORS
)

STRESS_TIER_DISTRIBUTION_SQL = f"""
WITH {LATEST_CTE},
t AS (SELECT {_TIER} AS tier, count(*) AS people,
      avg(CASE WHEN {_ok('workload')} THEN workload END) AS avg_workload,
      avg(CASE WHEN {_ok('social_support')} THEN social_support END) AS avg_support,
      avg(CASE WHEN {_ok('relaxation_min')} THEN relaxation_min END) AS avg_relaxation
      FROM lr GROUP BY 1)
SELECT tier, people, people / sum(people) OVER () AS share, avg_workload, avg_support, avg_relaxation FROM t
"""

STRESS_TREND_PER_PERSON_SQL = """
WITH fl AS (SELECT person_id, arg_min(struct_pack(stress, ts), (ts, response_id)) AS f,
            arg_max(struct_pack(stress, ts), (ts, response_id)) AS l, count(*) AS responses
            FROM wellness WHERE stress IS NOT NULL GROUP BY person_id HAVING count(*) >= 2)
SELECT person_id, f.stress AS first_stress, l.stress AS last_stress, l.stress - f.stress AS change,
       CAST(floor((epoch_us(l.ts) - epoch_us(f.ts)) / 86400000000.0) AS INTEGER) AS days, responses FROM fl
"""

WELLNESS_PROGRAM_SQL = f"""
WITH {LATEST_CTE}
SELECT person_id, track, CAST(d AS INTEGER) AS plan_day, {_TIER} || '_' || track || '_' || CAST(d AS VARCHAR) AS activity
FROM lr, (VALUES ('stress'), ('habit')) t(track), range(1, 8) r(d)
"""

PLAN_DAY_BLOCKS_SQL = r"""
WITH cur AS (SELECT person_id, arg_max(struct_pack(plan_id, plan_text), (created_at, plan_id)) AS p
             FROM plan_texts GROUP BY person_id),
l AS (SELECT p.plan_id AS plan_id, person_id,
      [regexp_replace(x, '\r\z', '') FOR x IN string_split(coalesce(p.plan_text, ''), chr(10))] AS lines FROM cur),
m AS (SELECT *, [i FOR i IN range(1, len(lines) + 1) IF regexp_matches(lines[i], '^Day [0-9]+:')] AS marks FROM l),
b AS (SELECT plan_id, person_id, lines, marks, unnest(range(1, len(marks) + 1)) AS k FROM m WHERE len(marks) > 0),
blk AS (SELECT plan_id, person_id, k,
        lines[marks[k]:coalesce(marks[k + 1] - 1, len(lines))] AS block FROM b)
SELECT plan_id, person_id, CAST(k AS INTEGER) AS seq,
       CAST(regexp_extract(block[1], '^Day ([0-9]+):', 1) AS INTEGER) AS plan_day,
       array_to_string(list_concat([regexp_replace(block[1], '^Day [0-9]+:[ \t]*', '')], block[2:]), chr(10)) AS body
FROM blk
"""


def stress_vs_progress(spark: SparkSession, root: str) -> DataFrame:
    """Mean program completion per track by latest stress tier."""
    from cohortlab.operators.progress import box_states, progress_summary

    responses = latest(spark, root)
    progress = progress_summary(box_states(read_table(spark, root, "checkins")))
    return ops.progress_by_stress_tier(responses, progress)


STRESS_VS_PROGRESS_SQL = f"""
WITH {LATEST_CTE},
boxes AS (SELECT person_id, lower(trim(track)) AS track, plan_day, arg_max(done, (ts, event_id)) AS done
          FROM checkins WHERE lower(trim(track)) IN ('stress', 'habit') AND plan_day BETWEEN 1 AND 7 GROUP BY ALL),
prog AS (SELECT person_id, track, count(*) FILTER (WHERE done) / 7.0 AS completion_rate FROM boxes GROUP BY ALL)
SELECT {_TIER} AS tier, track, count(*) AS people, avg(completion_rate) AS mean_completion
FROM prog JOIN lr USING (person_id) GROUP BY ALL
"""
