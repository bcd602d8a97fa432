"""Jobs over the submission log: intake verdicts, current profiles, metrics and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.operators import intake, profiles as ops
from cohortlab.plans import sqltext as q
from cohortlab.schema import FIELD_BY_NAME, FORM_COLUMNS, FORM_FIELDS, ZERO_AS_MISSING_FIELDS
from cohortlab.sources.rule_tables import current_rules
from cohortlab.sources.tables import read_table

FORM = ", ".join(FORM_COLUMNS)
LATE_SQL = "(epoch_us(received_at) - epoch_us(ts) > 3600000000)"


def submissions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "submissions")


def current(spark: SparkSession, root: str) -> DataFrame:
    return ops.current_profiles(submissions(spark, root), counted=False)


# --- intake ---------------------------------------------------------------

def submission_intake_strict(spark: SparkSession, root: str) -> DataFrame:
    """One all-or-nothing verdict per distinct submission, with failing fields in form order."""
    return intake.strict_verdicts(submissions(spark, root))


SUBMISSION_INTAKE_STRICT_SQL = f"""
WITH {q.EVENTS_CTE}, {q.VERDICTS_CTE}
SELECT event_id, person_id, ts, accepted, violations FROM verdicts
"""


def _repair_sql_expr(name: str) -> str:
    f = FIELD_BY_NAME[name]
    if name == "mtrans":
        members = ", ".join(f"'{m}'" for m in f.members)
        c = q.canon(name)
        return f"CASE WHEN {c} IN ({members}) THEN {c} ELSE '{f.default}' END"
    if name == "height":
        return f"CASE WHEN {q.bad('height')} THEN {f.default} ELSE height END"
    if f.is_text:
        return f"coalesce({q.canon(name)}, '{f.default}')"
    return f"coalesce({name}, {f.default})"


REPAIRED_CTE = (
    "repaired AS (SELECT event_id, person_id, ts, "
    + ", ".join(f"{_repair_sql_expr(c)} AS {c}" for c in FORM_COLUMNS)
    + " FROM events)"
)


def submission_intake_repair(spark: SparkSession, root: str) -> DataFrame:
    """Reseed stored submissions as the form does, then judge them strictly."""
    return intake.repaired_verdicts(submissions(spark, root))


SUBMISSION_INTAKE_REPAIR_SQL = f"""
WITH {q.EVENTS_CTE}, {REPAIRED_CTE},
v AS (SELECT *, {q.violations()} AS violations FROM repaired)
SELECT event_id, person_id, ts, {FORM}, len(violations) = 0 AS accepted, violations FROM v
"""


def complete_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Submissions carrying goal, desired weight, height and weight."""
    return ops.complete_profiles(submissions(spark, root))


COMPLETE_PROFILES_SQL = """
SELECT DISTINCT event_id, person_id, ts, goal, desired_weight, height, weight FROM submissions
WHERE goal IS NOT NULL AND desired_weight IS NOT NULL AND height IS NOT NULL AND weight IS NOT NULL
"""


def profile_defaults_fill(spark: SparkSession, root: str, zero_as_missing: bool = False) -> DataFrame:
    """Missing fields filled with the form defaults (optionally zeros too)."""
    return ops.profile_defaults(submissions(spark, root), zero_as_missing=zero_as_missing)


def _default_sql(zero_as_missing: bool) -> str:
    parts = []
    for f in FORM_FIELDS:
        d = f"'{f.default}'" if f.is_text else str(f.default)
        c = f.name
        if zero_as_missing and c in ZERO_AS_MISSING_FIELDS:
            c = f"CASE WHEN {c} = 0 THEN NULL ELSE {c} END"
        parts.append(f"coalesce({c}, {d}) AS {f.name}")
    return f"SELECT DISTINCT event_id, person_id, {', '.join(parts)} FROM submissions"


PROFILE_DEFAULTS_FILL_SQL = _default_sql(False)
PROFILE_DEFAULTS_FILL_ZERO_AS_MISSING_SQL = _default_sql(True)


def rejection_reasons_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day: events received, accepted, rejected, and failures per field."""
    return ops.rejection_reasons_daily(submissions(spark, root))


REJECTION_REASONS_DAILY_SQL = f"""
WITH {q.EVENTS_CTE}, {q.VERDICTS_CTE},
d AS (SELECT *, {q.utc_date('received_at')} AS day FROM verdicts),
t AS (SELECT day, count(*) AS received, count(*) FILTER (WHERE accepted) AS accepted,
      count(*) FILTER (WHERE NOT accepted) AS rejected FROM d GROUP BY day),
f AS (SELECT day, unnest(violations) AS field FROM d WHERE NOT accepted),
fc AS (SELECT day, field, count(*) AS failures FROM f GROUP BY ALL)
SELECT day, field, received, accepted, rejected, failures FROM fc JOIN t USING (day)
"""


def person_submission_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per person: submissions, rejections, first and last time, late arrivals."""
    return ops.person_submission_activity(submissions(spark, root))


PERSON_SUBMISSION_ACTIVITY_SQL = f"""
WITH {q.EVENTS_CTE}, {q.VERDICTS_CTE}
SELECT person_id, count(*) AS submissions, count(*) FILTER (WHERE NOT accepted) AS rejected,
       min(ts) AS first_ts, max(ts) AS last_ts, count(*) FILTER (WHERE {LATE_SQL}) AS late
FROM verdicts GROUP BY person_id
"""


def replay_and_late_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily delivery health of the feed: rows, events, re-sends, late arrivals, worst delay."""
    return ops.replay_and_late_report(submissions(spark, root))


REPLAY_AND_LATE_REPORT_SQL = f"""
WITH r AS (SELECT {q.utc_date('received_at')} AS day, count(*) AS rows FROM submissions GROUP BY 1),
e AS (SELECT event_id, min(received_at) AS received_at, min(ts) AS ts FROM submissions GROUP BY 1),
d AS (SELECT {q.utc_date('received_at')} AS day, count(*) AS events,
      count(*) FILTER (WHERE {LATE_SQL}) AS late,
      max(CAST(floor((epoch_us(received_at) - epoch_us(ts)) / 1000000.0) AS BIGINT)) AS max_delay_s
      FROM e GROUP BY 1)
SELECT day, rows, coalesce(events, 0) AS events, rows - coalesce(events, 0) AS resent,
       coalesce(late, 0) AS late, max_delay_s
FROM r LEFT JOIN d USING (day)
"""


# --- current profiles and what is derived from them -------------------------

def current_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Each person's newest accepted profile (by submit time) and accepted count."""
    return ops.current_profiles(submissions(spark, root))


CURRENT_PROFILES_SQL = f"""
WITH {q.CURRENT_CTES}
SELECT person_id, event_id, ts, n_accepted, {FORM} FROM current_profiles
"""


def body_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Current BMI, mass change to the goal and BMI at the goal, per person."""
    return ops.body_metrics(current(spark, root))


BODY_METRICS_SQL = f"""
WITH {q.CURRENT_CTES}
SELECT person_id, {q.bmi()} AS bmi, desired_weight - weight AS mass_change,
       {q.bmi('desired_weight')} AS projected_bmi
FROM current_profiles
"""


def goal_overview_report(spark: SparkSession, root: str) -> DataFrame:
    """The overview card per person: headline and one-decimal labels."""
    return ops.goal_overview(current(spark, root))


GOAL_OVERVIEW_REPORT_SQL = f"""
WITH {q.CURRENT_CTES}
SELECT person_id,
  CASE WHEN gender IS NOT NULL AND age IS NOT NULL
       THEN gender || ', ' || CAST(age AS VARCHAR) || ' yrs | Goal: ' || goal END AS headline,
  printf('%.1f', {q.bmi()}) AS bmi_label,
  printf('%.1f', -(weight - desired_weight)) || ' kg' AS change_label,
  printf('%.1f', {q.bmi('desired_weight')}) AS projected_label
FROM current_profiles
WHERE goal IS NOT NULL AND desired_weight IS NOT NULL AND height IS NOT NULL AND weight IS NOT NULL
"""


def write_goal_overview_report(spark: SparkSession, root: str, out_dir: str) -> None:
    """Write the overview report as CSV files with a header into ``out_dir``."""
    goal_overview_report(spark, root).write.mode("overwrite").option("header", True).csv(out_dir)


def bmi_band_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Adult BMI band of each current profile."""
    return ops.bmi_bands(current(spark, root), current_rules(spark, "band"))


BMI_BAND_ASSIGNMENT_SQL = f"""
WITH {q.CURRENT_CTES}
SELECT person_id, age, {q.bmi()} AS bmi, {q.band(q.bmi())} AS band FROM current_profiles
"""


def contradictory_goals(spark: SparkSession, root: str) -> DataFrame:
    """Current profiles whose goal points away from the desired weight."""
    return ops.contradictory_goals(current(spark, root))


CONTRADICTORY_GOALS_SQL = f"""
WITH {q.CURRENT_CTES}
SELECT person_id, goal, weight, desired_weight FROM current_profiles
WHERE (goal = 'Lose Weight' AND desired_weight > weight) OR (goal = 'Gain Muscle' AND desired_weight < weight)
"""


# --- over all accepted submissions -----------------------------------------

_ACCEPTED_CTES = f"{q.EVENTS_CTE}, {q.VERDICTS_CTE}, {q.ACCEPTED_CTE}"


def weight_change_since_first(spark: SparkSession, root: str) -> DataFrame:
    """Weight change between each person's first and latest accepted submission."""
    return ops.weight_change_since_first(submissions(spark, root))


WEIGHT_CHANGE_SINCE_FIRST_SQL = f"""
WITH {_ACCEPTED_CTES},
fl AS (SELECT person_id, arg_min(struct_pack(weight, ts), (ts, event_id)) AS f,
       arg_max(struct_pack(weight, ts), (ts, event_id)) AS l, count(*) AS n FROM accepted GROUP BY person_id)
SELECT person_id, f.weight AS first_weight, l.weight AS last_weight, l.weight - f.weight AS change_kg,
       CAST(floor((epoch_us(l.ts) - epoch_us(f.ts)) / 86400000000.0) AS INTEGER) AS days, n
FROM fl
"""


def bmi_band_transitions(spark: SparkSession, root: str) -> DataFrame:
    """People per (band at first, band at latest) accepted submission, adults only."""
    return ops.bmi_band_transitions(submissions(spark, root))


BMI_BAND_TRANSITIONS_SQL = f"""
WITH {_ACCEPTED_CTES},
fl AS (SELECT person_id, arg_min(struct_pack(age, height, weight), (ts, event_id)) AS f,
       arg_max(struct_pack(age, height, weight), (ts, event_id)) AS l FROM accepted GROUP BY person_id)
SELECT {q.band(q.bmi('f.weight', 'f.height'), None)} AS from_band,
       {q.band(q.bmi('l.weight', 'l.height'), None)} AS to_band, count(*) AS people
FROM fl WHERE f.age >= 18 AND l.age >= 18 GROUP BY ALL
"""


def monthly_bmi_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly BMI average and spread over accepted submissions, by gender."""
    return ops.monthly_bmi_trend(submissions(spark, root))


MONTHLY_BMI_TREND_SQL = f"""
WITH {_ACCEPTED_CTES},
b AS (SELECT date_trunc('month', {q.utc_date('ts')}) AS month, gender, {q.bmi()} AS bmi FROM accepted)
SELECT CAST(month AS DATE) AS month, gender, count(*) AS n, avg(bmi) AS avg_bmi, stddev_samp(bmi) AS stddev_bmi,
       min(bmi) AS min_bmi, max(bmi) AS max_bmi
FROM b GROUP BY ALL
"""


def goal_mix_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Share of each goal among the month's active people, by their last submission that month."""
    return ops.goal_mix_monthly(submissions(spark, root))


GOAL_MIX_MONTHLY_SQL = f"""
WITH {_ACCEPTED_CTES},
m AS (SELECT CAST(date_trunc('month', {q.utc_date('ts')}) AS DATE) AS month, person_id,
      arg_max(goal, (ts, event_id)) AS goal FROM accepted GROUP BY ALL),
c AS (SELECT month, goal, count(*) AS people FROM m GROUP BY ALL)
SELECT month, goal, people, people / sum(people) OVER (PARTITION BY month) AS share FROM c
"""


def profile_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every profile as a validity interval."""
    return ops.profile_history(submissions(spark, root))


PROFILE_HISTORY_SCD2_SQL = f"""
WITH {_ACCEPTED_CTES},
seq AS (SELECT *, lag(struct_pack({FORM})) OVER (PARTITION BY person_id ORDER BY ts, event_id) AS prev FROM accepted),
versions AS (SELECT * FROM seq WHERE prev IS NULL OR prev IS DISTINCT FROM struct_pack({FORM})),
h AS (SELECT *, lead(ts) OVER (PARTITION BY person_id ORDER BY ts, event_id) AS valid_to FROM versions)
SELECT person_id, event_id, ts AS valid_from, valid_to, valid_to IS NULL AS is_current, {FORM} FROM h
"""


def weight_trend_per_person(spark: SparkSession, root: str) -> DataFrame:
    """Each person's weight slope in kg per week over accepted submissions."""
    return ops.weight_trend(submissions(spark, root))


WEIGHT_TREND_PER_PERSON_SQL = f"""
WITH {_ACCEPTED_CTES}
SELECT person_id, count(*) AS n,
       CASE WHEN count(*) >= 2 THEN regr_slope(weight, epoch_us(ts) / 604800000000.0) END AS kg_per_week,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM accepted GROUP BY person_id
"""


def profile_repair_effect(spark: SparkSession, root: str) -> DataFrame:
    """Per field, how many stored submissions the form's repair changes and how many it rescues."""
    return ops.repair_effect(submissions(spark, root))


PROFILE_REPAIR_EFFECT_SQL = f"""
WITH {q.EVENTS_CTE}, {REPAIRED_CTE},
v AS (SELECT e.event_id, len({q.violations('e.')}) > 0 AND len({q.violations('r.')}) = 0 AS rescued,
      [x FOR x IN [{", ".join(f"CASE WHEN e.{c} IS DISTINCT FROM r.{c} THEN '{c}' END" for c in FORM_COLUMNS)}]
       IF x IS NOT NULL] AS changed
      FROM events e JOIN repaired r USING (event_id)),
f AS (SELECT unnest(changed) AS field, rescued FROM v)
SELECT field, count(*) AS changed, count(*) FILTER (WHERE rescued) AS rescued FROM f GROUP BY field
"""


def goal_attainment_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Share of current profiles within 1 kg of their desired weight, per gender and decade of age."""
    return ops.goal_attainment(current(spark, root))


GOAL_ATTAINMENT_BY_COHORT_SQL = f"""
WITH {q.CURRENT_CTES}
SELECT gender, CAST(10 * floor(age / 10) AS INTEGER) AS age_band, count(*) AS people,
       count(*) FILTER (WHERE abs(weight - desired_weight) <= 1.0) AS attained,
       count(*) FILTER (WHERE abs(weight - desired_weight) <= 1.0) / count(*) AS share
FROM current_profiles GROUP BY ALL
"""


def time_to_goal(spark: SparkSession, root: str) -> DataFrame:
    """How long people take to reach their desired weight, per goal, those still on the way included."""
    return ops.time_to_goal(submissions(spark, root))


TIME_TO_GOAL_SQL = f"""
WITH {_ACCEPTED_CTES},
f AS (SELECT person_id, arg_min(struct_pack(ts, weight, goal, desired_weight), (ts, event_id)) AS f FROM accepted GROUP BY person_id),
p AS (SELECT person_id, f.goal AS goal, f.ts AS t0,
      min(ts) FILTER (WHERE (weight - f.desired_weight) * sign(f.weight - f.desired_weight) <= 0) AS hit, max(ts) AS t1
      FROM accepted JOIN f USING (person_id) WHERE f.weight <> f.desired_weight GROUP BY ALL),
d AS (SELECT goal, CAST((epoch_us(coalesce(hit, t1)) - epoch_us(t0)) // 86400000000 AS INTEGER) AS day, hit IS NOT NULL AS hit FROM p),
r AS (SELECT goal, day, (SELECT count(*) FROM d x WHERE x.goal = g.goal AND x.day >= g.day) AS at_risk, count(*) AS reached
      FROM d g WHERE hit GROUP BY goal, day)
SELECT goal, day, at_risk, reached, product(1 - reached / at_risk) OVER (PARTITION BY goal ORDER BY day) AS remaining FROM r
"""
