"""Jobs of the obesity prediction page: classifier, advice, risk and the person overview."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.functions.columns import band_of, bmi
from cohortlab.operators import advice, people, risk
from cohortlab.operators.cohorts import age_band, current_labels
from cohortlab.operators.intake import single_row_people
from cohortlab.operators.profiles import body_metrics
from cohortlab.operators.progress import box_states, progress_summary
from cohortlab.operators.rule_changes import rule_changes, with_bounds, with_start
from cohortlab.operators.wellness import latest_responses
from cohortlab.plans import sqltext as q
from cohortlab.plans.cohorts import cleaned_attributes, labelled
from cohortlab.plans.profiles import current
from cohortlab.session import fresh_subdir
from cohortlab.sources.rule_tables import DEFAULT_RULES, checked_rules, current_rules
from cohortlab.sources.tables import read_table

MODEL_NAME = "obesity_level"


def train_and_store(spark: SparkSession, root: str) -> tuple[PipelineModel, str]:
    model = risk.train(labelled(spark, root))
    return model, risk.save(model, risk.model_dir(spark, root, MODEL_NAME))


def stored_model(spark: SparkSession, root: str) -> PipelineModel:
    """The stored classifier for these tables; trained and stored first if there is none yet."""
    return risk.load(risk.model_dir(spark, root, MODEL_NAME)) or train_and_store(spark, root)[0]


def level_model_train(spark: SparkSession, root: str) -> DataFrame:
    """Train the classifier on all labelled people and store it; report the training set per level."""
    _, path = train_and_store(spark, root)
    return (
        labelled(spark, root)
        .groupBy("obesity_level")
        .agg(F.count(F.lit(1)).alias("train_rows"))
        .withColumn("model_path", F.lit(path))
    )


def level_model_score(spark: SparkSession, root: str) -> DataFrame:
    """Predicted level and risk score of each current profile, from the stored model."""
    scored = risk.score(stored_model(spark, root), current(spark, root))
    return scored.select("person_id", "predicted_level", "risk_score")


def write_level_scores(spark: SparkSession, root: str, out_path: str) -> None:
    level_model_score(spark, root).write.mode("overwrite").parquet(out_path)


def level_model_evaluate(spark: SparkSession, root: str, seed: int = risk.DEFAULT_SEED) -> DataFrame:
    """Per-level precision, recall and F1 on held-out people (about a fifth), trained on the rest.

    The evaluated model is stored where scoring jobs load theirs.
    """
    data = labelled(spark, root).withColumn("_holdout", risk.holdout_flag(seed))
    model = risk.train(data.filter(~F.col("_holdout")), seed)
    risk.save(model, risk.model_dir(spark, root, MODEL_NAME))
    return risk.evaluate(risk.score(model, data.filter("_holdout")))


def level_model_selection(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated predictions of the forest ('present') and of boosted trees ('boosted'), one row per model and person.

    The kind that is right more often, the present one on a tie, is trained on all people and stored as the version that
    scoring jobs load from then on. Each kind's precision and recall per level, as mean and spread over the folds, are
    stored in the folder ``quality`` beside the versions, under the version's name.
    """
    data = labelled(spark, root).persist()
    kinds = {"present": False, "boosted": True}
    try:
        tasks = data.count() // risk.ROWS_PER_TASK + 1
        with ThreadPool(len(kinds)) as pool:
            judged = pool.map(lambda name: risk.cross_predictions(data, kinds[name], tasks=tasks).select(F.lit(name).alias("model"), "*"), kinds)
        folder = fresh_subdir(spark, "model-selection")
        judged[0].union(judged[1]).write.parquet(folder)
        predictions = spark.read.parquet(folder)
        right = dict(predictions.where("obesity_level = predicted_level").groupBy("model").count().collect())
        better = max(kinds, key=lambda name: right.get(name, 0))
        path = risk.model_dir(spark, root, MODEL_NAME)
        version = risk.save(risk.train(data, boosted=kinds[better], tasks=tasks), path)
    finally:
        data.unpersist()
    risk.fold_quality(predictions, ("model",)).write.parquet(f"{path}/quality/{version.rsplit('/', 1)[-1]}")
    return predictions


def level_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Study fields ranked by their importance in the stored classifier."""
    ranked = risk.feature_importance(stored_model(spark, root))
    return spark.createDataFrame(
        [(i + 1, name, float(v)) for i, (name, v) in enumerate(ranked)], "rank int, feature string, importance double"
    )


def lifestyle_segments(spark: SparkSession, root: str) -> DataFrame:
    """Segments of study people by habits and body measures, with sizes and centres."""
    return risk.lifestyle_segments(single_row_people(cleaned_attributes(spark, root)))


def habit_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """The three most important pieces of advice per current profile."""
    return advice.recommendations(current(spark, root), current_rules(spark, "advice"))


def rule_change_preview(spark: SparkSession, root: str, edited: dict[str, tuple[tuple, ...]] | None = None) -> DataFrame:
    """Whose BMI band, stress tier or advice an edit of the rule tables would change, before it is published.

    ``edited`` has the new rules by kind: ``band``, ``tier`` or ``advice``. By default overweight begins at a BMI of 23,
    high stress at 60, and more activity is advised below 3 times a week.
    """
    stored = {kind: current_rules(spark, kind) for kind in DEFAULT_RULES}
    if edited is None:
        edited = {
            "band": with_start(stored["band"], "overweight", 23.0),
            "tier": with_start(stored["tier"], "high", 60.0),
            "advice": with_bounds(stored["advice"], 2, None, 3.0),
        }
    checked = {kind: checked_rules(kind, rules) for kind, rules in edited.items()}
    return rule_changes(current(spark, root), latest_responses(read_table(spark, root, "wellness")), stored, stored | checked)


def risk_assessment(spark: SparkSession, root: str) -> DataFrame:
    """BMI, band, predicted level, risk score and advice per current profile, in one row.

    Metrics, advice and model scoring are all per-row transforms of the same
    current profiles, so the page is assembled without a join.
    """
    profiles = current(spark, root)
    b = bmi("weight", "height")
    enriched = profiles.withColumn("bmi", b).withColumn("band", band_of(b, current_rules(spark, "band"), F.col("age"))).withColumn(
        "advice", advice.advice_list(current_rules(spark, "advice"))
    )
    scored = risk.score(stored_model(spark, root), enriched.drop("bmi").withColumn("_bmi", b))
    return scored.select(
        "person_id", F.col("_bmi").alias("bmi"), "band", "predicted_level", "risk_score", "advice"
    )


def write_risk_assessment(spark: SparkSession, root: str, out_path: str) -> None:
    risk_assessment(spark, root).write.mode("overwrite").parquet(out_path)


def risk_cohort_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean predicted risk and high-level share per gender and decade of age."""
    scored = risk.score(stored_model(spark, root), current(spark, root))
    return scored.groupBy("gender", age_band().alias("age_band")).agg(
        F.count(F.lit(1)).alias("people"),
        F.avg("risk_score").alias("mean_risk"),
        F.avg(F.col("predicted_level").isin(list(risk.RISK_LEVELS)).cast("double")).alias("high_share"),
    )


def habit_change_effect(spark: SparkSession, root: str) -> DataFrame:
    """Per person, the advised habit changes by how much each lowers the predicted risk."""
    model = stored_model(spark, root)
    profiles = current(spark, root)
    before = risk.score(model, profiles.withColumn("profile", F.struct(*profiles.columns))).select(
        "profile.*", F.col("risk_score").alias("risk_before")
    )
    after = risk.score(model, advice.habit_variants(before))
    effect = after.select(
        "person_id", "rule_id", "advice", "risk_before", F.col("risk_score").alias("risk_after"),
        (F.col("risk_before") - F.col("risk_score")).alias("reduction"),
    )
    best_first = Window.partitionBy("person_id").orderBy(F.desc("reduction"), "rule_id")
    return effect.withColumn("rank", F.row_number().over(best_first))


def person_profile_360(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per person: BMI, label, diet, latest stress and program progress."""
    checkins = read_table(spark, root, "checkins")
    outcomes = read_table(spark, root, "outcomes")
    wellness = read_table(spark, root, "wellness")
    return people.person_360(
        body_metrics(current(spark, root)),
        current_labels(outcomes),
        read_table(spark, root, "preferences"),
        latest_responses(wellness),
        progress_summary(box_states(checkins)),
        checkins,
        outcomes,
        wellness,
    )


def _rule_sql(rule) -> str:
    rule_id, metric, lo, hi, priority, text = rule
    expr = {"bmi": q.bmi(), "smoke": "CASE smoke WHEN 'yes' THEN 1.0 WHEN 'no' THEN 0.0 END"}.get(metric, metric)
    cond = [f"({expr}) IS NOT NULL"]
    if lo is not None:
        cond.append(f"({expr}) >= {lo}")
    if hi is not None:
        cond.append(f"({expr}) < {hi}")
    return f"SELECT person_id, {rule_id} AS rule_id, {priority} AS priority, '{text}' AS advice FROM current_profiles WHERE {' AND '.join(cond)}"


HABIT_RECOMMENDATIONS_SQL = f"""
WITH {q.CURRENT_CTES},
m AS ({' UNION ALL '.join(_rule_sql(r) for r in advice.RULES)}),
r AS (SELECT person_id, CAST(row_number() OVER (PARTITION BY person_id ORDER BY priority, rule_id) AS INTEGER) AS rank,
      CAST(rule_id AS INTEGER) AS rule_id, advice FROM m)
SELECT person_id, rank, rule_id, advice FROM r WHERE rank <= 3
"""

PERSON_PROFILE_360_SQL = f"""
WITH {q.CURRENT_CTES}, {q.LABELS_CTE},
boxes AS (SELECT person_id, lower(trim(track)) AS track, plan_day, arg_max(done, (ts, event_id)) AS done
          FROM checkins WHERE lower(trim(track)) IN ('stress', 'habit') AND plan_day BETWEEN 1 AND 7 GROUP BY ALL),
prog AS (SELECT person_id, count(*) FILTER (WHERE track = 'stress' AND done) AS stress_done,
         count(*) FILTER (WHERE track = 'habit' AND done) AS habit_done FROM boxes GROUP BY person_id),
chk AS (SELECT DISTINCT person_id FROM checkins),
st AS (SELECT person_id, arg_max(stress, (ts, response_id)) FILTER (WHERE stress IS NOT NULL) AS stress
       FROM wellness GROUP BY person_id),
ids AS (SELECT person_id FROM current_profiles UNION SELECT person_id FROM outcomes UNION
        SELECT person_id FROM preferences UNION SELECT person_id FROM wellness UNION SELECT person_id FROM checkins)
SELECT ids.person_id, {q.bmi('c.weight', 'c.height')} AS bmi, l.obesity_level, lower(trim(p.diet)) AS diet, st.stress,
       CASE WHEN chk.person_id IS NOT NULL THEN coalesce(prog.stress_done, 0) END AS stress_done,
       CASE WHEN chk.person_id IS NOT NULL THEN coalesce(prog.habit_done, 0) END AS habit_done
FROM ids LEFT JOIN current_profiles c USING (person_id) LEFT JOIN labels l USING (person_id)
LEFT JOIN preferences p USING (person_id) LEFT JOIN st USING (person_id) LEFT JOIN prog USING (person_id)
LEFT JOIN chk USING (person_id)
"""


def _told_sql(rules) -> str:
    return f"""(SELECT person_id, string_agg(advice, ',' ORDER BY priority, rule_id) AS told FROM (
  SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY priority, rule_id) AS n FROM ({' UNION ALL '.join(map(_rule_sql, rules))}))
  WHERE n <= 3 GROUP BY person_id)"""


RULE_CHANGE_PREVIEW_SQL = f"""
WITH {q.CURRENT_CTES},
b AS (SELECT person_id, {q.bmi()} AS bmi FROM current_profiles WHERE age >= 18),
s AS (SELECT person_id, arg_max(stress, (ts, response_id)) FILTER (WHERE stress IS NOT NULL) AS stress FROM wellness GROUP BY person_id)
SELECT person_id, 'band' AS kind, 'normal' AS before, 'overweight' AS after FROM b WHERE bmi >= 23 AND bmi < 25
UNION ALL SELECT person_id, 'tier', 'medium', 'high' FROM s WHERE stress BETWEEN 60 AND 64
UNION ALL SELECT person_id, 'advice', x.told, y.told FROM {_told_sql(advice.RULES)} x
  FULL JOIN {_told_sql(with_bounds(advice.RULES, 2, None, 3.0))} y USING (person_id) WHERE x.told IS DISTINCT FROM y.told
"""
