"""Jobs over the study data set: cleaning, labels and cohort distributions.

Each job takes a session and the folder holding the stored tables and returns
a lazy DataFrame. Beside each job is SQL stating the same result, used by the
tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import cohorts as ops
from cohortlab.operators import release
from cohortlab.operators.intake import clean_attributes, conflicting_rows
from cohortlab.plans import sqltext as q
from cohortlab.plans.profiles import current
from cohortlab.schema import ATTRIBUTE_COLUMNS, FIELD_BY_NAME, STUDY_COLUMNS
from cohortlab.sources.tables import read_table


def cleaned_attributes(spark: SparkSession, root: str) -> DataFrame:
    return clean_attributes(read_table(spark, root, "attributes"))


def labelled(spark: SparkSession, root: str) -> DataFrame:
    return ops.labelled_profiles(cleaned_attributes(spark, root), read_table(spark, root, "outcomes"))


def attribute_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """The study data set with consistent text and no exact duplicate rows."""
    return cleaned_attributes(spark, root)


ATTRIBUTE_CLEANING_SQL = f"WITH {q.CLEANED_CTE} SELECT {q.ATTRIBUTE_SELECT} FROM cleaned"


def write_attribute_cleaning(spark: SparkSession, root: str, out_path: str) -> None:
    """Write the cleaned data set as a Parquet table (replacing a previous run)."""
    attribute_cleaning(spark, root).write.mode("overwrite").parquet(out_path)


def conflicting_attribute_rows(spark: SparkSession, root: str) -> DataFrame:
    """People whose cleaned rows still disagree, with the disagreeing fields."""
    return conflicting_rows(cleaned_attributes(spark, root))


def labelled_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned single-row study people paired with their current obesity level."""
    return labelled(spark, root).select(*ATTRIBUTE_COLUMNS, "obesity_level")


LABELLED_PROFILES_SQL = f"WITH {q.LABELLED_CTES} SELECT {q.ATTRIBUTE_SELECT}, obesity_level FROM labelled"


def unlabelled_people(spark: SparkSession, root: str) -> DataFrame:
    """Study people with no usable label, and labelled people with no study row."""
    return ops.unlabelled_people(read_table(spark, root, "attributes"), read_table(spark, root, "outcomes"))


UNLABELLED_PEOPLE_SQL = """
WITH a AS (SELECT DISTINCT person_id FROM attributes),
l AS (SELECT DISTINCT person_id FROM outcomes WHERE obesity_level IS NOT NULL)
SELECT person_id, 'no_label' AS side FROM a WHERE person_id NOT IN (SELECT person_id FROM l)
UNION ALL
SELECT person_id, 'no_attributes' AS side FROM l WHERE person_id NOT IN (SELECT person_id FROM a)
"""


def level_distribution_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Count and within-gender share of each obesity level."""
    return ops.level_distribution(labelled(spark, root), ["gender"]).select("gender", "obesity_level", "n", "share")


def _distribution_sql(group: str, source: str = "labelled", where: str = "TRUE") -> str:
    return f"""
WITH {q.LABELLED_CTES},
src AS (SELECT * FROM {source} WHERE {where}),
c AS (SELECT {group}, obesity_level, count(*) AS n FROM src GROUP BY ALL)
SELECT {group}, obesity_level, n, n / sum(n) OVER (PARTITION BY {group}) AS share FROM c
"""


LEVEL_DISTRIBUTION_BY_GENDER_SQL = _distribution_sql("gender")


def level_distribution_by_transport(spark: SparkSession, root: str) -> DataFrame:
    """Obesity level distribution by usual transport ('Public' read as public transport)."""
    df = ops.with_public_transport_alias(labelled(spark, root))
    return ops.level_distribution(df, ["mtrans"]).select("mtrans", "obesity_level", "n", "share")


LEVEL_DISTRIBUTION_BY_TRANSPORT_SQL = f"""
WITH {q.LABELLED_CTES},
src AS (SELECT CASE WHEN mtrans = 'Public' THEN 'Public_Transportation' ELSE mtrans END AS mtrans, obesity_level
        FROM labelled),
c AS (SELECT mtrans, obesity_level, count(*) AS n FROM src GROUP BY ALL)
SELECT mtrans, obesity_level, n, n / sum(n) OVER (PARTITION BY mtrans) AS share FROM c
"""


def level_distribution_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    """Obesity level distribution by decade of age and family history of overweight."""
    df = labelled(spark, root).filter(F.col("age").between(10, 90)).withColumn("age_band", ops.age_band())
    return ops.level_distribution(df, ["age_band", "family_history_with_overweight"]).select(
        "age_band", "family_history_with_overweight", "obesity_level", "n", "share"
    )


LEVEL_DISTRIBUTION_BY_AGE_BAND_SQL = f"""
WITH {q.LABELLED_CTES},
src AS (SELECT CAST(10 * floor(age / 10) AS INTEGER) AS age_band, family_history_with_overweight, obesity_level
        FROM labelled WHERE age BETWEEN 10 AND 90),
c AS (SELECT age_band, family_history_with_overweight, obesity_level, count(*) AS n FROM src GROUP BY ALL)
SELECT age_band, family_history_with_overweight, obesity_level, n,
       n / sum(n) OVER (PARTITION BY age_band, family_history_with_overweight) AS share FROM c
"""


def cohort_stats(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of body measures and habits per gender and decade of age."""
    df = cleaned_attributes(spark, root).filter(F.col("age").between(10, 90) & F.col("gender").isNotNull())
    df = df.withColumn("age_band", ops.age_band())
    return ops.cohort_stats(df, ["gender", "age_band"], ops.body_habit_measures()).select(
        "gender", "age_band", "measure", "n", "mean", "min", "median", "max", "stddev"
    )


COHORT_STATS_SQL = f"""
WITH {q.CLEANED_CTE},
src AS (SELECT *, CAST(10 * floor(age / 10) AS INTEGER) AS age_band FROM cleaned
        WHERE age BETWEEN 10 AND 90 AND gender IS NOT NULL),
long AS (
  SELECT gender, age_band, 'height' AS measure, CASE WHEN {q.in_range('height')} THEN height END AS value FROM src
  UNION ALL SELECT gender, age_band, 'weight', weight FROM src
  UNION ALL SELECT gender, age_band, 'bmi', {q.bmi()} FROM src
  UNION ALL SELECT gender, age_band, 'ch2o', ch2o FROM src
  UNION ALL SELECT gender, age_band, 'faf', CAST(faf AS DOUBLE) FROM src
  UNION ALL SELECT gender, age_band, 'fcvc', CAST(fcvc AS DOUBLE) FROM src
  UNION ALL SELECT gender, age_band, 'tue', CAST(tue AS DOUBLE) FROM src)
SELECT gender, age_band, measure, count(*) AS n, avg(value) AS mean, min(value) AS min,
       quantile_cont(value, 0.5) AS median, max(value) AS max,
       CASE WHEN count(*) >= 2 THEN stddev_samp(value) END AS stddev
FROM long WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL
"""


def bmi_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Rows per one-unit BMI bin and gender: the data behind the BMI chart."""
    return ops.bmi_histogram(cleaned_attributes(spark, root), 1.0, ["gender"]).select("gender", "bin_start", "n")


BMI_HISTOGRAM_SQL = f"""
WITH {q.CLEANED_CTE}
SELECT gender, CAST(floor({q.bmi()}) AS INTEGER) AS bin_start, count(*) AS n
FROM cleaned WHERE {q.in_range('height')} AND {q.in_range('weight')} GROUP BY ALL
"""


def habit_vs_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Per person and habit: gap to the gender cohort mean and percentile in the cohort."""
    from cohortlab.operators.intake import single_row_people

    people = single_row_people(cleaned_attributes(spark, root)).filter(F.col("gender").isNotNull())
    return ops.habit_vs_cohort(people, ["gender"])


HABIT_VS_COHORT_SQL = f"""
WITH {q.CLEANED_CTE}, {q.SINGLE_CTE},
long AS (
  {' UNION ALL '.join(f"SELECT person_id, gender, '{h}' AS habit, CAST({h} AS DOUBLE) AS value FROM single WHERE gender IS NOT NULL AND {q.in_range(h)}" for h in ops.HABITS)}),
scored AS (
  SELECT person_id, habit, gender, value,
         avg(value) OVER (PARTITION BY gender, habit) AS cohort_mean,
         cume_dist() OVER (PARTITION BY gender, habit ORDER BY value) AS percentile
  FROM long)
SELECT person_id, habit, gender, value, cohort_mean, value - cohort_mean AS gap, percentile FROM scored
"""


def level_vs_bmi_band_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Labelled adults counted by obesity level and adult BMI band."""
    return ops.level_vs_band(labelled(spark, root)).select("obesity_level", "band", "n")


LEVEL_VS_BMI_BAND_CROSSTAB_SQL = f"""
WITH {q.LABELLED_CTES}
SELECT obesity_level, {q.band(q.bmi(), None)} AS band, count(*) AS n
FROM labelled WHERE age >= 18 AND {q.in_range('height')} AND {q.in_range('weight')} GROUP BY ALL
"""

CONFLICTING_ATTRIBUTE_ROWS_SQL = f"""
WITH {q.CLEANED_CTE},
multi AS (SELECT person_id FROM cleaned GROUP BY person_id HAVING count(*) >= 2)
SELECT person_id, count(*) AS n_rows,
  [x FOR x IN [{', '.join(f"CASE WHEN count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1 THEN '{c}' END" for c in ATTRIBUTE_COLUMNS[1:])}] IF x IS NOT NULL] AS fields
FROM cleaned WHERE person_id IN (SELECT person_id FROM multi) GROUP BY person_id
"""


def study_field_distributions(spark: SparkSession, root: str, widths: dict[str, float] | None = None) -> DataFrame:
    """Rows per group of every study field: numbers in bins of the given widths, text by value."""
    return ops.field_distributions(cleaned_attributes(spark, root), widths)


def field_groups_sql(table: str) -> str:
    """All study fields of a table as rows of (field, bin_start, category)."""
    parts = []
    for name in STUDY_COLUMNS:
        if FIELD_BY_NAME[name].is_text:
            groups = f"NULL::DOUBLE AS bin_start, {name} AS category"
        else:
            width = float(ops.BIN_WIDTHS[name])
            groups = f"CASE WHEN isfinite({name}::DOUBLE) THEN floor({name} / {width}) * {width} END AS bin_start, NULL AS category"
        parts.append(f"SELECT '{name}' AS field, {groups} FROM {table}")
    return " UNION ALL ".join(parts)


STUDY_FIELD_DISTRIBUTIONS_SQL = f"""
WITH {q.CLEANED_CTE}, g AS ({field_groups_sql("cleaned")})
SELECT field, bin_start, category, count(*) AS n, count(*) / (SELECT count(*) FROM cleaned) AS share FROM g GROUP BY ALL
"""


def training_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far current profiles differ from the study data that the classifier learned from, field by field."""
    return ops.field_drift(labelled(spark, root), current(spark, root)).select("field", "study_people", "live_people", "drift")


TRAINING_DRIFT_SQL = f"""
WITH {q.LABELLED_CTES}, {q.CURRENT_CTES},
s AS (SELECT field, bin_start, category, count(*) / (SELECT count(*) FROM labelled) AS part
      FROM ({field_groups_sql("labelled")}) GROUP BY ALL),
l AS (SELECT field, bin_start, category, -count(*) / (SELECT count(*) FROM current_profiles) AS part
      FROM ({field_groups_sql("current_profiles")}) GROUP BY ALL),
d AS (SELECT field, bin_start, category, abs(sum(part)) AS gap FROM (SELECT * FROM s UNION ALL SELECT * FROM l) GROUP BY ALL)
SELECT field, (SELECT count(*) FROM labelled) AS study_people, (SELECT count(*) FROM current_profiles) AS live_people,
       sum(gap) / 2 AS drift FROM d GROUP BY field
"""


def study_data_release(spark: SparkSession, root: str) -> DataFrame:
    """The labelled study data without ids, coarse enough that nobody can be singled out by body measures."""
    return release.release(labelled(spark, root))


def _release_sql() -> str:
    coarse = ", ".join(f"CASE WHEN {q.in_range(m)} THEN CAST({{0}} * floor({m} / {{0}}) AS INTEGER) END AS {m}_from" for m in release.MEASURES)
    steps, left = [], "labelled"
    for detail, width in enumerate([*release.WIDTHS, None], start=1):
        starts = coarse.format(width) if width else ", ".join(f"CAST(NULL AS INTEGER) AS {m}_from" for m in release.MEASURES)
        alike = f"OVER (PARTITION BY gender, {', '.join(release.STARTS)})"
        steps.append(f"""c{detail} AS (SELECT *, {detail} AS detail, {starts} FROM {left}),
d{detail} AS (SELECT *, count(*) {alike} >= 10 AND min(obesity_level) {alike} < max(obesity_level) {alike} AS safe FROM c{detail}),
l{detail} AS (SELECT * EXCLUDE (detail, safe, {', '.join(release.STARTS)}) FROM d{detail} WHERE NOT safe)""")
        left = f"l{detail}"
    parts = " UNION ALL ".join(f"SELECT {', '.join(release.RELEASED_COLUMNS)} FROM d{d} WHERE safe" for d in range(1, len(release.WIDTHS) + 2))
    return f"WITH {q.LABELLED_CTES}, {', '.join(steps)} {parts}"


STUDY_DATA_RELEASE_SQL = _release_sql()
