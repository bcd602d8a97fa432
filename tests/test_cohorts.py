import pytest

from cohortlab.plans import cohorts as P
from tests.compare import assert_same, duck

CASES = [
    ("attribute_cleaning", P.attribute_cleaning, P.ATTRIBUTE_CLEANING_SQL, None),
    ("labelled_profiles", P.labelled_profiles, P.LABELLED_PROFILES_SQL, ["person_id"]),
    ("unlabelled_people", P.unlabelled_people, P.UNLABELLED_PEOPLE_SQL, ["person_id"]),
    ("level_distribution_by_gender", P.level_distribution_by_gender, P.LEVEL_DISTRIBUTION_BY_GENDER_SQL, None),
    ("level_distribution_by_transport", P.level_distribution_by_transport, P.LEVEL_DISTRIBUTION_BY_TRANSPORT_SQL, None),
    ("level_distribution_by_age_band", P.level_distribution_by_age_band, P.LEVEL_DISTRIBUTION_BY_AGE_BAND_SQL, None),
    ("cohort_stats", P.cohort_stats, P.COHORT_STATS_SQL, ["gender", "age_band", "measure"]),
    ("bmi_histogram", P.bmi_histogram, P.BMI_HISTOGRAM_SQL, None),
    ("habit_vs_cohort", P.habit_vs_cohort, P.HABIT_VS_COHORT_SQL, ["person_id", "habit"]),
    ("level_vs_bmi_band_crosstab", P.level_vs_bmi_band_crosstab, P.LEVEL_VS_BMI_BAND_CROSSTAB_SQL, None),
    ("conflicting_attribute_rows", P.conflicting_attribute_rows, P.CONFLICTING_ATTRIBUTE_ROWS_SQL, ["person_id"]),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, folder, name, job, sql, key):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), duck(root), sql, key)


def test_cleaning_is_idempotent(spark, odd):
    from cohortlab.operators.intake import clean_attributes

    once = clean_attributes(P.cleaned_attributes(spark, odd).select("*"))
    assert once.exceptAll(P.cleaned_attributes(spark, odd)).count() == 0
    assert P.cleaned_attributes(spark, odd).exceptAll(once).count() == 0


def test_gender_shares_sum_to_one(spark, sf001):
    from pyspark.sql import functions as F

    sums = P.level_distribution_by_gender(spark, sf001).groupBy("gender").agg(F.sum("share").alias("s")).collect()
    assert sums and all(abs(r.s - 1.0) < 1e-9 for r in sums)
