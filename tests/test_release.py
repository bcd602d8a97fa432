from collections import Counter

from cohortlab.operators.release import release_report, write_release
from cohortlab.plans import cohorts


def test_groups_are_large_enough_and_everyone_is_counted(spark, sf001, scratch):
    released = cohorts.study_data_release(spark, sf001)
    write_release(released, f"{scratch}/release")
    rows = spark.read.parquet(f"{scratch}/release").collect()
    groups = Counter((r.detail, r.gender, r.age_from, r.height_from, r.weight_from) for r in rows)
    assert min(groups.values()) >= 10 and len({group[0] for group in groups}) > 1
    people = {r.detail: r.people for r in release_report(cohorts.labelled(spark, sf001)).collect()}
    assert sum(people.values()) == cohorts.labelled(spark, sf001).count()
    people.pop(None, None)
    assert people == Counter(r.detail for r in rows)
