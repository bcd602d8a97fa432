import os

from pyspark.sql import functions as F

from cohortlab.plans import profiles as P
from cohortlab.sources import tables_store as T


def _rows(df, key):
    return sorted(map(tuple, df.select(*sorted(df.columns)).collect()), key=lambda r: str(r))


def test_upsert_in_batches_equals_batch_result_and_is_rerunnable(spark, odd, scratch):
    subs = P.submissions(spark, odd)
    # Load newest submissions first, so older ones arrive late.
    with_s = subs.withColumn("_r", F.unix_micros("ts"))
    median = with_s.agg(F.percentile("_r", 0.5)).first()[0]
    newer = with_s.filter(F.col("_r") >= median).drop("_r")
    older = with_s.filter(F.col("_r") < median).drop("_r")
    acc, quar, prof, hist = (os.path.join(scratch, x) for x in ("acc", "quar", "prof", "hist"))
    acc2, quar2 = os.path.join(scratch, "acc2"), os.path.join(scratch, "quar2")
    for batch in (newer, older, older, newer):  # the last two are reruns
        T.merge_current_profiles(spark, batch, acc, quar, prof)
        T.merge_profile_history(spark, batch, acc2, quar2, hist)
    got = T.read_maintained(spark, prof).select(*P.current_profiles(spark, odd).columns)
    assert _rows(got, "person_id") == _rows(P.current_profiles(spark, odd), "person_id")
    got_h = T.read_maintained(spark, hist).select(*P.profile_history_scd2(spark, odd).columns)
    assert _rows(got_h, "person_id") == _rows(P.profile_history_scd2(spark, odd), "person_id")
    accepted = spark.read.parquet(acc)
    rejected = spark.read.parquet(quar)
    assert accepted.count() == accepted.select("event_id").distinct().count()
    assert accepted.count() + rejected.count() == subs.select("event_id").distinct().count()


def test_raw_and_repaired_submissions_are_stored_once(spark, odd, scratch):
    first_week = F.col("ts") < "2025-01-08"  # tables are stored by day
    raw = spark.read.parquet(f"{odd}/raw_submissions.parquet").filter(first_week)
    for name, load, rows in (
        ("raw", T.load_raw_submissions, raw),
        ("repaired", T.load_repaired_submissions, P.submissions(spark, odd).filter(first_week)),
    ):
        good, bad = os.path.join(scratch, name), os.path.join(scratch, name + "-bad")
        for _ in range(2):
            load(spark, rows, good, bad)
        accepted, rejected = spark.read.parquet(good), spark.read.parquet(bad)
        assert accepted.count() + rejected.count() == rows.select("event_id").distinct().count()
        assert dict(accepted.dtypes)["age"] == "int" and rejected.filter(F.size("violations") == 0).isEmpty()
    kept = spark.read.parquet(os.path.join(scratch, "raw-bad")).select("event_id", "age", "height")
    assert dict(kept.dtypes)["age"] == "string"
    assert kept.exceptAll(raw.select("event_id", "age", "height").distinct()).isEmpty()


def test_batches_without_rejected_rows_can_be_loaded_twice(spark, odd, scratch):
    good = P.submission_intake_strict(spark, odd).filter("accepted")
    few = P.submissions(spark, odd).join(good.orderBy("person_id", "event_id").limit(40).select("event_id"), "event_id", "left_semi").checkpoint()
    accepted, rejected, profiles = (os.path.join(scratch, name) for name in ("accepted", "rejected", "profiles"))
    for _ in range(2):
        T.merge_current_profiles(spark, few, accepted, rejected, profiles)
    assert spark.read.parquet(accepted).count() == few.select("event_id").distinct().count()
    assert T.read_maintained(spark, profiles).count() == few.select("person_id").distinct().count()


def test_a_load_reads_only_the_buckets_it_touches(spark, odd, scratch):
    rows = P.submissions(spark, odd)
    accepted, rejected = (os.path.join(scratch, name) for name in ("ledger", "rest"))
    T.load_submissions(spark, rows, accepted, rejected)
    one = rows.select("person_id").distinct().orderBy("person_id").limit(1)
    ledger = T._ledger_of(spark, accepted, one)
    bucket = one.select(T.person_bucket()).first()[0]
    plan = ledger._jdf.queryExecution().toString()
    assert "bucket#" in plan and f" = {bucket})" in plan[plan.index("PartitionFilters") :]
