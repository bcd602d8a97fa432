"""Maintained tables: the accepted-submission ledger, current profiles and history.

The accepted submissions are the ledger every derived table is recomputed
from. It is laid out by a hash bucket of person_id and by quarter of the
submit day. A load appends only events not already in the ledger, then
recomputes the derived rows of exactly the people the batch touches and
upserts them into tables with the same buckets. Only buckets with touched
people are read and rewritten. Every step is a function of the ledger, so
rerunning a load, or running it after a failure at any point, leaves the same
tables; a late, older submission can never displace a newer one.

Rewriting a table that the same job reads is cut from its lineage first with
``checkpoint()`` (in the cluster's shared checkpoint folder).
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.columns import utc_date
from cohortlab.operators.intake import check_submissions, conform_profiles, repaired_verdicts
from cohortlab.operators.profiles import current_profiles as _current, profile_history as _history
from cohortlab.schema import FORM_COLUMNS, SUBMISSIONS_SCHEMA
from cohortlab.session import read_folder, work_dir


def _cut(df: DataFrame) -> DataFrame:
    work_dir(df.sparkSession)  # make sure a checkpoint folder is set
    return df.checkpoint(eager=True)


PERSON_BUCKETS = 64


def person_bucket(buckets: int = PERSON_BUCKETS) -> Column:
    return F.pmod(F.xxhash64("person_id"), F.lit(buckets)).cast("int")


def _touched(rows: DataFrame, *columns: str) -> Column:
    """Whether a stored row lies in the same folders as any of ``rows``, as constants that prune folders when planning.

    There are at most as many constants as there are buckets and quarters.
    """
    found = rows.agg(*[F.collect_set(c).alias(c) for c in columns]).first()
    return reduce(and_, [F.col(c).isin(found[c]) for c in columns])


def append_new_events(spark: SparkSession, rows: DataFrame, path: str, key: str = "event_id") -> DataFrame:
    """Append rows whose ``key`` is not yet stored at ``path``, laid out by person bucket and quarter.

    Copies of an event agree in person and time, so only the folders that
    the new rows fall in are read, not the whole table. Returns the rows
    actually appended.
    """
    quarter = F.trunc(utc_date("ts"), "quarter")
    rows = _cut(rows.dropDuplicates([key]).withColumn("bucket", person_bucket()).withColumn("quarter", quarter))
    stored = read_folder(spark, path, rows.schema).where(_touched(rows, "bucket", "quarter")).select(key)
    fresh = _cut(rows.join(stored, key, "left_anti"))
    fresh.hint("rebalance", "bucket", "quarter").write.mode("append").partitionBy("bucket", "quarter").parquet(path)
    return fresh


def load_submissions(spark: SparkSession, submissions: DataFrame, accepted_path: str, quarantine_path: str) -> DataFrame:
    """Split a batch of submissions into the accepted ledger and the quarantine, once per event.

    Accepted rows keep all 18 typed fields; rejected rows keep them too, with
    their violations. Returns the batch's distinct verdicts.
    """
    checked = check_submissions(submissions)
    cols = ["event_id", "ts", "received_at", "person_id", *FORM_COLUMNS]
    append_new_events(spark, checked.filter("accepted").select(*cols), accepted_path)
    append_new_events(spark, checked.filter(~F.col("accepted")).select(*cols, "violations"), quarantine_path)
    return checked.select("event_id", "person_id", "ts", "accepted", "violations").dropDuplicates(["event_id"])


def load_repaired_submissions(spark: SparkSession, submissions: DataFrame, accepted_path: str, quarantine_path: str) -> None:
    """Repair a batch as the form does, then store accepted and rejected rows, once per event."""
    checked = _cut(repaired_verdicts(submissions))
    append_new_events(spark, checked.filter("accepted").drop("accepted", "violations"), accepted_path)
    append_new_events(spark, checked.filter(~F.col("accepted")).drop("accepted"), quarantine_path)


def load_raw_submissions(spark: SparkSession, raw: DataFrame, accepted_path: str, quarantine_path: str) -> None:
    """Store a batch of untyped submissions, once per event.

    Accepted rows are stored with typed fields. Rejected ones keep the text
    they came with, with their violations and the fields that did not convert.
    """
    keys = ["event_id", "person_id", "ts"]
    source = raw.withColumn("source", F.struct(*FORM_COLUMNS))
    checked = _cut(check_submissions(conform_profiles(source, [*keys, "source"])))
    append_new_events(spark, checked.filter("accepted").select(*keys, *FORM_COLUMNS), accepted_path)
    rejected = checked.filter(~F.col("accepted")).select(*keys, "source.*", "violations", "cast_failures")
    append_new_events(spark, rejected, quarantine_path)


def _ledger_of(spark: SparkSession, accepted_path: str, people: DataFrame) -> DataFrame:
    """All accepted submissions of ``people``, read from their buckets only."""
    folders = [T.StructField("bucket", T.IntegerType()), T.StructField("quarter", T.DateType())]
    ledger = read_folder(spark, accepted_path, T.StructType(SUBMISSIONS_SCHEMA.fields + folders))
    return ledger.where(_touched(people.select(person_bucket().alias("bucket")), "bucket")).join(people, "person_id", "left_semi")


def _upsert(spark: SparkSession, path: str, updated: DataFrame, touched: DataFrame, buckets: int = PERSON_BUCKETS) -> DataFrame:
    """Replace the rows of ``touched`` people at ``path`` by ``updated``; keep everyone else's.

    The table is partitioned by a hash bucket of person_id, and only the
    buckets holding touched people are read, merged and overwritten (dynamic
    partition overwrite); all other buckets are left as they are.
    """
    updated = updated.withColumn("bucket", person_bucket(buckets))
    stored = read_folder(spark, path, updated.schema).where(_touched(touched.select(person_bucket(buckets).alias("bucket")), "bucket"))
    table = _cut(stored.join(touched, "person_id", "left_anti").unionByName(updated))
    table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)
    return table.drop("bucket")


def read_maintained(spark: SparkSession, path: str) -> DataFrame:
    """A maintained table without its bucket column."""
    return spark.read.parquet(path).drop("bucket")


def merge_current_profiles(
    spark: SparkSession, submissions: DataFrame, accepted_path: str, quarantine_path: str, profiles_path: str
) -> DataFrame:
    """Load a batch of submissions and upsert the current profile of every person it touches."""
    load_submissions(spark, submissions, accepted_path, quarantine_path)
    touched = submissions.select("person_id").distinct()
    ledger = _ledger_of(spark, accepted_path, touched)
    return _upsert(spark, profiles_path, _current(ledger), touched)


def merge_profile_history(
    spark: SparkSession, submissions: DataFrame, accepted_path: str, quarantine_path: str, history_path: str
) -> DataFrame:
    """Load a batch and rebuild the version history of every person it touches.

    A person's open (current) row is closed by a newer version and the new
    versions appended; untouched people keep their rows as they are.
    """
    load_submissions(spark, submissions, accepted_path, quarantine_path)
    touched = submissions.select("person_id").distinct()
    ledger = _ledger_of(spark, accepted_path, touched)
    return _upsert(spark, history_path, _history(ledger), touched)
