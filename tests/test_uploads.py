"""Study files taken in as a stream: any order, restarts, repeated uploads."""

import os

import pytest
from pyspark.sql import functions as F

from cohortlab.plans import ingest, streams
from cohortlab.streaming import jobs, uploads
from tests.compare import assert_same, duck

TABLES = ("attribute_csv", "outcome_csv")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_final_state_matches_reference_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(streams.stream_study_uploads(spark, root), duck(root), ingest.STUDY_FILES_LOAD_SQL, ["person_id"])


def test_arrival_in_pieces_with_restarts_and_repeated_files(spark, odd, scratch):
    lines = {table: spark.read.parquet(os.path.join(odd, f"{table}.parquet")) for table in TABLES}
    sink, checkpoint = os.path.join(scratch, "sink"), os.path.join(scratch, "checkpoint")
    again = F.concat(F.lit("again-"), "file_name")
    half = F.pmod(F.xxhash64("file_name", "line_no"), F.lit(2))
    arrivals = [  # labels first, then attributes in two parts, then everything once more, under old and new names
        (lines["attribute_csv"].limit(0), lines["outcome_csv"]),
        (lines["attribute_csv"].where(half == 0), lines["outcome_csv"].limit(0)),
        (lines["attribute_csv"].where(half == 1), lines["outcome_csv"].limit(0)),
        (lines["attribute_csv"], lines["outcome_csv"]),
        (lines["attribute_csv"].withColumn("file_name", again), lines["outcome_csv"].limit(0)),
    ]
    counts = []
    for arrival in arrivals:
        for table, part in zip(TABLES, arrival, strict=True):
            part.coalesce(1).write.mode("append").parquet(os.path.join(scratch, "in", f"{table}.parquet"))
        read = [jobs.read_stream(spark, os.path.join(scratch, "in"), table) for table in TABLES]
        uploads.start_study_uploads(*read, sink, checkpoint).awaitTermination()
        counts.append((uploads.read_study(spark, sink).count(), uploads.read_quarantine(spark, sink).count()))
    assert counts[0][0] == 0 < counts[1][0] and counts[2] == counts[3] and counts[4][0] == counts[3][0]
    assert_same(uploads.read_study(spark, sink), duck(odd), ingest.STUDY_FILES_LOAD_SQL, ["person_id"])
    quarantined = uploads.read_quarantine(spark, sink)
    assert quarantined.count() == quarantined.distinct().count() > 0
