import os

import pytest
from pyspark.sql import functions as F

from cohortlab.plans import ingest as P
from cohortlab.sources import csv_ingest
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_csv_ingest_matches_reference_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(P.attribute_csv_ingest(spark, root), duck(root), P.ATTRIBUTE_CSV_INGEST_SQL, ["file_name", "line_no"])


def test_csv_parsing_rules(spark):
    # Lines made up for the test: header, BOM, CR, quotes, bad numbers, wrong field counts.
    header = csv_ingest.HEADER
    good = "7,Female,31,170.5,60,yes,no,3,3,Sometimes,no,2.0,no,1,2,No,Walking"
    rows = [
        ("a.csv", 1, "﻿" + header),
        ("a.csv", 2, good + "\r"),
        ("a.csv", 3, '8,"Male",40,"1,72",80,yes,no,3,3,Sometimes,no,2.0,no,1,2,No,Car'),
        ("a.csv", 4, "9,Male,31.5,170,80,yes,no,3,3,Sometimes,no,2.0,no,1,2,No,Car"),
        ("a.csv", 5, "10,Male,30,175cm,80,yes,no,3,3,Sometimes,no,2.0,no,1,2,No,Car"),
        ("a.csv", 6, "   "),
        ("a.csv", 7, "11,Male,,170,80,yes,no,3,3,Sometimes,no,,no,1,2,No, Car "),
        ("a.csv", 8, header),
        ("a.csv", 9, "12,Male,30,170,80,yes,no,3,3,Sometimes,no,2.0,no,1,2,No"),
        ("a.csv", 10, 'twenty,Male,30,170,80,yes,no,3,3,Sometimes,no,2.0,no,1,2,No,"A ""quoted"" bus"'),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = {r.line_no: r for r in csv_ingest.parse_attribute_lines(df).collect()}
    assert sorted(got) == [2, 3, 4, 5, 7, 9, 10]
    assert not got[2].malformed and got[2].height == 170.5 and got[2].mtrans == "Walking"
    assert got[3].reason == "height"  # quoted "1,72" is one field that is not a number
    assert got[4].reason == "age" and got[4].person_id is None
    assert got[5].reason == "height"
    assert not got[7].malformed and got[7].age is None and got[7].ch2o is None and got[7].mtrans == " Car "
    assert got[9].reason == "field_count"
    assert got[10].reason == "person_id"


def test_reingesting_the_same_files_adds_nothing(spark, scratch):
    src = os.path.join(scratch, "csv")
    os.makedirs(src)
    header = csv_ingest.HEADER
    with open(os.path.join(src, "batch1.csv"), "w") as f:
        f.write(header + "\n" + "1,Male,30,170,80,yes,no,3,3,Sometimes,no,2.0,no,1,2,No,Car\n" + "2,Male,thirty\n")
    good, bad = os.path.join(scratch, "good"), os.path.join(scratch, "bad")
    for _ in range(2):
        P.ingest_attribute_files(spark, src, good, bad)
    g = spark.read.parquet(good)
    b = spark.read.parquet(bad)
    assert g.count() == 1 and b.count() == 1
    assert b.first().reason == "field_count" and b.first().line_no == 3
    assert dict(g.dtypes)["age"] == "int" and dict(g.dtypes)["height"] == "double"


def test_sql_explore_binds_parameters(spark, sf001):
    df = P.sql_explore(spark, sf001, args={"min_age": 10, "max_age": 90})
    narrow = P.sql_explore(spark, sf001, args={"min_age": 40, "max_age": 49})
    total = df.agg(F.sum("people")).first()[0]
    assert total > 0 and narrow.agg(F.sum("people")).first()[0] < total


def test_line_numbers_survive_split_reading(spark, scratch):
    src = os.path.join(scratch, "big")
    os.makedirs(src)
    n = 30_000
    with open(os.path.join(src, "big.csv"), "w") as f:
        f.write("h\n" + "".join(f"{i},row\r\n" for i in range(2, n + 1)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        assert spark.read.text(src).rdd.getNumPartitions() > 1  # the file is read in several splits
        got = csv_ingest.read_csv_lines(spark, src).select("line_no", "line").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == n
    assert all(r.line == ("h" if r.line_no == 1 else f"{r.line_no},row\r") for r in got)


def test_a_corrected_upload_leaves_no_stale_rows(spark, scratch):
    # Lines made up for the test: one label file with a bad line, then the mended file.
    def upload(*levels):
        lines = ["person_id,obesity_level,recorded_on", *(f"{i},{v},2025-03-0{i}" for i, v in enumerate(levels, 1))]
        rows = [("a.csv", n, line) for n, line in enumerate(lines, 1)]
        parsed = csv_ingest.parse_label_lines(spark.createDataFrame(rows, "file_name string, line_no long, line string"))
        csv_ingest.write_ingest(parsed, good, bad)
        return [csv_ingest.read_ingested(spark, p).count() for p in (good, bad)]

    good, bad = os.path.join(scratch, "good"), os.path.join(scratch, "bad")
    assert upload("3", "high") == [1, 1]
    assert csv_ingest.read_ingested(spark, bad).first().line == "2,high,2025-03-02"
    assert upload("3", "4") == [2, 0]
    assert upload("3", "4") == [2, 0]
    assert upload("x", "2.5") == [0, 2]


def test_a_clean_file_can_be_uploaded_twice(spark, scratch):
    # Lines made up for the test.
    lines = [("a.csv", 1, "person_id,obesity_level,recorded_on"), ("a.csv", 2, "7,3,2025-03-01")]
    parsed = csv_ingest.parse_label_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    good, bad = os.path.join(scratch, "good"), os.path.join(scratch, "bad")
    for _ in range(2):
        csv_ingest.write_ingest(parsed, good, bad)
        assert [csv_ingest.read_ingested(spark, path).count() for path in (good, bad)] == [1, 0]


def test_loading_study_files_again_changes_nothing(spark, odd, scratch):
    attributes, labels = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("attribute_csv", "outcome_csv"))
    want = sorted(map(str, P.study_files_load(spark, odd).collect()))
    for _ in range(2):
        assert sorted(map(str, P.load_study_files(spark, attributes, labels, scratch).collect())) == want
