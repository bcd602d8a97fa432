"""Small hand-written inputs at the edges of jobs."""

from cohortlab.operators.cohorts import bmi_histogram
from cohortlab.operators.wellness import day_blocks, stress_drivers
from cohortlab.sources.csv_ingest import parse_attribute_lines

ROW = '7,{gender},30,170,70,yes,no,3,3,no,no,2,no,1,2,no,Car'


def test_long_and_oddly_quoted_fields(spark):
    long = "x" * 1_000_000
    lines = [("f", 2, ROW.format(gender=f'"{long}"')), ("f", 3, ROW.format(gender='"Male"x')), ("f", 4, ROW.format(gender='"a,""b"""'))]
    rows = parse_attribute_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string")).orderBy("line_no").collect()
    assert [r.gender for r in rows] == [long, '"Male"x', 'a,"b"']
    assert not any(r.malformed for r in rows)


def test_factor_without_responses_has_a_row(spark):
    rows = spark.createDataFrame([(1, None, 30, 10), (2, None, 60, 20)], "workload int, social_support int, relaxation_min int, stress int")
    assert {r.factor: r.n for r in stress_drivers(rows).collect()} == {"workload": 2, "social_support": 0, "relaxation_min": 2}


def test_overlong_day_number(spark):
    plans = spark.createDataFrame([(1, 1, "Day 99999999999: rest\nDay 2: walk")], "plan_id long, person_id long, plan_text string")
    assert [(r.seq, r.plan_day, r.body) for r in day_blocks(plans).collect()] == [(1, None, "rest"), (2, 2, "walk")]


def test_histogram_of_fractional_width(spark):
    people = spark.createDataFrame([(200.0, 80.0), (200.0, 82.4), (200.0, 83.0)], "height double, weight double")
    assert {r.bin_start: r.n for r in bmi_histogram(people, 0.5).collect()} == {20.0: 1, 20.5: 2}
