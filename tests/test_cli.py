import os

from cohortlab.__main__ import jobs, main


def test_cli_runs_a_job_and_writes_it(spark, odd, scratch):
    assert "level_distribution_by_gender" in jobs()
    out = os.path.join(scratch, "out")
    assert main(["level_distribution_by_gender", odd, out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["gender", "obesity_level", "n", "share"] and written.count() > 0
