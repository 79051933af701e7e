"""The command-line entry runs a job and writes its result."""

from __future__ import annotations

from blotter.__main__ import job_names, main
from blotter.plans import jobs
from blotter.session import scratch_path
from comparing import rows_of_spark


def test_cli_writes_a_job_result(spark, sf0001):
    out = scratch_path(spark, "cli")
    main(["count_by_year", sf0001, "--out", out])
    assert rows_of_spark(spark.read.parquet(out)) == rows_of_spark(jobs.count_by_year(spark, sf0001))


def test_cli_lists_jobs_not_helpers():
    names = job_names()
    assert "dashboard_report" in names and "etl_full_load" in names
    assert "view" not in names and "raw_records" not in names
