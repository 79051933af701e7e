"""Physical plan shape: pushed filters, pruned scans, no pairwise joins, no per-row Python."""

from __future__ import annotations

import re

import pytest

from blotter.plans import jobs

JOBS = [
    jobs.clean_records, jobs.dedup_by_key, jobs.sort_chronologically, jobs.build_locations,
    jobs.join_incident_locations, jobs.count_by_year, jobs.kpi_counts, jobs.dashboard_report,
    jobs.sample_map_points, jobs.top_precincts, jobs.check_key_constraints, jobs.late_arrival_report,
    jobs.duplicate_key_report, jobs.raw_column_profile, jobs.reconcile_raw_with_loaded,
    jobs.approx_distinct_incident_keys, jobs.source_paged_api, jobs.fetch_failure_report,
    jobs.refresh_change_summary,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_pairwise_joins_or_row_python(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not re.search(r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan)


def test_dashboard_filters_reach_the_scans(spark, sf001):
    plan = _plan(jobs.count_by_year(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(boro\)[^\]]*IsNotNull\(loc_of_occur_desc\)", plan)
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(occur_date\)", plan)


def test_year_range_reaches_the_incidents_scan(spark, sf001):
    from blotter.operators import views
    rows = views.filter_incidents(jobs.view(spark, sf001), views.DashboardFilter(2015, 2016))
    plan = _formatted(rows)
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(occur_date,2015-01-01\)", plan)
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(occur_date,2016-12-31\)", plan)


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.parse_dates(spark, sf001))
    assert "ReadSchema: struct<src_order:bigint,occur_date:string>" in plan
    plan = _plan(jobs.approx_distinct_incident_keys(spark, sf001))
    assert "ReadSchema: struct<incident_key:string>" in plan


def test_dedup_limits_each_key_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.dedup_by_key(spark, sf001))
    assert re.search(r"WindowGroupLimit .*Partial", plan)
