"""Reports over a few made-up incidents, with expected rows written out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.operators import reports
from blotter.operators.views import DashboardFilter
from blotter.plans import dashboard


@pytest.fixture(scope="module")
def view(spark):
    rows = [  # made-up incidents
        ("1", dt.date(2018, 1, 5), 23, "Briarwood", 47, "Outside", "Street"),
        ("2", dt.date(2018, 3, 5), 23, "Briarwood", 47, "Outside", "Street"),
        ("3", dt.date(2020, 3, 6), 1, "Briarwood", 40, "Outside", None),
        ("4", dt.date(2020, 3, 6), 1, "Briarwood", 40, "Inside", "House"),
        ("5", dt.date(2024, 1, 1), 1, "Briarwood", 40, "Outside", "House"),
        ("6", dt.date(2019, 1, 1), 1, "Calder", 9, "Outside", "House"),
    ]
    df = spark.createDataFrame(rows, "incident_key string, occur_date date, hour int, boro string, precinct int, "
                                     "loc_of_occur_desc string, loc_classfctn_desc string")
    return df.withColumns({"year": F.year("occur_date"), "month_name": F.date_format("occur_date", "MMM"),
                           "day_of_week": F.date_format("occur_date", "EEEE")})


def test_report_for_a_selected_filter(view):
    out = dashboard.dashboard_report(view, DashboardFilter(2018, 2023, "Briarwood", "Outdoors"))
    got = {(r["section"], r["label"]): (r["count"], r["share"]) for r in out.collect()}
    assert got["kpi", "total"] == (3, None) and got["kpi", "precincts"] == (2, None)
    assert got["peak_hour", "23:00"] == (None, None) and got["peak_month", "Mar"] == (None, None)
    assert got["year", "2018"] == (2, None) and got["year", "2020"] == (1, None) and ("year", "2024") not in got
    assert got["borough_share", "Briarwood"] == (3, 1.0) and got["location_type", "Outdoors"] == (3, 1.0)
    assert got["month", "Jan"] == (1, None) and got["month", "Feb"] == (None, None)
    assert got["precinct", "Precinct 47"] == (2, None)


def test_series_with_gaps(view):
    months = {str(r["period"]): r["count"] for r in reports.count_by_year_month(view.where("year = 2018")).collect()}
    assert months == {"2018-01-01": 1, "2018-02-01": 0, "2018-03-01": 1}
    years = {r["year"]: (r["count"], r["previous_count"], r["change"])
             for r in reports.year_over_year_change(view).collect()}
    assert years == {2018: (2, None, None), 2019: (1, 2, -0.5), 2020: (2, 1, 1.0), 2024: (1, None, None)}
