"""A non-default filter state, checked against a brute-force filter of the collected view."""

from __future__ import annotations

import collections

from blotter.operators import reports, views
from blotter.plans import dashboard, jobs

FILTER = views.DashboardFilter(first_year=2015, last_year=2020, boro="Briarwood", location_type="Outdoors")


def _passes(r) -> bool:
    return (r["year"] is not None and 2015 <= r["year"] <= 2020 and r["boro"] == "Briarwood"
            and r["loc_of_occur_desc"] is not None and r["loc_of_occur_desc"].title() == "Outside")


def test_selected_filter_figures(spark, sf001):
    view = jobs.view(spark, sf001)
    kept = [r for r in view.collect() if _passes(r)]
    assert kept
    rows = views.filter_incidents(view, FILTER)
    assert rows.count() == len(kept)

    by_year = collections.Counter(r["year"] for r in kept)
    assert {r["year"]: r["count"] for r in reports.count_by_year(rows).collect()} == dict(by_year)

    kpi = reports.kpi_counts(rows).first()
    assert (kpi["total"], kpi["boroughs"], kpi["precincts"]) == (
        len(kept), 1, len({r["precinct"] for r in kept if r["precinct"] is not None}))

    hours = collections.Counter(r["hour"] for r in kept if r["hour"] is not None)
    top = max(hours.values())
    assert reports.peak_hour(rows).first()[0] == f"{min(h for h, c in hours.items() if c == top):02d}:00"

    report = {(r["section"], r["label"]): r["count"] for r in dashboard.dashboard_report(view, FILTER).collect()}
    assert report[("kpi", "total")] == len(kept)
    assert all(report[("year", str(y))] == c for y, c in by_year.items())
    assert report[("location_type", "Outdoors")] == len(kept)
