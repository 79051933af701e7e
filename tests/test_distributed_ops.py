"""Numbering, sampling, sketches and the analysis view, checked by brute force."""

from __future__ import annotations

import collections
import datetime as dt

from pyspark.sql import functions as F

from blotter.operators import reports, sampling, sketches, views
from blotter.plans import dashboard, jobs
from blotter.session import read_table


def test_sample_size_repeatability_and_membership(spark):
    rows = [(f"k{i % 900}", float(i % 13)) for i in range(1200)]  # repeated rows on purpose
    df = spark.createDataFrame(rows, "key string, v double")
    a = sampling.sample_rows(df, k=500, seed=42).collect()
    b = sampling.sample_rows(df.repartition(7), k=500, seed=42).collect()
    assert len(a) == 500
    assert collections.Counter(map(tuple, a)) == collections.Counter(map(tuple, b))
    assert not collections.Counter(map(tuple, a)) - collections.Counter(rows)
    assert sampling.sample_rows(df, k=5000).count() == 1200
    assert sampling.sample_rows(df.limit(0), k=10).count() == 0
    assert sampling.sample_rows(df, k=500, seed=7).collect() != a


def test_heavy_hitters_bounds_on_skewed_input(spark):
    # One value holds a third of the rows; the rest are spread thin.
    values = [47] * 3000 + [i % 400 for i in range(6000)] + [3] * 500
    df = spark.createDataFrame([(v,) for v in values], "precinct int").repartition(5)
    got = {r["precinct"]: r["approx_count"] for r in sketches.heavy_hitters(df, "precinct", 0.05).collect()}
    exact = collections.Counter(values)
    n = len(values)
    assert {p for p, c in exact.items() if c >= 0.05 * n} <= set(got)
    assert all(exact[p] >= 0.04 * n for p in got)
    assert all(abs(got[p] - exact[p]) <= 0.01 * n for p in got)


def test_approx_top_precincts_meets_its_bounds(spark, sf001):
    clean = jobs.clean_table(spark, sf001).where("precinct IS NOT NULL")
    exact = {r["precinct"]: r["count"] for r in clean.groupBy("precinct").count().collect()}
    n = sum(exact.values())
    got = {r["precinct"]: r["approx_count"] for r in jobs.approx_top_precincts(spark, sf001).collect()}
    assert {p for p, c in exact.items() if c >= 0.05 * n} <= set(got)
    assert all(exact[p] >= 0.04 * n and abs(got[p] - exact[p]) <= 0.01 * n for p in got)


def test_join_keeps_incidents_without_location(spark):
    inc = spark.createDataFrame(
        [("a", 1), ("b", None), ("c", 99), ("c", 99)],
        "incident_key string, location_id long").select(
        "incident_key", F.lit(None).cast("date").alias("occur_date"), F.lit(None).cast("string").alias("occur_time"),
        F.lit(2020).alias("year"), F.lit(1).alias("month"), F.lit("Jan").alias("month_name"),
        F.lit("Monday").alias("day_of_week"), F.lit(1).alias("hour"), "location_id")
    loc = spark.createDataFrame([(1, "Calder", 5, "Inside", "Street", "x", 1.0, 2.0), (7, "Ashford", 1, None, None, None, None, None)],
                                "location_id long, boro string, precinct int, loc_of_occur_desc string, "
                                "loc_classfctn_desc string, location_desc string, latitude double, longitude double")
    rows = sorted((r["incident_key"], r["boro"]) for r in views.join_incident_locations(inc, loc).collect())
    assert rows == [("a", "Calder"), ("b", None), ("c", None), ("c", None)]


def test_filter_labels_and_bounds(spark, sf001):
    view = jobs.view(spark, sf001)
    outdoors = views.filter_incidents(view, views.DashboardFilter(2010, 2012, "Calder", "Outdoors"))
    rows = outdoors.select("year", "boro", "loc_of_occur_desc").distinct().collect()
    assert rows and all(2010 <= r["year"] <= 2012 and r["boro"] == "Calder" and r["loc_of_occur_desc"] == "Outside"
                        for r in rows)


def test_empty_filter_gives_zero_kpis_and_dense_nulls(spark, sf001):
    rows = views.filter_incidents(jobs.view(spark, sf001), views.DashboardFilter(boro="Nowhere"))
    assert tuple(reports.kpi_counts(rows).first()) == (0, 0, 0)
    assert reports.peak_hour(rows).first()[0] == "N/A"
    assert reports.peak_month(rows).first()[0] == "N/A"
    months = reports.count_by_month(rows).collect()
    assert len(months) == 12 and all(r["count"] is None for r in months)
    assert len(reports.count_by_weekday(rows).collect()) == 7
    assert reports.count_by_year_month(rows).count() == 0
    assert reports.location_type_share(rows).count() == 0


def test_peaks_break_ties_to_the_smallest(spark):
    df = spark.createDataFrame([(3, "Jan"), (1, "Apr"), (3, "Apr"), (1, "Jan")], "hour int, month_name string")
    assert reports.peak_hour(df).first()[0] == "01:00"
    assert reports.peak_month(df).first()[0] == "Apr"


def test_top_precincts_tie_keeps_smaller_number(spark):
    rows = [(p,) for p, n in [(9, 2), (10, 2), (3, 5)] for _ in range(n)]
    df = spark.createDataFrame(rows, "precinct int")
    got = [(r["rank"], r["precinct"]) for r in reports.top_precincts(df, k=2).orderBy("rank").collect()]
    assert got == [(1, "Precinct 3"), (2, "Precinct 9")]


def test_dashboard_sections_equal_single_queries(spark, sf001):
    rep = {(r["section"], r["label"]): (r["count"], r["share"])
           for r in dashboard.dashboard_report(jobs.view(spark, sf001)).collect()}
    for r in jobs.count_by_year(spark, sf001).collect():
        assert rep[("year", str(r["year"]))][0] == r["count"]
    for r in jobs.borough_share(spark, sf001).collect():
        assert rep[("borough_share", r["boro"])] == (r["count"], r["share"])
    kpi = jobs.kpi_counts(spark, sf001).first()
    assert rep[("kpi", "total")][0] == kpi["total"]
    assert ("peak_hour", jobs.peak_hour(spark, sf001).first()[0]) in rep


def test_view_reads_whole_tables(spark, sf001):
    assert jobs.view(spark, sf001).count() == read_table(spark, sf001, "incidents").count()
