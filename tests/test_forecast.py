"""Monthly forecasts: no worse than last year's counts, and blind to the year they are tested on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from blotter.operators import forecast
from blotter.plans import jobs


def test_forecast_errs_no_more_than_the_year_before(spark, sf001):
    counts = forecast.monthly_counts(*(spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("incidents", "locations")))
    known = {(r["boro"], r["month"]): r["count"] for r in counts.collect()}
    rows = jobs.forecast_monthly_incidents(spark, sf001).where("actual IS NOT NULL").collect()
    assert len(rows) == 12 * len({boro for boro, _ in known})
    assert all(r["actual"] == known.get((r["boro"], r["month"]), 0) for r in rows)
    before = [known.get((r["boro"], r["month"].replace(year=r["month"].year - 1)), 0) for r in rows]
    assert sum(abs(r["forecast"] - r["actual"]) for r in rows) <= sum(
        abs(b - r["actual"]) for b, r in zip(before, rows))


def test_known_months_are_forecast_from_what_came_before(spark):
    months = [dt.date(2020 + k // 12, k % 12 + 1, 1) for k in range(40)]
    counts = spark.createDataFrame([(b, m, 5 + m.month * f) for b, f in (("A", 1), ("B", 3)) for m in months],
                                   "boro string, month date, count long")
    changed = counts.withColumn("count", F.when(F.col("month") > months[-13], 1000).otherwise(F.col("count")))

    def forecasts(df):
        return {tuple(r)[:2]: r["forecast"] for r in forecast.monthly_forecast(df).where("actual IS NOT NULL").collect()}

    assert forecasts(counts) == forecasts(changed) and len(forecasts(counts)) == 24


def test_short_and_empty_histories(spark):
    one = spark.createDataFrame([("A", dt.date(2024, 5, 1), 7)], "boro string, month date, count long")
    rows = {r["month"]: (r["actual"], r["forecast"]) for r in forecast.monthly_forecast(one).collect()}
    assert len(rows) == 24 and rows[dt.date(2024, 5, 1)] == (7, 0.0) and rows[dt.date(2024, 4, 1)] == (0, 0.0)
    assert rows[dt.date(2025, 5, 1)] == (None, 7.0)
    assert forecast.monthly_forecast(one.limit(0)).count() == 0
