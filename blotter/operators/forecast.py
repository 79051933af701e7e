"""Monthly incidents expected in each borough.

A year's forecast is the city's last twelve months, moved on by half of
their growth over the year before (a square root), and divided by borough and
calendar month as the last years' incidents were.  Pooling the seasons of all
boroughs keeps those of small ones from following chance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Months whose incidents give the boroughs' shares, and those that give the seasons.
SHARE_MONTHS = 36
SEASON_MONTHS = 60


def monthly_counts(incidents: DataFrame, locations: DataFrame) -> DataFrame:
    """Incidents per borough and month (its first day); repeated incidents count once."""
    dated = incidents.where("occur_date IS NOT NULL AND location_id IS NOT NULL").select(
        "incident_key", "location_id", F.trunc("occur_date", "month").alias("month")).dropDuplicates(["incident_key"])
    placed = locations.where("boro IS NOT NULL").select("location_id", "boro")
    return dated.join(placed, "location_id").groupBy("boro", "month").agg(F.count("*").alias("count"))


def monthly_forecast(counts: DataFrame) -> DataFrame:
    """Forecasts for the last twelve known months and the twelve after them.

    ``counts`` has ``boro``, ``month`` and ``count``; the latest month in it
    counts as complete.  Forecasts of known months use only what came before
    those twelve, so they show how well the later ones can be trusted.
    Returns ``boro``, ``month``, ``actual`` (null for months to come) and
    ``forecast``, which is 0 where nothing is known from before.
    """
    last = counts.agg(F.max("month")).scalar()
    year_ago = F.add_months(last, -12)
    # All tables below have at most one row per borough and month.
    seen = counts.withColumn("origin", F.explode(F.array(year_ago, last))).where("month <= origin").withColumn(
        "age", F.months_between("origin", "month").cast("int"))

    def total(condition: str):
        return F.coalesce(F.sum(F.when(F.expr(condition), F.col("count"))), F.lit(0))

    city = seen.groupBy("origin").agg(
        total("age < 12").alias("year"), total("age >= 12 AND age < 24").alias("year_before"),
        total(f"age < {SHARE_MONTHS}").alias("shared"), total(f"age < {SEASON_MONTHS}").alias("seasons"))
    boroughs = seen.groupBy("origin", "boro").agg(total(f"age < {SHARE_MONTHS}").alias("of_boro"))
    seasons = seen.groupBy("origin", F.month("month").alias("calendar")).agg(
        total(f"age < {SEASON_MONTHS}").alias("of_month"))
    months = F.sequence(F.add_months(last, -11), F.add_months(last, 12), F.expr("INTERVAL 1 MONTH"))
    wanted = counts.select("boro").distinct().withColumn("month", F.explode(months)).withColumns({
        "known": F.col("month") <= last, "calendar": F.month("month")}).withColumn(
        "origin", F.when(F.col("known"), year_ago).otherwise(last))
    growth = F.when(F.col("year_before") > 0, F.sqrt(F.col("year") / F.col("year_before"))).otherwise(1.0)
    expected = (F.col("year") * growth * F.try_divide("of_boro", "shared") * F.try_divide("of_month", "seasons"))
    return (wanted.join(city, "origin", "left").join(boroughs, ["origin", "boro"], "left")
            .join(seasons, ["origin", "calendar"], "left").join(counts, ["boro", "month"], "left")
            .select("boro", "month", F.when(F.col("known"), F.coalesce("count", F.lit(0))).alias("actual"),
                    F.coalesce(expected, F.lit(0.0)).alias("forecast")))


# Reference SQL (DuckDB) over ``incidents`` and ``locations``.
MONTHLY_FORECAST_SQL = f"""
WITH counts AS (
  SELECT boro, CAST(date_trunc('month', occur_date) AS DATE) AS month, count(DISTINCT incident_key) AS n
  FROM incidents JOIN locations USING (location_id)
  WHERE occur_date IS NOT NULL AND boro IS NOT NULL GROUP BY ALL),
latest AS (SELECT max(month) AS t FROM counts),
wanted AS (
  SELECT boro, CAST(t + to_months(k) AS DATE) AS month, k <= 0 AS known,
    CAST(CASE WHEN k <= 0 THEN t - to_months(12) ELSE t END AS DATE) AS origin
  FROM (SELECT DISTINCT boro FROM counts), latest, (SELECT unnest(range(-11, 13)) AS k)),
figures AS (
  SELECT w.boro, w.month, w.known, any_value(a.n) AS actual,
    sum(c.n) FILTER (c.month > w.origin - INTERVAL 12 MONTH) AS year,
    sum(c.n) FILTER (c.month > w.origin - INTERVAL 24 MONTH AND c.month <= w.origin - INTERVAL 12 MONTH) AS year_before,
    sum(c.n) FILTER (c.month > w.origin - INTERVAL {SHARE_MONTHS} MONTH) AS shared,
    sum(c.n) FILTER (c.month > w.origin - INTERVAL {SHARE_MONTHS} MONTH AND c.boro = w.boro) AS of_boro,
    sum(c.n) FILTER (c.month > w.origin - INTERVAL {SEASON_MONTHS} MONTH) AS seasons,
    sum(c.n) FILTER (c.month > w.origin - INTERVAL {SEASON_MONTHS} MONTH AND month(c.month) = month(w.month)) AS of_month
  FROM wanted w LEFT JOIN counts a ON a.boro = w.boro AND a.month = w.month LEFT JOIN counts c ON c.month <= w.origin
  GROUP BY ALL)
SELECT boro, month, CASE WHEN known THEN coalesce(actual, 0) END AS actual,
  coalesce(year * coalesce(sqrt(year / nullif(year_before, 0)), 1) * (of_boro / shared) * (of_month / seasons), 0)
    AS forecast
FROM figures"""
