"""Dashboard figures over the (filtered) analysis view.

Each figure is one hash aggregation with map-side partial aggregation, so a
borough or precinct holding a large share of the rows is pre-counted in every
map task and only a handful of partial counts per task cross the shuffle.
Rankings, shares and dense calendars then run on the few aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from blotter.functions import calendar, text
from blotter.operators.views import ANALYSIS_VIEW_SQL, FILTERED_VIEW_SQL, GEOCODED_VIEW_SQL, DashboardFilter


def _count_by(rows: DataFrame, *cols: str) -> DataFrame:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return rows.where(cond).groupBy(*cols).agg(F.count(F.lit(1)).alias("count"))


def coverage_by_year(view: DataFrame) -> DataFrame:
    """Per year, how many incidents the unset filter shows and which field the others lack."""
    return view.groupBy("year").agg(
        F.count("*").alias("incidents"), F.count_if(DashboardFilter().predicate()).alias("shown"),
        F.count_if(F.col("boro").isNull()).alias("missing_borough"),
        F.count_if(F.col("loc_of_occur_desc").isNull()).alias("missing_location_type"))


def count_by_year(rows: DataFrame) -> DataFrame:
    """Rows per year; years without rows are absent."""
    return _count_by(rows, "year")


def count_by_borough(rows: DataFrame) -> DataFrame:
    """Rows per non-null borough."""
    return _count_by(rows, "boro")


def count_by_hour(rows: DataFrame) -> DataFrame:
    """Rows per non-null hour of day."""
    return _count_by(rows, "hour")


def count_by_year_borough(rows: DataFrame) -> DataFrame:
    """Rows per (year, borough)."""
    return _count_by(rows, "year", "boro")


def count_by_weekday_hour(rows: DataFrame) -> DataFrame:
    """Rows per (weekday, hour) with the weekday's ordinal, Monday = 1."""
    counts = _count_by(rows, "day_of_week", "hour")
    return counts.select(calendar.weekday_ordinal("day_of_week").alias("day_ordinal"),
                         F.col("day_of_week").alias("day"), "hour", "count")


def _domain(spark_df: DataFrame, names, ordinal: str, label: str) -> DataFrame:
    entries = [F.struct(F.lit(i).alias(ordinal), F.lit(n).alias(label))
               for i, n in enumerate(names, start=1)]
    return spark_df.sparkSession.range(1).select(F.inline(F.array(*entries)))


def _dense_counts(rows: DataFrame, column: str, names, ordinal: str, label: str) -> DataFrame:
    counts = _count_by(rows, column).withColumnRenamed(column, label)
    domain = _domain(rows, names, ordinal, label)
    # The counts hold at most one row per calendar name: a bounded broadcast.
    return domain.join(F.broadcast(counts), label, "left").select(ordinal, label, "count")


def count_by_month(rows: DataFrame) -> DataFrame:
    """Twelve rows Jan..Dec, years pooled; an empty month has a null count."""
    return _dense_counts(rows, "month_name", calendar.MONTH_NAMES, "month_ordinal", "month_name")


def count_by_weekday(rows: DataFrame) -> DataFrame:
    """Seven rows Monday..Sunday; an empty day has a null count."""
    return _dense_counts(rows, "day_of_week", calendar.WEEKDAY_NAMES, "day_ordinal", "day")


def count_by_year_month(rows: DataFrame) -> DataFrame:
    """Monthly series from the first to the last month present, empty months 0."""
    counts = (rows.where(F.col("occur_date").isNotNull())
                  .groupBy(F.trunc("occur_date", "month").alias("period"))
                  .agg(F.count(F.lit(1)).alias("count")))
    # One row per month present; the empty months follow each up to the next one.
    following = F.lead("period").over(Window.orderBy("period"))
    until = F.coalesce(F.add_months(following, -1), F.col("period"))
    months = counts.withColumn("until", until).select(
        F.posexplode(F.sequence("period", "until", F.expr("INTERVAL 1 MONTH"))).alias("later", "month"), "count")
    return months.select(F.col("month").alias("period"),
                         F.when(F.col("later") == 0, F.col("count")).otherwise(0).cast("bigint").alias("count"))


def year_over_year_change(rows: DataFrame) -> DataFrame:
    """Yearly counts with the previous year's count and the relative change."""
    counts = count_by_year(rows)
    by_year = Window.orderBy("year")  # over one row per year
    before = F.when(F.lag("year").over(by_year) == F.col("year") - 1, F.lag("count").over(by_year))
    return counts.withColumn("previous_count", before).select(
        "year", "count", "previous_count",
        ((F.col("count") - F.col("previous_count")) / F.col("previous_count")).cast("double").alias("change"))


def _with_share(counts: DataFrame) -> DataFrame:
    # The window spans the aggregated rows only (one per group).
    return counts.withColumn("share", F.col("count") / F.sum("count").over(Window.partitionBy()))


def borough_share(rows: DataFrame) -> DataFrame:
    """Each borough's count and share of all rows with a borough."""
    return _with_share(count_by_borough(rows)).select("boro", "count", "share")


def location_type_share(rows: DataFrame) -> DataFrame:
    """Count and share per stored location type, shown with its display label."""
    counts = _count_by(rows, "loc_of_occur_desc")
    return _with_share(counts).select(text.display_label("loc_of_occur_desc").alias("location"),
                                      "count", "share")


def _top(counts: DataFrame, key: str, k: int) -> DataFrame:
    order = [F.col("count").desc(), F.col(key).asc()]
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_location_classes(rows: DataFrame, k: int = 8) -> DataFrame:
    """The k most frequent location classes, ties by class name."""
    top = _top(_count_by(rows, "loc_classfctn_desc"), "loc_classfctn_desc", k)
    return top.select("rank", F.col("loc_classfctn_desc").alias("type"), "count")


def top_precincts(rows: DataFrame, k: int = 15) -> DataFrame:
    """The k precincts with most rows, ties by the smaller number, labelled ``Precinct N``."""
    top = _top(_count_by(rows, "precinct"), "precinct", k)
    return top.select("rank", F.concat(F.lit("Precinct "), F.col("precinct").cast("string")).alias("precinct"),
                      "count")


def top_classes_per_borough(rows: DataFrame, k: int = 3) -> DataFrame:
    """The k most frequent location classes within each borough."""
    counts = _count_by(rows, "boro", "loc_classfctn_desc")
    w = Window.partitionBy("boro").orderBy(F.col("count").desc(), F.col("loc_classfctn_desc").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("boro", "rank", F.col("loc_classfctn_desc").alias("class"), "count")


def peak_hour(rows: DataFrame) -> DataFrame:
    """Most frequent hour as ``HH:00`` (ties to the smaller hour), ``N/A`` if none."""
    h = F.mode("hour", deterministic=True)
    return rows.agg(F.coalesce(F.concat(F.lpad(h.cast("string"), 2, "0"), F.lit(":00")),
                               F.lit("N/A")).alias("peak_hour"))


def peak_month(rows: DataFrame) -> DataFrame:
    """Most frequent month name (ties to the alphabetically first), ``N/A`` if none."""
    return rows.agg(F.coalesce(F.mode("month_name", deterministic=True), F.lit("N/A")).alias("peak_month"))


def kpi_counts(rows: DataFrame) -> DataFrame:
    """Total rows and distinct non-null boroughs and precincts (0, 0, 0 when empty)."""
    return rows.agg(F.count(F.lit(1)).alias("total"),
                    F.countDistinct("boro").alias("boroughs"),
                    F.countDistinct("precinct").alias("precincts"))


def kpi_counts_by_borough(rows: DataFrame) -> DataFrame:
    """Headline counts for every borough choice at once: rows and distinct precincts per borough."""
    return (rows.where(F.col("boro").isNotNull()).groupBy("boro")
                .agg(F.count(F.lit(1)).alias("total"), F.countDistinct("precinct").alias("precincts")))


def count_by_precinct_year(rows: DataFrame) -> DataFrame:
    """Rows per (precinct, year), the trend behind the top-precincts chart."""
    return _count_by(rows, "precinct", "year")


def dataset_summary(view: DataFrame) -> DataFrame:
    """Year span, total rows and distinct boroughs and precincts of the whole view."""
    return view.agg(F.min("year").alias("min_year"), F.max("year").alias("max_year"),
                    F.count(F.lit(1)).alias("total_rows"),
                    F.countDistinct("boro").alias("boroughs"),
                    F.countDistinct("precinct").alias("precincts"))


def map_density_grid(geocoded: DataFrame) -> DataFrame:
    """Rows per cell of 0.01 x 0.01 degrees."""
    return geocoded.groupBy(
        F.floor(F.col("latitude") * 100).cast("bigint").alias("lat_cell"),
        F.floor(F.col("longitude") * 100).cast("bigint").alias("lon_cell"),
    ).agg(F.count(F.lit(1)).alias("count"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over ``incidents`` and ``locations``, default filter.

_F = f"({FILTERED_VIEW_SQL}) f"

COUNT_BY_YEAR_SQL = f"SELECT year, count(*) AS count FROM {_F} GROUP BY year"
COUNT_BY_BOROUGH_SQL = f"SELECT boro, count(*) AS count FROM {_F} GROUP BY boro"
COUNT_BY_HOUR_SQL = f"SELECT hour, count(*) AS count FROM {_F} WHERE hour IS NOT NULL GROUP BY hour"
COUNT_BY_YEAR_BOROUGH_SQL = f"SELECT year, boro, count(*) AS count FROM {_F} GROUP BY year, boro"

_MONTHS_SQL = " UNION ALL ".join(f"SELECT {i} AS month_ordinal, '{n}' AS month_name"
                                 for i, n in enumerate(calendar.MONTH_NAMES, start=1))
_DAYS_SQL = " UNION ALL ".join(f"SELECT {i} AS day_ordinal, '{n}' AS day"
                               for i, n in enumerate(calendar.WEEKDAY_NAMES, start=1))

COUNT_BY_MONTH_SQL = f"""
SELECT CAST(m.month_ordinal AS INTEGER) AS month_ordinal, m.month_name, c.count
FROM ({_MONTHS_SQL}) m LEFT JOIN
  (SELECT month_name, count(*) AS count FROM {_F} GROUP BY month_name) c USING (month_name)"""

COUNT_BY_WEEKDAY_SQL = f"""
SELECT CAST(d.day_ordinal AS INTEGER) AS day_ordinal, d.day, c.count
FROM ({_DAYS_SQL}) d LEFT JOIN
  (SELECT day_of_week AS day, count(*) AS count FROM {_F} GROUP BY day_of_week) c USING (day)"""

COUNT_BY_WEEKDAY_HOUR_SQL = f"""
SELECT CAST(d.day_ordinal AS INTEGER) AS day_ordinal, d.day, c.hour, c.count
FROM (SELECT day_of_week AS day, hour, count(*) AS count FROM {_F}
      WHERE day_of_week IS NOT NULL AND hour IS NOT NULL GROUP BY day_of_week, hour) c
JOIN ({_DAYS_SQL}) d USING (day)"""

COUNT_BY_YEAR_MONTH_SQL = f"""
WITH c AS (SELECT CAST(date_trunc('month', occur_date) AS DATE) AS period, count(*) AS count
           FROM {_F} WHERE occur_date IS NOT NULL GROUP BY 1),
     p AS (SELECT CAST(unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH)) AS DATE) AS period
           FROM c HAVING count(*) > 0)
SELECT p.period, CAST(coalesce(c.count, 0) AS BIGINT) AS count FROM p LEFT JOIN c USING (period)"""

YEAR_OVER_YEAR_CHANGE_SQL = f"""
WITH c AS ({COUNT_BY_YEAR_SQL})
SELECT c.year, c.count, p.count AS previous_count,
  CAST((c.count - p.count) AS DOUBLE) / p.count AS change
FROM c LEFT JOIN c p ON p.year = c.year - 1"""

BOROUGH_SHARE_SQL = f"""
SELECT boro, count, count / sum(count) OVER () AS share FROM ({COUNT_BY_BOROUGH_SQL}) c"""

LOCATION_TYPE_SHARE_SQL = f"""
SELECT CASE t WHEN 'Outside' THEN 'Outdoors' WHEN 'Inside' THEN 'Indoors' ELSE t END AS location,
  count, count / sum(count) OVER () AS share
FROM (SELECT array_to_string(list_transform(regexp_extract_all(loc_of_occur_desc, '\\p{{L}}+|\\P{{L}}+'),
        lambda x: upper(x[1]) || lower(x[2:])), '') AS t, count(*) AS count
      FROM {_F} GROUP BY loc_of_occur_desc) c"""

TOP_LOCATION_CLASSES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, type) AS INTEGER) AS rank, type, count
FROM (SELECT loc_classfctn_desc AS type, count(*) AS count FROM {_F}
      WHERE loc_classfctn_desc IS NOT NULL GROUP BY 1) c
QUALIFY rank <= 8"""

TOP_PRECINCTS_SQL = f"""
SELECT rank, 'Precinct ' || CAST(p AS VARCHAR) AS precinct, count FROM (
  SELECT CAST(row_number() OVER (ORDER BY count DESC, p) AS INTEGER) AS rank, p, count
  FROM (SELECT precinct AS p, count(*) AS count FROM {_F} WHERE precinct IS NOT NULL GROUP BY 1) c
) r WHERE rank <= 15"""

TOP_CLASSES_PER_BOROUGH_SQL = f"""
SELECT boro, rank, class, count FROM (
  SELECT boro, CAST(row_number() OVER (PARTITION BY boro ORDER BY count DESC, class) AS INTEGER) AS rank,
    class, count
  FROM (SELECT boro, loc_classfctn_desc AS class, count(*) AS count FROM {_F}
        WHERE loc_classfctn_desc IS NOT NULL GROUP BY 1, 2) c
) r WHERE rank <= 3"""

PEAK_HOUR_SQL = f"""
SELECT coalesce((SELECT lpad(CAST(hour AS VARCHAR), 2, '0') || ':00' FROM {_F}
                 WHERE hour IS NOT NULL GROUP BY hour ORDER BY count(*) DESC, hour LIMIT 1), 'N/A') AS peak_hour"""

PEAK_MONTH_SQL = f"""
SELECT coalesce((SELECT month_name FROM {_F} WHERE month_name IS NOT NULL
                 GROUP BY month_name ORDER BY count(*) DESC, month_name LIMIT 1), 'N/A') AS peak_month"""

KPI_COUNTS_SQL = f"""
SELECT count(*) AS total, count(DISTINCT boro) AS boroughs, count(DISTINCT precinct) AS precincts FROM {_F}"""

KPI_COUNTS_BY_BOROUGH_SQL = f"""
SELECT boro, count(*) AS total, count(DISTINCT precinct) AS precincts FROM {_F} GROUP BY boro"""

COUNT_BY_PRECINCT_YEAR_SQL = f"""
SELECT precinct, year, count(*) AS count FROM {_F} WHERE precinct IS NOT NULL GROUP BY precinct, year"""

DATASET_SUMMARY_SQL = f"""
SELECT min(year) AS min_year, max(year) AS max_year, count(*) AS total_rows,
  count(DISTINCT boro) AS boroughs, count(DISTINCT precinct) AS precincts
FROM ({ANALYSIS_VIEW_SQL}) v"""

MAP_DENSITY_GRID_SQL = f"""
SELECT CAST(floor(latitude * 100) AS BIGINT) AS lat_cell, CAST(floor(longitude * 100) AS BIGINT) AS lon_cell,
  count(*) AS count
FROM ({GEOCODED_VIEW_SQL}) g GROUP BY 1, 2"""

COVERAGE_BY_YEAR_SQL = f"""
SELECT year, count(*) AS incidents,
  count(*) FILTER (year IS NOT NULL AND boro IS NOT NULL AND loc_of_occur_desc IS NOT NULL) AS shown,
  count(*) FILTER (boro IS NULL) AS missing_borough,
  count(*) FILTER (loc_of_occur_desc IS NULL) AS missing_location_type
FROM ({ANALYSIS_VIEW_SQL}) v GROUP BY year"""
