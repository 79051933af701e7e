"""The dashboard's analysis view, its filter and the filter's choices."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from blotter.functions import calendar, text
from blotter.schemas import VIEW_COLUMNS, VIEW_INCIDENT_COLUMNS, VIEW_LOCATION_COLUMNS

# Incidents without a location id can never match; they get a spread-out join
# key in this many buckets so that many of them do not meet in one task.
NULL_KEY_BUCKETS = 1024


def join_incident_locations(incidents: DataFrame, locations: DataFrame) -> DataFrame:
    """Left join incidents to locations on ``location_id``: the 15-column view.

    Every incidents row is kept once (``location_id`` is unique in
    locations); rows with a null or unknown id get null location columns.
    """
    salt = F.pmod(F.xxhash64("incident_key", "occur_date", "occur_time"), F.lit(NULL_KEY_BUCKETS))
    inc = incidents.select(*VIEW_INCIDENT_COLUMNS, "location_id",
                           F.coalesce(F.col("location_id"), salt).alias("_join_key"))
    loc = locations.select(F.col("location_id").alias("_loc_id"), *VIEW_LOCATION_COLUMNS)
    joined = inc.join(loc, (inc["_join_key"] == loc["_loc_id"]) & inc["location_id"].isNotNull(), "left")
    return joined.select(*VIEW_COLUMNS)


def refresh_calendar_columns(view: DataFrame) -> DataFrame:
    """Recompute year, month name and weekday from the date; keep ``month`` as stored."""
    d = F.col("occur_date")
    return view.withColumns({
        "year": F.year(d),
        "month_name": calendar.month_name(d),
        "day_of_week": calendar.weekday_name(d),
        "hour": F.col("hour").cast("int"),
    })


def analysis_view(incidents: DataFrame, locations: DataFrame) -> DataFrame:
    """The view all dashboard figures read: the join with fresh calendar columns."""
    return refresh_calendar_columns(join_incident_locations(incidents, locations))


ALL = "All"


@dataclass(frozen=True)
class DashboardFilter:
    """One filter state: inclusive year range, a borough or All, a location label or All.

    ``None`` years mean the smallest and largest year present, which keeps
    every row that has a year.
    """

    first_year: int | None = None
    last_year: int | None = None
    boro: str = ALL
    location_type: str = ALL

    def predicate(self) -> Column:
        year = F.col("year")
        cond = year.isNotNull()
        if self.first_year is not None:
            cond = cond & (year >= self.first_year) & (F.col("occur_date") >= F.make_date(
                F.lit(self.first_year), F.lit(1), F.lit(1)))
        if self.last_year is not None:
            cond = cond & (year <= self.last_year) & (F.col("occur_date") <= F.make_date(
                F.lit(self.last_year), F.lit(12), F.lit(31)))
        boro = F.col("boro")
        cond = cond & (boro.isNotNull() if self.boro == ALL else boro == self.boro)
        loc = F.col("loc_of_occur_desc")
        cond = cond & (loc.isNotNull() if self.location_type == ALL
                       else text.display_label(loc) == self.location_type)
        return cond


def filter_incidents(view: DataFrame, flt: DashboardFilter = DashboardFilter()) -> DataFrame:
    """Rows passing the filter; rows missing year, borough or location type never pass."""
    return view.where(flt.predicate())


def filter_geocoded(rows: DataFrame) -> DataFrame:
    """Rows with both latitude and longitude present (neither null nor NaN)."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return rows.where(lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon))


def map_display_labels(view: DataFrame) -> DataFrame:
    """Stored location-type values and their display labels."""
    stored = view.where(F.col("loc_of_occur_desc").isNotNull()).select(
        F.col("loc_of_occur_desc").alias("stored_value")).distinct()
    return stored.select("stored_value", text.display_label("stored_value").alias("label"))


def filter_domains(view: DataFrame) -> DataFrame:
    """Distinct non-null years, boroughs and location types, ranked within each domain."""
    def choice(column: str, number: Column) -> Column:
        return F.struct(F.lit(column).alias("domain"), F.col(column).cast("string").alias("value"), number.alias("_num"))

    none = F.lit(None).cast("long")
    choices = view.groupBy("year", "boro", "loc_of_occur_desc").agg(F.count("*")).select(F.inline(F.array(
        choice("year", F.col("year").cast("long")), choice("boro", none), choice("loc_of_occur_desc", none))))
    # Only distinct values reach the window, a few rows per domain.
    w = Window.partitionBy("domain").orderBy("_num", F.col("value").cast("binary"))
    return choices.where(F.col("value").isNotNull()).distinct().select(
        "domain", "value", F.row_number().over(w).cast("int").alias("ordinal"))


# Reference SQL (DuckDB) for the view and its filter over ``incidents`` and
# ``locations``.
JOIN_INCIDENT_LOCATIONS_SQL = """
SELECT i.incident_key, i.occur_date, i.occur_time, i.year, i.month, i.month_name, i.day_of_week, i.hour,
  l.boro, l.precinct, l.loc_of_occur_desc, l.loc_classfctn_desc, l.location_desc, l.latitude, l.longitude
FROM incidents i LEFT JOIN locations l ON i.location_id = l.location_id"""

ANALYSIS_VIEW_SQL = f"""
SELECT incident_key, occur_date, occur_time, CAST(year(occur_date) AS INTEGER) AS year, month,
  strftime(occur_date, '%b') AS month_name, strftime(occur_date, '%A') AS day_of_week,
  CAST(hour AS INTEGER) AS hour, boro, precinct, loc_of_occur_desc, loc_classfctn_desc,
  location_desc, latitude, longitude
FROM ({JOIN_INCIDENT_LOCATIONS_SQL}) j"""

FILTERED_VIEW_SQL = f"""
SELECT * FROM ({ANALYSIS_VIEW_SQL}) v
WHERE year IS NOT NULL AND boro IS NOT NULL AND loc_of_occur_desc IS NOT NULL"""

GEOCODED_VIEW_SQL = f"""
SELECT * FROM ({FILTERED_VIEW_SQL}) f
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)"""

MAP_DISPLAY_LABELS_SQL = f"""
SELECT stored_value,
  CASE t WHEN 'Outside' THEN 'Outdoors' WHEN 'Inside' THEN 'Indoors' ELSE t END AS label
FROM (SELECT DISTINCT loc_of_occur_desc AS stored_value,
        array_to_string(list_transform(regexp_extract_all(loc_of_occur_desc, '\\p{{L}}+|\\P{{L}}+'),
          lambda x: upper(x[1]) || lower(x[2:])), '') AS t
      FROM ({ANALYSIS_VIEW_SQL}) v WHERE loc_of_occur_desc IS NOT NULL) s"""

FILTER_DOMAINS_SQL = f"""
WITH v AS ({ANALYSIS_VIEW_SQL})
SELECT 'year' AS domain, CAST(year AS VARCHAR) AS value,
  CAST(row_number() OVER (ORDER BY year) AS INTEGER) AS ordinal
FROM (SELECT DISTINCT year FROM v WHERE year IS NOT NULL) y
UNION ALL
SELECT 'boro', boro, CAST(row_number() OVER (ORDER BY boro COLLATE C) AS INTEGER)
FROM (SELECT DISTINCT boro FROM v WHERE boro IS NOT NULL) b
UNION ALL
SELECT 'loc_of_occur_desc', loc_of_occur_desc,
  CAST(row_number() OVER (ORDER BY loc_of_occur_desc COLLATE C) AS INTEGER)
FROM (SELECT DISTINCT loc_of_occur_desc FROM v WHERE loc_of_occur_desc IS NOT NULL) l"""
