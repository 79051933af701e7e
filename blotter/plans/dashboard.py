"""Every dashboard figure for one filter state from a single aggregation.

One ``GROUPING SETS`` aggregation counts the filtered rows per year, borough,
hour, month, weekday, location type, location class and precinct plus the
grand total, in one scan and one shuffle.  Each section of the report is then
read from that small aggregated table, which is written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from blotter.functions import calendar, text
from blotter.operators.views import FILTERED_VIEW_SQL, DashboardFilter, filter_incidents
from blotter.session import materialize

_DIMENSIONS = ("year", "boro", "hour", "month_name", "day_of_week",
               "loc_of_occur_desc", "loc_classfctn_desc", "precinct")


def _grouped(rows: DataFrame) -> DataFrame:
    sets = [[c] for c in _DIMENSIONS] + [[]]
    dim = None
    for c in _DIMENSIONS:
        expr = F.grouping(c) == 0
        dim = F.when(expr, F.lit(c)) if dim is None else dim.when(expr, F.lit(c))
    g = rows.groupingSets(sets, *_DIMENSIONS).agg(
        F.count(F.lit(1)).alias("count"), dim.otherwise(F.lit("all")).alias("dim"))
    value = F.coalesce(*[F.col(c).cast("string") for c in _DIMENSIONS])
    return g.select("dim", value.alias("value"), "count", "hour", "precinct")


def _section(name: str, label, count, share=None):
    return [F.lit(name).alias("section"), label.cast("string").alias("label"),
            count.cast("bigint").alias("count"),
            (share if share is not None else F.lit(None)).cast("double").alias("share")]


def _top(g: DataFrame, dim: str, k: int, tie, label, name: str) -> DataFrame:
    part = g.where((F.col("dim") == dim) & F.col("value").isNotNull())
    order = [F.col("count").desc(), tie.asc()]
    return part.orderBy(*order).limit(k).select(*_section(name, label, F.col("count")))


def _dense(g: DataFrame, dim: str, names, name: str) -> DataFrame:
    part = g.where((F.col("dim") == dim) & F.col("value").isNotNull()).select(
        F.col("value").alias("label"), "count")
    entries = [F.struct(F.lit(i).alias("o"), F.lit(n).alias("label")) for i, n in enumerate(names, 1)]
    domain = g.sparkSession.range(1).select(F.inline(F.array(*entries)))
    return domain.join(F.broadcast(part), "label", "left").select(
        *_section(name, F.col("label"), F.col("count")))


def _share(g: DataFrame, dim: str, label, name: str) -> DataFrame:
    part = g.where((F.col("dim") == dim) & F.col("value").isNotNull())
    share = F.col("count") / F.sum("count").over(Window.partitionBy())
    return part.select(*_section(name, label, F.col("count"), share))


def dashboard_report(view: DataFrame, flt: DashboardFilter = DashboardFilter()) -> DataFrame:
    """Tagged rows (section, label, count, share) of every figure for ``flt``."""
    g = materialize(_grouped(filter_incidents(view, flt)))  # a few hundred rows, read by every section
    dim, value, count = F.col("dim"), F.col("value"), F.col("count")
    non_null = value.isNotNull()

    kpis = g.agg(
        F.coalesce(F.sum(F.when(dim == "all", count)), F.lit(0)).alias("total"),
        F.count(F.when((dim == "boro") & non_null, 1)).alias("boroughs"),
        F.count(F.when((dim == "precinct") & non_null, 1)).alias("precincts"),
        F.min_by(F.col("hour"), F.when((dim == "hour") & non_null,
                                       F.struct((-count).alias("c"), F.col("hour").alias("h")))).alias("ph"),
        F.min_by(value, F.when((dim == "month_name") & non_null,
                               F.struct((-count).alias("c"), value.alias("m")))).alias("pm"),
    )
    kpi_rows = kpis.select(F.inline(F.array(
        F.struct(F.lit("total").alias("label"), F.col("total").alias("count")),
        F.struct(F.lit("boroughs").alias("label"), F.col("boroughs").alias("count")),
        F.struct(F.lit("precincts").alias("label"), F.col("precincts").alias("count")),
    ))).select(*_section("kpi", F.col("label"), F.col("count")))
    peak_hour = kpis.select(*_section(
        "peak_hour", F.coalesce(F.concat(F.lpad(F.col("ph").cast("string"), 2, "0"), F.lit(":00")), F.lit("N/A")),
        F.lit(None)))
    peak_month = kpis.select(*_section("peak_month", F.coalesce(F.col("pm"), F.lit("N/A")), F.lit(None)))

    def plain(d, name):
        return g.where((dim == d) & non_null).select(*_section(name, value, count))

    parts = [
        kpi_rows, peak_hour, peak_month,
        plain("year", "year"), plain("boro", "borough"), plain("hour", "hour"),
        _dense(g, "month_name", calendar.MONTH_NAMES, "month"),
        _dense(g, "day_of_week", calendar.WEEKDAY_NAMES, "weekday"),
        _share(g, "loc_of_occur_desc", text.display_label(value), "location_type"),
        _share(g, "boro", value, "borough_share"),
        _top(g, "loc_classfctn_desc", 8, value, value, "location_class"),
        _top(g, "precinct", 15, F.col("precinct"), F.concat(F.lit("Precinct "), value), "precinct"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: Sections of the cube besides the total, by the column that they count.
CUBE_SECTIONS = {"hour": "hour", "month_name": "month", "day_of_week": "weekday",
                 "loc_classfctn_desc": "location_class", "precinct": "precinct"}


def dashboard_cube(view: DataFrame) -> DataFrame:
    """Counts from which the figures of any filter state follow by adding up.

    One row per year, borough, stored location type, section and label; a row
    without a value is left out of that section only.
    """
    keys, columns = ["year", "boro", "loc_of_occur_desc"], list(CUBE_SECTIONS)
    section, label = F.lit("total"), F.lit("All")
    for c, name in CUBE_SECTIONS.items():
        value = F.concat(F.lit("Precinct "), F.col(c)) if c == "precinct" else F.col(c).cast("string")
        section = F.when(F.grouping(c) == 0, F.lit(name)).otherwise(section)
        label = F.when(F.grouping(c) == 0, value).otherwise(label)
    counts = filter_incidents(view).groupingSets([keys, *([*keys, c] for c in columns)], *keys, *columns).agg(
        section.alias("section"), label.alias("label"), F.count("*").alias("count"))
    return counts.where("label IS NOT NULL").select(*keys, "section", "label", "count")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the report under the default filter, section by section.

def _dashboard_sql() -> str:
    from blotter.operators import reports as r

    def part(section, label, count, share, source):
        return (f"SELECT '{section}' AS section, CAST({label} AS VARCHAR) AS label, "
                f"CAST({count} AS BIGINT) AS count, CAST({share} AS DOUBLE) AS share FROM ({source}) x")

    return "\nUNION ALL\n".join([
        part("kpi", "'total'", "total", "NULL", r.KPI_COUNTS_SQL),
        part("kpi", "'boroughs'", "boroughs", "NULL", r.KPI_COUNTS_SQL),
        part("kpi", "'precincts'", "precincts", "NULL", r.KPI_COUNTS_SQL),
        part("peak_hour", "peak_hour", "NULL", "NULL", r.PEAK_HOUR_SQL),
        part("peak_month", "peak_month", "NULL", "NULL", r.PEAK_MONTH_SQL),
        part("year", "year", "count", "NULL", r.COUNT_BY_YEAR_SQL),
        part("borough", "boro", "count", "NULL", r.COUNT_BY_BOROUGH_SQL),
        part("hour", "hour", "count", "NULL", r.COUNT_BY_HOUR_SQL),
        part("month", "month_name", "count", "NULL", r.COUNT_BY_MONTH_SQL),
        part("weekday", "day", "count", "NULL", r.COUNT_BY_WEEKDAY_SQL),
        part("location_type", "location", "count", "share", r.LOCATION_TYPE_SHARE_SQL),
        part("borough_share", "boro", "count", "share", r.BOROUGH_SHARE_SQL),
        part("location_class", "type", "count", "NULL", r.TOP_LOCATION_CLASSES_SQL),
        part("precinct", "precinct", "count", "NULL", r.TOP_PRECINCTS_SQL),
    ])


DASHBOARD_REPORT_SQL = _dashboard_sql()


def cube_sql(filtered: str) -> str:
    """The cube of the rows of ``filtered``, section by section."""
    return "\nUNION ALL\n".join(
        f"""SELECT year, boro, loc_of_occur_desc, '{section}' AS section, {label} AS label, count(*) AS count
FROM ({filtered}) v WHERE {label} IS NOT NULL GROUP BY ALL"""
        for section, label in [("total", "'All'"), ("hour", "CAST(hour AS VARCHAR)"), ("month", "month_name"),
                               ("weekday", "day_of_week"), ("location_class", "loc_classfctn_desc"),
                               ("precinct", "'Precinct ' || CAST(precinct AS VARCHAR)")])


DASHBOARD_CUBE_SQL = cube_sql(FILTERED_VIEW_SQL)
