"""Incidents close to each other: near repeats in space and time, hot and cold spots of the map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.reports import MAP_DENSITY_GRID_SQL


def near_repeats(incidents: DataFrame, locations: DataFrame, days: int = 14, feet: int = 1000) -> DataFrame:
    """How many incidents of the ``days`` before happened within ``feet`` of each one.

    Incidents are counted per place and day first, so a busy corner is one row.
    Places meet in cells twice as wide as the search radius and periods twice as
    long as its time span; a search looks only into those that it reaches, two
    by two cells and one or two periods.  Rows without a date or
    coordinates take no part, and repeated rows of a key count once.
    """
    keys = incidents.where("incident_key IS NOT NULL").select("incident_key", "occur_date", "location_id")
    points = keys.dropDuplicates(["incident_key"]).join(locations, "location_id").where(
        "occur_date IS NOT NULL AND x_coord IS NOT NULL AND y_coord IS NOT NULL").select(
        "incident_key", "occur_date", F.unix_date("occur_date").alias("day"), F.col("x_coord").cast("long").alias("x"),
        F.col("y_coord").cast("long").alias("y"))
    places = points.groupBy("day", "x", "y").agg(F.count("*").alias("n")).withColumns({
        name: F.floor(F.col(at) / (2 * reach)) for name, at, reach in (("column", "x", feet), ("row", "y", feet), ("period", "day", days))})
    earlier = places.select("column", "row", "period", "n", *(F.col(c).alias(f"its_{c}") for c in ("day", "x", "y")))
    later = places.drop("n")
    for name, at, before, after, width in (("column", "x", feet, feet, 2 * feet), ("row", "y", feet, feet, 2 * feet),
                                           ("period", "day", days, -1, 2 * days)):
        first, last = F.floor((F.col(at) - before) / width), F.floor((F.col(at) + after) / width)
        later = later.withColumn(name, F.explode(F.sequence(first, last)))
    passed = F.col("day") - F.col("its_day")
    across, along = F.col("x") - F.col("its_x"), F.col("y") - F.col("its_y")
    found = later.join(earlier, ["column", "row", "period"]).where(
        passed.between(1, days) & (across * across + along * along <= feet * feet)).groupBy("day", "x", "y").agg(
        F.sum("n").alias("earlier"), F.min(passed).alias("days_since_last"))
    return points.join(found, ["day", "x", "y"], "left").select(
        "incident_key", "occur_date", F.coalesce("earlier", F.lit(0)).cast("long").alias("earlier_nearby"),
        F.col("days_since_last").cast("int").alias("days_since_last"))


def hot_spots(grid: DataFrame) -> DataFrame:
    """The Getis-Ord Gi* score of each cell of a density grid: how unusual the count in and around it is.

    A neighbourhood is a cell and the cells touching it; empty cells play no
    part.  Each cell adds its count to its neighbours, so no pairs of cells are
    compared.  The score is null where every cell has the same count or the
    neighbourhood is the whole grid.
    """
    cell = ["lat_cell", "lon_cell"]
    given = grid.select("lat_cell", F.explode(F.sequence(F.col("lon_cell") - 1, F.col("lon_cell") + 1)).alias("lon_cell"),
                        "count")
    given = given.withColumn("lat_cell", F.explode(F.sequence(F.col("lat_cell") - 1, F.col("lat_cell") + 1)))
    around = given.groupBy(*cell).agg(F.sum("count").alias("nearby_count"), F.count("*").alias("_cells"))
    whole = grid.agg(F.struct(F.count("*").alias("n"), F.avg("count").alias("mean"), F.stddev_pop("count").alias("sd"),
                              (F.min("count") < F.max("count")).alias("varies"))).scalar()
    scored = grid.join(around, cell).withColumn("_whole", whole)
    n, k, mean, sd = F.col("_whole.n"), F.col("_cells"), F.col("_whole.mean"), F.col("_whole.sd")
    z = (F.col("nearby_count") - k * mean) / (sd * F.sqrt((n * k - k * k) / (n - 1)))
    return scored.select(*cell, "count", "nearby_count", F.when(F.col("_whole.varies") & (k < n), z).alias("z_score"))


# Reference SQL (DuckDB): every earlier incident in reach, by comparing dates and distances.
NEAR_REPEATS_SQL = """
WITH p AS (
  SELECT incident_key, occur_date, CAST(x_coord AS BIGINT) AS x, CAST(y_coord AS BIGINT) AS y
  FROM (SELECT DISTINCT ON (incident_key) * FROM incidents WHERE incident_key IS NOT NULL) i
  JOIN locations USING (location_id)
  WHERE occur_date IS NOT NULL AND x_coord IS NOT NULL AND y_coord IS NOT NULL)
SELECT b.incident_key, b.occur_date, count(a.incident_key) AS earlier_nearby,
  CAST(min(b.occur_date - a.occur_date) AS INTEGER) AS days_since_last
FROM p b LEFT JOIN p a ON a.occur_date < b.occur_date AND a.occur_date >= b.occur_date - 14
  AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 1000000
GROUP BY b.incident_key, b.occur_date"""

# Each cell of the density grid with the cells around it.
HOT_SPOTS_SQL = f"""
WITH g AS ({MAP_DENSITY_GRID_SQL}), w AS (SELECT count(*) AS n, avg(count) AS m, stddev_pop(count) AS s FROM g),
  a AS (SELECT c.lat_cell, c.lon_cell, c.count, CAST(sum(o.count) AS BIGINT) AS nearby_count, count(*) AS k
        FROM g c JOIN g o ON abs(c.lat_cell - o.lat_cell) <= 1 AND abs(c.lon_cell - o.lon_cell) <= 1
        GROUP BY c.lat_cell, c.lon_cell, c.count)
SELECT lat_cell, lon_cell, count, nearby_count,
  CASE WHEN s > 0 AND k < n THEN (nearby_count - k * m) / (s * sqrt((n * k - k * k) / (n - 1))) END AS z_score
FROM a, w"""
