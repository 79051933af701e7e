"""Quarterly refresh: compare and merge re-sent records into the loaded tables.

A refresh holds new incidents and corrected copies of older ones.  Records
are cleaned like a full load (first arrival per key wins), then matched to
the stored incidents by key with one full outer join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import parsing
from blotter.operators import cleaning, ordering
from blotter.operators.views import NULL_KEY_BUCKETS
from blotter.session import stored

INCIDENT_VALUES = ("occur_date", "occur_time", "year", "month", "month_name", "day_of_week", "hour")
LOCATION_VALUES = ("boro", "precinct", "jurisdiction_code", "loc_of_occur_desc", "loc_classfctn_desc",
                   "location_desc", "x_coord", "y_coord", "latitude", "longitude")
COMPARED = ("occur_date", "occur_time", "boro", "precinct", "loc_of_occur_desc", "loc_classfctn_desc",
            "location_desc", "latitude", "longitude")
MERGED_COLUMNS = ("incident_key", "location_id") + INCIDENT_VALUES + LOCATION_VALUES


PAGE_ORDER = ("shard", "page_offset", "record_pos")


def clean_refresh(records: DataFrame, order=PAGE_ORDER) -> DataFrame:
    """Clean paged refresh records (first arrival by ``order`` wins) and keep rows with a key."""
    clean = cleaning.clean_records(records, sort=False, order=order)
    return clean.where(F.col("incident_key").isNotNull())


def as_table_values(clean: DataFrame) -> DataFrame:
    """Clean rows converted to the stored types: incident values and location values."""
    return clean.select(
        "incident_key", *INCIDENT_VALUES,
        "boro", "precinct", parsing.whole_int("jurisdiction_code").alias("jurisdiction_code"),
        "loc_of_occur_desc", "loc_classfctn_desc", "location_desc",
        parsing.round_to_int("x_coord_cd").alias("x_coord"), parsing.round_to_int("y_coord_cd").alias("y_coord"),
        "latitude", "longitude")


def stored_incidents(incidents: DataFrame, locations: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """One row per stored key (copies collapse) with its location's values, null when none.

    With ``keys`` only those incidents are looked up: incidents are cut to the
    keys and locations to their ids before the join, so a refresh touching a
    small share of the keys does not shuffle the whole tables.
    """
    inc = incidents.where(F.col("incident_key").isNotNull())
    if keys is not None:
        inc = inc.join(keys.select("incident_key").distinct(), "incident_key", "left_semi")
        locations = locations.join(inc.select("location_id").where(F.col("location_id").isNotNull()),
                                   "location_id", "left_semi")
    return _with_locations(inc.dropDuplicates(["incident_key"]), locations)


def _with_locations(inc: DataFrame, locations: DataFrame) -> DataFrame:
    salt = F.pmod(F.xxhash64("incident_key"), F.lit(NULL_KEY_BUCKETS))
    inc = inc.withColumn("_join_key", F.coalesce(F.col("location_id"), salt))
    loc = locations.select(F.col("location_id").alias("_loc_id"), *LOCATION_VALUES)
    joined = inc.join(loc, (inc["_join_key"] == loc["_loc_id"]) & inc["location_id"].isNotNull(), "left")
    return joined.select(*MERGED_COLUMNS)


def _null_safe_differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def change_summary(incidents: DataFrame, locations: DataFrame, refresh: DataFrame) -> DataFrame:
    """Each refresh key as new, changed or unchanged, naming the changed columns."""
    fresh = as_table_values(refresh).select("incident_key", *COMPARED)
    stored = stored_incidents(incidents, locations, keys=fresh).select(
        "incident_key", *[F.col(c).alias(f"_old_{c}") for c in COMPARED], F.lit(True).alias("_known"))
    both = fresh.join(stored, "incident_key", "left")
    diffs = F.array_compact(F.array(*[
        F.when(_null_safe_differs(F.col(c), F.col(f"_old_{c}")), F.lit(c)) for c in COMPARED]))
    known = F.col("_known").isNotNull()
    return both.select(
        "incident_key",
        F.when(~known, F.lit("new")).when(F.size(diffs) > 0, F.lit("changed")).otherwise(F.lit("unchanged"))
         .alias("change"),
        F.when(known, diffs).otherwise(F.array().cast("array<string>")).alias("changed_columns"))


def _shared_ids(holders: DataFrame, column: str) -> DataFrame:
    """Location ids that several incidents hold, with their number."""
    held = holders.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("_holders"))
    return held.where("_holders > 1")


def _new_ids(needs_id: DataFrame, incidents: DataFrame, locations: DataFrame) -> DataFrame:
    """``_new_id`` for each key of ``needs_id``, above every location id in use."""
    top = F.greatest(locations.agg(F.max("location_id")).scalar(), incidents.agg(F.max("location_id")).scalar())
    return stored(ordering.with_position(needs_id, [F.col("incident_key").asc()], "_pos").select(
        "incident_key", (F.coalesce(top, F.lit(0)) + F.col("_pos")).alias("_new_id")), "new-ids")


def merge_refresh(incidents: DataFrame, locations: DataFrame, refresh: DataFrame,
                  whole: tuple[DataFrame, DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """The incidents and locations tables after applying a cleaned refresh.

    Refreshed keys take every value from their refresh record and keep their
    location id when they had one of their own; keys without one, or that
    shared it with another incident, get new ids above every id in use.  Other keys and unreferenced locations stay as stored.

    ``incidents`` and ``locations`` may be parts of the tables that hold every
    refreshed key and its location; ``whole`` then gives both tables, which
    tell the ids in use.
    """
    keys = refresh.select("incident_key")
    others = incidents.where("incident_key IS NOT NULL").join(keys, "incident_key", "left_anti")
    if whole is None:  # a store's own files hold every key once
        others = others.dropDuplicates(["incident_key"])
    touched = incidents.join(keys, "incident_key", "left_semi")
    new_incidents, new_locations, _ = merge_refresh_with_view(touched, locations, refresh, whole or (incidents, locations))
    return others.select(*new_incidents.columns).unionByName(new_incidents), new_locations


def merge_refresh_with_view(incidents: DataFrame, locations: DataFrame, refresh: DataFrame,
                            whole: tuple[DataFrame, DataFrame] | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """As ``merge_refresh``, plus the merged rows per key (incident and location values joined)."""
    loaded = holders = stored_incidents(incidents, locations)
    if whole is not None:
        ids = incidents.join(refresh.select("incident_key"), "incident_key", "left_semi").select("location_id")
        incidents, locations_in_use = whole
        holders = incidents.select("incident_key", "location_id").join(ids, "location_id", "left_semi").distinct()
    else:
        locations_in_use = locations
    # Stored first: mostly few or none, and then the wide rows need no shuffle to be looked up.
    held = stored(_shared_ids(holders, "location_id"), "shared-ids")
    loaded = loaded.join(held, "location_id", "left")
    fresh = as_table_values(refresh)
    # Joined once; the new ids and both tables are cut from this copy.
    merged = stored(
        loaded.select("incident_key", F.col("location_id").alias("_old_id"), "_holders",
                      *[F.col(c).alias(f"_old_{c}") for c in INCIDENT_VALUES + LOCATION_VALUES])
              .join(fresh.withColumn("_fresh", F.lit(True)), "incident_key", "full_outer"), "merged")
    in_refresh = F.col("_fresh").isNotNull()
    needs_id = merged.where(in_refresh & (F.col("_old_id").isNull() | F.col("_holders").isNotNull())).select("incident_key")
    new_ids = _new_ids(needs_id, incidents, locations_in_use)
    merged = merged.join(new_ids, "incident_key", "left").withColumn(
        "location_id", F.coalesce("_new_id", "_old_id"))
    values = {c: F.when(in_refresh, F.col(c)).otherwise(F.col(f"_old_{c}"))
              for c in INCIDENT_VALUES + LOCATION_VALUES}
    # Built from stored rows and ids, so every read of it gives the same ids.
    result = merged.select("incident_key", "location_id", *[values[c].alias(c) for c in values],
                           in_refresh.alias("_refreshed"))
    new_incidents = result.select("incident_key", "location_id", *INCIDENT_VALUES)
    refreshed_locations = result.where("_refreshed").select("location_id", *LOCATION_VALUES)
    kept_locations = locations.join(refreshed_locations.select("location_id"), "location_id", "left_anti")
    new_locations = kept_locations.select("location_id", *LOCATION_VALUES).unionByName(refreshed_locations)
    return new_incidents, new_locations, result.select(*MERGED_COLUMNS)


def resync(incidents: DataFrame, locations: DataFrame, fetched: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The incidents and locations tables holding exactly the cleaned, keyed records of a whole fetch, and the history.

    Incidents that stay keep their location id as in ``merge_refresh``.  The
    history holds stored values that the fetch replaces, or withdraws by
    leaving the key out.
    """
    old = stored_incidents(incidents, locations).select(
        "incident_key", F.col("location_id").alias("_old_id"), F.lit(True).alias("_known"),
        F.struct(*COMPARED).alias("_old"))
    # Joined once; the tables, the new ids and the history are cut from this copy.
    merged = stored(old.join(as_table_values(fetched).withColumn("_fresh", F.lit(True)), "incident_key", "full_outer"),
                    "merged")
    status = F.when(F.col("_fresh").isNull(), "withdrawn").otherwise("replaced")
    history = merged.where(F.col("_known") & (F.col("_fresh").isNull() | ~F.col("_old").eqNullSafe(F.struct(*COMPARED))))
    current = merged.where("_fresh")
    current = current.join(stored(_shared_ids(current, "_old_id"), "shared-ids"), "_old_id", "left")
    needs_id = current.where("_old_id IS NULL OR _holders IS NOT NULL").select("incident_key")
    current = current.join(_new_ids(needs_id, incidents, locations), "incident_key", "left").withColumn(
        "location_id", F.coalesce("_new_id", "_old_id"))
    return (current.select("incident_key", "location_id", *INCIDENT_VALUES), current.select("location_id", *LOCATION_VALUES),
            history.select("incident_key", status.alias("status"), "_old.*"))


def merged_view(incidents: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per key of merged tables, which hold each key once, incident and location values side by side."""
    return _with_locations(incidents.where("incident_key IS NOT NULL"), locations)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over ``incidents``, ``locations`` and ``feed_pages``.

def _refresh_sql() -> str:
    from blotter.operators.cleaning import clean_records_sql, sql_whole_int
    from blotter.sources.feed import NUMBERED_PAGED_RECORDS_SQL
    clean = clean_records_sql(NUMBERED_PAGED_RECORDS_SQL)
    return f"""(SELECT incident_key, occur_date, occur_time, year, month, month_name, day_of_week, hour,
  boro, precinct, {sql_whole_int('jurisdiction_code')} AS jurisdiction_code, loc_of_occur_desc,
  loc_classfctn_desc, location_desc, CAST(round(x_coord_cd) AS INTEGER) AS x_coord,
  CAST(round(y_coord_cd) AS INTEGER) AS y_coord, latitude, longitude
FROM ({clean}) c WHERE incident_key IS NOT NULL)"""


_FRESH_SQL = _refresh_sql()
_STORED_SQL = """(SELECT i.incident_key, i.location_id, i.occur_date, i.occur_time, i.year, i.month, i.month_name,
  i.day_of_week, i.hour, l.boro, l.precinct, l.jurisdiction_code, l.loc_of_occur_desc, l.loc_classfctn_desc,
  l.location_desc, l.x_coord, l.y_coord, l.latitude, l.longitude
FROM (SELECT DISTINCT ON (incident_key) * FROM incidents) i LEFT JOIN locations l USING (location_id))"""

REFRESH_CHANGE_SUMMARY_SQL = f"""
SELECT incident_key,
  CASE WHEN known IS NULL THEN 'new' WHEN len(diff) > 0 THEN 'changed' ELSE 'unchanged' END AS change,
  CASE WHEN known IS NULL THEN CAST([] AS VARCHAR[]) ELSE diff END AS changed_columns
FROM (SELECT f.incident_key, s.incident_key AS known,
        list_filter([{", ".join(f"CASE WHEN f.{c} IS DISTINCT FROM s.{c} THEN '{c}' END" for c in COMPARED)}],
                    lambda x: x IS NOT NULL) AS diff
      FROM {_FRESH_SQL} f LEFT JOIN {_STORED_SQL} s ON f.incident_key = s.incident_key) d"""

QUARTERLY_REFRESH_UPSERT_SQL = f"""
WITH fresh AS {_FRESH_SQL}, stored AS {_STORED_SQL},
  own AS (SELECT incident_key,
            CASE WHEN count(*) OVER (PARTITION BY location_id) = 1 THEN location_id END AS location_id FROM stored),
  top AS (SELECT greatest(coalesce((SELECT max(location_id) FROM locations), 0),
                          coalesce((SELECT max(location_id) FROM incidents), 0)) AS m),
  new_ids AS (SELECT f.incident_key, (SELECT m FROM top) + row_number() OVER (ORDER BY f.incident_key) AS new_id
              FROM fresh f LEFT JOIN own s ON f.incident_key = s.incident_key WHERE s.location_id IS NULL)
SELECT f.incident_key, CAST(coalesce(s.location_id, n.new_id) AS BIGINT) AS location_id,
  {", ".join(f"f.{c}" for c in INCIDENT_VALUES + LOCATION_VALUES)}
FROM fresh f LEFT JOIN own s ON f.incident_key = s.incident_key
LEFT JOIN new_ids n ON f.incident_key = n.incident_key
UNION ALL
SELECT * FROM stored WHERE incident_key NOT IN (SELECT incident_key FROM fresh)"""


def _resync_sql() -> str:
    from blotter.operators.cleaning import CLEAN_RECORDS_SQL
    columns = ", ".join(COMPARED)
    return f"""
WITH fetched AS (SELECT incident_key, {columns} FROM ({CLEAN_RECORDS_SQL}) c WHERE incident_key IS NOT NULL),
  stored AS {_STORED_SQL}
SELECT incident_key, 'current' AS status, {columns} FROM fetched
UNION ALL
SELECT s.incident_key, CASE WHEN f.incident_key IS NULL THEN 'withdrawn' ELSE 'replaced' END,
  {", ".join(f"s.{c}" for c in COMPARED)}
FROM stored s LEFT JOIN fetched f ON s.incident_key = f.incident_key
WHERE f.incident_key IS NULL OR {" OR ".join(f"s.{c} IS DISTINCT FROM f.{c}" for c in COMPARED)}"""


# Over ``incident_records``, ``incidents`` and ``locations``: all versions after a fetch of the whole dataset.
FULL_FETCH_RESYNC_SQL = _resync_sql()
