"""Cleaning steps for raw incident records, and their composition.

Each step is a DataFrame -> DataFrame function over named columns, built only
from Spark expressions, so the ten steps fold into one projection plus one
shuffle (the de-duplication).  Steps skip columns the input lacks and keep
columns they do not know.  Reference SQL (DuckDB dialect) beside each step
states the same result over the ``incident_records`` table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from blotter.functions import calendar, parsing, text
from blotter.schemas import COORDINATE_COLUMNS, RAW_TEXT_COLUMNS

# Borough spellings and their canonical forms; only the article-less alias
# changes a value, the other entries map to themselves.
BOROUGH_CANONICAL = {
    "Fens": "The Fens",
    "The Fens": "The Fens",
    "Ashford": "Ashford",
    "Briarwood": "Briarwood",
    "Calder": "Calder",
    "Glenmore Island": "Glenmore Island",
}

KEY = "incident_key"
ORDER = "src_order"


def _string_columns(df: DataFrame, columns: Iterable[str] | None) -> list[str]:
    names = set(df.columns) if columns is None else set(columns) & set(df.columns)
    return [f.name for f in df.schema.fields
            if f.name in names and isinstance(f.dataType, T.StringType)]


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Upper-case every column name, then write LATITUDE/LONGITUDE as Latitude/Longitude."""
    special = {"LATITUDE": "Latitude", "LONGITUDE": "Longitude"}
    return df.toDF(*[special.get(c.upper(), c.upper()) for c in df.columns])


def lower_column_names(df: DataFrame) -> DataFrame:
    """Lower-case every column name (the form the cleaning steps use)."""
    return df.toDF(*[c.lower() for c in df.columns])


def parse_dates(df: DataFrame, column: str = "occur_date") -> DataFrame:
    """Occurrence date text to a date; unusable text becomes null, rows stay."""
    return df.withColumn(column, parsing.parse_date(column))


def parse_time(df: DataFrame, column: str = "occur_time") -> DataFrame:
    """Occurrence time ``H:M:S`` to ``HH:MM``; anything else becomes null."""
    return df.withColumn(column, parsing.parse_time(column))


def normalize_text_case(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Strip and title-case every text column (or the given ones).

    Stripping and title-casing are two projections: the title-case rule reads
    its input several times, and Spark keeps the projections apart rather
    than copy the strip expression into each read.
    """
    cols = _string_columns(df, columns)
    return df.withColumns({c: text.strip_ws(c) for c in cols}).withColumns(
        {c: text.title_case(c) for c in cols})


def replace_null_sentinels(df: DataFrame, columns: Iterable[str] | None = None,
                           sentinels: Iterable[str] = text.NULL_SENTINELS) -> DataFrame:
    """Turn whole-value placeholders such as ``(Null)`` or ``N/A`` into null."""
    cols = _string_columns(df, columns)
    sentinels = tuple(sentinels)
    return df.withColumns({c: text.null_if_sentinel(c, sentinels) for c in cols})


def cast_coordinates(df: DataFrame, columns: Iterable[str] = COORDINATE_COLUMNS) -> DataFrame:
    """Coordinate text to double; anything but a plain decimal number becomes null."""
    cols = [c for c in columns if c in df.columns]
    return df.withColumns({c: parsing.plain_number(c) for c in cols})


def cast_precinct(df: DataFrame, column: str = "precinct") -> DataFrame:
    """Precinct text to a nullable int; junk and fractional values become null."""
    if column not in df.columns:
        return df
    return df.withColumn(column, parsing.whole_int(column))


def canonicalize_borough(df: DataFrame, column: str = "boro",
                         mapping: dict[str, str] = BOROUGH_CANONICAL) -> DataFrame:
    """Map borough names to canonical forms; unlisted values pass through."""
    if column not in df.columns:
        return df
    return df.withColumn(column, text.canonicalize(column, mapping))


def derive_time_features(df: DataFrame, date_col: str = "occur_date",
                         time_col: str = "occur_time") -> DataFrame:
    """Add year, month, month_name, day_of_week (from the date) and hour (from the time)."""
    d = F.col(date_col)
    return df.withColumns({
        "year": F.year(d),
        "month": F.month(d),
        "month_name": calendar.month_name(d),
        "day_of_week": calendar.weekday_name(d),
        "hour": calendar.hour_of(time_col),
    })


def first_per_group(df: DataFrame, keys: list[Column | str], order: list[Column | str]) -> DataFrame:
    """Keep the first row of each group of ``keys`` by ``order``; null keys form one group.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so each map task sends at most one row per key: a key holding a
    large share of the rows does not pile up in one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def dedup_by_key(df: DataFrame, key: str = KEY, order: str = ORDER) -> DataFrame:
    """Keep the first-arriving record of each (white-space stripped) key."""
    return first_per_group(df.withColumn(key, text.strip_ws(key)), [key], [F.col(order)])


def chronological_order(date_col: str = "occur_date", order=ORDER) -> list[Column]:
    """Sort order of clean rows: date ascending with null dates last, then arrival."""
    arrival = [order] if isinstance(order, str) else list(order)
    return [F.col(date_col).asc_nulls_last()] + [F.col(c).asc() for c in arrival]


def sort_chronologically(df: DataFrame, order=ORDER) -> DataFrame:
    """Order rows by date (nulls last), ties in arrival order."""
    return df.orderBy(*chronological_order(order=order))


def clean_steps(df: DataFrame) -> DataFrame:
    """The eight row-level cleaning steps, in their fixed order, as three projections.

    The result equals applying parse_dates, parse_time, normalize_text_case,
    replace_null_sentinels, cast_coordinates, cast_precinct,
    canonicalize_borough and derive_time_features one after the other.  Each
    costly expression is computed once: text is stripped, title-cased and
    cleared of placeholders in three projections, and the numeric
    columns are cast straight from the stripped text, since title-casing and
    placeholder removal never change what a plain decimal number parses to.
    """
    numeric = {c: parsing.plain_number for c in COORDINATE_COLUMNS if c in df.columns}
    if "precinct" in df.columns:
        numeric["precinct"] = parsing.whole_int
    texts = [c for c in _string_columns(df, None) if c not in numeric and c not in ("occur_date", "occur_time")]
    first = {c: F.col(c) for c in df.columns}
    first.update({c: text.strip_ws(c) for c in texts})
    first.update({c: fn(c) for c, fn in numeric.items()})
    first["occur_date"] = parsing.parse_date("occur_date")
    first["occur_time"] = parsing.parse_time("occur_time")
    parsed = df.select(*[e.alias(c) for c, e in first.items()])
    titled = parsed.withColumns({c: text.title_case(c) for c in texts})
    nulled = titled.withColumns({c: text.null_if_sentinel(c) for c in texts})
    return derive_time_features(canonicalize_borough(nulled))


def clean_records(df: DataFrame, sort: bool = True, order=ORDER) -> DataFrame:
    """Run all cleaning steps: one typed row per normalised incident key.

    ``df`` needs the arrival-order column(s) ``order`` (``src_order`` by
    default; records read page by page can use shard, page offset and place
    in the page directly), ``incident_key``, ``occur_date`` and
    ``occur_time``; other raw columns are cleaned when present and extra
    ones are kept.  ``sort=False`` leaves out the final chronological sort
    for consumers that do not need it (it costs a range shuffle).
    """
    arrival = [order] if isinstance(order, str) else list(order)
    missing = set(arrival) | {KEY, "occur_date", "occur_time"}
    missing -= set(df.columns)
    if missing:
        raise ValueError(f"raw records lack required columns: {sorted(missing)}")
    out = first_per_group(clean_steps(df), [KEY], [F.col(c) for c in arrival])
    return sort_chronologically(out, arrival) if sort else out


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the cleaning steps over ``incident_records``.

_WS = r"[\s\x{0b}\pZ\x{85}\x{1c}-\x{1f}]"


def sql_strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def sql_title(c: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({c}, '\\p{{L}}+|\\P{{L}}+'), "
            f"lambda x: upper(x[1]) || lower(x[2:])), '')")


def sql_normalize(c: str) -> str:
    return sql_title(sql_strip(c))


def sql_null_sentinel(c: str) -> str:
    quoted = ", ".join("'" + s.replace("'", "''") + "'" for s in text.NULL_SENTINELS)
    return f"CASE WHEN {c} IN ({quoted}) THEN NULL ELSE {c} END"


def sql_parse_date(c: str) -> str:
    iso = r"[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?"
    us = r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"
    return (f"CASE WHEN regexp_full_match({c}, '{iso}') THEN try_cast(substr({c}, 1, 10) AS DATE) "
            f"WHEN regexp_full_match({c}, '{us}') THEN try_cast(split_part({c}, '/', 3) || '-' || "
            f"lpad(split_part({c}, '/', 1), 2, '0') || '-' || lpad(split_part({c}, '/', 2), 2, '0') AS DATE) END")


def sql_parse_time(c: str) -> str:
    h, m, s = (f"try_cast(split_part({c}, ':', {i}) AS INTEGER)" for i in (1, 2, 3))
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}') "
            f"AND {h} <= 23 AND {m} <= 59 AND {s} <= 59 "
            f"THEN lpad(CAST({h} AS VARCHAR), 2, '0') || ':' || lpad(CAST({m} AS VARCHAR), 2, '0') END")


def sql_plain_number(c: str) -> str:
    s = sql_strip(c)
    return (f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN try_cast({s} AS DOUBLE) END")


def sql_whole_int(c: str) -> str:
    d = sql_plain_number(c)
    return (f"CASE WHEN ({d}) = floor({d}) AND ({d}) BETWEEN -2147483648 AND 2147483647 "
            f"THEN CAST({d} AS INTEGER) END")


def sql_borough(c: str) -> str:
    return f"CASE WHEN {c} = 'Fens' THEN 'The Fens' ELSE {c} END"


_TEXT_FIELDS = [c for c in RAW_TEXT_COLUMNS if c not in ("occur_date", "occur_time")]


def clean_steps_sql(source: str) -> str:
    """Every cleaning step but de-duplication over ``source``; extra columns pass through."""
    parsed = ",\n  ".join(
        [f"{sql_parse_date('occur_date')} AS occur_date", f"{sql_parse_time('occur_time')} AS occur_time"]
        + [f"{sql_null_sentinel(sql_normalize(c))} AS {c}" for c in _TEXT_FIELDS])
    typed = ", ".join([
        f"{sql_borough('boro')} AS boro", f"{sql_whole_int('precinct')} AS precinct",
        *[f"{sql_plain_number(c)} AS {c}" for c in COORDINATE_COLUMNS]])
    return f"""
SELECT * REPLACE ({typed}),
  CAST(year(occur_date) AS INTEGER) AS year, CAST(month(occur_date) AS INTEGER) AS month,
  strftime(occur_date, '%b') AS month_name, strftime(occur_date, '%A') AS day_of_week,
  CAST(substr(occur_time, 1, 2) AS INTEGER) AS hour
FROM (SELECT * REPLACE (
  {parsed}) FROM {source}) s"""


def clean_records_sql(source: str, order: str = "src_order") -> str:
    """The clean table over ``source``: one row per normalised key, first by ``order``."""
    return f"""
SELECT * FROM ({clean_steps_sql(source)}) t
QUALIFY row_number() OVER (PARTITION BY incident_key ORDER BY {order}) = 1"""


# The clean table: one row per normalised key, first arrival wins.
CLEAN_RECORDS_SQL = clean_records_sql("incident_records")

NORMALIZE_COLUMN_NAMES_SQL = """
SELECT src_order AS SRC_ORDER, incident_key AS INCIDENT_KEY, occur_date AS OCCUR_DATE,
  occur_time AS OCCUR_TIME, boro AS BORO, loc_of_occur_desc AS LOC_OF_OCCUR_DESC,
  precinct AS PRECINCT, jurisdiction_code AS JURISDICTION_CODE,
  loc_classfctn_desc AS LOC_CLASSFCTN_DESC, location_desc AS LOCATION_DESC,
  x_coord_cd AS X_COORD_CD, y_coord_cd AS Y_COORD_CD, latitude AS Latitude,
  longitude AS Longitude, statistical_murder_flag AS STATISTICAL_MURDER_FLAG,
  vic_age_group AS VIC_AGE_GROUP, vic_sex AS VIC_SEX, perp_age_group AS PERP_AGE_GROUP
FROM incident_records"""

PARSE_DATES_SQL = f"SELECT src_order, {sql_parse_date('occur_date')} AS occur_date FROM incident_records"

PARSE_TIME_SQL = f"SELECT src_order, {sql_parse_time('occur_time')} AS occur_time FROM incident_records"

NORMALIZE_TEXT_CASE_SQL = "SELECT src_order, " + ", ".join(
    f"{sql_normalize(c)} AS {c}" for c in RAW_TEXT_COLUMNS) + " FROM incident_records"

REPLACE_NULL_SENTINELS_SQL = "SELECT src_order, " + ", ".join(
    f"{sql_null_sentinel(sql_normalize(c))} AS {c}" for c in RAW_TEXT_COLUMNS) + " FROM incident_records"

CAST_COORDINATES_SQL = "SELECT src_order, " + ", ".join(
    f"{sql_plain_number(c)} AS {c}" for c in COORDINATE_COLUMNS) + " FROM incident_records"

CAST_PRECINCT_SQL = f"SELECT src_order, {sql_whole_int('precinct')} AS precinct FROM incident_records"

CANONICALIZE_BOROUGH_SQL = (
    f"SELECT src_order, {sql_borough(sql_null_sentinel(sql_normalize('boro')))} AS boro "
    "FROM incident_records")

DERIVE_TIME_FEATURES_SQL = f"""
SELECT src_order, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
  strftime(d, '%b') AS month_name, strftime(d, '%A') AS day_of_week,
  CAST(substr(t, 1, 2) AS INTEGER) AS hour
FROM (SELECT src_order, {sql_parse_date('occur_date')} AS d, {sql_parse_time('occur_time')} AS t
      FROM incident_records) s"""

DEDUP_BY_KEY_SQL = f"""
SELECT * REPLACE ({sql_strip('incident_key')} AS incident_key) FROM incident_records
QUALIFY row_number() OVER (PARTITION BY {sql_strip('incident_key')} ORDER BY src_order) = 1"""

SORT_CHRONOLOGICALLY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY occur_date ASC NULLS LAST, src_order) AS BIGINT) AS position,
  incident_key, src_order, occur_date
FROM ({CLEAN_RECORDS_SQL}) c"""
