"""Column lists and table schemas of the incident data model."""

from __future__ import annotations

from pyspark.sql import types as T

# Text fields of a raw incident record, in snapshot order.
RAW_TEXT_COLUMNS = (
    "incident_key", "occur_date", "occur_time", "boro", "loc_of_occur_desc",
    "precinct", "jurisdiction_code", "loc_classfctn_desc", "location_desc",
    "x_coord_cd", "y_coord_cd", "latitude", "longitude",
    "statistical_murder_flag", "vic_age_group", "vic_sex", "perp_age_group",
)
COORDINATE_COLUMNS = ("x_coord_cd", "y_coord_cd", "latitude", "longitude")
DERIVED_COLUMNS = ("year", "month", "month_name", "day_of_week", "hour")

RAW_SCHEMA = T.StructType(
    [T.StructField("src_order", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in RAW_TEXT_COLUMNS]
)

_TYPED = {
    "occur_date": T.DateType(), "precinct": T.IntegerType(),
    "x_coord_cd": T.DoubleType(), "y_coord_cd": T.DoubleType(),
    "latitude": T.DoubleType(), "longitude": T.DoubleType(),
}
CLEAN_SCHEMA = T.StructType(
    [T.StructField("src_order", T.LongType())]
    + [T.StructField(c, _TYPED.get(c, T.StringType())) for c in RAW_TEXT_COLUMNS]
    + [T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
       T.StructField("month_name", T.StringType()), T.StructField("day_of_week", T.StringType()),
       T.StructField("hour", T.IntegerType())]
)

LOCATIONS_SCHEMA = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("boro", T.StringType()),
    T.StructField("precinct", T.IntegerType()),
    T.StructField("jurisdiction_code", T.IntegerType()),
    T.StructField("loc_of_occur_desc", T.StringType()),
    T.StructField("loc_classfctn_desc", T.StringType()),
    T.StructField("location_desc", T.StringType()),
    T.StructField("x_coord", T.IntegerType()),
    T.StructField("y_coord", T.IntegerType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

INCIDENTS_SCHEMA = T.StructType([
    T.StructField("incident_key", T.StringType()),
    T.StructField("occur_date", T.DateType()),
    T.StructField("occur_time", T.StringType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("hour", T.IntegerType()),
])

# Columns of the analysis view: incident fields, then location fields.
VIEW_INCIDENT_COLUMNS = ("incident_key", "occur_date", "occur_time", "year", "month",
                         "month_name", "day_of_week", "hour")
VIEW_LOCATION_COLUMNS = ("boro", "precinct", "loc_of_occur_desc", "loc_classfctn_desc",
                         "location_desc", "latitude", "longitude")
VIEW_COLUMNS = VIEW_INCIDENT_COLUMNS + VIEW_LOCATION_COLUMNS

# Fields of a record in an API page, as the records API names them.
RECORD_FIELDS = RAW_TEXT_COLUMNS
