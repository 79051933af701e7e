"""Key and required-field checks.

Spark's file tables enforce no primary or foreign keys, so the load checks
them itself before it replaces anything.  All checks are aggregations or
anti/semi joins; the joins shuffle on the key and rely on adaptive execution
to split a key that holds a large share of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import parsing, text
from blotter.operators.cleaning import sql_normalize, sql_null_sentinel, sql_parse_date, sql_parse_time

KEY_RULES = ("incidents_key_null", "incidents_key_repeated", "locations_id_null",
             "locations_id_repeated", "incidents_location_orphan")


def _repeated_values(df: DataFrame, column: str) -> DataFrame:
    return (df.where(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1).select(column))


def _orphans(incidents: DataFrame, locations: DataFrame) -> DataFrame:
    ids = locations.select("location_id").where(F.col("location_id").isNotNull())
    return incidents.where(F.col("location_id").isNotNull()).join(ids, "location_id", "left_anti")


def _key_rules(df: DataFrame, column: str, null_rule: str, repeated_rule: str) -> DataFrame:
    """Rows with a null key and key values held by more than one row, from one grouped pass."""
    per_key = df.groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
    key = F.col(column)
    stats = per_key.agg(
        F.coalesce(F.sum(F.when(key.isNull(), F.col("_rows"))), F.lit(0)).alias("_null"),
        F.count(F.when(key.isNotNull() & (F.col("_rows") > 1), 1)).alias("_repeated"))
    return stats.select(F.inline(F.array(
        F.struct(F.lit(null_rule).alias("rule"), F.col("_null").cast("bigint").alias("violations")),
        F.struct(F.lit(repeated_rule).alias("rule"), F.col("_repeated").cast("bigint").alias("violations")))))


def check_key_constraints(incidents: DataFrame, locations: DataFrame) -> DataFrame:
    """Five rows (rule, violations); all zero when the keys hold."""
    orphans = _orphans(incidents, locations).agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit("incidents_location_orphan").alias("rule"), "violations")
    return (_key_rules(incidents, "incident_key", "incidents_key_null", "incidents_key_repeated")
            .unionByName(_key_rules(locations, "location_id", "locations_id_null", "locations_id_repeated"))
            .unionByName(orphans))


def key_violation_rows(incidents: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per incidents row and key rule it breaks, for quarantine or repair."""
    cols = ["incident_key", "location_id", "occur_date"]
    inc = incidents.select(*cols)
    null_keys = inc.where(F.col("incident_key").isNull())
    repeated = inc.join(_repeated_values(inc, "incident_key"), "incident_key", "left_semi")
    orphans = _orphans(inc, locations)
    return (null_keys.select(F.lit("incidents_key_null").alias("rule"), *cols)
            .unionByName(repeated.select(F.lit("incidents_key_repeated").alias("rule"), *cols))
            .unionByName(orphans.select(F.lit("incidents_location_orphan").alias("rule"), *cols)))


def validate_required_fields(raw: DataFrame) -> DataFrame:
    """One row per raw record and required field (key, date, time) that is unusable."""
    key = F.col("incident_key")
    checks = [
        ("key", key, text.null_if_sentinel(text.normalize_text(key)).isNull()),
        ("date", F.col("occur_date"), parsing.parse_date("occur_date").isNull()),
        ("time", F.col("occur_time"), parsing.parse_time("occur_time").isNull()),
    ]
    failures = F.filter(
        F.array(*[F.when(bad, F.struct(F.lit(name).alias("field"), value.alias("raw_value")))
                  for name, value, bad in checks]),
        lambda x: x.isNotNull())
    return raw.select("src_order", "incident_key", F.inline(failures))


# Reference SQL (DuckDB) over ``incidents`` and ``locations``.
CHECK_KEY_CONSTRAINTS_SQL = """
SELECT 'incidents_key_null' AS rule, count(*) AS violations FROM incidents WHERE incident_key IS NULL
UNION ALL SELECT 'incidents_key_repeated', count(*) FROM (
  SELECT incident_key FROM incidents WHERE incident_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1) r
UNION ALL SELECT 'locations_id_null', count(*) FROM locations WHERE location_id IS NULL
UNION ALL SELECT 'locations_id_repeated', count(*) FROM (
  SELECT location_id FROM locations WHERE location_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1) r
UNION ALL SELECT 'incidents_location_orphan', count(*) FROM incidents i
  WHERE i.location_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM locations l WHERE l.location_id = i.location_id)"""

KEY_VIOLATION_ROWS_SQL = """
SELECT 'incidents_key_null' AS rule, incident_key, location_id, occur_date FROM incidents WHERE incident_key IS NULL
UNION ALL
SELECT 'incidents_key_repeated', incident_key, location_id, occur_date FROM incidents
WHERE incident_key IN (SELECT incident_key FROM incidents WHERE incident_key IS NOT NULL
                       GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'incidents_location_orphan', incident_key, location_id, occur_date FROM incidents i
WHERE i.location_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM locations l WHERE l.location_id = i.location_id)"""

_RAW_KEY_SQL = sql_null_sentinel(sql_normalize("incident_key"))

# Reference SQL (DuckDB) over ``incident_records``.
VALIDATE_REQUIRED_FIELDS_SQL = f"""
SELECT src_order, incident_key, 'key' AS field, incident_key AS raw_value FROM incident_records
WHERE ({_RAW_KEY_SQL}) IS NULL
UNION ALL
SELECT src_order, incident_key, 'date', occur_date FROM incident_records WHERE ({sql_parse_date('occur_date')}) IS NULL
UNION ALL
SELECT src_order, incident_key, 'time', occur_time FROM incident_records WHERE ({sql_parse_time('occur_time')}) IS NULL"""
