"""Victims of incidents: every record tells of one, while the incident tables keep one record per incident."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import text
from blotter.operators import cleaning, ordering

VICTIM_TEXTS = ("vic_age_group", "vic_sex", "perp_age_group")


def drop_resent(raw: DataFrame, order: str = cleaning.ORDER) -> DataFrame:
    """Drop records that equal the one directly before them by ``order`` in every other column.

    Equal records further apart stay.  Records are numbered without gaps and
    matched to the number before, by a digest of their columns, so only
    digests are shuffled and records sent often do not meet in one task.
    """
    content = F.sha2(F.to_json(F.struct(*[c for c in raw.columns if c != order])), 256)
    placed = ordering.with_position(raw.select(order, content.alias("_content")), [F.col(order)], "_place")
    before = placed.select((F.col("_place") + 1).alias("_place"), "_content")
    return raw.join(placed.join(before, ["_place", "_content"]).select(order), order, "left_anti")


def build_victims(raw: DataFrame) -> DataFrame:
    """One row per victim record, numbered within its incident by arrival; a null key has no numbers.

    Numbers come from positions over all records by key and arrival, so an
    incident with very many records is numbered by many tasks.
    """
    flag = F.lower(text.strip_ws("statistical_murder_flag"))
    fatal = F.when(flag.isin("true", "y"), True).when(flag.isin("false", "n"), False)
    rows = drop_resent(raw).select("src_order", "incident_key", *VICTIM_TEXTS, fatal.alias("fatal"))
    columns = ("incident_key", *VICTIM_TEXTS)
    clean = cleaning.replace_null_sentinels(cleaning.normalize_text_case(rows, columns), columns)
    placed = ordering.with_position(clean, [F.col("incident_key"), F.col("src_order")], "_place")
    firsts = placed.groupBy("incident_key").agg(F.min("_place").alias("_first"))
    return placed.join(firsts, "incident_key", "left").select(
        "src_order", "incident_key", (F.col("_place") - F.col("_first") + 1).cast("int").alias("victim_no"),
        *VICTIM_TEXTS, "fatal")


def _victims_sql() -> str:
    from blotter.schemas import RAW_TEXT_COLUMNS
    record = f"struct_pack({', '.join(f'{c} := {c}' for c in RAW_TEXT_COLUMNS)})"
    flag = f"lower({cleaning.sql_strip('statistical_murder_flag')})"
    texts = ", ".join(f"{cleaning.sql_null_sentinel(cleaning.sql_normalize(c))} AS {c}"
                      for c in ("incident_key", *VICTIM_TEXTS))
    return f"""
SELECT src_order, incident_key,
  CAST(row_number() OVER (PARTITION BY incident_key ORDER BY src_order) AS INTEGER) AS victim_no,
  {", ".join(VICTIM_TEXTS)}, fatal
FROM (SELECT src_order, {texts},
        CASE WHEN {flag} IN ('true', 'y') THEN true WHEN {flag} IN ('false', 'n') THEN false END AS fatal
      FROM (SELECT *, {record} AS record, lag({record}) OVER (ORDER BY src_order) AS before FROM incident_records) r
      WHERE before IS DISTINCT FROM record) v
WHERE incident_key IS NOT NULL"""


# Reference SQL (DuckDB) over ``incident_records``.
LOAD_VICTIMS_SQL = _victims_sql()
