"""Approximate answers from Spark's bounded-memory sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_keys(keys: DataFrame, column: str = "incident_key", lg_registers: int = 16) -> DataFrame:
    """Estimated number of distinct non-null values.

    The sketch keeps ``2 ** lg_registers`` registers; with 2^16 the standard
    error is about 0.4 %, so a 2 % error is out of reach in practice.
    """
    sketch = F.hll_sketch_agg(F.col(column), F.lit(lg_registers))
    return keys.agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias("distinct_keys"))


def heavy_hitters(df: DataFrame, column: str, min_share: float = 0.05, capacity: int = 1000) -> DataFrame:
    """Values holding at least ``min_share`` of the non-null rows, with estimates.

    Up to ``capacity`` values are counted exactly; beyond that an estimate
    may be off by a few times ``1 / capacity`` of the rows.
    """
    most = math.ceil(2 / min_share)
    found = df.where(F.col(column).isNotNull()).agg(
        F.expr(f"approx_top_k(`{column}`, {most}, {max(capacity, most)})").alias("top"), F.count("*").alias("n"))
    return found.where("n > 0").select("n", F.inline("top")).where(F.col("count") >= min_share * F.col("n")).select(
        F.col("item").alias(column), F.col("count").cast("double").alias("approx_count"))
