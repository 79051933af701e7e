"""Bounded samples of labelled rows, drawn the same way on every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_per_class(rows: DataFrame, label: str, key: Column, size: int, weight: str | None = None) -> DataFrame:
    """About ``size`` rows of each class (all of a smaller one), chosen by a hash of ``key``.

    One count per class sets its cut-off, so no class passes through one task.
    A column named ``weight``, if asked for, says how many rows of its class
    each chosen row stands for.
    """
    counts = rows.groupBy(label).agg(F.count("*").alias("_n"))
    share = F.pmod(F.xxhash64(key, F.lit(17)), F.lit(1 << 30)) / float(1 << 30)
    chosen = rows.join(F.broadcast(counts), label).where(share * F.col("_n") < size)
    if weight:
        chosen = chosen.withColumn(weight, F.greatest(F.col("_n") / F.lit(float(size)), F.lit(1.0)))
    return chosen.drop("_n")
