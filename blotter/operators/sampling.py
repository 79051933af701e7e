"""Repeatable fixed-size samples.

``DataFrame.sample`` gives neither an exact size nor the same rows under a
different partitioning.  Here every row gets a seeded 64-bit hash of its
values and the sample is the ``k`` rows with the smallest (hash, row) order.
To keep the final top-k small even over billions of rows, one cheap
aggregation first counts rows per hash prefix (65,536 buckets); only the
buckets up to the one where the running count reaches ``k`` take part in
the final ordering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_PREFIX_SHIFT = 48  # keep the top 16 bits: buckets -32768..32767, ordered like the hash


def sample_rows(df: DataFrame, k: int = 5000, seed: int = 42) -> DataFrame:
    """Exactly ``min(k, n)`` rows of ``df``, without replacement, stable for a seed."""
    cols = [F.col(c) for c in df.columns]
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), *cols)) \
               .withColumn("_bucket", F.shiftright("_h", _PREFIX_SHIFT))
    histogram = hashed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    # At most 65,536 rows: the running total runs in one small task.
    running = histogram.withColumn(
        "_cum", F.sum("_rows").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)))
    cutoff = running.agg(F.coalesce(F.min(F.when(F.col("_cum") >= k, F.col("_bucket"))),
                                    F.lit((1 << 15) - 1)).alias("_cut")).scalar()
    kept = hashed.where(F.col("_bucket") <= cutoff)
    return kept.orderBy(F.col("_h"), *cols).limit(k).drop("_h", "_bucket")
