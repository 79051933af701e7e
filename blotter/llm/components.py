"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.store import stored


def _stars(links: DataFrame, both_ways: bool) -> DataFrame:
    """Hang the neighbours of every node on the smallest of them.

    With ``both_ways`` only larger neighbours move, else only smaller ones.
    """
    near = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if both_ways:
        near = near.unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("other")))
    least = near.groupBy("node").agg(F.min("other").alias("least")).select(
        "node", F.least("node", "least").alias("least"))
    moved = near.join(least, "node")
    if both_ways:
        made = moved.where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        made = moved.select(F.col("other").alias("a"), F.col("least").alias("b")).unionByName(
            least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return made.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component_id`` (the smallest node reachable) for every linked node.

    ``links`` has two integer columns; self-links, repeats and nulls do not
    matter.  Links stay distributed, and a hub is contracted by an aggregation,
    never gathered in one task.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    links, before = stored(links, "links"), None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            break
        before = mark
        links = stored(_stars(_stars(links, True), False), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component_id")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component_id")).distinct())
