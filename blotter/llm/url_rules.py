"""URL allow and block lists by a sort-merge range join.

A rule covers a host with all its subdomains, and every path that starts
with the rule's path.  Written with the host's labels reversed, a rule is a
prefix, and all URLs under it lie in one interval of the sorted keys.  Rules
nest, so one sweep over the sorted keys finds the innermost rule of each URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to the path; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The path up to ``?`` or ``#``; empty where the URL has no host part."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def parse_rules(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """Rules such as ``("block", "example.org/es/")`` as a table."""
    rows = [(action, rule, *rule.partition("/")[::2]) for action, rule in rules]
    return spark.createDataFrame(rows, "action string, rule string, host string, rest string").select(
        "action", "rule", "host", F.concat(F.lit("/"), "rest").alias("path"))


def _key(labels: Column, path: Column) -> Column:
    """Sort key of a host's labels and a path; hosts hold no slash, so the first one ends the host."""
    return F.encode(F.concat(F.array_join(F.reverse(labels), "."), F.lit("/"), path), "UTF-8")


def _boundaries(rules: DataFrame) -> DataFrame:
    """Where the innermost active rule changes: each rule's start and end, with the rule active from there.

    After a rule ends, the longest rule that encloses it is active again,
    which is what lies below it on the stack of a sweep.
    """
    rules = rules.groupBy("host", "path").agg(F.max(F.struct("action", "rule")).alias("rule"))
    rules = rules.select(_key(F.split("host", r"\."), F.col("path")).alias("key"),
                         F.struct("rule.rule", "rule.action", "host", "path").alias("rule"))
    inside = rules.select("key", F.explode(F.sequence(F.lit(1), F.length("key"))).alias("n")).where(
        F.col("n") < F.length("key")).select("key", F.expr("substring(key, 1, n)").alias("outer"), "n")
    outer = rules.select(F.col("key").alias("outer"), F.col("rule").alias("below"))
    below = inside.join(outer, "outer").groupBy("key").agg(F.max_by("below", "n").alias("below"))
    starts = rules.select("key", F.struct(F.col("rule").alias("active")).alias("change"))
    ends = rules.join(below, "key", "left").select(
        F.concat("key", F.lit(b"\xff")).alias("key"), F.struct(F.col("below").alias("active")).alias("change"))
    return starts.unionByName(ends)


def match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest fitting rule of every distinct (host, path); addresses without one are left out.

    ``rules`` has ``action``, ``rule``, ``host`` and ``path``.  Returns
    ``host``, ``path``, ``rule`` and ``action``.  Of rules with the same host
    and path, ``block`` wins over ``allow``; of equally long ones, the longer host.
    """
    labels = F.split("host", r"\.")
    keys = addresses.select("host", "path").distinct().select(
        "host", "path", F.explode(F.sequence(F.lit(1), F.size(labels))).alias("n")).select(
        "host", "path", _key(F.slice(labels, F.col("n"), F.size(labels)), F.col("path")).alias("key"))
    events = keys.unionByName(_boundaries(rules), allowMissingColumns=True)
    order = [F.col("key"), F.col("host").asc_nulls_first()]
    events = materialize(events.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    # One row per range partition: the change still in force where the next partition begins.
    last = events.where("change is not null").groupBy("part").agg(F.max_by("change", "key").alias("change"))
    parts = events.select("part").distinct().join(last, "part", "left")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("part", F.last("change", ignorenulls=True).over(before).alias("carried"))
    sweep = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    active = events.withColumn("change", F.last("change", ignorenulls=True).over(sweep)).where("host is not null")
    active = active.join(F.broadcast(carried), "part", "left").select(
        "host", "path", F.coalesce("change", "carried")["active"].alias("found")).where("found is not null")
    size = F.struct(F.length("found.host") + F.length("found.path"), F.length("found.host"))
    return active.groupBy("host", "path").agg(F.max_by("found", size).alias("found")).select(
        "host", "path", "found.rule", "found.action")


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of the URL.

    Every row is judged, repeated ones too.  A null URL and one without
    ``://`` have an empty host and path, which no rule fits; pages without a
    rule get the verdict ``otherwise``.  Columns of ``pages`` with the names
    of these results are replaced.
    """
    parsed = pages.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))})
    parsed = parsed.drop("rule", "verdict")
    found = match_rules(parsed, rules).withColumnRenamed("action", "verdict")
    return parsed.join(found, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(otherwise)))
