"""Ingest records API pages as a stream.

Pages land as Parquet files of responses (the ``feed_pages`` layout).  A
Structured Streaming query cleans the records of every successful page as it
arrives and keeps, per normalised incident key, the earliest-arriving record
(by request time, fetch id, place in the page) in the streaming state.  Each
micro-batch emits the keys it touched; ``foreachBatch`` appends them to the
incidents table under the batch id and appends count changes per (year,
borough): minus one for a key's previous first record, plus one for its new
one.  Both writes replace only their own batch folder, so a batch that is
replayed after a failure writes the same rows again, and the checkpoint lets
a stopped stream resume where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from blotter.operators.cleaning import clean_steps, first_per_group
from blotter.schemas import CLEAN_SCHEMA, RECORD_FIELDS
from blotter.sources.feed import explode_records

FEED_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("shard", T.IntegerType()),
    T.StructField("page_offset", T.LongType()),
    T.StructField("page_limit", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

CLEAN_COLUMNS = tuple(c for c in RECORD_FIELDS if c != "incident_key") + (
    "year", "month", "month_name", "day_of_week", "hour")

INCIDENT_SCHEMA = T.StructType(
    [CLEAN_SCHEMA["incident_key"]] + [CLEAN_SCHEMA[c] for c in CLEAN_COLUMNS]
    + [T.StructField("fetch_id", T.LongType()), T.StructField("record_pos", T.IntegerType())])
COUNTS_SCHEMA = T.StructType([T.StructField("year", T.IntegerType()), T.StructField("boro", T.StringType()),
                              T.StructField("count", T.LongType())])


def page_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Streaming responses from Parquet files at ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def first_arrivals(pages: DataFrame) -> DataFrame:
    """Per normalised key, the earliest-arriving clean record (a streaming aggregation)."""
    ok = pages.where((F.col("http_status") == 200) & F.col("body").isNotNull())
    records = explode_records(ok, ["requested_at", "fetch_id"], list(RECORD_FIELDS))
    clean = clean_steps(records)
    arrival = F.struct("requested_at", "fetch_id", "record_pos", *CLEAN_COLUMNS)
    return clean.groupBy("incident_key").agg(F.min(arrival).alias("_first"))


def _exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return None
        raise


class IncidentStream:
    """A resumable stream from landed pages to a first-arrival incidents table and counts."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = f"{self.root}/incidents"
        self.count_changes = f"{self.root}/count_changes"
        self.checkpoint = f"{self.root}/checkpoint"

    def _previous(self, winners: DataFrame, batch_id: int) -> DataFrame | None:
        """The first records that earlier batches held for the keys in ``winners``; None before any batch."""
        stored = _exists(winners.sparkSession, self.table)
        if stored is None:
            return None
        keys = winners.select(F.col("incident_key").alias("_k"))
        # Earlier batches only: a replayed batch ignores its own earlier attempt.
        earlier = stored.where(F.col("batch") < batch_id).join(
            keys, stored["incident_key"].eqNullSafe(keys["_k"]), "left_semi")
        return first_per_group(earlier, ["incident_key"], [F.col("batch").desc()])

    def _apply(self, changed: DataFrame, batch_id: int) -> None:
        # Both writes below read the batch; keep it instead of recomputing it.
        changed = changed.persist()
        winners = changed.select("incident_key", "_first.*").withColumn("batch", F.lit(batch_id))
        previous = self._previous(winners, batch_id)
        plus = winners.select("year", "boro", F.lit(1).alias("change"))
        if previous is not None:
            plus = plus.unionByName(previous.select("year", "boro", F.lit(-1).alias("change")))
        changes = (plus.where(F.col("year").isNotNull() & F.col("boro").isNotNull())
                       .groupBy("year", "boro").agg(F.sum("change").alias("change")))
        winners.drop("batch").write.mode("overwrite").parquet(f"{self.table}/batch={batch_id}")
        changes.write.mode("overwrite").parquet(f"{self.count_changes}/batch={batch_id}")
        changed.unpersist()

    def run(self, source: str, files_per_batch: int | None = None) -> None:
        """Process every page file available now, then stop (resumable from the checkpoint)."""
        query = (first_arrivals(page_stream(self.spark, source, files_per_batch))
                 .writeStream.outputMode("update")
                 .option("checkpointLocation", self.checkpoint)
                 .foreachBatch(self._apply)
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()

    def incidents(self) -> DataFrame:
        """One row per key: the clean columns of its first record, with fetch_id and record_pos."""
        rows = _exists(self.spark, self.table)
        if rows is None:
            return self.spark.createDataFrame([], INCIDENT_SCHEMA)
        latest = first_per_group(rows, ["incident_key"], [F.col("batch").desc()])
        return latest.select("incident_key", *CLEAN_COLUMNS, "fetch_id", "record_pos")

    def counts(self) -> DataFrame:
        """Incidents per (year, borough), each key counted once with its first record's values."""
        changes = _exists(self.spark, self.count_changes)
        if changes is None:
            return self.spark.createDataFrame([], COUNTS_SCHEMA)
        return (changes.groupBy("year", "boro").agg(F.sum("change").cast("bigint").alias("count"))
                       .where(F.col("count") > 0))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over ``feed_pages``: the final state of the stream.

def _stream_sql() -> str:
    from blotter.operators.cleaning import clean_steps_sql
    from blotter.sources.feed import sql_record_fields
    records = f"""(SELECT requested_at, fetch_id, CAST(record_pos AS INTEGER) AS record_pos,
  {sql_record_fields(fields=RECORD_FIELDS)}
FROM (SELECT requested_at, fetch_id, unnest(arr) AS rec, generate_subscripts(arr, 1) - 1 AS record_pos
      FROM (SELECT requested_at, fetch_id, from_json(body, '["MAP(VARCHAR, VARCHAR)"]') AS arr
            FROM feed_pages WHERE http_status = 200 AND body IS NOT NULL) a) r) recs"""
    return f"""
SELECT incident_key, {", ".join(CLEAN_COLUMNS)}, fetch_id, record_pos
FROM ({clean_steps_sql(records)}) c
QUALIFY row_number() OVER (PARTITION BY incident_key ORDER BY requested_at, fetch_id, record_pos) = 1"""


STREAM_INGEST_INCIDENTS_SQL = _stream_sql()

STREAM_COUNTS_BY_YEAR_BOROUGH_SQL = f"""
SELECT year, boro, count(*) AS count FROM ({STREAM_INGEST_INCIDENTS_SQL}) s
WHERE year IS NOT NULL AND boro IS NOT NULL GROUP BY year, boro"""
