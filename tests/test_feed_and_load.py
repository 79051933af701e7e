"""Paging rules, resumable fetches, loads, refreshes and the stream (small made-up feeds)."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from blotter.operators import refresh, validation
from blotter.plans import etl, jobs
from blotter.session import read_table, scratch_path
from blotter.streaming.ingest import FEED_SCHEMA, IncidentStream
from comparing import duck, rows_of_spark, rows_of_sql

T0 = dt.datetime(2026, 1, 1)


def _page(keys, upper=False):
    # Made-up records for the test, not real incidents.
    recs = [{("INCIDENT_KEY" if upper else "incident_key"): k, "occur_date": "2025-10-01T00:00:00.000",
             "occur_time": "01:02:03", "boro": "CALDER"} for k in keys]
    return json.dumps(recs)


def _feed(spark, rows):
    """rows: (fetch_id, shard, offset, seconds, status, keys or None)."""
    data = [(f, s, o, 2, T0 + dt.timedelta(seconds=t), st, None if keys is None else _page(keys, f % 2 == 1))
            for f, s, o, t, st, keys in rows]
    return spark.createDataFrame(data, FEED_SCHEMA)


def test_load_guard_thresholds(spark):
    base = scratch_path(spark, "guard")
    assert etl.load_guard(spark, f"{base}/none").first()["loaded"] is False
    spark.range(100).write.parquet(f"{base}/t100")
    spark.range(101).write.parquet(f"{base}/t101")
    assert etl.load_guard(spark, f"{base}/t100").first()["loaded"] is False
    assert etl.load_guard(spark, f"{base}/t101").first()["loaded"] is True


def test_reset_store_has_typed_empty_tables(spark):
    from blotter.schemas import INCIDENTS_SCHEMA, LOCATIONS_SCHEMA
    store = etl.TableStore(spark, scratch_path(spark, "reset"))
    assert store.current() is None
    store.reset()
    inc, loc = store.tables()
    assert inc.count() == 0 and loc.count() == 0
    assert [f.dataType for f in inc.schema] == [f.dataType for f in INCIDENTS_SCHEMA]
    assert [f.dataType for f in loc.schema] == [f.dataType for f in LOCATIONS_SCHEMA]
    assert etl.load_guard(spark, store.current().incidents_path).first()["loaded"] is False


def test_full_load_then_skip(spark, sf0001):
    target = scratch_path(spark, "etl-test")
    raw = jobs.raw_records(spark, sf0001)
    first = etl.etl_full_load(spark, raw, target).first()
    store = etl.TableStore(spark, target)
    version = store.current().version
    second = etl.etl_full_load(spark, raw, target).first()
    assert first == second and store.current().version == version
    assert first["incidents_rows"] == first["locations_rows"]
    inc, loc = store.tables()
    assert all(r["violations"] == 0 for r in validation.check_key_constraints(inc, loc).collect())
    ids = sorted(r[0] for r in inc.select("location_id").collect())
    assert ids == list(range(1, len(ids) + 1))
    assert os.path.isdir(f"{target}/quarantine") and os.path.isdir(f"{target}/snapshots")


def test_key_checks_find_planted_violations(spark):
    inc = spark.createDataFrame([("a", 1), ("a", 1), (None, 2), ("b", 9), ("c", None)],
                                "incident_key string, location_id long").withColumn("occur_date", F.lit(None).cast("date"))
    loc = spark.createDataFrame([(1,), (2,), (2,), (None,), (5,)], "location_id long")
    got = {r["rule"]: r["violations"] for r in validation.check_key_constraints(inc, loc).collect()}
    assert got == {"incidents_key_null": 1, "incidents_key_repeated": 1, "locations_id_null": 1,
                   "locations_id_repeated": 1, "incidents_location_orphan": 1}
    rows = sorted((r["rule"], r["incident_key"]) for r in validation.key_violation_rows(inc, loc).collect())
    assert rows == [("incidents_key_null", None), ("incidents_key_repeated", "a"), ("incidents_key_repeated", "a"),
                    ("incidents_location_orphan", "b")]


def test_refresh_upsert_is_idempotent(spark, sf001):
    inc, loc = read_table(spark, sf001, "incidents"), read_table(spark, sf001, "locations")
    fresh = jobs.refresh_records(spark, sf001)
    store = etl.TableStore(spark, scratch_path(spark, "upsert-test"))
    store.commit(store.stage(*refresh.merge_refresh(inc, loc, fresh)))
    once = rows_of_spark(refresh.merged_view(*store.tables()))
    store.commit(store.stage(*refresh.merge_refresh(*store.tables(), fresh)))
    assert rows_of_spark(refresh.merged_view(*store.tables())) == once
    changes = {r["change"] for r in refresh.change_summary(*store.tables(), fresh).collect()}
    assert changes == {"unchanged"}


def test_stream_over_no_pages_is_empty(spark):
    landing = tempfile.mkdtemp(prefix="landing-", dir=os.path.dirname(scratch_path(spark, "x")))
    _feed(spark, [(0, 0, 0, 0, 503, None)]).coalesce(1).write.parquet(f"{landing}/part1")
    stream = IncidentStream(spark, scratch_path(spark, "empty-stream"))
    stream.run(f"{landing}/*/*.parquet")
    assert stream.incidents().count() == 0 and stream.counts().count() == 0
    assert stream.incidents().columns[-2:] == ["fetch_id", "record_pos"]


def test_stream_resumes_without_loss_or_duplicates(spark, sf001):
    pages = read_table(spark, sf001, "feed_pages")
    landing = tempfile.mkdtemp(prefix="landing-", dir=os.path.dirname(scratch_path(spark, "x")))
    mid = pages.agg(F.percentile_approx(F.unix_micros("requested_at"), 0.5)).first()[0]
    pages.where(F.unix_micros("requested_at") <= mid).coalesce(1).write.parquet(f"{landing}/part1")
    stream = IncidentStream(spark, scratch_path(spark, "stream-test"))
    stream.run(f"{landing}/*/*.parquet")
    pages.where(F.unix_micros("requested_at") > mid).coalesce(1).write.parquet(f"{landing}/part2")
    stream.run(f"{landing}/*/*.parquet")
    from blotter.streaming import ingest
    con = duck(sf001)
    assert rows_of_spark(stream.incidents()) == rows_of_sql(con, ingest.STREAM_INGEST_INCIDENTS_SQL)
    assert rows_of_spark(stream.counts()) == rows_of_sql(con, ingest.STREAM_COUNTS_BY_YEAR_BOROUGH_SQL)
