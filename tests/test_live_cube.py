"""The streamed count table does not depend on how the stream is cut or where it stops."""

from __future__ import annotations

from blotter.plans import dashboard, jobs
from blotter.session import read_table, scratch_path
from blotter.streaming.live_cube import CubeStream, STREAM_DASHBOARD_CUBE_SQL
from comparing import duck, rows_of_spark, rows_of_sql


def test_cut_and_resumed_stream(spark, sf0001):
    tables = read_table(spark, sf0001, "incidents"), read_table(spark, sf0001, "locations")
    pages = read_table(spark, sf0001, "feed_pages")
    landed, root = scratch_path(spark, "landed"), scratch_path(spark, "cube-stream")
    pages.limit(0).write.parquet(landed)
    CubeStream(spark, root, *tables).run(landed)
    stored = dashboard.dashboard_cube(jobs.view(spark, sf0001).dropDuplicates(["incident_key"]))
    assert rows_of_spark(CubeStream(spark, root, *tables).cube()) == rows_of_spark(stored)
    # The later requests land first, so retries and corrections arrive in the wrong order.
    middle = pages.approxQuantile("fetch_id", [0.5], 0.0)[0]
    for part in (pages.where(f"fetch_id > {middle}"), pages.where(f"fetch_id <= {middle}")):
        part.repartition(2).write.mode("append").parquet(landed)
        CubeStream(spark, root, *tables).run(landed, files_per_batch=1)
    assert rows_of_spark(CubeStream(spark, root, *tables).cube()) == rows_of_sql(duck(sf0001), STREAM_DASHBOARD_CUBE_SQL)
