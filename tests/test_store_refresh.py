"""Loading a store from the records API and refreshing a loaded one."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from blotter.operators import refresh
from blotter.plans import etl, jobs
from blotter.session import read_table, scratch_path


@pytest.fixture(scope="module")
def fetched(spark, sf0001):
    """The values that a key of the API's responses must have afterwards."""
    rows = refresh.as_table_values(jobs.refresh_records(spark, sf0001)).collect()
    return {r["incident_key"]: tuple(r)[1:] for r in rows}


def by_key(df):
    rows = df.collect()
    found = {r["incident_key"]: (r["location_id"], tuple(r)[2:]) for r in rows}
    assert len(found) == len(rows) and tuple(df.columns) == refresh.MERGED_COLUMNS
    return found


def test_load_from_api(spark, sf0001, fetched):
    target, pages = scratch_path(spark, "store"), read_table(spark, sf0001, "feed_pages")
    loaded = by_key(etl.load_from_api(spark, pages, target))
    assert {k: v for k, (_, v) in loaded.items()} == fetched
    assert sorted(i for i, _ in loaded.values()) == list(range(1, len(loaded) + 1))
    assert spark.read.parquet(f"{target}/audits").first()["incidents_rows"] == len(loaded)


def test_refresh_of_a_loaded_store(spark, sf0001, fetched):
    target, pages = scratch_path(spark, "store"), read_table(spark, sf0001, "feed_pages")
    etl.etl_full_load(spark, read_table(spark, sf0001, "incident_records"), target)
    before = by_key(refresh.merged_view(*etl.TableStore(spark, target).tables()))
    assert by_key(etl.load_from_api(spark, pages, target)) == before  # loaded already, nothing is fetched
    failed = pages.withColumns({"http_status": F.lit(500), "body": F.lit(None).cast("string")})
    with pytest.raises(Exception):
        etl.refresh_store(spark, failed, target).collect()
    assert by_key(refresh.merged_view(*etl.TableStore(spark, target).tables())) == before
    after = by_key(etl.refresh_store(spark, pages, target))
    assert set(after) == set(before) | set(fetched)
    for key, (location, values) in after.items():
        assert values == (fetched[key] if key in fetched else before[key][1])
        assert key not in before or location == before[key][0]
    assert len({location for location, _ in after.values()}) == len(after)
    assert by_key(etl.refresh_store(spark, pages, target)) == after


def test_a_small_refresh_leaves_most_files_as_they_were(spark, sf0001, tmp_path):
    target, pages = str(tmp_path / "a store"), read_table(spark, sf0001, "feed_pages")
    store = etl.TableStore(spark, target)
    etl.etl_full_load(spark, read_table(spark, sf0001, "incident_records"), target)
    incidents, locations = store.tables()
    chronological = incidents.repartitionByRange(12, "location_id"), locations.repartitionByRange(12, "location_id")
    etl.replace_tables(store, *chronological)
    before = by_key(refresh.merged_view(*store.tables()))
    files = [set(t.inputFiles()) for t in store.tables()]
    # A made-up page: the two latest incidents move to another borough, and a new one is added.
    sent = [{"incident_key": k, "occur_date": "2025-07-01T00:00:00.000", "occur_time": "10:00:00", "boro": "CALDER"}
            for k in sorted(before, key=lambda k: before[k][0])[-2:] + ["new one"]]
    page = pages.where("http_status = 200").limit(1).withColumns({
        "page_offset": F.lit(0).cast("long"), "page_limit": F.lit(1000), "body": F.lit(json.dumps(sent))})
    after = by_key(etl.refresh_store(spark, page, target))
    assert {k for k in after if after[k] != before.get(k)} == {r["incident_key"].title() for r in sent}
    assert all(after[k][0] == before[k][0] for k in before)
    for old, table in zip(files, store.tables()):
        assert len(old - set(table.inputFiles())) == 1 and len(old) == 12
    assert by_key(etl.refresh_store(spark, page, target)) == after
