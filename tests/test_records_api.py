"""The parallel records-API source and saved page files, replayed from a logged refresh."""

from __future__ import annotations

import os

import pytest

from pyspark.sql import functions as F

from blotter.plans import etl
from blotter.schemas import RECORD_FIELDS
from blotter.session import read_table, scratch_path
from blotter.sources import api
from comparing import rows_of_spark


def _save_pages(spark, tables_dir) -> tuple[str, int]:
    """Write each page the paging rules take as <offset>.json, as a saved copy of the API."""
    pages = read_table(spark, tables_dir, "feed_pages").where("http_status = 200")
    first = pages.groupBy("page_offset").agg(F.min_by("body", "fetch_id").alias("body")).collect()
    folder = scratch_path(spark, "saved-pages")
    os.makedirs(folder)
    for row in first:
        with open(os.path.join(folder, f"{row['page_offset']}.json"), "w", encoding="utf-8") as f:
            f.write(row["body"])
    return folder, len(first)


def test_live_api_fills_and_refreshes_a_store(spark, sf001):
    folder, _ = _save_pages(spark, sf001)
    source = {"fetcher": "blotter.sources.api:FolderPageFetcher", "pages_dir": folder, "page_size": 50}
    target = scratch_path(spark, "store")
    with pytest.raises(Exception):
        etl.fetch_and_load(spark, target, **{**source, "expected_rows": 10**4})  # the API ends too early
    assert etl.TableStore(spark, target).current() is None
    loaded = rows_of_spark(etl.fetch_and_load(spark, target, **source))
    logged = etl.load_from_api(spark, read_table(spark, sf001, "feed_pages"), scratch_path(spark, "store"))
    assert loaded == rows_of_spark(logged)
    nowhere = {**source, "pages_dir": "missing"}
    assert rows_of_spark(etl.fetch_and_load(spark, target, **nowhere)) == loaded  # loaded already, nothing is fetched
    assert rows_of_spark(etl.fetch_and_refresh(spark, target, **source)) == loaded


def test_empty_api_gives_schema_and_no_rows(spark):
    folder = scratch_path(spark, "no-pages")
    os.makedirs(folder)
    df = api.read_records_api(spark, fetcher="blotter.sources.api:FolderPageFetcher", pages_dir=folder,
                              page_size=10)
    assert df.count() == 0 and df.columns[:3] == ["page_offset", "record_pos", "incident_key"]


class _Response:
    def __init__(self, payload):
        self.payload = payload

    def __enter__(self):
        import io
        return io.StringIO(__import__("json").dumps(self.payload))

    def __exit__(self, *exc):
        return False


def test_http_fetcher_requests_pages_and_counts(spark, monkeypatch):
    import urllib.error
    import urllib.parse
    seen = []
    # Made-up API answers: 5 records, served 2 per page.
    records = [{"INCIDENT_KEY": str(i), "Latitude": 40.5 + i, "flag": True} for i in range(5)]

    def fake_urlopen(request, timeout):
        query = dict(urllib.parse.parse_qsl(urllib.parse.urlsplit(request.full_url).query))
        seen.append(query)
        if "$select" in query:
            return _Response([{"count": "5"}])
        if int(query["$offset"]) > 10:
            raise urllib.error.HTTPError(request.full_url, 500, "server error", {}, None)
        start, limit = int(query["$offset"]), int(query["$limit"])
        return _Response(records[start:start + limit])

    monkeypatch.setattr(api.urllib.request, "urlopen", fake_urlopen)
    fetcher = api.HttpPageFetcher({"url": "https://records.example/resource", "app_token": "made-up-token",
                                   "order": ":id", "timeout": "5"})
    assert fetcher.count() == 5
    assert [r["INCIDENT_KEY"] for r in fetcher.page(2, 2)] == ["2", "3"]
    assert seen[-1] == {"$limit": "2", "$offset": "2", "$order": ":id", "$$app_token": "made-up-token"}

    reader = api.RecordsApiReader(_api_schema(), {"url": "https://records.example/resource", "page_size": "2"})
    parts = reader.partitions()
    assert [(p.offset, p.last) for p in parts] == [(0, False), (2, False), (4, True)]
    rows = [row for p in parts for row in reader.read(p)]
    assert [(r[0], r[1], r[2]) for r in rows] == [(0, 0, "0"), (0, 1, "1"), (2, 0, "2"), (2, 1, "3"), (4, 0, "4")]
    assert rows[0][api.RECORD_FIELDS.index("latitude") + 2] == "40.5"
    with pytest.raises(urllib.error.HTTPError):
        list(reader.read(api.PageRange(12, 2, False)))


def _api_schema():
    from pyspark.sql.types import _parse_datatype_string
    return _parse_datatype_string(api.RecordsApiSource({}).schema())
