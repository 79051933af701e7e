"""A paged JSON records API as a parallel Spark source.

``RecordsApiSource`` is a Python data source: planning splits the dataset into
one input partition per page (``$limit``/``$offset`` requests), and the
executors fetch the pages in parallel.  The last partition keeps requesting
pages until one comes back short, so rows added after planning are still
read; an empty page ends it too.  An HTTP error fails the task (and, after
Spark's retries, the job).

Pages must be requested in a stable order with a unique tie-breaker
(``order`` option), otherwise rows can repeat or vanish at page boundaries.

Options: ``url`` (required unless ``fetcher`` is given), ``page_size``
(default 50000), ``expected_rows`` (rows to plan for; asked from the API when
absent), ``order`` (default ``:id``), ``app_token``, ``timeout`` (seconds,
default 30), and ``fetcher``: ``module:factory`` of a callable taking the
option dict and returning an object with ``page(offset, limit)`` and
``count()``, for sources other than HTTP (a folder of saved pages, a test).
"""

from __future__ import annotations

import importlib
import json
import math
import os
import urllib.parse
import urllib.request
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from blotter.schemas import RECORD_FIELDS

DEFAULT_PAGE_SIZE = 50000


class HttpPageFetcher:
    """Fetches pages with ``$limit``, ``$offset`` and ``$order`` query parameters."""

    def __init__(self, options: dict[str, str]):
        self.url = options["url"]
        self.order = options.get("order", ":id")
        self.token = options.get("app_token", "")
        self.timeout = float(options.get("timeout", "30"))

    def _get(self, params: dict[str, str]):
        if self.token:
            params = {**params, "$$app_token": self.token}
        request = urllib.request.Request(f"{self.url}?{urllib.parse.urlencode(params)}",
                                         headers={"Accept": "application/json"})
        with urllib.request.urlopen(request, timeout=self.timeout) as response:
            return json.load(response)

    def page(self, offset: int, limit: int) -> list[dict]:
        return self._get({"$limit": str(limit), "$offset": str(offset), "$order": self.order})

    def count(self) -> int:
        rows = self._get({"$select": "count(*)"})
        return int(next(iter(rows[0].values()))) if rows else 0


class FolderPageFetcher:
    """Serves saved pages from a folder of ``<offset>.json`` files (option ``pages_dir``).

    An offset past the last file is an empty page; a file missing before
    others, or one with more records than asked for, is an error.
    """

    def __init__(self, options: dict[str, str]):
        self.folder = options["pages_dir"]

    def page(self, offset: int, limit: int) -> list[dict]:
        path = os.path.join(self.folder, f"{offset}.json")
        if not os.path.exists(path):
            later = [n for n in os.listdir(self.folder) if n.endswith(".json") and int(n[:-5]) > offset]
            if later:
                raise FileNotFoundError(f"no saved page for offset {offset}, but later ones exist")
            return []
        with open(path, encoding="utf-8") as f:
            records = json.load(f)
        if len(records) > limit:
            raise ValueError(f"saved page {offset} holds {len(records)} records, more than the page size {limit}")
        return records

    def count(self) -> int:
        total = 0
        for name in os.listdir(self.folder):
            if name.endswith(".json"):
                with open(os.path.join(self.folder, name), encoding="utf-8") as f:
                    total += len(json.load(f))
        return total


def _fetcher(options: dict[str, str]):
    spec = options.get("fetcher")
    if not spec:
        return HttpPageFetcher(options)
    module, _, attr = spec.partition(":")
    return getattr(importlib.import_module(module), attr)(options)


def _text(value) -> str | None:
    """A JSON value as the text the API would send for it."""
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (dict, list)):
        return json.dumps(value)
    return str(value)


class PageRange(InputPartition):
    """One page request; the last one continues until a short page."""

    def __init__(self, offset: int, limit: int, last: bool):
        self.offset, self.limit, self.last = offset, limit, last


class RecordsApiReader(DataSourceReader):
    def __init__(self, schema, options: dict[str, str]):
        self.options = dict(options)
        self.fields = [f.name for f in schema.fields if f.name not in ("page_offset", "record_pos")]
        self.limit = int(self.options.get("page_size", DEFAULT_PAGE_SIZE))

    def partitions(self) -> list[PageRange]:
        rows = self.options.get("expected_rows")
        rows = int(rows) if rows is not None else _fetcher(self.options).count()
        pages = max(1, math.ceil(rows / self.limit))
        return [PageRange(i * self.limit, self.limit, i == pages - 1) for i in range(pages)]

    def read(self, partition: PageRange) -> Iterator[tuple]:
        fetcher = _fetcher(self.options)
        offset = partition.offset
        while True:
            got = 0
            while got < partition.limit:  # a server may send fewer records at once than asked for
                records = fetcher.page(offset + got, partition.limit - got)
                for pos, record in enumerate(records, got):
                    by_name = {k.lower(): v for k, v in record.items()}
                    yield (offset, pos, *[_text(by_name.get(f)) for f in self.fields])
                got += len(records)
                if not records:
                    break
            if not partition.last and got < partition.limit:
                raise RuntimeError(f"records API ended at record {offset + got}, before the expected number of rows")
            if not partition.last or got < partition.limit:
                return
            offset += partition.limit


class RecordsApiSource(DataSource):
    """``spark.read.format("records_api")``: records of a paged JSON API, as text."""

    @classmethod
    def name(cls) -> str:
        return "records_api"

    def schema(self) -> str:
        return ", ".join(["page_offset bigint", "record_pos int"] + [f"{f} string" for f in RECORD_FIELDS])

    def reader(self, schema) -> RecordsApiReader:
        return RecordsApiReader(schema, self.options)


def read_records_api(spark, **options):
    """Register the source and read it: one row per record with page_offset and record_pos."""
    spark.dataSource.register(RecordsApiSource)
    return spark.read.format("records_api").options(**{k: str(v) for k, v in options.items()}).load()
