"""The load job: guard, snapshot, clean, number, split, check keys, write, audit.

Two tables that must change together are kept in a ``TableStore``: each load
writes both tables under a new version folder, checks them, and only then
appends the version to the store's commit log.  Readers take the newest
committed version, so they never see one table new and the other old, and an
interrupted load leaves only an unused folder behind.

A refresh writes only the data files that hold refreshed rows again.  Its
version lists the other files, which earlier versions wrote, and shares them.
Loads write incidents in chronological files, so a refresh of recent months
leaves most of the store as it was.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from blotter.operators import audits, cleaning, modelling, ordering, refresh, validation, victims
from blotter.schemas import CLEAN_SCHEMA, INCIDENTS_SCHEMA, LOCATIONS_SCHEMA, RECORD_FIELDS
from blotter.session import stored
from blotter.sources import api, csv, feed

LOADED_MIN_ROWS = 100

HISTORY_SCHEMA = T.StructType(
    [T.StructField("incident_key", T.StringType()), T.StructField("status", T.StringType())]
    + [CLEAN_SCHEMA[c] for c in refresh.COMPARED] + [T.StructField("version", T.StringType())])


def _missing(e: AnalysisException) -> bool:
    msg = str(e)
    return "PATH_NOT_FOUND" in msg or "Path does not exist" in msg


@dataclass(frozen=True)
class TableVersion:
    version: str
    incidents_path: str
    locations_path: str
    #: Files of earlier versions that still hold rows of this one.
    shared_incidents: tuple[str, ...] = ()
    shared_locations: tuple[str, ...] = ()


def _within_store(file: str) -> str:
    """A data file's path below the store's root: ``versions/<version>/<table>/<file>``."""
    return "/".join(file.split("/")[-4:])


class TableStore:
    """A versioned pair of ``incidents`` and ``locations`` tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _paths(self, version: str) -> TableVersion:
        base = f"{self.root}/versions/{version}"
        return TableVersion(version, f"{base}/incidents", f"{base}/locations")

    def current(self) -> TableVersion | None:
        """The newest committed version, or None for an empty store."""
        try:
            log = self.spark.read.parquet(f"{self.root}/commits")
        except AnalysisException as e:
            if _missing(e):
                return None
            raise
        row = log.agg(F.max("version")).first()
        return None if row is None or row[0] is None else self._with_shared(self._paths(row[0]))

    def _with_shared(self, version: TableVersion) -> TableVersion:
        try:
            listed = self.spark.read.parquet(f"{self.root}/shared/{version.version}").collect()
        except AnalysisException as e:
            if _missing(e):
                return version
            raise
        shared = {t: tuple(f"{self.root}/{r['file']}" for r in listed if r["table"] == t)
                  for t in ("incidents", "locations")}
        return replace(version, shared_incidents=shared["incidents"], shared_locations=shared["locations"])

    def tables(self) -> tuple[DataFrame, DataFrame] | None:
        cur = self.current()
        return None if cur is None else self.read(cur)

    def read(self, version: TableVersion) -> tuple[DataFrame, DataFrame]:
        """Both tables of a staged or committed version."""
        return (self.spark.read.parquet(version.incidents_path, *version.shared_incidents),
                self.spark.read.parquet(version.locations_path, *version.shared_locations))

    def split(self, table: DataFrame, keys: DataFrame) -> tuple[DataFrame, list[str]]:
        """The rows of those files of ``table`` that hold any of ``keys`` (one column), and the other files."""
        (name,) = keys.columns
        found = table.select(name, F.col("_metadata.file_path").alias("file")).join(keys, name, "left_semi")
        touched = {_within_store(r["file"]) for r in found.select("file").distinct().collect()}
        others = {_within_store(f) for f in table.inputFiles()} - touched
        part = self.spark.read.parquet(*[f"{self.root}/{f}" for f in sorted(touched)]) if touched else table.limit(0)
        return part, sorted(others)

    def history(self) -> DataFrame | None:
        """Replaced and withdrawn values of incidents, as added by committed versions; None before the first."""
        try:
            added = self.spark.read.schema(HISTORY_SCHEMA).parquet(f"{self.root}/history")
        except AnalysisException as e:
            if _missing(e):
                return None
            raise
        committed = self.spark.read.parquet(f"{self.root}/commits").select("version")
        return added.join(committed, "version", "left_semi")

    def stage(self, incidents: DataFrame, locations: DataFrame, history: DataFrame | None = None,
              shared: dict[str, list[str]] | None = None) -> TableVersion:
        """Write both tables, and rows to add to the history, under a new, not yet committed version.

        ``shared`` names, by table, files of the store that belong to the new version as they are.
        """
        version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        target = self._paths(version)
        locations.write.parquet(target.locations_path)
        incidents.write.parquet(target.incidents_path)
        if history is not None:
            history.write.parquet(f"{self.root}/history/version={version}")
        if shared is not None:
            rows = [(table, file) for table, files in shared.items() for file in files]
            self.spark.createDataFrame(rows, "table string, file string").coalesce(1).write.parquet(
                f"{self.root}/shared/{version}")
        return self._with_shared(target)

    def reset(self) -> TableVersion:
        """Commit a version holding both tables empty, with their declared column types."""
        staged = self.stage(self.spark.createDataFrame([], INCIDENTS_SCHEMA),
                            self.spark.createDataFrame([], LOCATIONS_SCHEMA))
        self.commit(staged)
        return staged

    def commit(self, staged: TableVersion) -> None:
        """Make a staged version the current one."""
        self.spark.range(1).select(F.lit(staged.version).alias("version"),
                                   F.current_timestamp().alias("committed_at")) \
            .write.mode("append").parquet(f"{self.root}/commits")


def load_guard(spark: SparkSession, incidents_path: str, min_rows: int = LOADED_MIN_ROWS) -> DataFrame:
    """One row ``loaded``: the table exists and has more than ``min_rows`` rows.

    A missing table is "not loaded"; any other read failure is raised.
    """
    try:
        table = spark.read.parquet(incidents_path)
    except AnalysisException as e:
        if not _missing(e):
            raise
        loaded = False
    else:
        loaded = table.limit(min_rows + 1).count() > min_rows
    return spark.range(1).select(F.lit(loaded).alias("loaded"))


def _is_loaded(spark: SparkSession, store: TableStore) -> bool:
    cur = store.current()
    return cur is not None and store.read(cur)[0].limit(LOADED_MIN_ROWS + 1).count() > LOADED_MIN_ROWS


def replace_tables(store: TableStore, incidents: DataFrame, locations: DataFrame,
                   history: DataFrame | None = None, shared: dict[str, list[str]] | None = None) -> None:
    """Write both tables, check their keys as written, and only then make them the current ones."""
    staged = store.stage(incidents, locations, history, shared)
    checks = validation.check_key_constraints(*store.read(staged))
    broken = checks.where(F.col("violations") > 0).collect()
    if broken:
        raise RuntimeError(f"key checks failed, nothing replaced: {[tuple(r) for r in broken]}")
    store.commit(staged)


def etl_full_load(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """Load fetched raw records into the store at ``target`` and return its audit row.

    Skips everything when the store already holds a loaded incidents table.
    Otherwise: raw snapshot, cleaning, clean snapshot, quarantine of rows
    without a key, numbering, split, key checks on the staged tables, commit.
    """
    store = TableStore(spark, target)
    if not _is_loaded(spark, store):
        run = f"{time.time_ns():020d}"
        csv.write_snapshot(cleaning.normalize_column_names(raw), f"{target}/snapshots/{run}/raw", compression="gzip")
        # Cleaned once; the snapshot, the quarantine and the split all read this copy.
        clean = stored(cleaning.clean_records(raw, sort=False), "clean")
        csv.write_snapshot(cleaning.sort_chronologically(clean), f"{target}/snapshots/{run}/clean", compression="gzip")
        clean.where(F.col("incident_key").isNull()).write.parquet(f"{target}/quarantine/{run}")
        kept = clean.where(F.col("incident_key").isNotNull()).drop(
            "statistical_murder_flag", *victims.VICTIM_TEXTS)
        numbered = ordering.assign_sequential_id(kept)
        # clean_records leaves one row per key, so the split needs no second de-duplication.
        replace_tables(store, modelling.build_incidents(numbered, dedup=False), modelling.build_locations(numbered))
    incidents, locations = store.tables()
    return audits.load_audit(incidents, locations)


def fetch_and_load(spark: SparkSession, target: str, **source: object) -> DataFrame:
    """Fetch every record of the live API into the store at ``target``; returns the loaded incidents.

    ``source`` takes the options of ``api.read_records_api``, such as ``url``.
    The pages are requested once, in parallel, and none when the store is
    already loaded.  A failed request fails the job before anything is written.
    """
    store = TableStore(spark, target)
    if not _is_loaded(spark, store):
        records = api.read_records_api(spark, **source)
        raw = records.withColumn("src_order", F.col("page_offset") + F.col("record_pos")).drop("page_offset", "record_pos")
        etl_full_load(spark, stored(raw, "raw"), target).write.mode("append").parquet(f"{target}/audits")
    return refresh.merged_view(*store.tables())


def fetch_and_refresh(spark: SparkSession, target: str, **source: object) -> DataFrame:
    """Fetch the live API's records and apply them to the loaded store as ``refresh_store`` does."""
    return _refresh(spark, api.read_records_api(spark, **source).withColumn("shard", F.lit(0)), target)


def load_from_api(spark: SparkSession, responses: DataFrame, target: str) -> DataFrame:
    """Load every record of a logged paged fetch into the store at ``target``; returns the loaded incidents.

    Nothing is fetched when the store is already loaded, and an incomplete
    fetch fails before anything is written.  The load's audit row is added to
    ``audits`` in the store.
    """
    store = TableStore(spark, target)
    if not _is_loaded(spark, store):
        raw = feed.number_records(feed.paged_records(responses)).drop(*refresh.PAGE_ORDER)
        etl_full_load(spark, stored(raw, "raw"), target).write.mode("append").parquet(f"{target}/audits")
    return refresh.merged_view(*store.tables())


def refresh_store(spark: SparkSession, responses: DataFrame, target: str) -> DataFrame:
    """Apply a refresh from the records API to the loaded store at ``target``; returns its incidents.

    Known incidents keep their location ids.  Records without a key are
    quarantined.  The store stays as it was when the fetch is incomplete or a
    key check fails, and applying the same refresh again changes nothing.
    Only files that hold refreshed incidents or their locations are rewritten.
    """
    return _refresh(spark, feed.paged_records(responses, fields=list(RECORD_FIELDS)), target)


def _refresh(spark: SparkSession, records: DataFrame, target: str) -> DataFrame:
    store = TableStore(spark, target)
    tables = store.tables()
    if tables is None:
        raise RuntimeError(f"no tables to refresh at {target}")
    clean = stored(cleaning.clean_records(records, sort=False, order=refresh.PAGE_ORDER), "clean")
    clean.where("incident_key IS NULL").write.parquet(f"{target}/quarantine/{time.time_ns():020d}")
    fresh = clean.where("incident_key IS NOT NULL")
    incidents, other_incidents = store.split(tables[0], fresh.select("incident_key"))
    ids = incidents.join(fresh.select("incident_key"), "incident_key", "left_semi").select("location_id")
    locations, other_locations = store.split(tables[1], ids)
    replace_tables(store, *refresh.merge_refresh(incidents, locations, fresh, whole=tables),
                   shared={"incidents": other_incidents, "locations": other_locations})
    return refresh.merged_view(*store.tables())


def resync_store(spark: SparkSession, raw: DataFrame, target: str,
                 tables: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Make the store at ``target`` hold exactly what a new fetch of the whole dataset holds.

    Incidents that stay keep their location ids.  Values that the fetch
    corrects, and incidents that it no longer holds, go to the store's history
    in the same commit; records without a key are quarantined.  A failed key
    check leaves the store as it was, and the same fetch again changes nothing.
    ``tables`` gives the loaded incidents and locations where the store has
    none yet.  Returns all versions: current, replaced and withdrawn.
    """
    store = TableStore(spark, target)
    tables = store.tables() or tables
    if tables is None:
        raise RuntimeError(f"no tables to bring in line at {target}")
    clean = stored(cleaning.clean_records(raw, sort=False), "clean")
    clean.where("incident_key IS NULL").write.parquet(f"{target}/quarantine/{time.time_ns():020d}")
    fetched = clean.where("incident_key IS NOT NULL")
    replace_tables(store, *refresh.resync(*tables, fetched))
    current = refresh.merged_view(*store.tables()).withColumn("status", F.lit("current"))
    return current.select("incident_key", "status", *refresh.COMPARED).unionByName(store.history().drop("version"))


def load_victims(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """Write every victim to a new table under ``target``, records without a key to quarantine; returns the table."""
    run = f"{time.time_ns():020d}"
    found = victims.build_victims(raw)
    found.where("incident_key IS NULL").write.parquet(f"{target}/quarantine/{run}")
    found.where("incident_key IS NOT NULL").write.parquet(f"{target}/victims/{run}")
    return spark.read.parquet(f"{target}/victims/{run}")


# Reference SQL (DuckDB): the audit of a load into an empty target.
ETL_FULL_LOAD_SQL = f"""
SELECT count(*) AS incidents_rows, count(*) AS locations_rows,
  count(DISTINCT boro) AS boroughs, count(DISTINCT precinct) AS precincts
FROM ({cleaning.CLEAN_RECORDS_SQL}) c WHERE incident_key IS NOT NULL"""

LOAD_GUARD_SQL = "SELECT count(*) > 100 AS loaded FROM incidents"


def clean_raw_snapshot(spark: SparkSession, raw_path: str, clean_path: str) -> DataFrame:
    """Read a raw CSV snapshot as text, clean it, write the clean snapshot, return the run's profile."""
    raw = csv.read_snapshot(spark, raw_path, csv.raw_snapshot_schema())
    clean = cleaning.clean_records(raw, sort=True)
    csv.write_snapshot(clean, clean_path)
    written = csv.read_snapshot(spark, clean_path, CLEAN_SCHEMA)
    return audits.clean_profile(raw, written)
