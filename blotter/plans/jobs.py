"""Runnable jobs: each takes a session and the folder holding the tables.

The folder holds Parquet tables named ``<table>.parquet``:
``incident_records`` (raw records as fetched), ``feed_pages`` (records API
responses), and the loaded ``incidents`` and ``locations`` tables.  Every job
reads the whole tables it needs and returns a lazy DataFrame (a few jobs
that write tables run those writes first and return what they read back).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import (
    audits, cleaning, forecast, modelling, ordering, proximity, reports, sampling, sketches, validation, views,
)
from blotter.operators import refresh as refresh_ops
from blotter.plans import dashboard, etl
from blotter.schemas import CLEAN_SCHEMA, RECORD_FIELDS
from blotter.session import materialize, read_table, scratch_path, spread, table_path
from blotter.sources import csv, feed
from blotter.streaming.ingest import IncidentStream
from blotter.streaming.live_cube import CubeStream


def raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "incident_records"))


def clean_table(spark: SparkSession, tables_dir: str, sort: bool = False) -> DataFrame:
    return cleaning.clean_records(raw_records(spark, tables_dir), sort=sort)


def numbered_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ordering.assign_sequential_id(clean_table(spark, tables_dir))


def view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.analysis_view(read_table(spark, tables_dir, "incidents"),
                               read_table(spark, tables_dir, "locations"))


def filtered(spark: SparkSession, tables_dir: str,
             flt: views.DashboardFilter = views.DashboardFilter()) -> DataFrame:
    return views.filter_incidents(view(spark, tables_dir), flt)


# -- cleaning --------------------------------------------------------------

def normalize_column_names(spark, tables_dir):
    """Raw records with the snapshot's column names (upper case, Latitude, Longitude)."""
    return cleaning.normalize_column_names(raw_records(spark, tables_dir))


def parse_dates(spark, tables_dir):
    """Each raw record's occurrence date parsed to a date."""
    return cleaning.parse_dates(raw_records(spark, tables_dir)).select("src_order", "occur_date")


def parse_time(spark, tables_dir):
    """Each raw record's occurrence time as ``HH:MM``."""
    return cleaning.parse_time(raw_records(spark, tables_dir)).select("src_order", "occur_time")


def normalize_text_case(spark, tables_dir):
    """Every raw text column stripped and title-cased."""
    return cleaning.normalize_text_case(raw_records(spark, tables_dir))


def replace_null_sentinels(spark, tables_dir):
    """Case-normalised raw text with placeholders turned into null."""
    return cleaning.replace_null_sentinels(cleaning.normalize_text_case(raw_records(spark, tables_dir)))


def cast_coordinates(spark, tables_dir):
    """The four coordinate columns as doubles."""
    return cleaning.cast_coordinates(raw_records(spark, tables_dir)).select(
        "src_order", "x_coord_cd", "y_coord_cd", "latitude", "longitude")


def cast_precinct(spark, tables_dir):
    """Precinct as a nullable int."""
    return cleaning.cast_precinct(raw_records(spark, tables_dir)).select("src_order", "precinct")


def canonicalize_borough(spark, tables_dir):
    """Normalised borough names mapped to their canonical form."""
    raw = raw_records(spark, tables_dir).select("src_order", "boro")
    normalised = cleaning.replace_null_sentinels(cleaning.normalize_text_case(raw))
    return cleaning.canonicalize_borough(normalised)


def derive_time_features(spark, tables_dir):
    """Year, month, month name, weekday and hour of each raw record."""
    raw = raw_records(spark, tables_dir).select("src_order", "occur_date", "occur_time")
    parsed = cleaning.parse_time(cleaning.parse_dates(raw))
    return cleaning.derive_time_features(parsed).select(
        "src_order", "year", "month", "month_name", "day_of_week", "hour")


def dedup_by_key(spark, tables_dir):
    """The first-arriving raw record of each stripped incident key."""
    return cleaning.dedup_by_key(raw_records(spark, tables_dir))


def clean_records(spark, tables_dir):
    """All cleaning steps: one typed row per incident key, in chronological order."""
    return clean_table(spark, tables_dir, sort=True)


def sort_chronologically(spark, tables_dir):
    """Clean rows with their chronological position 1..N."""
    clean = clean_table(spark, tables_dir).select("incident_key", "src_order", "occur_date")
    return ordering.chronological_positions(clean).select("position", "incident_key", "src_order", "occur_date")


# -- modelling -------------------------------------------------------------

def assign_sequential_id(spark, tables_dir):
    """Each clean incident's location id, 1..N in chronological order."""
    return numbered_clean(spark, tables_dir).select("incident_key", "location_id")


def build_locations(spark, tables_dir):
    """The locations table built from the clean, numbered incidents."""
    return modelling.build_locations(numbered_clean(spark, tables_dir))


def build_incidents(spark, tables_dir):
    """The incidents table built from the clean, numbered incidents."""
    return modelling.build_incidents(numbered_clean(spark, tables_dir))


# -- analysis view and dashboard -------------------------------------------

def join_incident_locations(spark, tables_dir):
    """Incidents left-joined to their locations (15 columns, stored values)."""
    return views.join_incident_locations(read_table(spark, tables_dir, "incidents"),
                                         read_table(spark, tables_dir, "locations"))


def refresh_calendar_columns(spark, tables_dir):
    """The analysis view: the join with calendar columns recomputed from the date."""
    return view(spark, tables_dir)


def filter_domains(spark, tables_dir):
    """The filter choices: distinct years, boroughs and location types."""
    return views.filter_domains(view(spark, tables_dir))


def map_display_labels(spark, tables_dir):
    """Stored location types and their display labels."""
    return views.map_display_labels(view(spark, tables_dir))


def filter_incidents(spark, tables_dir, flt=views.DashboardFilter()):
    """Rows passing the dashboard filter."""
    return filtered(spark, tables_dir, flt)


def filter_geocoded(spark, tables_dir, flt=views.DashboardFilter()):
    """Filtered rows that have coordinates."""
    return views.filter_geocoded(filtered(spark, tables_dir, flt))


def dataset_summary(spark, tables_dir):
    """Headline figures of the unfiltered view."""
    return reports.dataset_summary(view(spark, tables_dir))


def kpi_counts(spark, tables_dir, flt=views.DashboardFilter()):
    """Total filtered rows and distinct boroughs and precincts among them."""
    return reports.kpi_counts(filtered(spark, tables_dir, flt))


def kpi_counts_by_borough(spark, tables_dir, flt=views.DashboardFilter()):
    """Headline counts for each borough the filter can select, in one pass."""
    return reports.kpi_counts_by_borough(filtered(spark, tables_dir, flt))


def count_by_precinct_year(spark, tables_dir, flt=views.DashboardFilter()):
    """Filtered incidents per precinct and year."""
    return reports.count_by_precinct_year(filtered(spark, tables_dir, flt))


def peak_hour(spark, tables_dir, flt=views.DashboardFilter()):
    """The most frequent hour of the filtered rows as HH:00, or N/A."""
    return reports.peak_hour(filtered(spark, tables_dir, flt))


def peak_month(spark, tables_dir, flt=views.DashboardFilter()):
    """The most frequent month name of the filtered rows, or N/A."""
    return reports.peak_month(filtered(spark, tables_dir, flt))


def count_by_year(spark, tables_dir, flt=views.DashboardFilter()):
    """Filtered rows per year."""
    return reports.count_by_year(filtered(spark, tables_dir, flt))


def count_by_borough(spark, tables_dir, flt=views.DashboardFilter()):
    """Filtered rows per borough."""
    return reports.count_by_borough(filtered(spark, tables_dir, flt))


def count_by_month(spark, tables_dir, flt=views.DashboardFilter()):
    """Filtered rows per month name, all twelve months, empty ones null."""
    return reports.count_by_month(filtered(spark, tables_dir, flt))


def count_by_hour(spark, tables_dir, flt=views.DashboardFilter()):
    """Filtered rows per hour of day."""
    return reports.count_by_hour(filtered(spark, tables_dir, flt))


def count_by_weekday(spark, tables_dir, flt=views.DashboardFilter()):
    """Filtered rows per weekday, all seven days, empty ones null."""
    return reports.count_by_weekday(filtered(spark, tables_dir, flt))


def count_by_year_borough(spark, tables_dir, flt=views.DashboardFilter()):
    """Filtered rows per year and borough."""
    return reports.count_by_year_borough(filtered(spark, tables_dir, flt))


def count_by_weekday_hour(spark, tables_dir, flt=views.DashboardFilter()):
    """Filtered rows per weekday and hour, for a heat map."""
    return reports.count_by_weekday_hour(filtered(spark, tables_dir, flt))


def count_by_year_month(spark, tables_dir, flt=views.DashboardFilter()):
    """Monthly series of filtered rows from the first to the last month, gaps zero."""
    return reports.count_by_year_month(filtered(spark, tables_dir, flt))


def year_over_year_change(spark, tables_dir, flt=views.DashboardFilter()):
    """Filtered rows per year with the previous year's count and the relative change."""
    return reports.year_over_year_change(filtered(spark, tables_dir, flt))


def borough_share(spark, tables_dir, flt=views.DashboardFilter()):
    """Each borough's count and share of the filtered rows."""
    return reports.borough_share(filtered(spark, tables_dir, flt))


def location_type_share(spark, tables_dir, flt=views.DashboardFilter()):
    """Count and share per location type, shown as Indoors / Outdoors."""
    return reports.location_type_share(filtered(spark, tables_dir, flt))


def top_location_classes(spark, tables_dir, flt=views.DashboardFilter()):
    """The eight most frequent location classes among filtered rows."""
    return reports.top_location_classes(filtered(spark, tables_dir, flt))


def top_precincts(spark, tables_dir, flt=views.DashboardFilter()):
    """The fifteen precincts with most filtered rows, labelled Precinct N."""
    return reports.top_precincts(filtered(spark, tables_dir, flt))


def top_classes_per_borough(spark, tables_dir, flt=views.DashboardFilter()):
    """The three most frequent location classes in each borough."""
    return reports.top_classes_per_borough(filtered(spark, tables_dir, flt))


def map_density_grid(spark, tables_dir, flt=views.DashboardFilter()):
    """Geocoded filtered rows per cell of 0.01 by 0.01 degrees."""
    return reports.map_density_grid(views.filter_geocoded(filtered(spark, tables_dir, flt)))


def sample_map_points(spark, tables_dir, flt=views.DashboardFilter()):
    """A repeatable sample of at most 5,000 geocoded filtered rows (seed 42)."""
    points = views.filter_geocoded(filtered(spark, tables_dir, flt)).select(
        "incident_key", "latitude", "longitude", "boro", "occur_date", "loc_classfctn_desc")
    return sampling.sample_rows(points, k=5000, seed=42)


def dashboard_report(spark, tables_dir, flt=views.DashboardFilter()):
    """Every dashboard figure for one filter state, as tagged rows."""
    return dashboard.dashboard_report(view(spark, tables_dir), flt)


def dashboard_report_selected(spark, tables_dir, flt=views.DashboardFilter(2018, 2023, "Briarwood", "Outdoors")):
    """Every dashboard figure for chosen years, one borough and one location type."""
    return dashboard.dashboard_report(view(spark, tables_dir), flt)


def dashboard_cube(spark, tables_dir):
    """Counts per year, borough, location type and label, written as a table and read back."""
    path = scratch_path(spark, "dashboard-cube")
    dashboard.dashboard_cube(view(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def dashboard_coverage_by_year(spark, tables_dir):
    """How many incidents of each year the dashboard leaves out, and for which missing field."""
    return reports.coverage_by_year(view(spark, tables_dir))


def near_repeat_incidents(spark, tables_dir):
    """Incidents of the two weeks before within 1,000 feet of each incident."""
    return proximity.near_repeats(read_table(spark, tables_dir, "incidents"), read_table(spark, tables_dir, "locations"))


def hot_spot_cells(spark, tables_dir, flt=views.DashboardFilter()):
    """Map cells scored by how far the incidents in and around them lie from the city's average."""
    return proximity.hot_spots(materialize(map_density_grid(spark, tables_dir, flt)))


def forecast_monthly_incidents(spark, tables_dir):
    """Each borough's monthly incidents forecast for the coming year, and for the last known one as a test."""
    counts = forecast.monthly_counts(read_table(spark, tables_dir, "incidents"), read_table(spark, tables_dir, "locations"))
    return forecast.monthly_forecast(materialize(counts))


# -- validation and audits -------------------------------------------------

def fatal_share_by_year_borough(spark, tables_dir):
    """Share of incidents with at least one death, per year and borough."""
    raw = raw_records(spark, tables_dir)
    return audits.fatal_share(raw, cleaning.clean_records(raw, sort=False))


def check_key_constraints(spark, tables_dir):
    """Violation counts of the loaded tables' key rules."""
    return validation.check_key_constraints(read_table(spark, tables_dir, "incidents"),
                                            read_table(spark, tables_dir, "locations"))


def key_violation_rows(spark, tables_dir):
    """Incident rows breaking a key rule, tagged with the rule."""
    return validation.key_violation_rows(read_table(spark, tables_dir, "incidents"),
                                         read_table(spark, tables_dir, "locations"))


def validate_required_fields(spark, tables_dir):
    """Raw records whose key, date or time is unusable, one row per failing field."""
    return validation.validate_required_fields(raw_records(spark, tables_dir))


def clean_profile(spark, tables_dir):
    """Summary of a cleaning run over the raw records."""
    raw = raw_records(spark, tables_dir)
    return audits.clean_profile(raw, cleaning.clean_records(raw, sort=False))


def load_audit(spark, tables_dir):
    """Row counts and distinct boroughs and precincts of the loaded tables."""
    return audits.load_audit(read_table(spark, tables_dir, "incidents"),
                             read_table(spark, tables_dir, "locations"))


def late_arrival_report(spark, tables_dir):
    """Raw records that arrived after records of later dates."""
    return audits.late_arrival_report(raw_records(spark, tables_dir))


def duplicate_key_report(spark, tables_dir):
    """Keys sent as several raw records."""
    return audits.duplicate_key_report(raw_records(spark, tables_dir))


def raw_column_profile(spark, tables_dir):
    """Null, placeholder, unparseable and distinct counts per raw text column."""
    return audits.raw_column_profile(raw_records(spark, tables_dir))


def precinct_borough_consistency(spark, tables_dir):
    """Precincts recorded under more than one borough."""
    return audits.precinct_borough_consistency(clean_table(spark, tables_dir))


def reconcile_raw_with_loaded(spark, tables_dir):
    """Keys present in the fetched records or the loaded table but not both."""
    return audits.reconcile_raw_with_loaded(raw_records(spark, tables_dir),
                                            read_table(spark, tables_dir, "incidents"))


def approx_distinct_incident_keys(spark, tables_dir):
    """Estimated number of distinct normalised incident keys in the raw records."""
    keys = raw_records(spark, tables_dir).select(audits.normalized_key().alias("incident_key"))
    return sketches.approx_distinct_keys(keys)


def approx_top_precincts(spark, tables_dir):
    """Precincts with at least 5% of clean incidents, with approximate counts."""
    clean = clean_table(spark, tables_dir).where("precinct IS NOT NULL")
    return sketches.heavy_hitters(clean, "precinct", min_share=0.05)


# -- sources and sinks -----------------------------------------------------

def feed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "feed_pages"))


def source_json_records(spark, tables_dir):
    """Every record of every response body, keyed by fetch_id and record_pos."""
    return feed.json_records(feed_pages(spark, tables_dir))


def source_paged_api(spark, tables_dir):
    """The records of a complete paged fetch, keyed by shard, page_offset and record_pos."""
    return feed.paged_records(feed_pages(spark, tables_dir))


def fetch_failure_report(spark, tables_dir):
    """Failed API requests with their successful retry and the recovery time."""
    return feed.fetch_failure_report(feed_pages(spark, tables_dir))


def extract_raw_snapshot(spark, tables_dir):
    """Fetch all pages, number the records, write the raw CSV snapshot and read it back."""
    records = feed.number_records(feed.paged_records(feed_pages(spark, tables_dir)))
    fields = [c for c in records.columns if c not in ("shard", "page_offset", "record_pos", "src_order")]
    snapshot = cleaning.normalize_column_names(records.select("src_order", *fields))
    path = scratch_path(spark, "raw-snapshot")
    csv.write_snapshot(snapshot, path)
    return csv.read_snapshot(spark, path, csv.raw_snapshot_schema("SRC_ORDER", snapshot.columns[1:]))


def sink_csv(spark, tables_dir):
    """Write the clean records as a CSV snapshot and return what reads back."""
    path = scratch_path(spark, "clean-snapshot")
    csv.write_snapshot(clean_table(spark, tables_dir, sort=True), path)
    return csv.read_snapshot(spark, path, CLEAN_SCHEMA)


# -- load, refresh ---------------------------------------------------------

def load_guard(spark, tables_dir):
    """Whether the incidents table counts as loaded (exists with more than 100 rows)."""
    return etl.load_guard(spark, table_path(tables_dir, "incidents"))


def etl_full_load(spark, tables_dir):
    """Load the raw records into a new, empty table store and return its audit."""
    return etl.etl_full_load(spark, raw_records(spark, tables_dir), scratch_path(spark, "store"))


def api_full_load(spark, tables_dir):
    """Fetch all pages of the records API into a new table store and return what was loaded."""
    return etl.load_from_api(spark, feed_pages(spark, tables_dir), scratch_path(spark, "store"))


def refresh_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean records of the quarterly refresh, first arrival in paging order per key."""
    # Only the known fields reach the tables, so skip looking for other ones.  Arrival
    # order is (shard, page_offset, record_pos); no global numbering is needed.
    records = feed.paged_records(feed_pages(spark, tables_dir), fields=list(RECORD_FIELDS))
    # Cleaned once: the comparisons and the merge read these rows several times.
    return materialize(refresh_ops.clean_refresh(records))


def refresh_change_summary(spark, tables_dir):
    """Each refreshed incident as new, changed or unchanged against the loaded tables."""
    return refresh_ops.change_summary(read_table(spark, tables_dir, "incidents"),
                                      read_table(spark, tables_dir, "locations"),
                                      refresh_records(spark, tables_dir))


def quarterly_refresh_upsert(spark, tables_dir):
    """Merge the refresh into the loaded tables, commit both together, return the merged view."""
    incidents, locations, merged = refresh_ops.merge_refresh_with_view(
        read_table(spark, tables_dir, "incidents"), read_table(spark, tables_dir, "locations"),
        refresh_records(spark, tables_dir))
    # Stored incidents may name a location that the tables lack; the merge keeps them, so keys aren't checked.
    store = etl.TableStore(spark, scratch_path(spark, "refreshed-store"))
    store.commit(store.stage(incidents, locations))
    # The merged rows come from the same checkpointed copy both tables were cut from.
    return merged


def full_fetch_resync(spark, tables_dir):
    """Bring the loaded tables in line with a new fetch of the whole dataset; returns all versions."""
    tables = read_table(spark, tables_dir, "incidents"), read_table(spark, tables_dir, "locations")
    return etl.resync_store(spark, raw_records(spark, tables_dir), scratch_path(spark, "store"), tables)


def load_victims(spark, tables_dir):
    """Load every victim, numbered within the incident, into a table of their own."""
    return etl.load_victims(spark, raw_records(spark, tables_dir), scratch_path(spark, "victims"))


# -- streaming ---------------------------------------------------------------

def _stream_feed(spark: SparkSession, tables_dir: str) -> IncidentStream:
    stream = IncidentStream(spark, scratch_path(spark, "incident-stream"))
    stream.run(f"{tables_dir.rstrip('/')}/feed_pages*.parquet")
    return stream


def stream_ingest_incidents(spark, tables_dir):
    """Stream the landed API pages into a first-arrival incidents table and return it."""
    return _stream_feed(spark, tables_dir).incidents()


def stream_counts_by_year_borough(spark, tables_dir):
    """Stream the landed API pages and return the running counts per year and borough."""
    return _stream_feed(spark, tables_dir).counts()


def stream_dashboard_cube(spark, tables_dir):
    """Stream the landed API pages into the dashboard's count table, starting from the loaded tables."""
    stream = CubeStream(spark, scratch_path(spark, "cube-stream"), read_table(spark, tables_dir, "incidents"),
                        read_table(spark, tables_dir, "locations"))
    stream.run(f"{tables_dir.rstrip('/')}/feed_pages*.parquet")
    return stream.cube()
