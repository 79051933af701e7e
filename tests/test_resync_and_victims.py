"""Bringing a store in line with a whole fetch, victims of incidents, and hot spots on small grids."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from blotter.operators import proximity, refresh, victims
from blotter.plans import etl
from blotter.schemas import RAW_SCHEMA
from blotter.session import scratch_path


def records(spark, *rows):
    """Invented records; columns that a row does not name are null."""
    return spark.createDataFrame([tuple({"src_order": i, **r}.get(f.name) for f in RAW_SCHEMA)
                                  for i, r in enumerate(rows)], RAW_SCHEMA)


def record(key, boro="ASHFORD", **more):
    return {"incident_key": key, "occur_date": "2020-01-02", "occur_time": "10:00:00", "boro": boro, **more}


def test_resync_keeps_ids_and_history(spark):
    target = scratch_path(spark, "store")
    etl.etl_full_load(spark, records(spark, record("1"), record("2"), record("3")), target)
    store = etl.TableStore(spark, target)

    def ids():
        return {r["incident_key"]: r["location_id"] for r in refresh.merged_view(*store.tables()).collect()}

    before = ids()
    fetch = records(spark, record("1"), record("2", "CALDER"), record("4"), record(None))
    versions = {tuple(r)[:2] + (r["boro"],) for r in etl.resync_store(spark, fetch, target).collect()}
    expected = {("1", "current", "Ashford"), ("2", "current", "Calder"), ("2", "replaced", "Ashford"),
                ("3", "withdrawn", "Ashford"), ("4", "current", "Ashford")}
    assert versions == expected
    after = ids()
    assert {k: after[k] for k in "12"} == {k: before[k] for k in "12"} and after["4"] not in before.values()
    assert store.tables()[1].count() == 3
    again = etl.resync_store(spark, fetch, target)
    assert again.count() == 5 and ids() == after
    # A version that was never committed adds nothing to the history.
    store.stage(*store.tables(), history=store.history().drop("version"))
    assert store.history().count() == 2


def test_resync_needs_tables(spark):
    with pytest.raises(RuntimeError):
        etl.resync_store(spark, records(spark, record("1")), scratch_path(spark, "store"))


def test_victims(spark):
    raw = records(spark, record("7", vic_sex="M", statistical_murder_flag=" Y"),
                  record("7", vic_sex="M", statistical_murder_flag=" Y"),  # sent twice
                  record("8", vic_sex="U", statistical_murder_flag="false"),
                  record("7 ", vic_sex="M", statistical_murder_flag="maybe"),
                  record("7", vic_sex="M", statistical_murder_flag=" Y"),  # equal, but another victim
                  record(None))
    rows = victims.build_victims(raw).orderBy("src_order").select("src_order", "incident_key", "victim_no", "vic_sex", "fatal")
    assert [tuple(r) for r in rows.where("incident_key IS NOT NULL").collect()] == [
        (0, "7", 1, "M", True), (2, "8", 1, None, False), (3, "7", 2, "M", None), (4, "7", 3, "M", True)]
    assert victims.build_victims(raw.where(F.lit(False))).count() == 0


@pytest.mark.parametrize("cells,scores", [
    ([], []),
    ([(0, 0, 5)], [None]),
    ([(0, 0, 2), (5, 5, 2)], [None, None]),
    ([(0, 0, 1), (0, 1, 3)], [None, None]),
    ([(0, 0, 1), (5, 5, 3)], [-1.0, 1.0]),
])
def test_hot_spots_of_small_grids(spark, cells, scores):
    grid = spark.createDataFrame(cells, "lat_cell long, lon_cell long, count long")
    assert [r["z_score"] for r in proximity.hot_spots(grid).orderBy("lat_cell", "lon_cell").collect()] == scores
