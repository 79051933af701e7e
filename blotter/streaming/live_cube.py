"""The dashboard's count table, kept current while a refresh streams in.

The table is a sum of changes.  The loaded incidents are the first change;
after that every micro-batch adds the counts of the incidents it touched and
takes away the counts of the values these had before, so a corrected incident
moves and no batch counts the other incidents again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.refresh import stored_incidents
from blotter.operators.views import ANALYSIS_VIEW_SQL, refresh_calendar_columns
from blotter.plans.dashboard import CUBE_SECTIONS, cube_sql, dashboard_cube
from blotter.streaming.ingest import STREAM_INGEST_INCIDENTS_SQL, IncidentStream

CUBE_KEYS = ("year", "boro", "loc_of_occur_desc", "section", "label")
COUNTED = ("incident_key", "occur_date", "year", "boro", "loc_of_occur_desc", *CUBE_SECTIONS)


class CubeStream(IncidentStream):
    """A resumable stream from landed pages to the dashboard's count table.

    ``incidents`` and ``locations`` are the tables as loaded before the
    refresh; a stream that is resumed needs the same ones.  Records without a
    key are not counted.
    """

    def __init__(self, spark: SparkSession, root: str, incidents: DataFrame, locations: DataFrame):
        super().__init__(spark, root)
        self.incidents_loaded = incidents
        self.locations_loaded = locations
        self.cube_changes = f"{self.root}/cube_changes"

    def _loaded(self, keys: DataFrame | None = None) -> DataFrame:
        rows = stored_incidents(self.incidents_loaded, self.locations_loaded, keys)
        return refresh_calendar_columns(rows).select(*COUNTED)

    def _apply(self, changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        now = changed.where("incident_key IS NOT NULL").select("incident_key", "_first.*").select(*COUNTED)
        before = self._loaded(now)
        streamed = self._previous(now, batch_id)
        if streamed is not None:
            before = before.join(streamed.select("incident_key"), "incident_key", "left_anti").unionByName(
                streamed.select(*COUNTED))
        less = dashboard_cube(before).withColumn("count", -F.col("count"))
        changes = dashboard_cube(now).unionByName(less).groupBy(*CUBE_KEYS).agg(F.sum("count").alias("count"))
        changes.where("count != 0").write.mode("overwrite").parquet(f"{self.cube_changes}/batch={batch_id}")
        super()._apply(changed, batch_id)

    def run(self, source: str, files_per_batch: int | None = None) -> None:
        """Count the loaded tables, then process every page file available now and stop."""
        dashboard_cube(self._loaded()).write.mode("overwrite").parquet(f"{self.cube_changes}/batch=-1")
        super().run(source, files_per_batch)

    def cube(self) -> DataFrame:
        """The count table as of the last batch; combinations without incidents are absent."""
        changes = self.spark.read.parquet(self.cube_changes)
        return changes.groupBy(*CUBE_KEYS).agg(F.sum("count").alias("count")).where("count > 0")


# Reference SQL (DuckDB): the cube of the loaded incidents after the streamed ones took their place.
_COUNTED = ", ".join(COUNTED)
STREAM_DASHBOARD_CUBE_SQL = f"""
WITH streamed AS (SELECT {_COUNTED} FROM ({STREAM_INGEST_INCIDENTS_SQL}) s WHERE incident_key IS NOT NULL),
  merged AS (
    SELECT * FROM streamed UNION ALL
    SELECT DISTINCT ON (incident_key) {_COUNTED} FROM ({ANALYSIS_VIEW_SQL}) a
    WHERE incident_key NOT IN (SELECT incident_key FROM streamed)),
  filtered AS (SELECT * FROM merged WHERE year IS NOT NULL AND boro IS NOT NULL AND loc_of_occur_desc IS NOT NULL)
SELECT year, boro, loc_of_occur_desc, section, label, CAST(count AS BIGINT) AS count
FROM ({cube_sql("SELECT * FROM filtered")}) c"""
