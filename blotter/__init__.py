"""blotter: Spark jobs for incident records.

The package ingests dated, located incident records (paged JSON API
responses, CSV snapshots, relational tables), cleans them, splits them into
keyed ``incidents`` and ``locations`` tables, audits the load and answers the
dashboard's filtered reports.  Every operator is a DataFrame -> DataFrame
function built from Spark's own expressions so Catalyst can push filters and
prune columns, and the work is spread over the cluster by shuffles, never
through the driver.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
