"""Sources and sinks: API pages, CSV snapshots, relational databases."""
