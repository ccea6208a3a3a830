"""Sources and sinks: parquet tables, JSON payloads, HTTP endpoints, snapshots."""
