"""Output sinks: per-job Parquet tables and exports for external tools."""
