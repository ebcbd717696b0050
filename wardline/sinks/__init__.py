"""Output sinks: Parquet tables with atomic commits, and an external database."""
