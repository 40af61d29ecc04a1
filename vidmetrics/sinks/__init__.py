"""Data sinks: crash-safe Parquet tables that support merges, and published extracts."""
