"""Table sources and sinks: Parquet folders, SQL databases and text dumps."""
