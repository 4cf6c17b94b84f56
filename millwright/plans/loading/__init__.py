"""Data ingestion and export: full refresh, database extracts and reloads, and dump ingestion."""
