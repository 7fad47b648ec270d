"""Readers and writers for CSV and JSON Lines feeds, archives with malformed lines and the Parquet warehouse."""
