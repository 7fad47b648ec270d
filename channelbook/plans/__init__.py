"""Batch jobs that write to a warehouse: full refresh, backfill, incremental loads and the report."""
