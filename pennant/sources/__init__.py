"""Readers and writers: declared-schema Parquet, headed CSV, JSON lines, snapshots."""
