"""Readers and writers for CSV snapshots, file deliveries, Parquet datasets and stored tables."""
