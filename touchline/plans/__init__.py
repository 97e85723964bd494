"""Warehouse batch jobs: layer builds, data quality, history and table maintenance."""
