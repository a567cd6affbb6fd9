"""Sinks: Parquet tables that are committed together, and documents written by executors."""
