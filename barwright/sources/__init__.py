"""Readers for external data sources: daily CSV files, rule files and raw Parquet tables."""
