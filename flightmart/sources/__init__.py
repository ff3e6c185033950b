"""Readers and writers for warehouse inputs: raw Parquet tables, CSV files, directory listings."""
