"""Versioned and unversioned tables backed by plain Parquet files."""
