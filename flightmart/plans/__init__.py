"""Batch jobs that load, clean, update and audit the warehouse layers."""
