"""Spark MLlib delay models and experiment tracking for comparing them."""
