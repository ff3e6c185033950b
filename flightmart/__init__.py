"""A flight-delay warehouse on open-source Spark: raw CSV files to a star schema and its reports."""

__version__ = "0.1.0"
