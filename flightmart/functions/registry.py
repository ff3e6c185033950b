"""Expose the warehouse's date and time conversions as SQL functions."""

from pyspark.sql import SparkSession

from flightmart.functions.clocks import day_minutes_sql, twelve_hour_text_sql
from flightmart.functions.dates import calendar_date_sql, weekday_name_sql

SQL_FUNCTIONS = {
    "hhmm_to_minutes(hhmm INT) RETURNS INT": day_minutes_sql("hhmm"),
    "twelve_hour_text(mins INT) RETURNS STRING": twelve_hour_text_sql("mins"),
    "weekday_name(n INT) RETURNS STRING": weekday_name_sql("n"),
    "calendar_date(y INT, m INT, d INT) RETURNS DATE": calendar_date_sql("y", "m", "d"),
}


def register_functions(spark: SparkSession) -> None:
    """Register `SQL_FUNCTIONS` in this session. Spark inlines them, so no Python runs per row."""
    for signature, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
