"""Normalize filings, corrections and withdrawals into events with a common schema and ordering.

Each event has all flight columns plus `event_rank` and `event_id`. Both batch and streaming
DataFrames are supported.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.sources.raw import read_raw

# Events with the same timestamp are applied in this order.
EVENT_TYPES = ("filed", "corrected", "withdrawn")
FILED, CORRECTED, WITHDRAWN = range(len(EVENT_TYPES))

EVENT_ORDER = ("received_at", "event_rank", "event_id")


def build_filing_events(flights: DataFrame) -> DataFrame:
    """Convert flight rows with a non-null `flight_id` to filing events."""
    return _as_events(flights, FILED, F.col("flight_id"))


def build_change_events(corrections: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Convert corrections and withdrawals with a non-null `flight_id` to change events.

    Withdrawal events are null in all columns except `flight_id` and those in `EVENT_ORDER`.
    """
    corrected = _as_events(corrections, CORRECTED, F.col("correction_id")).drop(
        "correction_id"
    )
    withdrawn = _as_events(withdrawals, WITHDRAWN, F.col("withdrawal_id"))
    return corrected.unionByName(
        withdrawn.select("flight_id", *EVENT_ORDER), allowMissingColumns=True
    )


def read_all_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw flights, corrections and withdrawals as events, without deduplicating."""
    table_names = ("flights", "flight_corrections", "flight_withdrawals")
    flights, corrections, withdrawals = (
        read_raw(spark, data_dir, name) for name in table_names
    )
    return build_filing_events(flights).unionByName(
        build_change_events(corrections, withdrawals)
    )


def _as_events(df: DataFrame, event_rank: int, event_id: Column) -> DataFrame:
    valid_df = df.where("flight_id IS NOT NULL")
    return valid_df.withColumns({"event_rank": F.lit(event_rank), "event_id": event_id})
