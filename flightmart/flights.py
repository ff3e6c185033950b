"""Shared business rules for flight deduplication, lateness and correction precedence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.functions.dates import scheduled_departure_minute, flight_date
from flightmart.operators.dedup import last_per_key

# A departure or arrival is late if it is delayed by at least this many minutes.
LATE_THRESHOLD_MINUTES = 15

# Columns used to derive a flight's scheduled departure time.
SCHEDULED_DEPARTURE_COLUMNS = ("year", "month", "day", "scheduled_departure")


def is_late(delay_column: str) -> Column:
    """Return whether a delay meets the late threshold, or null if the delay is null."""
    return F.col(delay_column) >= LATE_THRESHOLD_MINUTES


def was_flown() -> Column:
    return F.col("cancelled") == 0


def was_cancelled() -> Column:
    return F.col("cancelled") == 1


def deduplicate_flights(flights: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per flight with flight_id and `columns`.

    Rows that share a flight_id are exact duplicates, so a DISTINCT over the selected columns is
    enough. Each task deduplicates its own partition before the shuffle.
    """
    return flights.select("flight_id", *columns).distinct()


def with_flight_date(flights: DataFrame) -> DataFrame:
    """Add `flight_date` and drop flights without a valid date."""
    return flights.withColumn("flight_date", flight_date()).where(
        "flight_date IS NOT NULL"
    )


def with_scheduled_departure_minute(flights: DataFrame) -> DataFrame:
    """Add `due`, the scheduled departure in epoch minutes, and drop flights without a valid one."""
    return flights.withColumn("due", scheduled_departure_minute()).where(
        "due IS NOT NULL"
    )


def get_latest_corrections(
    corrections: DataFrame, *, keep_unidentified: bool = False
) -> DataFrame:
    """Return each flight's latest correction, by received_at then correction_id, as a flight row.

    Corrections with a null flight_id are dropped unless `keep_unidentified` is set, in which case
    they are deduplicated by correction_id.
    """
    is_unidentified = F.col("flight_id").isNull()
    if not keep_unidentified:
        corrections = corrections.where(~is_unidentified)
    latest_corrections = last_per_key(
        corrections.withColumn(
            "on_its_own", F.when(is_unidentified, F.col("correction_id"))
        ),
        keys=["flight_id", "on_its_own"],
        order_by=["received_at", "correction_id"],
    )
    return latest_corrections.drop("correction_id", "on_its_own")
