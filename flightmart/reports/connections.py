"""Passenger impact of delays and cancellations: missed connections and rebooking wait times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.entry_points import entry_point
from flightmart.flights import (
    deduplicate_flights,
    was_cancelled,
    was_flown,
    with_scheduled_departure_minute,
)
from flightmart.operators.asof import with_following_record
from flightmart.operators.range_count import with_range_counts
from flightmart.sources.raw import read_raw

# Inclusive bounds on the scheduled layover for an onward flight to count as a connection.
MIN_CONNECTION_MINUTES = 45
MAX_CONNECTION_MINUTES = 180


def count_connections(flights: DataFrame) -> DataFrame:
    """Count each arrival's scheduled same-airline connections and those missed due to its delay."""
    flown_df = with_scheduled_departure_minute(flights.where(was_flown()))
    departures = deduplicate_flights(
        flown_df,
        "airline",
        F.col("origin_airport").alias("airport"),
        F.col("due").alias("minute"),
    )
    earliest_connection_minute = (
        F.col("due") + F.col("scheduled_time") + MIN_CONNECTION_MINUTES
    )
    arrivals = deduplicate_flights(
        flown_df.where("scheduled_time > 0 AND arrival_delay IS NOT NULL"),
        "airline",
        F.col("destination_airport").alias("airport"),
        earliest_connection_minute.alias("minute"),
        "arrival_delay",
    )
    # An arrival delayed by N minutes misses the first N minutes of the connection window.
    window_minutes = MAX_CONNECTION_MINUTES - MIN_CONNECTION_MINUTES + 1
    range_lengths = {
        "offered_connections": F.lit(window_minutes),
        "missed_connections": F.col("arrival_delay"),
    }
    join_keys = ["airline", "airport"]
    connection_counts = with_range_counts(
        arrivals, departures, join_keys, "minute", range_lengths, reach=window_minutes
    )
    return connection_counts.select("flight_id", *range_lengths)


def find_next_flights(flights: DataFrame) -> DataFrame:
    """Find the next operated flight on each cancelled flight's route (any airline) and the wait time."""
    route_keys = ["origin_airport", "destination_airport"]
    scheduled_df = with_scheduled_departure_minute(flights)
    cancelled_df = scheduled_df.where(was_cancelled()).select(
        *route_keys, "due", "flight_id"
    )
    flown_df = scheduled_df.where(was_flown()).select(
        *route_keys, "due", "flight_id", "airline"
    )
    return with_following_record(
        cancelled_df, flown_df, route_keys, "due", "next"
    ).select(
        "flight_id",
        F.col("next.flight_id").alias("next_flight_id"),
        F.col("next.airline").alias("next_airline"),
        (F.col("next.due") - F.col("due")).alias("wait_minutes"),
    )


@entry_point
def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each arrival's onward connections and how many were missed due to its delay."""
    return count_connections(read_raw(spark, data_dir, "flights"))


@entry_point
def rebooking_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find, for every cancelled flight, the next flight that operated on the same route."""
    return find_next_flights(read_raw(spark, data_dir, "flights"))
