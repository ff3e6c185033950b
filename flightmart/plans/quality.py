"""Row-level data quality for flights: rule validation and deduplication."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.concurrency import run_concurrently
from flightmart.entry_points import entry_point
from flightmart.flights import deduplicate_flights, was_cancelled
from flightmart.functions.clocks import (
    MINUTES_PER_DAY,
    is_time_of_day,
    strict_day_minutes,
)
from flightmart.functions.dates import flight_date
from flightmart.operators.dedup import split_possible_duplicates
from flightmart.schemas import CLOCK_COLUMNS, DELAY_CAUSES
from flightmart.sources.raw import read_raw
from flightmart.tables.versioned import VersionedTable, create_temp_table

# HHMM value for midnight at the end of the day.
MIDNIGHT = 2400

# Records that match on all of these columns describe the same flight.
FLIGHT_NATURAL_KEY = (
    "year",
    "month",
    "day",
    "airline",
    "flight_number",
    "origin_airport",
    "scheduled_departure",
)

_FILING_ORDER = ("received_at", "flight_id")


def build_flight_rules() -> dict[str, Column]:
    """Map each rule name to its violation condition. A false or null result passes the rule."""

    def to_minutes(column: str) -> Column:
        return F.when(F.col(column) == MIDNIGHT, 0).otherwise(
            strict_day_minutes(column)
        )

    invalid_times = [
        ~is_time_of_day(column) & (F.col(column) != MIDNIGHT)
        for column in CLOCK_COLUMNS
    ]
    expected_departure = to_minutes("scheduled_departure") + F.col(
        "departure_delay"
    ).cast("long")
    cause_columns = list(DELAY_CAUSES.values())
    attributed_delay = sum(
        F.coalesce(F.col(cause).cast("long"), F.lit(0)) for cause in cause_columns
    )
    return {
        "bad_date": flight_date().isNull(),
        "bad_clock": reduce(operator.or_, invalid_times),
        "cancelled_but_arrived": was_cancelled() & F.col("arrival_time").isNotNull(),
        "delay_mismatch": F.pmod(expected_departure, MINUTES_PER_DAY)
        != to_minutes("departure_time"),
        "cause_sum": F.coalesce(*cause_columns).isNotNull()
        & (attributed_delay != F.col("arrival_delay")),
    }


def validate_flights(
    flights: DataFrame, valid_table: VersionedTable, quarantine: VersionedTable
) -> None:
    """Write valid rows to `valid_table` and invalid rows, with `broken_rules`, to `quarantine`."""
    violations = [
        F.when(condition, name) for name, condition in build_flight_rules().items()
    ]
    is_valid = F.coalesce(*violations).isNull()
    invalid_flights = flights.where(~is_valid).withColumn(
        "broken_rules", F.array_compact(F.array(*violations))
    )
    run_concurrently(
        flights.sparkSession,
        lambda: quarantine.replace(invalid_flights),
        lambda: valid_table.replace(flights.where(is_valid)),
    )


def one_record_per_flight(flights: DataFrame) -> DataFrame:
    """Return the latest record per natural key, with `filings` and `deliveries` counts.

    Records with a null in `FLIGHT_NATURAL_KEY` are duplicates only if `flight_id` also matches.
    """
    has_null_key = reduce(
        operator.or_, [F.col(name).isNull() for name in FLIGHT_NATURAL_KEY]
    )
    dedup_key = (*FLIGHT_NATURAL_KEY, F.when(has_null_key, F.col("flight_id")))
    unique_flights, possible_duplicates = split_possible_duplicates(flights, *dedup_key)
    latest = F.max_by(F.struct(*flights.columns), F.struct(*_FILING_ORDER)).alias(
        "kept"
    )
    deduplicated = (
        possible_duplicates.groupBy(*flights.columns)
        .count()
        .groupBy(*dedup_key)
        .agg(latest, F.count("*").alias("filings"), F.sum("count").alias("deliveries"))
        .select("kept.*", "filings", "deliveries")
    )
    return deduplicated.unionByName(
        unique_flights.withColumns({"filings": F.lit(1), "deliveries": F.lit(1)})
    )


@entry_point
def flight_rule_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split flights into valid and quarantine tables and return each flight's rule violations."""
    quarantine = create_temp_table(spark, "quarantine")
    validate_flights(
        read_raw(spark, data_dir, "flights"),
        create_temp_table(spark, "checked"),
        quarantine,
    )
    return deduplicate_flights(
        quarantine.read(), F.explode("broken_rules").alias("rule_name")
    )


@entry_point
def refiled_flight_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write flights deduplicated by natural key and return them with their duplicate counts."""
    deduplicated = one_record_per_flight(read_raw(spark, data_dir, "flights"))
    result = create_temp_table(spark, "deduplicated").replace(deduplicated).read()
    return result.select(
        "flight_id", "arrival_delay", "received_at", "filings", "deliveries"
    )
