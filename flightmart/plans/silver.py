"""Silver layer: flights with both actual times, plus formatted times and weekday names."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.entry_points import entry_point
from flightmart.flights import deduplicate_flights
from flightmart.functions.clocks import MINUTES_PER_DAY, clock_text, strict_day_minutes
from flightmart.functions.dates import (
    scheduled_departure_minute,
    minute_to_timestamp,
    weekday_name,
)
from flightmart.plans.bronze import stored_flights
from flightmart.schemas import CLOCK_COLUMNS
from flightmart.sources.raw import read_raw
from flightmart.tables.edits import delete_where
from flightmart.tables.versioned import VersionedTable, create_temp_table

MISSING_ACTUAL_TIME = "departure_time IS NULL OR arrival_time IS NULL"

# Table version committed by each step of the silver build.
CLONED, PRUNED, FINISHED = range(3)

PREVIEW_ROWS = 100


def is_missing_actual_time() -> Column:
    return F.expr(MISSING_ACTUAL_TIME)


def with_display_columns(flights: DataFrame) -> DataFrame:
    """Add `day_of_week_name` and a 12-hour `<name>_ts` string for each HHMM time column."""
    formatted_times = {f"{name}_ts": clock_text(name) for name in CLOCK_COLUMNS}
    return flights.withColumns(
        {**formatted_times, "day_of_week_name": weekday_name("day_of_week")}
    )


def silver_rows(bronze: DataFrame) -> DataFrame:
    """Transform batch or streaming bronze flights into silver rows without writing them."""
    return with_display_columns(bronze.where(~is_missing_actual_time()))


def build_silver(bronze: VersionedTable, silver: VersionedTable) -> VersionedTable:
    """Clone bronze, delete rows missing an actual time, then add the display columns.

    Each step commits one version, so the cleaning can be audited and an interrupted build
    resumes from its last committed version.
    """
    for _ in run_silver_steps(bronze, silver):
        continue
    return silver


def run_silver_steps(bronze: VersionedTable, silver: VersionedTable) -> Iterator[int]:
    """Run the remaining `build_silver` steps, yielding the version committed by each."""
    if not silver.exists():
        silver.clone_from(bronze)
        yield CLONED
    if silver.snapshot().version == CLONED:
        delete_where(silver, MISSING_ACTUAL_TIME)
        yield PRUNED
    snapshot = silver.snapshot()
    if snapshot.version == PRUNED:
        enriched_df = with_display_columns(silver.read(PRUNED))
        silver.replace(enriched_df, snapshot.partition_by, rebalance=False)
        yield FINISHED


def derive_flight_timestamps(flights: DataFrame) -> DataFrame:
    """Return each flight's scheduled and actual departure and arrival timestamps.

    The scheduled arrival is the first occurrence of its HHMM time at or after the scheduled
    departure. Actual times are scheduled times plus delays, since HHMM values carry no date.
    """
    departure_minute = scheduled_departure_minute()
    arrival_minute = departure_minute + F.pmod(
        strict_day_minutes("scheduled_arrival")
        - strict_day_minutes("scheduled_departure"),
        MINUTES_PER_DAY,
    )
    minute_columns = {
        "scheduled_departure_at": F.col("leaves"),
        "scheduled_arrival_at": F.col("arrives"),
        "departure_at": F.col("leaves") + F.col("departure_delay"),
        "arrival_at": F.col("arrives") + F.col("arrival_delay"),
    }
    delay_columns = ("departure_delay", "arrival_delay")
    scheduled_df = deduplicate_flights(
        flights,
        departure_minute.alias("leaves"),
        arrival_minute.alias("arrives"),
        *delay_columns,
    )
    timestamps = [
        minute_to_timestamp(minute).alias(name)
        for name, minute in minute_columns.items()
    ]
    return scheduled_df.select("flight_id", *timestamps)


@entry_point
def silver_flights_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load flights into bronze, then build and return the silver table."""
    return build_silver(
        stored_flights(spark, data_dir), create_temp_table(spark, "silver")
    ).read()


@entry_point
def silver_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview cleaned flights with formatted scheduled departure times, without a full scan."""
    silver_df = silver_rows(read_raw(spark, data_dir, "flights"))
    preview_df = silver_df.select(
        "flight_id", "scheduled_departure", "scheduled_departure_ts"
    )
    return preview_df.limit(PREVIEW_ROWS)


@entry_point
def flight_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive timestamps for every flight, handling day, month and year rollovers."""
    return derive_flight_timestamps(read_raw(spark, data_dir, "flights"))
