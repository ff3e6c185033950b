"""SCD Type 2 history for flights and airports, and point-in-time (as-of) joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.entry_points import entry_point
from flightmart.flights import with_scheduled_departure_minute
from flightmart.functions.dates import (
    MICROS_PER_MINUTE,
    as_utc_instant,
    epoch_micros,
    period_number,
)
from flightmart.operators.asof import TimeSlices, with_record_in_force
from flightmart.operators.dedup import first_per_key, last_per_key
from flightmart.operators.joins import semi_join_keys
from flightmart.operators.numbering import add_row_numbers
from flightmart.operators.timeline import Timeline
from flightmart.plans.dimensions import AIRPORT_DIMENSION, FIRST_LOAD_START
from flightmart.plans.events import EVENT_ORDER, EVENT_TYPES, WITHDRAWN, read_all_events
from flightmart.plans.fact import DESTINATION, ORIGIN, DimensionRole
from flightmart.sources.raw import read_raw
from flightmart.tables.edits import replace_keys
from flightmart.tables.versioned import VersionedTable, create_temp_table
from flightmart.workspace import scratch_copy

_KEY = AIRPORT_DIMENSION.key
_CODE = AIRPORT_DIMENSION.code

# Table metadata entry for the next surrogate key, which can't be derived once rows are removed.
_NEXT_KEY = "next_key"


def build_flight_revisions(events: DataFrame) -> DataFrame:
    """Return one numbered revision per flight event, valid until the flight's next event."""
    states = events.select("flight_id", *EVENT_ORDER, "arrival_time", "arrival_delay")
    revisions = (
        Timeline.of(states, ["flight_id"], EVENT_ORDER)
        .with_position("revision")
        .with_next("next", "received_at")
        .rows()
    )
    is_current = F.col("next").isNull() & (F.col("event_rank") != WITHDRAWN)
    return revisions.select(
        "flight_id",
        F.col("revision").cast("int"),
        F.get(F.lit(list(EVENT_TYPES)), F.col("event_rank")).alias("event_type"),
        "arrival_time",
        "arrival_delay",
        F.col("received_at").alias("valid_from"),
        F.col("next.received_at").alias("valid_to"),
        F.when(is_current, "Y").otherwise("N").alias("current_record"),
    )


def build_initial_airport_history(airports: DataFrame) -> DataFrame:
    """Build the initial load: one current record per airport code, with a bigint surrogate key."""
    valid_airports = airports.where("iata_code IS NOT NULL")
    deduplicated = first_per_key(
        valid_airports, ["iata_code"], AIRPORT_DIMENSION.attributes
    )
    return AIRPORT_DIMENSION.first_load(deduplicated).withColumn(
        _KEY, F.col(_KEY).cast("long")
    )


def track_airport_changes(history: VersionedTable, updates: DataFrame) -> None:
    """Apply attribute changes to the SCD Type 2 airport history in a single commit.

    `updates` must contain all updates to date for each code it includes, so that late-arriving
    updates can be inserted mid-history. Other codes are unchanged. An existing record keeps its
    surrogate key as long as a version starts at its start_date, and keys are never reused.
    """
    existing = history.read()
    version_key = [_CODE, "start_date"]
    with_keys = _build_airport_versions(existing, updates).join(
        existing.select(*version_key, _KEY), version_key, "left"
    )
    with scratch_copy(with_keys) as versions:
        is_new = F.col(_KEY).isNull()
        next_key = history.snapshot().marks.get(
            _NEXT_KEY
        ) or AIRPORT_DIMENSION.next_key(existing)
        new_versions = add_row_numbers(
            versions.where(is_new).drop(_KEY), version_key, _KEY, start=next_key
        )
        replace_keys(
            history,
            versions.select(_CODE),
            versions.where(~is_new).unionByName(new_versions),
            marks={_NEXT_KEY: next_key + versions.where(is_new).count()},
        )


def _build_airport_versions(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Rebuild all versions of the updated airport codes, without surrogate keys."""
    attributes = AIRPORT_DIMENSION.attributes
    first_load_start = F.lit(f"{FIRST_LOAD_START} UTC").cast("timestamp")
    valid_updates = updates.where("iata_code IS NOT NULL")
    deduplicated = last_per_key(
        valid_updates, ["iata_code", "effective_at"], ["update_id"]
    ).select(
        F.col("iata_code").alias(_CODE),
        *attributes,
        as_utc_instant(F.col("effective_at")).alias("start_date"),
    )
    initial_load = existing.where(F.col("start_date") == first_load_start).select(
        *deduplicated.columns
    )
    initial_records = semi_join_keys(
        initial_load, valid_updates.select(F.col("iata_code").alias(_CODE))
    )
    # Updates that predate the initial load apply only to codes missing from that load.
    applicable_updates = (
        deduplicated.join(
            initial_load.select(_CODE, F.lit(True).alias("loaded")), _CODE, "left"
        )
        .where(F.col("loaded").isNull() | (F.col("start_date") > first_load_start))
        .drop("loaded")
    )
    changes = (
        Timeline.of(
            initial_records.unionByName(applicable_updates), [_CODE], ["start_date"]
        )
        .with_previous("previous", *attributes)
        .where(~F.struct(*attributes).eqNullSafe(F.col("previous")))
        .with_next("next", "start_date")
        .rows()
    )
    return changes.select(
        *deduplicated.columns,
        F.when(F.col("next").isNull(), "Y").otherwise("N").alias("current_record"),
        F.col("next.start_date").alias("end_date"),
    )


def join_airports_as_of(
    flights: DataFrame, airports: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return the update ID and name of each flight's airports as of its scheduled departure.

    Before an airport's first update, fall back to its minimum name in `airports`.
    """
    code_columns = ORIGIN.code_column, DESTINATION.code_column
    departures = with_scheduled_departure_minute(flights).select(
        "flight_id", "due", *code_columns
    )
    slices = TimeSlices.of(departures, code_columns[:1], "due", ["flight_id"])
    # Scheduled departures have minute precision, so round effective times up to a whole minute.
    micros = epoch_micros(F.col("effective_at"))
    effective_minute = period_number(
        micros + (MICROS_PER_MINUTE - 1), MICROS_PER_MINUTE
    ).alias("due")
    name = F.when(F.col("update").isNull(), F.col("listed_name")).otherwise(
        F.col("update.airport")
    )

    def join_airport(df: DataFrame, role: DimensionRole) -> DataFrame:
        code = F.col("iata_code").alias(role.code_column)
        records = updates.select(
            code, effective_minute, "effective_at", "update_id", "airport"
        )
        fallback_names = airports.groupBy(code).agg(
            F.min("airport").alias("listed_name")
        )
        return (
            with_record_in_force(
                df, records, [role.code_column], "due", "update", slices
            )
            .join(fallback_names, role.code_column, "left")
            .withColumn(f"{role.name}_update_id", F.col("update.update_id"))
            .withColumn(f"{role.name}_name", name)
            .drop(role.code_column, "update", "listed_name")
        )

    return join_airport(join_airport(departures, ORIGIN), DESTINATION).drop("due")


@entry_point
def flight_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every revision of each flight record with its validity period."""
    revisions = build_flight_revisions(read_all_events(spark, data_dir))
    return create_temp_table(spark, "flight_history").replace(revisions).read()


@entry_point
def airport_dim_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the airport dimension, apply SCD Type 2 updates and return all versions."""
    history = create_temp_table(spark, "airports_history")
    history.create(build_initial_airport_history(read_raw(spark, data_dir, "airports")))
    track_airport_changes(history, read_raw(spark, data_dir, "airport_updates"))
    return history.read()


@entry_point
def fact_as_of_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each flight to the airport records in effect at its scheduled departure."""
    table_names = ("flights", "airports", "airport_updates")
    return join_airports_as_of(
        *[read_raw(spark, data_dir, name) for name in table_names]
    )
