"""Streaming jobs that merge corrections and withdrawals, and join corrections to flights."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmart.entry_points import entry_point
from flightmart.functions.dates import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    epoch_micros,
    period_number,
)
from flightmart.operators.dedup import last_per_key, split_possible_duplicates
from flightmart.operators.joins import split_by_keys
from flightmart.plans.events import (
    EVENT_ORDER,
    WITHDRAWN,
    build_change_events,
    build_filing_events,
)
from flightmart.schemas import MONTH_PARTITION_COLUMNS, FLIGHTS
from flightmart.sources.raw import read_raw
from flightmart.streaming.jobs import StreamingJob
from flightmart.streaming.replay import ReplaySource, replay
from flightmart.tables.commits import Batch
from flightmart.tables.edits import replace_keys
from flightmart.tables.versioned import VersionedTable, create_temp_table
from flightmart.workspace import scratch_copy

MAX_PENDING_SHARE = 0.2

# Join window: how long before or after a flight's record a correction may be received and still
# match it.
MATCH_MICROS_BEFORE = 60 * MICROS_PER_MINUTE
MATCH_MICROS_AFTER = 7 * 24 * 60 * MICROS_PER_MINUTE

# Records buffered for the join are partitioned into periods of this length.
_PERIOD_MICROS = 4 * MATCH_MICROS_AFTER

_MATCH_COLUMNS = ("flight_id", "arrival_delay", "received_at")


def create_event_table(table: VersionedTable, flights: DataFrame) -> VersionedTable:
    """Create the table that `merge_changes_job` updates, with one filing event per flight.

    The table has one compacted event per flight. `pending` events go in separate partitions.
    """
    unique_df, possible_duplicates_df = split_possible_duplicates(flights, "flight_id")
    events = build_filing_events(
        unique_df.union(possible_duplicates_df.distinct())
    ).withColumn("pending", F.lit(False))
    return table.create(events, ["pending", *MONTH_PARTITION_COLUMNS])


def get_active_flights(table: VersionedTable) -> DataFrame:
    """Return the flights in an event table whose latest event is not a withdrawal."""
    unchanged_df, latest_df = _split_unchanged_and_latest(table.read())
    current_df = unchanged_df.unionByName(latest_df.drop("contested"))
    return current_df.where(F.col("event_rank") != WITHDRAWN).select(*FLIGHTS.names)


def compact_events(table: VersionedTable) -> None:
    """Merge pending events into the compacted ones, without affecting `get_active_flights`."""
    _, latest_df = _split_unchanged_and_latest(table.read())
    affected_df = latest_df.where("contested").drop("contested")
    with scratch_copy(affected_df.withColumn("pending", F.lit(False))) as upserts_df:
        replace_keys(table, upserts_df.select("flight_id"), upserts_df)


def merge_changes_job(
    corrections: DataFrame, withdrawals: DataFrame, table: VersionedTable
) -> StreamingJob:
    """Build a job that merges each flight's latest event into `table`, in any arrival order.

    Changes are scattered across the table, so each batch only appends its events. Compaction runs
    once they exceed `MAX_PENDING_SHARE` of the table, which bounds write amplification. Withdrawals
    are kept as tombstones, so an older, late-arriving correction can't restore the flight.
    """

    def process_batch(events: DataFrame, batch: Batch) -> None:
        latest_df = last_per_key(events, ["flight_id"], EVENT_ORDER)
        snapshot = table.append(
            latest_df.withColumn("pending", F.lit(True)), batch=batch
        ).snapshot()
        pending_count = sum(
            s.row_count for s in snapshot.segments if ("pending", "true") in s.values
        )
        if pending_count > MAX_PENDING_SHARE * snapshot.row_count:
            compact_events(table)

    return StreamingJob(
        build_change_events(corrections, withdrawals), process_batch, [table]
    )


def correction_match_job(
    flights: DataFrame,
    corrections: DataFrame,
    buffer: VersionedTable,
    matches: VersionedTable,
) -> StreamingJob:
    """Build a job that appends correction-flight pairs within the join window to `matches`.

    Records are stored in the `buffer` table and matched once both sides have arrived. A
    stream-stream join would keep them in the state store, where all corrections for a hot key go
    to one task. `buffer` is partitioned by receipt time, so a batch only reads its own and adjacent
    periods to find matches and duplicates.
    """
    records = (
        corrections.select("correction_id", *_MATCH_COLUMNS)
        .unionByName(flights.select(*_MATCH_COLUMNS), allowMissingColumns=True)
        .where("flight_id IS NOT NULL")
        .withColumn("received_at", epoch_micros(F.col("received_at")))
        .withColumn("period", period_number(F.col("received_at"), _PERIOD_MICROS))
    )
    buffer.declare(records.schema, ["period"])
    matches.declare(_pairs(buffer.read(), buffer.read()).schema)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if buffer.has_applied(batch):
            return
        periods = [row.period for row in batch_df.select("period").distinct().collect()]
        periods_to_scan = {
            period + offset for period in periods for offset in (-1, 0, 1)
        }
        existing_df = buffer.read().where(F.col("period").isin(periods_to_scan))
        with scratch_copy(batch_df.subtract(existing_df)) as new_df:
            # Commit matches first, so a retry can recompute them from an unchanged `buffer`.
            matched_df = _pairs(new_df, existing_df.unionByName(new_df)).unionByName(
                _pairs(existing_df, new_df)
            )
            matches.append(matched_df, batch=batch)
            buffer.append(new_df, batch=batch)

    return StreamingJob(records, process_batch, [buffer, matches])


def _split_unchanged_and_latest(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the events of flights known to have nothing pending, and the current events of the rest.

    In the second DataFrame, `contested` marks flights with a pending event; only their latest event
    is kept. Computing the flag in the same pass avoids the extra scan of the compacted events that
    an exact split would need.
    """
    compacted_df = events.where("NOT pending")
    pending_df = events.where("pending")
    unchanged_df, maybe_changed_df = split_by_keys(
        compacted_df, pending_df.select("flight_id"), exact=False
    )
    candidates_df = maybe_changed_df.unionByName(
        last_per_key(pending_df, ["flight_id"], EVENT_ORDER)
    )
    latest_first = Window.partitionBy("flight_id").orderBy(*map(F.desc, EVENT_ORDER))
    flight_window = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_num = F.row_number().over(latest_first)
    has_pending = F.bool_or("pending").over(flight_window)
    ranked_df = candidates_df.withColumns({"place": row_num, "contested": has_pending})
    return unchanged_df, ranked_df.where("place = 1 OR NOT contested").drop("place")


def _pairs(correction_source: DataFrame, flight_source: DataFrame) -> DataFrame:
    filings_df = flight_source.where("correction_id IS NULL").selectExpr(
        "flight_id", "received_at AS filed_at", "arrival_delay AS filed_delay"
    )
    lag_micros = F.col("received_at") - F.col("filed_at")
    delay_change = F.col("arrival_delay").cast("long") - F.col("filed_delay")
    return (
        correction_source.where("correction_id IS NOT NULL")
        .join(filings_df, "flight_id")
        .where(lag_micros.between(-MATCH_MICROS_BEFORE, MATCH_MICROS_AFTER))
        .select(
            "correction_id",
            "flight_id",
            period_number(lag_micros, MICROS_PER_SECOND).alias("lag_seconds"),
            delay_change.alias("arrival_delay_change"),
        )
    )


@entry_point
def stream_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream corrections and withdrawals into the flights table; return the active flights."""
    table = create_event_table(
        create_temp_table(spark, "flights"), read_raw(spark, data_dir, "flights")
    )
    replay(
        lambda corrections, withdrawals: merge_changes_job(
            corrections, withdrawals, table
        ),
        ReplaySource(spark, data_dir, "flight_corrections"),
        ReplaySource(spark, data_dir, "flight_withdrawals"),
    )
    return get_active_flights(table)


@entry_point
def stream_correction_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the flight and correction streams across restarts; return the matches within a week."""
    buffer = create_temp_table(spark, "seen")
    matches = create_temp_table(spark, "matches")
    replay(
        lambda flights, corrections: correction_match_job(
            flights, corrections, buffer, matches
        ),
        ReplaySource(spark, data_dir, "flights", _MATCH_COLUMNS),
        ReplaySource(
            spark, data_dir, "flight_corrections", ("correction_id", *_MATCH_COLUMNS)
        ),
    )
    return matches.read()
