"""Monthly airline summary table, refreshed incrementally from corrections and withdrawals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.entry_points import entry_point
from flightmart.flights import is_late, get_latest_corrections, deduplicate_flights
from flightmart.operators.joins import (
    semi_join_keys,
    anti_join_keys,
    select_non_null_keys,
)
from flightmart.sources.raw import read_raw
from flightmart.tables.commits import Batch
from flightmart.tables.edits import replace_keys
from flightmart.tables.versioned import VersionedTable, create_temp_table
from flightmart.workspace import scratch_copy

GROUP = ("airline", "year", "month")
_FLIGHT_COLUMNS = (*GROUP, "arrival_delay")


def build_airline_summary(flights: DataFrame) -> DataFrame:
    """Aggregate flight count, late arrivals and maximum arrival delay per airline and month.

    `delay_counts` is a histogram of delays, used to update all three metrics incrementally.
    """
    return _compute_summary_metrics(
        _with_count_delta(deduplicate_flights(flights, *_FLIGHT_COLUMNS), 1)
    )


def refresh_summary(
    summary: VersionedTable,
    flights: DataFrame,
    corrections: DataFrame,
    withdrawals: DataFrame,
    batch: Batch | None = None,
) -> None:
    """Incrementally refresh `summary`, given the `flights` as they were before the changes.

    Each flight's latest correction is treated as an upsert, and a withdrawal as a delete.
    `flights` is scanned once to look up the changed rows. A replayed `batch` is ignored.
    """
    if summary.has_applied(batch):
        return
    withdrawn_keys = select_non_null_keys(withdrawals, ["flight_id"])
    changed_keys = select_non_null_keys(corrections, ["flight_id"]).union(
        withdrawn_keys
    )
    old_df = deduplicate_flights(
        semi_join_keys(flights, changed_keys), *_FLIGHT_COLUMNS
    )
    updates_df = corrections.select(
        "flight_id", "correction_id", "received_at", *_FLIGHT_COLUMNS
    )
    new_df = anti_join_keys(get_latest_corrections(updates_df), withdrawn_keys)
    with scratch_copy(
        _compute_net_counts(
            _with_count_delta(old_df, -1).unionByName(_with_count_delta(new_df, 1))
        )
    ) as count_deltas:
        affected_groups = count_deltas.select(*GROUP)
        existing_counts = semi_join_keys(summary.read(), affected_groups).select(
            *GROUP, F.inline("delay_counts")
        )
        replace_keys(
            summary,
            affected_groups,
            _compute_summary_metrics(existing_counts.unionByName(count_deltas)),
            batch,
        )


def _with_count_delta(flights: DataFrame, delta: int) -> DataFrame:
    return flights.select(*_FLIGHT_COLUMNS, F.lit(delta).alias("flights"))


def _compute_net_counts(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy(*_FLIGHT_COLUMNS).agg(F.sum("flights").alias("flights"))
    return totals.where("flights != 0")


def _compute_summary_metrics(counts: DataFrame) -> DataFrame:
    late_count = F.when(is_late("arrival_delay"), F.col("flights")).otherwise(0)
    return (
        _compute_net_counts(counts)
        .groupBy(*GROUP)
        .agg(
            F.sum("flights").alias("flight_count"),
            F.sum(late_count).alias("late_flights"),
            F.max("arrival_delay").alias("max_arrival_delay"),
            F.collect_list(F.struct("arrival_delay", "flights")).alias("delay_counts"),
        )
    )


@entry_point
def summary_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly airline summary, apply all changes and return the refreshed table."""
    flights = read_raw(spark, data_dir, "flights")
    summary = create_temp_table(spark, "summary").create(build_airline_summary(flights))
    refresh_summary(
        summary,
        flights,
        read_raw(spark, data_dir, "flight_corrections"),
        read_raw(spark, data_dir, "flight_withdrawals"),
    )
    return summary.read().drop("delay_counts")
