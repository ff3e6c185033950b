"""Streaming flight aggregates: hourly airport delays, aircraft status and delay episodes."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmart.entry_points import entry_point
from flightmart.flights import (
    SCHEDULED_DEPARTURE_COLUMNS,
    is_late,
    was_cancelled,
    was_flown,
    with_scheduled_departure_minute,
)
from flightmart.functions.dates import minute_to_timestamp, period_number
from flightmart.operators.joins import semi_join_keys, join_per_key
from flightmart.streaming.jobs import (
    BatchHandler,
    StreamingJob,
    read_matching_partitions,
    deduplicate_against_table,
)
from flightmart.streaming.replay import ReplaySource, replay
from flightmart.tables.commits import Batch
from flightmart.tables.edits import replace_keys
from flightmart.tables.versioned import VersionedTable, create_temp_table
from flightmart.workspace import scratch_copy

# Maximum gap between consecutive late departures in the same episode.
EPISODE_GAP_MINUTES = 120

_HOUR_SCHEMA = (
    "origin_airport string, window_start timestamp_ntz, flight_count bigint, "
    "cancelled_flights bigint, late_flights bigint, mean_departure_delay double, "
    "delay_count bigint, delay_sum bigint, period date"
)
_STATUS_SCHEMA = (
    "tail_number string, last_flight_id bigint, last_due_at timestamp_ntz, last_airport string, "
    "last_arrival_delay int, flight_count bigint, total_distance bigint"
)
_EPISODE_SCHEMA = (
    "origin_airport string, first_due_at timestamp_ntz, last_due_at timestamp_ntz, "
    "flight_count bigint, delay_minutes bigint, period date"
)

# Input columns besides flight ID and scheduled departure. The first column is the grouping key.
_DEPARTURE_COLUMNS = ("origin_airport", "cancelled", "departure_delay")
_LEG_COLUMNS = (
    "tail_number",
    "cancelled",
    "destination_airport",
    "arrival_delay",
    "distance",
)


def hourly_delay_job(flights: DataFrame, hourly_delays: VersionedTable) -> StreamingJob:
    """Build a job aggregating departures, cancellations and delays by airport and scheduled hour."""
    keys = ["origin_airport", "window_start", "period"]
    window_start = minute_to_timestamp(period_number(F.col("due"), 60) * 60)
    metrics = {
        "flight_count": F.count("*"),
        "cancelled_flights": F.count_if(was_cancelled()),
        "late_flights": F.count_if(is_late("departure_delay")),
        "delay_count": F.count("departure_delay"),
        "delay_sum": F.sum("departure_delay"),
    }
    hourly_delays.declare(_HOUR_SCHEMA, ["period"])

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        by_hour = batch_df.withColumn("window_start", window_start).groupBy(*keys)
        increments_df = by_hour.agg(
            *[metric.alias(name) for name, metric in metrics.items()]
        )
        existing_df = semi_join_keys(
            read_matching_partitions(hourly_delays, batch_df),
            increments_df.select(*keys),
        )
        totals_df = (
            increments_df.unionByName(existing_df.select(*increments_df.columns))
            .groupBy(*keys)
            .agg(*[F.sum(name).alias(name) for name in metrics])
            .withColumn(
                "mean_departure_delay", F.try_divide("delay_sum", "delay_count")
            )
        )
        with scratch_copy(totals_df) as updates_df:
            replace_keys(hourly_delays, updates_df.select(*keys), updates_df, batch)

    return _monitor_job(flights, _DEPARTURE_COLUMNS, hourly_delays, upsert_batch)


def aircraft_status_job(flights: DataFrame, status: VersionedTable) -> StreamingJob:
    """Build a job tracking each aircraft's running totals and latest flight by scheduled time."""
    latest_flight = F.max(
        F.struct("last_due_at", "last_flight_id", "last_airport", "last_arrival_delay")
    )
    sums = [F.sum(name).alias(name) for name in ("flight_count", "total_distance")]
    status.declare(_STATUS_SCHEMA)

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        keys_df = batch_df.select("tail_number")
        legs_df = batch_df.select(
            "tail_number",
            F.col("flight_id").alias("last_flight_id"),
            minute_to_timestamp(F.col("due")).alias("last_due_at"),
            F.col("destination_airport").alias("last_airport"),
            F.col("arrival_delay").alias("last_arrival_delay"),
            F.lit(1).alias("flight_count"),
            F.coalesce("distance", F.lit(0)).alias("total_distance"),
        )
        combined_df = semi_join_keys(status.read(), keys_df).unionByName(legs_df)
        totals_df = combined_df.groupBy("tail_number").agg(
            latest_flight.alias("last"), *sums
        )
        replace_keys(
            status, keys_df, totals_df.select("*", "last.*").drop("last"), batch
        )

    return _monitor_job(flights.where(was_flown()), _LEG_COLUMNS, status, upsert_batch)


def delay_episode_job(flights: DataFrame, episodes: VersionedTable) -> StreamingJob:
    """Build a job sessionizing each airport's late departures into `episodes`.

    New flights extend existing episodes, or merge them if they bridge the gap. Spark's session
    window would use a single task per airport and require dropping late-arriving rows.
    """
    episodes.declare(_EPISODE_SCHEMA, ["period"])
    is_new = F.col("period").isNull()
    has_new_flights = F.bool_or(is_new).over(
        Window.partitionBy("origin_airport", "episode")
    )

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        time_bounds_df = batch_df.groupBy("origin_airport").agg(
            minute_to_timestamp(F.min("due") - EPISODE_GAP_MINUTES).alias("earliest"),
            minute_to_timestamp(F.max("due") + EPISODE_GAP_MINUTES).alias("latest"),
        )
        candidates_df = (
            join_per_key(episodes.read(), time_bounds_df, ["origin_airport"])
            .where("last_due_at >= earliest AND first_due_at <= latest")
            .drop("earliest", "latest")
        )
        spans_df = _with_episode_id(
            candidates_df.unionByName(
                _aggregate_into_spans(batch_df), allowMissingColumns=True
            )
        )
        with scratch_copy(
            spans_df.withColumn("changed", has_new_flights).where("changed")
        ) as changed_df:
            replaced_keys_df = changed_df.where(~is_new).select(
                "period", "origin_airport", "first_due_at"
            )
            replace_keys(
                episodes,
                replaced_keys_df,
                _merge_spans_into_episodes(changed_df),
                batch,
            )

    late_departures_df = flights.where(is_late("departure_delay"))
    return _monitor_job(late_departures_df, _DEPARTURE_COLUMNS, episodes, upsert_batch)


def _monitor_job(
    flights: DataFrame,
    columns: Sequence[str],
    table: VersionedTable,
    handler: BatchHandler,
) -> StreamingJob:
    """Build a job that deduplicates flights and passes their `columns` to `handler`.

    Flights with a null scheduled departure or key (the first column) are skipped. Processed flight
    IDs are tracked in a separate table, partitioned by month.
    """
    scheduled_df = with_scheduled_departure_minute(
        flights.where(F.col(columns[0]).isNotNull())
    )
    period = _truncate_to_month(minute_to_timestamp(F.col("due"))).alias("period")
    processed_ids = VersionedTable(table.spark, f"{table.location}/counted_flights")
    processed_ids.declare("flight_id bigint, period date", ["period"])

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if processed_ids.has_applied(batch):
            return
        with scratch_copy(
            deduplicate_against_table(batch_df, processed_ids, "flight_id")
        ) as new_df:
            # Commit the IDs last so that a retried batch identifies the same flights as new.
            if not table.has_applied(batch):
                handler(new_df, batch)
            processed_ids.append(new_df.select("flight_id", "period"), batch=batch)

    return StreamingJob(
        scheduled_df.select("flight_id", "due", period, *columns),
        process_batch,
        [table, processed_ids],
    )


def _truncate_to_month(timestamp: Column) -> Column:
    return F.trunc(timestamp.cast("date"), "month")


def _aggregate_into_spans(late_departures_df: DataFrame) -> DataFrame:
    """Pre-aggregate flights into time buckets of `EPISODE_GAP_MINUTES` per airport.

    Flights in the same bucket always belong to the same episode. Like the stored episodes, the
    result has at most twelve rows per airport and day.
    """
    time_bucket = period_number(F.col("due"), EPISODE_GAP_MINUTES).alias("stretch")
    spans_df = late_departures_df.groupBy("origin_airport", time_bucket).agg(
        minute_to_timestamp(F.min("due")).alias("first_due_at"),
        minute_to_timestamp(F.max("due")).alias("last_due_at"),
        F.count("*").alias("flight_count"),
        F.sum("departure_delay").alias("delay_minutes"),
    )
    return spans_df.drop("stretch")


def _with_episode_id(spans_df: DataFrame) -> DataFrame:
    """Assign sequential episode IDs per airport. Spans may overlap or be nested."""
    airport_window = Window.partitionBy("origin_airport").orderBy("first_due_at")
    max_previous_end = F.max("last_due_at").over(
        airport_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    max_gap = F.make_dt_interval(mins=F.lit(EPISODE_GAP_MINUTES))
    flagged_df = spans_df.withColumn(
        "opens", F.col("first_due_at") - max_previous_end > max_gap
    )
    return flagged_df.withColumn("episode", F.count_if("opens").over(airport_window))


def _merge_spans_into_episodes(spans_df: DataFrame) -> DataFrame:
    episodes_df = spans_df.groupBy("origin_airport", "episode").agg(
        F.min("first_due_at").alias("first_due_at"),
        F.max("last_due_at").alias("last_due_at"),
        F.sum("flight_count").alias("flight_count"),
        F.sum("delay_minutes").alias("delay_minutes"),
    )
    return episodes_df.drop("episode").withColumn(
        "period", _truncate_to_month(F.col("first_due_at"))
    )


def _replay_monitor_job(
    spark: SparkSession,
    data_dir: str,
    job_factory: Callable[[DataFrame, VersionedTable], StreamingJob],
    columns: Sequence[str],
) -> DataFrame:
    table = create_temp_table(spark, "monitor")
    source = ReplaySource(
        spark,
        data_dir,
        "flights",
        ("flight_id", *SCHEDULED_DEPARTURE_COLUMNS, *columns),
    )
    replay(lambda stream: job_factory(stream, table), source)
    return table.read().drop("period", "delay_count", "delay_sum")


@entry_point
def stream_hourly_airport_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the flight stream with a restart and return the final metrics per airport and hour."""
    return _replay_monitor_job(spark, data_dir, hourly_delay_job, _DEPARTURE_COLUMNS)


@entry_point
def stream_aircraft_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the flight stream with a restart and return each aircraft's last airport and totals."""
    return _replay_monitor_job(spark, data_dir, aircraft_status_job, _LEG_COLUMNS)


@entry_point
def stream_delay_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the flight stream with a restart and return each airport's departure delay episodes."""
    return _replay_monitor_job(spark, data_dir, delay_episode_job, _DEPARTURE_COLUMNS)
