"""Test manually fed streams with cross-batch duplicates, late data and mid-batch failures."""

import re
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from flightmart.plans.events import build_change_events
from flightmart.plans.fact import DIMENSIONS
from flightmart.schemas import (
    FLIGHT_CORRECTIONS,
    FLIGHT_CSV_LINES,
    FLIGHT_WITHDRAWALS,
    FLIGHTS,
)
from flightmart.sources.raw import RAW_TABLES
from flightmart.streaming import changes, layers, monitors
from flightmart.streaming.jobs import StreamingJob, appending_job
from flightmart.streaming.replay import MIN_BATCHES, ReplaySource, replay
from flightmart.tables.versioned import create_temp_table
from flightmart.workspace import checkpoint_eagerly
from tests.builders import (
    CSV_HEADER,
    Stop,
    csv_line,
    flight,
    make_df,
    get_physical_plan,
    settings,
    count_shuffled_rows,
    stop_at,
)
from tests.comparison import assert_rows


class FileStreamSource:
    """A Parquet input directory for test records and the streaming DataFrame that reads it."""

    def __init__(self, spark, input_dir, schema):
        input_dir.mkdir()
        self._spark = spark
        self._path = str(input_dir)
        self._schema = schema
        self.stream = spark.readStream.schema(schema).parquet(self._path)

    def deliver(self, *records):
        make_df(self._spark, records, self._schema).write.mode("append").parquet(
            self._path
        )


@pytest.fixture(autouse=True)
def few_shuffle_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.fixture
def flights(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "flights", FLIGHTS)


@pytest.fixture
def corrections(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "corrections", FLIGHT_CORRECTIONS)


@pytest.fixture
def withdrawals(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "withdrawals", FLIGHT_WITHDRAWALS)


@pytest.fixture
def run_with_replay(tmp_path):
    """Return a runner that fails a job between batch write and checkpoint commit, then resumes it."""
    checkpoint_dir = str(tmp_path / "checkpoint")

    def run(job):
        def write_batch_and_fail(batch_df, batch):
            job.handle(batch_df, batch)
            raise Stop

        with pytest.raises(StreamingQueryException, match="builders.Stop"):
            replace(job, handle=write_batch_and_fail).catch_up(checkpoint_dir)
        job.catch_up(checkpoint_dir)

    return run


def at(hour, minute=0, day=10):
    return datetime(2024, 3, day, hour, minute)


def test_silver_deduplicates_across_batches(flights, table, run_with_replay):
    job = layers.silver_job(flights.stream, table)
    flights.deliver(flight(1), flight(1), flight(2, arrival_time=None))
    run_with_replay(job)
    flights.deliver(flight(1), flight(3))
    run_with_replay(job)
    assert_rows(table.read().select("flight_id"), [(1,), (3,)])
    assert len(table.read().columns) == len(FLIGHTS) + 5


def test_lines_are_written_to_bronze_or_quarantine_exactly_once(
    spark, table, tmp_path, run_with_replay
):
    source = FileStreamSource(spark, tmp_path / "lines", FLIGHT_CSV_LINES)
    quarantine = create_temp_table(spark, "bad")
    # The last line is intentionally malformed.
    numbered_lines = enumerate([CSV_HEADER, csv_line(flight(1)), "cut,short"], start=1)
    source.deliver(
        *[
            {"file_name": "a", "line_no": n, "line_text": text}
            for n, text in numbered_lines
        ]
    )
    run_with_replay(layers.line_ingestion_job(source.stream, table, quarantine))
    assert_rows(table.read().select("line_no"), [(2,)])
    assert_rows(quarantine.read().select("line_no"), [(3,)])


def test_fact_job_keeps_source_duplicates_but_ignores_replayed_batch(
    spark, flights, table, run_with_replay
):
    codes = [{"iata_code": code} for code in ("AAA", "BBB", "XA")]
    members = {
        dim: checkpoint_eagerly(
            dim.first_load(make_df(spark, codes, RAW_TABLES[dim.source]))
        )
        for dim in DIMENSIONS
    }
    flights.deliver(flight(1), flight(1), flight(2, airline="??"))
    run_with_replay(layers.fact_job(flights.stream, members, table))
    assert_rows(table.read(), [(1, 1, 2, 3, 2024, 3, 10, 0, 0)] * 2)


def test_very_late_record_is_counted_once_in_its_hourly_window(
    flights, table, run_with_replay
):
    job = monitors.hourly_delay_job(flights.stream, table)
    flights.deliver(
        flight(1, departure_delay=30), flight(2, year=2030, departure_delay=None)
    )
    run_with_replay(job)
    flights.deliver(
        flight(1, departure_delay=30), flight(3, cancelled=1, scheduled_departure=859)
    )
    run_with_replay(job)
    assert_rows(
        table.read().drop("period", "delay_count", "delay_sum"),
        [
            ("AAA", at(8), 2, 1, 1, 15.0),
            ("AAA", at(8).replace(year=2030), 1, 0, 0, None),
        ],
    )


def test_late_record_updates_aircraft_totals_but_not_location(
    flights, table, run_with_replay
):
    job = monitors.aircraft_status_job(flights.stream, table)
    flights.deliver(flight(1))
    run_with_replay(job)
    flights.deliver(
        flight(1), flight(2, year=2020, destination_airport="OLD", distance=None)
    )
    run_with_replay(job)
    assert_rows(table.read(), [("T1", 1, at(8), "BBB", 0, 2, 300)])


def test_late_record_merges_two_delay_episodes(flights, table, run_with_replay):
    def make_delayed_flight(hhmm):
        return flight(hhmm, scheduled_departure=hhmm, departure_delay=20)

    job = monitors.delay_episode_job(flights.stream, table)
    flights.deliver(
        make_delayed_flight(600), make_delayed_flight(1000), make_delayed_flight(1201)
    )
    run_with_replay(job)
    assert table.count() == 3
    flights.deliver(make_delayed_flight(800), make_delayed_flight(600))
    run_with_replay(job)
    assert_rows(
        table.read().drop("period"),
        [("AAA", at(6), at(10), 3, 60), ("AAA", at(12, 1), at(12, 1), 1, 20)],
    )


def test_only_newer_correction_restores_withdrawn_flight(
    spark, corrections, withdrawals, table, run_with_replay
):
    changes.create_event_table(table, make_df(spark, map(flight, [1, 2, 3, 4, 4])))
    job = changes.merge_changes_job(corrections.stream, withdrawals.stream, table)
    withdrawal_records = [
        {"withdrawal_id": n, "flight_id": n, "received_at": at(15)} for n in (1, 2, 3)
    ]
    withdrawals.deliver(*withdrawal_records)
    run_with_replay(job)

    hours_by_id = {1: 14, 2: 15, 3: 16, 4: 11, 5: 1}
    corrected_flights = [
        flight(n, arrival_delay=hour, received_at=at(hour))
        for n, hour in hours_by_id.items()
    ]
    corrections.deliver(
        *[{"correction_id": n, **record} for n, record in enumerate(corrected_flights)]
    )
    run_with_replay(job)
    active_df = changes.get_active_flights(table).select("flight_id", "arrival_delay")
    assert_rows(active_df, [(3, 16), (4, 0), (5, 1)])
    assert table.history().where("operation = 'APPEND'").count() == 2


def test_change_batch_is_append_only_until_compaction(
    spark, corrections, withdrawals, table, run_with_replay
):
    changes.create_event_table(table, make_df(spark, map(flight, range(50))))
    initial_files = set(table.read().inputFiles())
    corrections.deliver({"correction_id": 1, **flight(1, month=4, received_at=at(13))})
    withdrawals.deliver({"withdrawal_id": 1, "flight_id": 0, "received_at": at(13)})
    run_with_replay(
        changes.merge_changes_job(corrections.stream, withdrawals.stream, table)
    )

    expected = [(n, 3 + (n == 1)) for n in range(1, 50)]
    assert initial_files < set(table.read().inputFiles()) and table.count() == 52
    assert_rows(
        changes.get_active_flights(table).select("flight_id", "month"), expected
    )
    changes.compact_events(table)
    assert table.count() == 50
    assert_rows(
        changes.get_active_flights(table).select("flight_id", "month"), expected
    )


def test_unchanged_flights_are_not_shuffled_when_changes_exceed_broadcast_threshold(
    spark, table
):
    correction = {"correction_id": 1, **flight(1, arrival_delay=9, received_at=at(13))}
    withdrawal = {"withdrawal_id": 1, "flight_id": 0, "received_at": at(13)}
    events_df = build_change_events(
        make_df(spark, [correction], FLIGHT_CORRECTIONS),
        make_df(spark, [withdrawal], FLIGHT_WITHDRAWALS),
    )
    large_scale_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with settings(spark, large_scale_conf):
        changes.create_event_table(table, make_df(spark, map(flight, [*range(300), 7])))
        active_df = changes.get_active_flights(
            table.append(events_df.withColumn("pending", F.lit(True)))
        )
        delays = sorted(
            (row.flight_id, row.arrival_delay) for row in active_df.collect()
        )
    assert delays == [(n, 9 * (n == 1)) for n in range(1, 300)]
    assert count_shuffled_rows(active_df) < 30


def append_pending_events(spark, table, correction_records, withdrawal_records=()):
    events_df = build_change_events(
        make_df(spark, correction_records, FLIGHT_CORRECTIONS),
        make_df(spark, withdrawal_records, FLIGHT_WITHDRAWALS),
    )
    return table.append(events_df.withColumn("pending", F.lit(True)))


def test_active_flights_query_scans_compacted_events_only_twice(spark, table):
    changes.create_event_table(table, make_df(spark, map(flight, range(5))))
    append_pending_events(spark, table, [{"correction_id": 1, **flight(1)}])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_physical_plan(changes.get_active_flights(table))
    pending_only_scans = re.findall(r"PartitionFilters: \[[^]]*, pending#", plan)
    assert plan.count("FileScan") - len(pending_only_scans) == 2
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    "broadcast_bytes", ["10m", -1], ids=["exact keys", "crowded filter"]
)
def test_edge_case_events_produce_same_flights_in_both_plans(
    spark, table, broadcast_bytes
):
    # Conflicting records with the same ID are synthetic; duplicates in real data are identical.
    conflicting_flights = [
        flight(n, arrival_delay=5, received_at=at(13)) for n in (1, 2)
    ]
    initial_flights = [
        *map(flight, [None, 1, 2, 3, 3, 4, 5]),
        flight(6, month=None),
        *conflicting_flights,
    ]
    unmatched_times = [(n, at(1)) for n in range(100, 300)]
    correction_times = [
        (None, at(14)),
        (2, at(11)),
        (3, None),
        (4, at(12)),
        (4, at(12)),
        *unmatched_times,
    ]
    correction_records = [
        {"correction_id": n, **flight(flight_id, arrival_delay=n, received_at=time)}
        for n, (flight_id, time) in enumerate(correction_times, start=95)
    ]
    withdrawal_records = [
        {"withdrawal_id": n, "flight_id": n, "received_at": at(12)} for n in (5, 7)
    ]
    expected = [
        (1, 0),
        (1, 5),
        (2, 5),
        (3, 0),
        (4, 99),
        (6, 0),
        *((n, n) for n, _ in unmatched_times),
    ]

    def read_active_flights():
        return changes.get_active_flights(table).select("flight_id", "arrival_delay")

    broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    with settings(spark, {**broadcast_conf, "spark.flightmart.broadcastRows": 1}):
        changes.create_event_table(table, make_df(spark, initial_flights))
        assert read_active_flights().count() == 8
        (null_month_segment,) = (
            s for s in table.snapshot().segments if ("month", None) in s.values
        )
        append_pending_events(spark, table, correction_records, withdrawal_records)
        assert_rows(read_active_flights(), expected)
        changes.compact_events(table)
        assert_rows(read_active_flights(), expected)
    assert null_month_segment in table.snapshot().segments


def test_empty_event_table_has_no_active_flights(spark, table):
    assert_rows(
        changes.get_active_flights(
            changes.create_event_table(table, make_df(spark, []))
        ),
        [],
    )


def test_correction_matches_flight_regardless_of_ingestion_order(
    spark, flights, corrections, table, run_with_replay
):
    def make_correction(correction_id, flight_id, received_at):
        record = flight(flight_id, arrival_delay=7, received_at=received_at)
        return {"correction_id": correction_id, **record}

    state_table = create_temp_table(spark, "seen")
    job = changes.correction_match_job(
        flights.stream, corrections.stream, state_table, table
    )
    flights.deliver(flight(1))
    corrections.deliver(
        make_correction(20, 2, at(11)), make_correction(21, 2, at(10, 59))
    )
    run_with_replay(job)
    flights.deliver(flight(1), flight(2))
    corrections.deliver(
        make_correction(10, 1, at(12, day=17)),
        make_correction(11, 1, at(12, 1, day=17)),
    )
    run_with_replay(job)
    assert_rows(table.read(), [(10, 1, 7 * 86400, 7), (20, 2, -3600, 7)])


@pytest.mark.parametrize("months", [1, 7], ids=["one file", "many files"])
def test_backfill_writes_rows_before_and_after_restart(
    spark, table, tmp_path, monkeypatch, months
):
    counts_at_restart = []
    original_catch_up = StreamingJob.catch_up

    def record_count_and_resume(job, checkpoint_dir):
        assert not spark.streams.active
        counts_at_restart.append(table.count())
        original_catch_up(job, checkpoint_dir)

    monkeypatch.setattr(StreamingJob, "catch_up", record_count_and_resume)
    records = [flight(n, month=n % months) for n in range(30)]
    raw_df = make_df(spark, records).coalesce(1)
    raw_df.write.partitionBy("month").parquet(str(tmp_path / "flights.parquet"))
    source = ReplaySource(spark, str(tmp_path), "flights", ["month", "flight_id"])
    replay(lambda stream: appending_job(stream, table), source)

    assert 0 < counts_at_restart[0] < 30
    assert table.snapshot().version >= MIN_BATCHES
    assert_rows(table.read(), [(n % months, n) for n in range(30)])


def test_each_file_name_is_loaded_once_despite_interrupted_load(spark, tmp_path):
    source_dir = tmp_path / "source"
    source_dir.mkdir()
    # The last line is intentionally malformed.
    csv_text = "\n".join([CSV_HEADER, csv_line(flight(1)), "cut,short"])
    (source_dir / "a.csv").write_text(csv_text)
    failing_loader = layers.IncrementalFileLoader(
        spark, str(source_dir), str(tmp_path / "intake")
    )
    with pytest.raises(StreamingQueryException), stop_at(
        failing_loader.quarantine, "commit"
    ):
        failing_loader.load_new_files()

    (source_dir / "again").mkdir()
    for path in ("same text.csv", "again/same text.csv", "again/a.csv"):
        (source_dir / path).write_text(csv_text)
    loader = layers.IncrementalFileLoader(
        spark, str(source_dir), str(tmp_path / "intake")
    )
    loader.load_new_files()
    loader.load_new_files()
    file_names = ["a.csv", "same text.csv"]
    assert_rows(loader.ledger.read(), [(name, 0, 1, 1) for name in file_names])
    assert_rows(loader.bronze.read().select("file_name"), zip(file_names))
    assert_rows(loader.quarantine.read().select("file_name"), zip(file_names))
