"""Test reprocessing of quarantined lines. The malformed lines and their fixes are synthetic."""

from contextlib import suppress
from datetime import datetime

from flightmart.plans.quarantine import (
    get_line_statuses,
    load_lines,
    reprocess_quarantine,
)
from flightmart.schemas import FLIGHT_CSV_FIXES
from flightmart.sources.literals import create_literal_df
from flightmart.tables.versioned import create_temp_table
from tests.builders import CSV_HEADER, Stop, csv_line, flight, make_lines_df, stop_at
from tests.comparison import assert_rows


def make_corrections_df(spark, *fixes):
    rows = [(n, "a.csv", *fix, datetime(2024, 1, 1)) for n, fix in enumerate(fixes)]
    return create_literal_df(spark, rows, FLIGHT_CSV_FIXES)


def test_interrupted_reprocessing_does_not_lose_or_duplicate_lines(spark, table):
    def read_statuses():
        return get_line_statuses(table, quarantine).select(
            "line_no", "status", "line_text", "flight_id"
        )

    quarantine = create_temp_table(spark, "quarantine")
    lines = [CSV_HEADER, csv_line(flight(2)), "bad", "bad", "bad", "bad"]
    load_lines(make_lines_df(spark, {"a.csv": lines}), table, quarantine)
    initial_files = set(table.read().inputFiles())
    fixes = [(2, "bad"), (3, csv_line(flight(3))), (3, None), (4, " "), (5, "worse")]
    stable_statuses = [
        (2, "loaded", None, 2),
        (3, "replayed", None, 3),
        (6, "quarantined", "bad", None),
    ]

    with suppress(Stop), stop_at(quarantine, "commit"):
        reprocess_quarantine(table, quarantine, make_corrections_df(spark, *fixes))
    assert_rows(
        read_statuses(),
        stable_statuses + [(n, "quarantined", "bad", None) for n in (4, 5)],
    )

    for _ in range(2):
        reprocess_quarantine(
            table,
            quarantine,
            make_corrections_df(spark, *fixes, (3, csv_line(flight(33)))),
        )
    assert_rows(read_statuses(), [*stable_statuses, (5, "quarantined", "worse", None)])
    assert (quarantine.snapshot().version, quarantine.count()) == (1, 2)
    assert initial_files < set(table.read().inputFiles())
