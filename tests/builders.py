"""Test data builders and config helpers. All flights, codes and names are synthetic."""

import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import DEFAULT, patch

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flightmart.schemas import FLIGHT_CSV_LINES, FLIGHT_RECORD, FLIGHTS
from flightmart.sources.literals import create_literal_df

CSV_HEADER = ",".join(FLIGHT_RECORD.names).upper()

# Rows of (id, month, delay), including a duplicate row and a null in each column.
DELAY_ROWS = [
    (1, 1, 10),
    (1, 1, 10),
    (2, 1, None),
    (3, 2, -5),
    (None, 2, 7),
    (4, None, 30),
]

_ON_TIME_FLIGHT = {
    "year": 2024,
    "month": 3,
    "day": 10,
    "day_of_week": 1,
    "airline": "XA",
    "flight_number": 1,
    "tail_number": "T1",
    "origin_airport": "AAA",
    "destination_airport": "BBB",
    "scheduled_departure": 800,
    "departure_time": 800,
    "departure_delay": 0,
    "scheduled_time": 60,
    "distance": 300,
    "scheduled_arrival": 900,
    "arrival_time": 900,
    "arrival_delay": 0,
    "diverted": 0,
    "cancelled": 0,
    "received_at": datetime(2024, 3, 10, 12),
}


def get_env_folder_or_skip(env_var: str) -> Path:
    """Return the folder named by `env_var`, or skip the test if it is unset."""
    if env_var not in os.environ:
        pytest.skip(f"{env_var} is not set")
    return Path(os.environ[env_var])


def flight(flight_id: int | None, **changes: object) -> dict[str, object]:
    """Build an on-time flight record, overriding fields with `changes`."""
    return {
        **dict.fromkeys(FLIGHTS.names),
        **_ON_TIME_FLIGHT,
        "flight_id": flight_id,
        **changes,
    }


def csv_line(record: Mapping[str, object]) -> str:
    """Serialize a flight record as a CSV line."""

    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        return '"' + text.replace('"', '""') + '"' if set(text) & set('",') else text

    return ",".join(format_field(record[name]) for name in FLIGHT_RECORD.names)


def make_df(
    spark: SparkSession,
    records: Iterable[Mapping[str, object]],
    schema: StructType = FLIGHTS,
) -> DataFrame:
    """Build a DataFrame from records, filling missing columns with nulls."""
    rows = [[record.get(name) for name in schema.names] for record in records]
    return create_literal_df(spark, rows, schema)


def make_delays_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (id, month, delay) rows such as `DELAY_ROWS`."""
    return create_literal_df(spark, rows, "id bigint, month int, delay int")


def make_lines_df(spark: SparkSession, files: Mapping[str, Sequence[str]]) -> DataFrame:
    """Build a (file_name, line_no, line_text) DataFrame from each file's lines."""
    rows = [
        (name, *line)
        for name, lines in files.items()
        for line in enumerate(lines, start=1)
    ]
    return create_literal_df(spark, rows, FLIGHT_CSV_LINES)


class Stop(Exception):
    """Simulates the job's process being killed."""


@contextmanager
def stop_at(target: object, method: str, call_number: int = 1) -> Iterator[None]:
    """Patch `method` to raise `Stop` on the given call. Fail if the block never reaches it."""
    side_effects = [*[DEFAULT] * (call_number - 1), Stop]
    with patch.object(
        target, method, wraps=getattr(target, method), side_effect=side_effects
    ):
        yield
    raise AssertionError(f"{method} was not called {call_number} times")


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config values."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on `df`, this is the final plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Count the rows shuffled by an action on `df`. The action must have run with AQE disabled."""
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
    return total
