"""Helpers for comparing Spark results with DuckDB results or expected rows, ignoring row order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run `sql` in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as a sorted list of tuples, converting timestamps to naive UTC."""
    return _sort_rows(
        zip(*[column.to_pylist() for column in _strip_timezones(result).columns])
    )


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert that `result` contains exactly the expected rows, including duplicates."""
    rows = collect_sorted_rows(result)
    expected_rows = _sort_rows(map(tuple, expected))
    for row, expected_row in zip(rows, expected_rows):
        matches = len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        )
        assert matches, f"found {row}, expected {expected_row}"
    assert len(rows) == len(
        expected_rows
    ), f"found {len(rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    """Assert that `result` has the same columns, types and rows as the output of `sql`."""
    found = _strip_timezones(result)
    expected = run_sql(data_dir, sql)
    found_columns = list(zip(found.schema.names, found.schema.types))
    expected_columns = list(zip(expected.schema.names, expected.schema.types))
    assert (
        found_columns == expected_columns
    ), f"found {found_columns}, expected {expected_columns}"
    assert_rows(
        _cast_timestamps_to_numbers(found),
        collect_sorted_rows(_cast_timestamps_to_numbers(expected)),
    )


def _cast_timestamps_to_numbers(table: pa.Table) -> pa.Table:
    """Cast timestamps to int64, since extreme delays can overflow Python's datetime range."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _strip_timezones(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort by non-float values first, so that floating-point error can't reorder rows."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            f"{value:.6g}" for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected
