"""Test deletes, upserts and crash recovery on unversioned Parquet tables."""

from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from flightmart.tables.plain import PlainTable
from tests.builders import DELAY_ROWS, Stop, make_delays_df, stop_at
from tests.comparison import assert_rows


@pytest.fixture
def open_table(spark, database, tmp_path):
    return lambda: PlainTable(spark, database, "delays", str(tmp_path / "all delays"))


@pytest.fixture
def plain(spark, open_table):
    return open_table().create(make_delays_df(spark, DELAY_ROWS), ["month"])


def read_rows(table):
    return table.read().select("id", "month", "delay")


def list_table_names(spark, database):
    tables = spark.sql(f"SHOW TABLES IN {database}").collect()
    return [row.tableName for row in tables if not row.isTemporary]


def test_delete_succeeds_when_spark_sql_delete_is_unsupported(spark, plain, database):
    with pytest.raises(AnalysisException):
        spark.sql(f"DELETE FROM {plain.name} WHERE delay = 10")
    plain.delete_where(F.col("delay") == 10)

    assert_rows(read_rows(plain), DELAY_ROWS[2:])
    assert spark.sql(f"SHOW PARTITIONS {plain.name}").count() == 3
    assert list_table_names(spark, database) == ["delays"]


def test_delete_rewrites_only_affected_partitions_and_removes_stale_files(
    plain, open_table
):
    unrelated_file = Path(plain.location, "notes.txt")
    unrelated_file.write_text("not the table's")
    initial_files = set(plain.read().inputFiles())
    for condition in ("delay = 10", "delay = -5", "delay = -5"):
        open_table().delete_where(F.expr(condition))

    assert_rows(read_rows(plain), [DELAY_ROWS[2], *DELAY_ROWS[4:]])
    assert len(initial_files & set(plain.read().inputFiles())) == 1
    assert len(list(Path(plain.location).rglob("*.parquet"))) == 3
    assert plain.leftover_folders() == [] and unrelated_file.exists()


def test_emptied_table_stays_readable_and_is_not_reloaded(spark, plain):
    plain.delete_where(F.lit(True))
    assert_rows(read_rows(plain.create(make_delays_df(spark, DELAY_ROWS))), [])


def test_delete_rejects_managed_table_and_preserves_rows(spark, open_table):
    make_delays_df(spark, DELAY_ROWS).write.saveAsTable(open_table().name)
    with pytest.raises(ValueError, match="not external"):
        open_table().delete_where(F.lit(True))
    assert_rows(read_rows(open_table()), DELAY_ROWS)


def test_upsert_replaces_whole_rows_and_sets_row_class(spark, plain, database):
    plain.upsert(
        make_delays_df(spark, [(1, 3, 0), (7, 3, 0), (None, 3, 0)]),
        ["id"],
        keep_class=True,
    )
    assert_rows(
        plain.read().select("id", "month", "delay", "row_class"),
        [(1, 3, 0, "replaced"), (7, 3, 0, "new"), (None, 3, 0, "new")]
        + [(*row, "untouched") for row in DELAY_ROWS[2:]],
    )
    assert list_table_names(spark, database) == ["delays"]


@pytest.mark.parametrize(
    ("step", "call", "expected"),
    [
        ("_rename", 1, DELAY_ROWS),
        ("_rename", 2, DELAY_ROWS[2:]),
        ("_forget", 1, DELAY_ROWS[2:]),
    ],
    ids=["before the swap", "within the swap", "after the swap"],
)
def test_interrupted_delete_is_atomic_and_recoverable(
    spark, plain, open_table, database, step, call, expected
):
    with suppress(Stop), stop_at(plain, step, call):
        plain.delete_where(F.col("delay") == 10)

    assert_rows(read_rows(open_table()), expected)
    open_table().recover()
    assert_rows(read_rows(open_table()), expected)
    assert list_table_names(spark, database) == ["delays"]
    assert len(open_table().leftover_folders()) == 1
