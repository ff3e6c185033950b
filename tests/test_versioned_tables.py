"""Tests for creating, replacing, appending to, cloning and publishing versioned tables."""

import os
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from flightmart.sources.literals import create_literal_df
from flightmart.tables.catalog import publish
from flightmart.tables.edits import delete_where
from flightmart.tables.files import WRITE_SETTINGS
from flightmart.tables.upkeep import expire_versions
from flightmart.tables.versioned import (
    SchemaMismatchError,
    VersionedTable,
    create_temp_table,
)
from tests.builders import DELAY_ROWS, make_delays_df
from tests.comparison import assert_rows


def test_create_preserves_column_order_and_is_noop_for_existing_table(spark, delays):
    reopened = VersionedTable(spark, delays.location).create(
        make_delays_df(spark, [(9, 9, 9)])
    )
    assert reopened.snapshot().version == 0
    assert reopened.read().columns == ["id", "month", "delay"]
    assert reopened.count() == len(DELAY_ROWS)
    assert_rows(reopened.read(), DELAY_ROWS)


def test_replace_can_read_from_same_table(delays):
    delays.replace(delays.read(0).where("id = 2").withColumn("note", F.lit("kept")))
    assert_rows(delays.read(), [(2, 1, None, "kept")])
    assert_rows(delays.read(0), DELAY_ROWS)


def test_failed_write_is_not_visible_to_readers(spark, delays):
    failing_df = spark.range(100, numPartitions=4).where("assert_true(id < 99) IS NULL")
    with pytest.raises((PySparkException, Py4JJavaError)):
        delays.replace(failing_df)
    assert delays.snapshot().version == 0
    assert_rows(delays.read(), DELAY_ROWS)


def test_write_keeps_session_settings_required_by_concurrent_writers(spark, delays):
    assert {name: spark.conf.get(name) for name in WRITE_SETTINGS} == WRITE_SETTINGS


def test_append_matches_columns_by_name_and_schema_evolution_is_opt_in(spark, delays):
    evolved_df = create_literal_df(
        spark, [("late", 3, 7)], "note string, month int, id bigint"
    )
    with pytest.raises(SchemaMismatchError, match="note"):
        delays.append(evolved_df)
    with pytest.raises(SchemaMismatchError, match="month"):
        delays.append(evolved_df.withColumn("month", F.lit("March")), widen=True)

    delays.append(evolved_df, widen=True)
    assert delays.snapshot().version == 1
    assert_rows(
        delays.read(), [*[(*row, None) for row in DELAY_ROWS], (7, 3, None, "late")]
    )
    assert_rows(delays.read(0), DELAY_ROWS)


def test_clone_has_independent_files_and_versions(spark, delays, tmp_path):
    delete_where(delays.append(make_delays_df(spark, DELAY_ROWS[:1])), "id = 1")
    clone = VersionedTable(spark, str(tmp_path / "a clone")).clone_from(
        delays, version=1
    )
    clone.clone_from(delays)

    assert (clone.snapshot().version, clone.snapshot().partition_by) == (0, ["month"])
    assert all(f"{clone.location}/" in file.path for file in clone.files().collect())
    assert clone.count() == len(DELAY_ROWS) + 1
    assert_rows(clone.read(), DELAY_ROWS + DELAY_ROWS[:1])


def test_empty_table_can_be_cloned(spark, table):
    clone = create_temp_table(spark, "clone").clone_from(
        table.declare("id bigint, month int", ["month"])
    )
    assert (clone.read().columns, clone.read().count()) == (["id", "month"], 0)


def test_restore_is_metadata_only_and_history_records_every_commit(delays):
    delete_where(delays, "delay > 0")
    files_before = set(Path(delays.location).rglob("*.parquet"))
    delays.restore(0)

    assert set(Path(delays.location).rglob("*.parquet")) == files_before
    assert_rows(delays.read(), DELAY_ROWS)
    history = delays.history().orderBy("version").collect()
    assert [(row.operation, row.row_count) for row in history] == [
        ("CREATE TABLE AS SELECT", 6),
        ("DELETE", 2),
        ("RESTORE", 6),
    ]
    assert history[1].parameters == {"condition": "delay > 0"}
    assert history[0].committed_at <= history[1].committed_at <= history[2].committed_at


def test_partition_values_support_arbitrary_strings(spark, table):
    codes = ["plain", "a/b=c", "100%", "x y", "a:b", "[*?]", "{a,b}", "07", "Ü", None]
    table.create(
        create_literal_df(spark, enumerate(codes), "id int, code string"), ["code"]
    )
    clone = create_temp_table(spark, "clone").clone_from(table)
    delete_where(clone, "id = 1")
    assert_rows(clone.read(), [row for row in enumerate(codes) if row[0] != 1])


def test_published_view_reflects_commits_from_reopened_table(spark, delays, database):
    publish(delays, database, "delays")
    delete_where(VersionedTable(spark, delays.location), "month = 1")
    assert_rows(
        spark.table(f"{database}.delays"), [row for row in DELAY_ROWS if row[1] != 1]
    )
    delays.replace(spark.range(2))
    assert_rows(spark.table(f"{database}.delays"), [(0,), (1,)])


def test_catalog_exposes_history_and_unexpired_versions(spark, delays, database):
    delete_where(delays, "month = 1")
    publish(delays, database, "delays", versions=True)
    delete_where(delays, "month = 2")
    assert_rows(spark.table(f"{database}.delays_v0"), DELAY_ROWS)

    expire_versions(delays, keep=2)
    assert_rows(spark.table(f"{database}.delays_v1"), DELAY_ROWS[3:])
    assert_rows(spark.table(f"{database}.delays"), DELAY_ROWS[5:])
    history_df = spark.table(f"{database}.delays_history")
    assert history_df.dtypes == delays.history().dtypes
    assert_rows(history_df.select("version", "row_count"), [(0, 6), (1, 3), (2, 1)])
    for unavailable_version in (0, 3):
        with pytest.raises(AnalysisException):
            spark.sql(f"SELECT * FROM {database}.delays_v{unavailable_version}")


def test_view_can_be_repointed_to_table_with_relative_path(
    spark, delays, database, tmp_path
):
    other_table = VersionedTable(spark, os.path.relpath(tmp_path / "other"))
    publish(delays, database, "delays")
    publish(
        other_table.create(make_delays_df(spark, [(9, 9, 9)]), ["month"]),
        database,
        "delays",
    )
    delays.restore(0)
    assert_rows(spark.table(f"{database}.delays"), [(9, 9, 9)])
    assert_rows(delays.read(), DELAY_ROWS)
    assert spark.sql(f"SHOW TABLES IN {database} LIKE 'delays*'").count() == 2
