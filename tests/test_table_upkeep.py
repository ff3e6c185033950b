"""Tests for compaction, version expiration and diffs between versions."""

import shutil
from contextlib import suppress
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from flightmart.operators.changes import diff_rows
from flightmart.tables.edits import delete_where, merge
from flightmart.tables.upkeep import (
    COMPACTION_FAN_IN,
    diff_versions,
    compact,
    expire_versions,
    compact_small_segments,
    leftover_folders,
)
from flightmart.tables.versioned import VersionedTable
from tests.builders import DELAY_ROWS, Stop, make_delays_df, settings, stop_at
from tests.comparison import assert_rows, collect_sorted_rows


def test_compaction_merges_small_files_and_skips_clustered_partitions(spark, delays):
    compact(delays, arrange_by=["id"])
    delays.append(make_delays_df(spark, [(0, 1, 0)]))
    files_before = set(delays.read().inputFiles())
    compact(delays, arrange_by=["id"])

    files_after = set(delays.read().inputFiles())
    (compacted_file,) = files_after - files_before
    assert len(files_before - files_after) == 2
    assert [row.id for row in spark.read.parquet(compacted_file).collect()] == [
        0,
        1,
        1,
        2,
    ]
    assert_rows(delays.read(), collect_sorted_rows(delays.read(2)))


def test_compaction_clusters_files_already_at_target_size(spark, table):
    table.create(
        spark.range(1000, numPartitions=1).selectExpr("id", "id * 7 % 10 AS origin")
    )
    for column in ("origin", "id"):
        compact(table, arrange_by=[column], file_bytes=100)
        values = [row[column] for row in table.read().collect()]
        assert values == sorted(values)


def test_compaction_bounds_segment_count_across_repeated_appends(spark, table):
    table.declare("id bigint")
    for _ in range(COMPACTION_FAN_IN):
        compact_small_segments(table.append(spark.range(4, numPartitions=4)))
        assert len(table.snapshot().segments) < COMPACTION_FAN_IN
    assert table.read().count() == 4 * COMPACTION_FAN_IN


def test_compaction_splits_large_partition_into_balanced_ranges_despite_skew(
    spark, table
):
    origin = F.expr("if(id % 4 > 0, 50, id % 100)").alias("origin")
    table.create(spark.range(12_000, numPartitions=12).select("id", origin))
    total_bytes = table.files().agg(F.sum("bytes")).first()[0]
    compact(table, arrange_by=["origin"], file_bytes=total_bytes // 4 + 1)

    by_file = (
        table.read().select("origin", F.input_file_name().alias("file")).groupBy("file")
    )
    stats_df = by_file.agg(F.min("origin"), F.max("origin"), F.count("*")).drop("file")
    file_stats = sorted(stats_df.collect())
    assert len(file_stats) == 4
    assert all(previous[1] <= current[0] for previous, current in pairwise(file_stats))
    assert max(row_count for _, _, row_count in file_stats) < 4_500
    assert table.count() == 12_000


def test_compaction_writes_one_file_per_task_with_bounded_row_count(spark, table):
    table.declare("id bigint, month int", ["month"])
    month_expr = "int(if(id < 3000, 12, nullif(id % 4, 0))) AS month"
    table.append(
        spark.range(6000, numPartitions=8).selectExpr("id", month_expr), rebalance=False
    )
    with settings(spark, {"spark.flightmart.fileRows": 1000}):
        segments = compact(table, arrange_by=["id"]).segments

    assert max(segment.row_count for segment in segments) < 1300
    task_ids = {Path(path).name.split("-")[1] for path in table.read().inputFiles()}
    assert len(task_ids) == len(segments) == 7
    assert sorted(table.read().collect()) == sorted(table.read(1).collect())


def test_expiration_reports_but_does_not_delete_folders_from_other_runs(
    spark, delays, tmp_path
):
    delete_where(delays, "id = 1")
    copied = VersionedTable(
        spark, str(shutil.copytree(delays.location, tmp_path / "inherited"))
    )
    result = expire_versions(copied, keep=1)
    assert result.removed == []
    assert [Path(folder).is_dir() for folder in result.left_to_remove] == [True]
    assert leftover_folders(copied) == [str(Path(result.left_to_remove[0]).parent)]
    assert_rows(delays.read(0), DELAY_ROWS)


def test_leftover_folders_finds_uncommitted_writes_and_ignores_unrelated_folders(
    delays,
):
    Path(delays.data_path, "write_id=foreign").mkdir()
    folders_before = set(Path(delays.data_path).iterdir())
    with suppress(Stop), stop_at(delays, "commit"):
        delete_where(delays, "id = 1")
    uncommitted_folders = set(Path(delays.data_path).iterdir()) - folders_before
    delete_where(delays, "id = 1")
    assert set(map(Path, leftover_folders(delays))) == uncommitted_folders != set()


def test_expiration_retains_files_referenced_by_restored_version(delays):
    delete_where(delays, "true")
    expire_versions(delays.restore(0), keep=1)
    assert_rows(delays.read(), DELAY_ROWS)
    with pytest.raises(ValueError):
        expire_versions(delays, keep=0)


def test_diff_versions_returns_one_net_change_per_key(spark, delays):
    source_df = make_delays_df(
        spark, [(1, 1, None), (2, 1, None), (7, 5, 1), (8, 5, 1)]
    )
    merge(delays, source_df, on=["id"], update=["delay"])
    delete_where(delays, "id IN (3, 8)")
    delays.append(make_delays_df(spark, [(4, None, 30)]))

    changes_df = diff_versions(delays, 0, 3, ["id"])
    assert_rows(
        changes_df.selectExpr(
            "id", "change_type", "old.delay AS old", "new.delay AS new"
        ),
        [(1, "update", 10, None), (3, "delete", -5, None), (7, "insert", None, 1)],
    )


def test_diff_rows_compares_columns_excluded_from_output(spark):
    old_df = make_delays_df(spark, [(1, None, 5), (2, 1, 5), (3, None, None)])
    new_df = make_delays_df(spark, [(1, 5, None), (2, 1, 6), (3, None, None)])
    changes_df = diff_rows(old_df, new_df, ["id"], shown=[])
    assert_rows(changes_df.select("id", "change_type"), [(1, "update"), (2, "update")])


def test_diff_rows_handles_null_keys_duplicate_keys_and_empty_inputs(spark):
    common = [(None, 1, 1), (1, 1, 1), (2, None, None), (3, 1, 1)]
    old_df = make_delays_df(
        spark, [*common, (None, 1, 2), (1, 1, 2), (1, 1, 3), (2, None, None)]
    )
    new_df = make_delays_df(spark, [*common, (None, None, None), (3, 1, 0), (3, 1, 0)])
    empty_df = make_delays_df(spark, [])

    def diff_delays(before_df, after_df):
        changes_df = diff_rows(before_df, after_df, ["id"])
        return changes_df.selectExpr(
            "id", "change_type", "old.delay AS old", "new.delay AS new"
        )

    assert_rows(
        diff_delays(old_df, new_df),
        [(None, "update", 2, None), (1, "delete", 3, None), (3, "insert", None, 0)],
    )
    assert_rows(
        diff_delays(empty_df, new_df),
        [(key, "insert", None, n) for key, _, n in common],
    )
    assert_rows(diff_delays(empty_df, empty_df), [])
