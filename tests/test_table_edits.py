"""Test delete, replace and merge operations on versioned tables."""

import pytest

from flightmart.sources.literals import create_literal_df
from flightmart.tables import edits
from flightmart.tables.files import SEGMENT_ROWS
from tests.builders import DELAY_ROWS, make_delays_df, settings
from tests.comparison import assert_rows


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, spark):
    broadcast_threshold = "10m" if request.param == "broadcast" else -1
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}):
        yield


def list_month_files(table, month):
    return {path for path in table.read().inputFiles() if f"/month={month}/" in path}


def test_delete_keeps_rows_where_predicate_is_null(delays):
    unaffected_files = list_month_files(delays, 2)
    assert edits.delete_where(delays, "delay = 10").metrics["rows_deleted"] == 2
    assert edits.delete_where(delays, "delay = 10").metrics["rows_deleted"] == 0

    assert delays.snapshot().version == 2
    assert list_month_files(delays, 2) == unaffected_files
    assert_rows(delays.read(), DELAY_ROWS[2:])
    assert_rows(delays.read(0), DELAY_ROWS)


def test_single_row_change_rewrites_one_segment_of_its_partition(spark, table):
    with settings(spark, {SEGMENT_ROWS.setting: 10}):
        table.create(make_delays_df(spark, [(n, 1, 0) for n in range(100)]), ["month"])
    initial_files = list_month_files(table, 1)
    edits.delete_where(table, "id = 5")
    edits.merge(table, make_delays_df(spark, [(95, 1, 7)]), on=["id"], update=["delay"])

    assert (len(initial_files), len(initial_files & list_month_files(table, 1))) == (
        10,
        8,
    )
    assert_rows(table.read(), [(n, 1, 7 * (n == 95)) for n in range(100) if n != 5])


def test_deleting_all_rows_preserves_schema(spark, delays):
    edits.delete_where(delays, "true")
    assert delays.read().schema == delays.read(0).schema
    assert delays.count() == delays.read().count() == 0
    assert_rows(
        delays.append(make_delays_df(spark, DELAY_ROWS[:1])).read(), DELAY_ROWS[:1]
    )


def test_replace_where_inserts_only_rows_matching_predicate(spark, delays):
    unaffected_files = list_month_files(delays, 2)
    commit = edits.replace_where(
        delays, "month = 1", make_delays_df(spark, [(8, 1, 0), (9, 2, 0)])
    )

    assert commit.metrics == {"rows_deleted": 3, "rows_updated": 0, "rows_inserted": 1}
    assert list_month_files(delays, 2) == unaffected_files
    assert_rows(delays.read(), [(8, 1, 0), *DELAY_ROWS[3:]])


@pytest.mark.usefixtures("either_join")
def test_delete_keys_removes_all_matching_rows_and_ignores_null_keys(spark, delays):
    edits.delete_keys(
        delays, create_literal_df(spark, zip([1, 1, 4, 99, None]), "id bigint")
    )
    assert_rows(delays.read(), [(2, 1, None), (3, 2, -5), (None, 2, 7)])


@pytest.mark.usefixtures("either_join")
def test_merge_updates_specified_columns_and_inserts_unmatched_rows(spark, delays):
    source_df = make_delays_df(
        spark, [(1, 12, None), (4, 12, 1), (7, 3, 2), (7, 3, 3), (None, 3, 4)]
    )
    commit = edits.merge(delays, source_df, on=["id"], update=["delay"])

    assert commit.version == 1
    assert commit.metrics == {"rows_deleted": 0, "rows_updated": 3, "rows_inserted": 3}
    updated_rows = [(1, 1, None), (1, 1, None), (4, None, 1)]
    unchanged_rows = [(2, 1, None), (3, 2, -5), (None, 2, 7)]
    assert_rows(
        delays.read(),
        [*updated_rows, *unchanged_rows, (7, 3, 2), (7, 3, 3), (None, 3, 4)],
    )
    assert_rows(delays.read(0), DELAY_ROWS)


def test_merge_can_move_row_to_another_partition(spark, delays):
    edits.merge(delays, make_delays_df(spark, [(4, 2, 0)]), on=["id"], update=["month"])
    assert_rows(
        delays.read().where("month = 2"), [(3, 2, -5), (None, 2, 7), (4, 2, 30)]
    )
    assert delays.count() == len(DELAY_ROWS)


def test_ambiguous_merge_reports_duplicate_keys_without_committing(spark, delays):
    source_df = make_delays_df(
        spark, [(1, 1, 0)] * 3 + [(2, 1, 0)] + [(None, 1, 0), (9, 1, 0)] * 2
    )
    with pytest.raises(edits.AmbiguousMergeError) as exc_info:
        edits.merge(delays, source_df, on=["id"], update=["delay"])
    assert_rows(exc_info.value.offenders, [(1, 3, 2)])
    assert delays.snapshot().version == 0
