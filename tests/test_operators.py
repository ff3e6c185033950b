"""Test order-based operators against brute-force results, on the default and skew-handling paths."""

from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from flightmart.operators.asof import with_following_record, with_record_in_force
from flightmart.operators.dedup import first_per_key, last_per_key
from flightmart.operators.numbering import add_row_numbers
from flightmart.operators.profile import profile_cardinality, profile_nulls
from flightmart.operators.range_count import with_range_counts
from flightmart.operators.sizing import HOT_KEY_ROWS, SINGLE_TASK_BYTES
from flightmart.operators.timeline import Timeline
from flightmart.sources.literals import create_literal_df
from tests.builders import settings
from tests.comparison import assert_rows

# Two hot keys (one of them null) and a few low-frequency keys.
SKEWED_KEYS = ["hot"] * 12 + [None] * 6 + ["a", "b", "c"]


@pytest.fixture(params=["whole keys", "sliced keys"])
def either_path(request, spark):
    with settings(
        spark, {HOT_KEY_ROWS.setting: 10} if request.param == "sliced keys" else {}
    ):
        yield


@pytest.mark.usefixtures("either_path")
def test_timeline_adds_position_previous_and_next(spark):
    rng = Random(1)
    rows = [
        (rng.choice(SKEWED_KEYS), time, rng.choice([time] + [None] * 40))
        for time in range(500)
    ]
    df_with_duplicates = create_literal_df(
        spark, rows + rows[:50], "key string, time int, value int"
    )
    result_df = (
        Timeline.of(df_with_duplicates, ["key"], ["time"])
        .with_position("position")
        .with_previous("previous", "time")
        .with_next("next", "time")
        .rows()
    )

    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: str(row[0])), key=lambda row: row[0]
    ):
        times = [time for _, time, _ in group]
        expected += zip(times, range(1, 501), [None, *times], [*times[1:], None])
    assert_rows(
        result_df.selectExpr("time", "position", "previous.time a", "next.time b"),
        expected,
    )


@pytest.mark.parametrize("count", [30, 5000], ids=["one slice", "many slices"])
@pytest.mark.parametrize("join", [with_record_in_force, with_following_record])
def test_as_of_joins(spark, join, count):
    rng = Random(2)
    times = [None, *range(-20, 20)]
    left_rows = [(rng.choice(SKEWED_KEYS), rng.choice(times), n) for n in range(count)]
    right_rows = [
        (rng.choice(SKEWED_KEYS), rng.choice(times[::5]), n) for n in range(40)
    ]

    def find_expected_match(key, time):
        if key is None or time is None:
            return None
        candidates = sorted(
            (ts, n)
            for right_key, ts, n in right_rows
            if right_key == key and ts is not None
        )
        if join is with_record_in_force:
            return next((n for ts, n in reversed(candidates) if ts <= time), None)
        return next((n for ts, n in candidates if ts > time), None)

    result_df = join(
        create_literal_df(
            spark, left_rows + left_rows[:30], "key string, time int, id int"
        ),
        create_literal_df(
            spark, right_rows + right_rows[:5], "key string, time int, id int"
        ),
        ["key"],
        "time",
        "found",
    )
    expected = [(n, find_expected_match(key, time)) for key, time, n in left_rows]
    assert_rows(result_df.selectExpr("id", "found.id AS found"), expected)


@pytest.mark.parametrize("reach", [1, 7, 32])
def test_range_counts(spark, reach):
    rng = Random(reach)
    events = [(rng.choice(SKEWED_KEYS), rng.randint(-70, 70)) for _ in range(1500)]
    lengths = [None, -3, 0, 1, reach - 1, reach, reach + 5]
    rows = [
        (rng.choice(SKEWED_KEYS), tick, rng.choice(lengths)) for tick in range(-120, 90)
    ]

    def count_events_in_range(key, start, length):
        end = start + min(length or 0, reach)
        return sum(
            key is not None and event_key == key and start <= tick < end
            for event_key, tick in events
        )

    result_df = with_range_counts(
        create_literal_df(spark, rows, "key string, tick bigint, length int"),
        create_literal_df(spark, events, "key string, tick bigint"),
        ["key"],
        "tick",
        {"found": F.col("length")},
        reach,
    )
    assert_rows(result_df, [(*row, count_events_in_range(*row)) for row in rows])


@pytest.mark.parametrize(
    "one_task_bytes", [0, 1 << 30], ids=["in ranges", "in one task"]
)
def test_row_numbers_are_consecutive_in_code_point_order_with_nulls_first(
    spark, one_task_bytes
):
    codes = [None, None, "", " A", *["A"] * 300, "B", "a", "Ä", "Ａ", "\U0001f6eb"]
    df = create_literal_df(
        spark, zip(Random(3).sample(codes, len(codes))), "code string"
    )
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": False}
    with settings(
        spark, {SINGLE_TASK_BYTES.setting: one_task_bytes, **no_coalesce_conf}
    ):
        assert_rows(
            add_row_numbers(df, ["code"], "key", start=10), enumerate(codes, start=10)
        )
        assert_rows(add_row_numbers(df.where("code = 'none'"), ["code"], "key"), [])


def test_first_and_last_per_key_keep_whole_rows(spark):
    rows = [
        ("a", None, "x"),
        ("a", 2, None),
        ("a", 1, "y"),
        (None, 5, "z"),
        (None, 6, "w"),
    ]
    df = create_literal_df(spark, rows, "key string, time int, value string")
    assert_rows(first_per_key(df, ["key"], ["time"]), [rows[0], rows[3]])
    assert_rows(last_per_key(df, ["key"], ["time"]), [rows[1], rows[4]])


def test_profiles_list_all_columns_of_empty_table(spark):
    empty_df = create_literal_df(spark, [], "id bigint, `a.b` string")
    assert_rows(profile_nulls(empty_df), [("id", 0, 0, None), ("a.b", 0, 0, None)])
    assert_rows(profile_cardinality(empty_df), [("id", 0, 0), ("a.b", 0, 0)])
