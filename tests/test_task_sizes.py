"""Tests that rows per task stay bounded even when the session has few shuffle partitions."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flightmart.operators import asof
from flightmart.operators.changes import diff_rows, apply_updates
from flightmart.reports import rotations
from tests.builders import (
    DELAY_ROWS,
    make_delays_df,
    flight,
    get_physical_plan,
    settings,
    count_shuffled_rows,
)
from tests.comparison import assert_rows

ROW_COUNT = 12_000
ROWS_PER_TASK = 1_000


@pytest.fixture(autouse=True)
def small_tasks(spark):
    size_conf = {
        "spark.flightmart.taskRows": ROWS_PER_TASK,
        "spark.flightmart.hotKeyRows": 100,
    }
    with settings(spark, {"spark.sql.shuffle.partitions": 2, **size_conf}):
        yield


def collect_and_check_task_sizes(df, most=2 * ROWS_PER_TASK):
    rows = df.withColumn("task", F.spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows).values()) < most
    return sorted(row[:-1] for row in rows)


def test_asof_join_scales_task_count_with_row_count(spark):
    df = spark.range(ROW_COUNT).selectExpr("id % 10 AS key", "id AS time")
    joined_df = asof.with_record_in_force(
        df, df.where("time % 100 < 10"), ["key"], "time", "last"
    )
    actual = collect_and_check_task_sizes(
        joined_df.selectExpr("time", "last.time AS since")
    )
    assert actual == [(n, n // 100 * 100 + n % 10) for n in range(ROW_COUNT)]


def test_asof_join_sizes_every_shuffle_by_record_count(spark):
    right_df = spark.range(ROW_COUNT).selectExpr("id % 10 AS key", "id AS time")
    left_df = right_df.where("time % 7 = 0")
    joined_df = asof.with_following_record(left_df, right_df, ["key"], "time", "next")
    shuffles = [
        line for line in get_physical_plan(joined_df).splitlines() if "Exchange" in line
    ]
    assert shuffles and all("REPARTITION_BY_NUM" in line for line in shuffles)
    actual = collect_and_check_task_sizes(
        joined_df.selectExpr("time", "next.time AS then"), most=300
    )
    assert actual == [
        (n, n + 10 if n + 10 < ROW_COUNT else None) for n in range(0, ROW_COUNT, 7)
    ]


def test_asof_join_preaggregates_tied_timestamps_before_shuffle(spark):
    right_df = spark.range(ROW_COUNT).selectExpr(
        "id % 2 AS key", "if(id < 9, id, 9) AS time", "id"
    )
    left_df = spark.range(6, 10).selectExpr("id % 2 AS key", "id AS time")
    joined_df = asof.with_following_record(left_df, right_df, ["key"], "time", "next")
    partial_agg_pattern = r"Exchange hashpartitioning\(key\S+ time.*\n.*partial_min"
    assert re.search(partial_agg_pattern, get_physical_plan(joined_df))
    actual = collect_and_check_task_sizes(joined_df.select("time", "next.id"))
    assert actual == [(6, 8), (7, 9), (8, 10), (9, None)]


def late_flights(spark, tail_number_expr):
    """Build synthetic flights that all have a late-aircraft delay and are flown in ID order."""
    record = flight(
        0, destination_airport="AAA", arrival_delay=20, late_aircraft_delay=20
    )
    columns = {name: F.lit(value) for name, value in record.items()}
    columns |= {
        "flight_id": F.col("id"),
        "tail_number": F.expr(f"string({tail_number_expr})"),
    }
    return spark.range(ROW_COUNT).withColumns(columns)


@pytest.mark.parametrize("busiest", [10, 4_000], ids=["even", "one busy aircraft"])
def test_turnarounds_scale_task_count_with_flight_count(spark, busiest):
    turnarounds_df = rotations.compute_turnarounds(
        late_flights(spark, f"if(id < {busiest}, 0, id div 10)")
    )
    actual = collect_and_check_task_sizes(
        turnarounds_df.select("flight_id", "previous_flight_id")
    )
    first_flight_ids = {0, *range(busiest, ROW_COUNT, 10)}
    assert actual == [
        (n, None if n in first_flight_ids else n - 1) for n in range(ROW_COUNT)
    ]


def test_delay_chains_scale_task_count_with_flight_count(spark):
    chains_df = rotations.find_delay_chains(late_flights(spark, "id div 10"))
    actual = collect_and_check_task_sizes(chains_df, most=2 * ROWS_PER_TASK / 10)
    assert actual == [(n, str(n // 10), n + 9, 9, 180) for n in range(0, ROW_COUNT, 10)]


def test_diff_rows_buffers_wide_rows_only_in_small_tasks(spark):
    old_df = spark.range(ROW_COUNT).withColumns(
        {f"delay_{n}": F.col("id") + n for n in range(30)}
    )
    changes_df = diff_rows(old_df, old_df.withColumn("delay_0", -F.col("id")), ["id"])
    _, pre_shuffle_plan = get_physical_plan(changes_df).split("Exchange", 1)
    assert not re.search("Aggregate|Sort", pre_shuffle_plan)
    actual = collect_and_check_task_sizes(
        changes_df.select("id", "new.delay_0"), most=ROWS_PER_TASK
    )
    assert actual == [(n, -n) for n in range(1, ROW_COUNT)]


def test_diff_rows_preaggregates_hot_key_before_shuffle(spark):
    old_df = spark.range(ROW_COUNT).selectExpr(
        "if(id < 50, id, null) AS id", "0 AS delay"
    )
    new_df = old_df.withColumn("delay", F.expr("if(id > 0, 0, 7)"))
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        changes_df = diff_rows(old_df, new_df, ["id"]).select(
            "id", "change_type", "new.delay"
        )
        assert Counter(changes_df.collect()) == Counter(
            [(0, "update", 7), (None, "update", 7)]
        )
    assert count_shuffled_rows(changes_df) < 200


def test_update_too_large_to_broadcast_does_not_sort_target_rows(spark):
    source_df = make_delays_df(
        spark, [(1, 1, None), (3, 2, 8), (None, 2, 0), (9, 1, 1), (9, 1, 2)]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        updated_df = apply_updates(
            make_delays_df(spark, DELAY_ROWS), source_df, ["id"], ["delay"]
        )
        assert "Sort" not in get_physical_plan(updated_df)
        assert_rows(
            updated_df,
            [(1, 1, None), (1, 1, None), DELAY_ROWS[2], (3, 2, 8), *DELAY_ROWS[4:]],
        )
        empty_df = make_delays_df(spark, [])
        assert_rows(
            apply_updates(
                make_delays_df(spark, DELAY_ROWS), empty_df, ["id"], ["delay"]
            ),
            DELAY_ROWS,
        )


@pytest.mark.parametrize(
    ("count", "key"), [(ROW_COUNT, "id"), (900, "id % 1")], ids=["many", "hot"]
)
def test_large_or_skewed_update_avoids_shuffled_hash_join(spark, count, key):
    source_df = spark.range(count).selectExpr(f"{key} AS id", "0 AS delay")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        updated_df = apply_updates(
            make_delays_df(spark, DELAY_ROWS), source_df, ["id"], ["delay"]
        )
        assert "ShuffledHashJoin" not in get_physical_plan(updated_df)
