"""Test scalability guarantees: pruned scans, no Python UDFs, and no task skew from hot keys."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flightmart.operators.asof import MAX_SLICES, TimeSlices, with_record_in_force
from flightmart.operators.joins import join_per_key, split_by_keys
from flightmart.operators.numbering import add_row_numbers
from flightmart.operators.sizing import (
    BROADCAST_ROWS,
    SINGLE_TASK_BYTES,
    broadcast_if_small,
)
from flightmart.operators.timeline import Timeline
from flightmart.plans import profiling
from flightmart.plans.fact import Star
from flightmart.reports import connections, operations, rotations, star
from flightmart.streaming.jobs import deduplicate_against_table
from tests.builders import get_physical_plan, settings

ROW_COUNT = 120_000

# Lower the thresholds so that a small table gets the same query plan as a large one.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    SINGLE_TASK_BYTES.setting: 0,
}


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame in which about 75% of the rows have key 0."""
    key_col = F.expr("if(id % 4 = 0, id % 1000, 0)").alias("key")
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield spark.range(ROW_COUNT, numPartitions=16).select(
            key_col, F.xxhash64("id").alias("time")
        )


def assert_spread_over_tasks(df):
    rows_per_task = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    assert rows_per_task.total() == ROW_COUNT
    assert max(rows_per_task.values()) < ROW_COUNT / 3


def test_timeline_distributes_hot_key(skewed):
    assert_spread_over_tasks(
        Timeline.of(skewed, ["key"], ["time"]).with_position("place").rows()
    )


def test_as_of_join_distributes_hot_key_with_single_timestamp(spark, skewed):
    left_df = skewed.selectExpr("key", "time AS id", "5L AS time")
    right_df = spark.range(10).selectExpr("0L AS key", "id AS time")
    assert_spread_over_tasks(
        with_record_in_force(left_df, right_df, ["key"], "time", "record")
    )


def test_as_of_join_compiles_at_finest_slicing_and_detects_timestamp_skew(
    spark, skewed
):
    left_df = skewed.selectExpr("0L AS key", "if(key = 0, time % 1000000, 7) AS time")
    slices = TimeSlices.of(left_df, ["key"], "time", left_df.columns)
    assert slices.has_flood and len(slices.cuts) > MAX_SLICES / 2
    right_df = spark.range(-1000, 1000).selectExpr("0L AS key", "1000 * id AS time")
    with settings(spark, {"spark.sql.codegen.fallback": False}):
        joined_df = with_record_in_force(
            left_df, right_df, ["key"], "time", "found", slices
        )
        assert joined_df.where("NOT found.time <=> time - pmod(time, 1000)").isEmpty()


def test_deduplication_partially_aggregates_hot_key_in_jvm_before_shuffle(
    skewed, table
):
    plan = get_physical_plan(
        deduplicate_against_table(skewed, table.declare(skewed.schema), "key")
    )
    assert re.search(
        r"Exchange hashpartitioning\(key.*\n.*Aggregate.*partial_first", plan
    )
    assert not re.search("Python|Arrow", plan)


def test_join_with_per_key_aggregates_distributes_hot_key(skewed):
    assert_spread_over_tasks(
        join_per_key(skewed, skewed.groupBy("key").count(), ["key"])
    )


def test_row_numbering_distributes_hot_key(skewed):
    assert_spread_over_tasks(add_row_numbers(skewed, ["key", "time"], "number"))


def test_broadcast_hint_applies_only_within_row_threshold(spark, skewed):
    keys_df = spark.range(10).toDF("key")
    with settings(spark, {BROADCAST_ROWS.setting: 10}):
        assert "Broadcast" in get_physical_plan(
            skewed.join(broadcast_if_small(keys_df, 10), "key")
        )
        assert "Broadcast" not in get_physical_plan(
            skewed.join(broadcast_if_small(keys_df, 11), "key")
        )


def test_split_by_keys_is_exact_despite_filter_false_positives(spark):
    df = spark.range(1000).selectExpr("nullif(id, 0) AS key", "id")
    with settings(spark, {**LARGE_SCALE_SETTINGS, BROADCAST_ROWS.setting: 4}):
        unmatched_df, matched_df = split_by_keys(
            df, df.where("id % 10 = 0").select("key")
        )
        assert sorted(row.id for row in matched_df.collect()) == list(
            range(0, 1000, 10)
        )
        assert sorted(row.id for row in unmatched_df.collect()) == [
            n for n in range(1000) if n % 10
        ]


def test_fact_table_is_built_without_shuffling_flights(spark, sample_dir):
    plan = get_physical_plan(Star.from_raw(spark, sample_dir).fact)
    assert plan.count("BroadcastHashJoin") == 3
    assert "Exchange hashpartitioning" not in plan


def test_month_filter_prunes_partitions_and_other_filters_are_pushed_down(delays):
    plan = get_physical_plan(
        delays.read().where("month = 2 AND delay > 0").select("delay")
    )
    assert re.search(r"PartitionFilters: \[[^]]*month#\d+ = 2", plan)
    assert "GreaterThan(delay,0)" in plan
    assert "ReadSchema: struct<delay:int>" in plan


@pytest.mark.parametrize(
    "job",
    [
        profiling.missing_clock_counts,
        profiling.sql_clock_conversion,
        profiling.sql_weekday_audit,
        star.airline_monthly_punctuality,
        operations.route_delay_percentiles,
        connections.missed_connections,
        connections.rebooking_options,
        rotations.knock_on_delay_chains,
    ],
    ids=lambda job: job.__name__,
)
def test_reports_prune_columns_and_avoid_python_udfs_and_cross_joins(
    spark, sample_dir, job
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        plan = get_physical_plan(job(spark, sample_dir))
    assert "remark" not in plan
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)
