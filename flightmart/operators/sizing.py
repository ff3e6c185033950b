"""Size checks that choose between a cheap plan for small inputs and one that scales to any size."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SizeThreshold:
    """A threshold that affects a job's plan but not its result. Session config can override it."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum number of rows to broadcast, assuming a few narrow columns.
BROADCAST_ROWS = SizeThreshold("spark.flightmart.broadcastRows", 1_000_000)

# A key with fewer rows is never worth splitting, regardless of its share of the data.
HOT_KEY_ROWS = SizeThreshold("spark.flightmart.hotKeyRows", 20_000)

# Approximate maximum number of narrow rows for one task to sort or aggregate.
TASK_ROWS = SizeThreshold("spark.flightmart.taskRows", 500_000)

# Inputs up to this size are not worth parallelizing.
SINGLE_TASK_BYTES = SizeThreshold("spark.flightmart.oneTaskBytes", 1 << 20)

# Maximum number of partial sketches merged by the final task of a global aggregation.
PARTIAL_AGG_BUCKETS = 256

_BUCKETS_PER_TASK = 64
_TASKS_PER_CORE = 2

# A row counts as narrow up to this size.
_NARROW_ROW_BYTES = 128


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    return math.ceil(row_count / TASK_ROWS.of(spark))


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition about `row_count` rows by `keys`, targeting at most `TASK_ROWS` per partition.

    Spark is capped at the session's shuffle partitions and coalesces them by compressed size, far
    below the in-memory size of narrow rows. It is only left to choose for small inputs.
    """
    spark = df.sparkSession
    num_tasks = estimate_task_count(spark, row_count)
    if num_tasks <= min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        return df.repartition(*keys)
    return df.repartition(num_tasks, *keys)


def repartition_by_row_width(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Like `repartition_by_row_count`, but scale the partition count by the estimated row width.

    The count is always explicit, so Spark doesn't coalesce partitions even for small inputs.
    """
    spark = df.sparkSession
    width_factor = max(1, df._jdf.schema().defaultSize() / _NARROW_ROW_BYTES)
    min_partitions = min(
        get_shuffle_partitions(spark),
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    return df.repartition(
        max(
            min_partitions,
            estimate_task_count(spark, math.ceil(row_count * width_factor)),
        ),
        *keys,
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on the input files. Doesn't trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_single_task(df: DataFrame) -> bool:
    return estimate_size_bytes(df) <= SINGLE_TASK_BYTES.of(df.sparkSession)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the session's auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def partial_agg_bucket() -> Column:
    """Return a first-stage bucket for a two-stage aggregation, shared by a subset of the tasks.

    A global aggregation sends every task's partial result to a single final task, which doesn't
    scale when the results are sketches and there are millions of tasks.
    """
    return F.spark_partition_id() % PARTIAL_AGG_BUCKETS


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if `row_count` is within `BROADCAST_ROWS`; otherwise return `df` as is."""
    return F.broadcast(df) if row_count <= BROADCAST_ROWS.of(df.sparkSession) else df


def hint_hash_join_if_safe(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hint a shuffle hash join for a narrow DataFrame that is too large to broadcast.

    This avoids sorting the other side. The hash table can't spill, so the hint is skipped if there
    is a hot key or more than `TASK_ROWS` rows per partition.
    """
    if fits_broadcast(df):
        return df
    spark = df.sparkSession
    row_count, is_hot = count_rows_and_detect_hot_keys(df, keys)
    fits_in_memory = is_hot is None and estimate_task_count(
        spark, row_count
    ) <= get_shuffle_partitions(spark)
    return df.hint("shuffle_hash") if fits_in_memory else df


def count_rows_and_detect_hot_keys(
    df: DataFrame, keys: Sequence[str], num_tasks: int | None = None
) -> tuple[int, Column | None]:
    """Return the row count and a predicate for hot keys: those with more rows than an average task.

    The predicate is None if there are no hot keys. Rows are counted per hash bucket, which
    aggregates fully map-side. Fewer than `num_tasks` buckets can exceed one task's share, so
    collecting that many misses none. The few cold keys that share a bucket with a hot key also
    match. If the data needs more than `num_tasks` tasks, hot buckets trigger a finer recount.
    """
    spark = df.sparkSession
    num_tasks = num_tasks or get_shuffle_partitions(spark)
    bucket = F.pmod(F.xxhash64(*keys), num_tasks * _BUCKETS_PER_TASK)
    counts = df.select(bucket.alias("bucket")).rollup("bucket").count()
    top_buckets = dict(counts.orderBy(F.desc("count")).take(num_tasks + 1))
    row_count = top_buckets.pop(None, 0)
    required_tasks = max(num_tasks, estimate_task_count(spark, row_count))
    threshold = max(HOT_KEY_ROWS.of(spark), row_count / required_tasks)
    hot_buckets = [
        bucket_id for bucket_id, count in top_buckets.items() if count > threshold
    ]
    if hot_buckets and required_tasks > num_tasks:
        return count_rows_and_detect_hot_keys(df, keys, required_tasks)
    return row_count, bucket.isin(hot_buckets) if hot_buckets else None
