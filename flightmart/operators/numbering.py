"""Consecutive, ordered row numbers without sorting a large table in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.operators.sizing import fits_single_task
from flightmart.sources.literals import create_literal_df
from flightmart.workspace import checkpoint_eagerly


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], name: str, start: int = 1
) -> DataFrame:
    """Prepend a bigint column `name` that numbers rows from `start` by `order_by`, nulls first.

    Small inputs are sorted in a single partition. Larger ones are range-partitioned, and each
    partition's numbers are offset by the row count of the preceding partitions.
    """
    row_id = F.monotonically_increasing_id()
    if fits_single_task(df):
        ordered = df.coalesce(1).sortWithinPartitions(*order_by)
        return ordered.select((row_id + start).alias(name), "*")

    # Range boundaries are sampled, so checkpoint to keep the partitions stable before counting.
    partitioned = checkpoint_eagerly(
        df.orderBy(*order_by).withColumns(
            {"_range": F.spark_partition_id(), "_serial": row_id}
        )
    )
    partition_stats = (
        partitioned.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets, next_number = [], start
    for partition_id, first_row_id, row_count in sorted(partition_stats):
        offsets.append((partition_id, next_number - first_row_id))
        next_number += row_count
    offsets_df = create_literal_df(
        df.sparkSession, offsets, "_range int, _shift bigint"
    )
    return partitioned.join(F.broadcast(offsets_df), "_range").select(
        (F.col("_serial") + F.col("_shift")).alias(name), *df.columns
    )
