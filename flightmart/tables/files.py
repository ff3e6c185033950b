"""Settings and helpers for writing table data files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from flightmart.operators.sizing import SizeThreshold
from flightmart.session import set_defaults

# Each task keeps one file open per month to avoid sorting, and possibly spilling, all its rows.
# Beyond this many partitions, Spark falls back to sorting the remaining rows.
WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

# Maximum rows per segment, which bounds the write amplification of a single-row edit.
SEGMENT_ROWS = SizeThreshold("spark.flightmart.segmentRows", 20_000_000)


def rebalance_by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Cluster rows by partition for evenly sized files, splitting large partitions across tasks."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def create_partitioned_writer(
    df: DataFrame, partition_by: Sequence[str]
) -> DataFrameWriter:
    """Return a partitioned Parquet writer for `df`.

    `WRITE_SETTINGS` remain set on the session: Spark reads them more than once during a write, so
    resetting them could fail a concurrent write in another thread.
    """
    set_defaults(df.sparkSession, WRITE_SETTINGS)
    return df.write.format("parquet").partitionBy(*partition_by)
