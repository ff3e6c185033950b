"""Shared utilities for defining and running streaming jobs that write micro-batches to tables.

Spark replays interrupted batches. Tables record the batches that they have applied, which makes
replays idempotent and gives exactly-once semantics.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightmart.operators.joins import semi_join_keys
from flightmart.session import session_defaults
from flightmart.storage import Folder, unique_name
from flightmart.tables.commits import Batch
from flightmart.tables.upkeep import compact_small_segments
from flightmart.tables.versioned import VersionedTable

BatchHandler = Callable[[DataFrame, Batch], object]

# A file source ignores files much older than the newest it has seen. This disables that cutoff.
UNLIMITED_FILE_AGE = "36500d"

_POLL_SECONDS = 0.02

# On a mounted file system, Spark's default checkpoint manager spawns dozens of shell commands per
# file. A plain rename is atomic there, and Hadoop maintains its own checksums.
MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@dataclass(frozen=True)
class StreamingJob:
    """A streaming DataFrame, its micro-batch handler, and the tables that the handler writes to."""

    stream: DataFrame
    handle: BatchHandler
    tables: Sequence[VersionedTable] = ()

    def start(self, checkpoint: str, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query with a trigger `interval` (e.g. '1 minute'), else availableNow.

        For a mounted checkpoint, `MOUNTED_CHECKPOINT_SETTINGS` apply unless set in the session.
        """
        spark = self.stream.sparkSession
        checkpoint_conf = (
            MOUNTED_CHECKPOINT_SETTINGS if Folder(spark, checkpoint).is_mounted else {}
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.stream.writeStream.foreachBatch(self._run_batch).trigger(
            **trigger
        )
        with session_defaults(spark, checkpoint_conf):
            return writer.start(checkpointLocation=checkpoint)

    def catch_up(self, checkpoint: str) -> None:
        """Process all data that has arrived since the last run with this checkpoint, then stop."""
        self.start(checkpoint).awaitTermination()

    def run_one_batch(self, checkpoint: str) -> None:
        """Process the next micro-batch and stop, even if more data is available."""
        batch_written, stop_requested = Event(), Event()

        def process_and_block(batch_df: DataFrame, batch: Batch) -> None:
            self.handle(batch_df, batch)
            batch_written.set()
            stop_requested.wait()
            while query.isActive:
                time.sleep(_POLL_SECONDS)

        query = replace(self, handle=process_and_block, tables=()).start(checkpoint)
        try:
            while not batch_written.wait(_POLL_SECONDS) and query.isActive:
                continue
            if error := query.exception():
                raise error
        finally:
            stop_requested.set()
            query.stop()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self.stream.sparkSession
        # The query ID and batch IDs are stable for the lifetime of the checkpoint.
        batch = Batch(
            spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id
        )
        # The batch belongs to the stream's own session, where AQE may be disabled. A global temp
        # view exposes it to the caller's session, so joins and writes can split skewed partitions.
        view_name = unique_name("batch_")
        batch_df.createGlobalTempView(view_name)
        try:
            self.handle(spark.table(f"global_temp.{view_name}"), batch)
        finally:
            spark.catalog.dropGlobalTempView(view_name)
        for table in self.tables:
            compact_small_segments(table)


def appending_job(
    stream: DataFrame, table: VersionedTable, partition_by: Sequence[str] = ()
) -> StreamingJob:
    """Build a job that appends each micro-batch to `table`, creating the table if needed."""
    table.declare(stream.schema, partition_by)
    return StreamingJob(
        stream, lambda df, batch: table.append(df, batch=batch), [table]
    )


def read_matching_partitions(table: VersionedTable, df: DataFrame) -> DataFrame:
    """Read only the partitions of `table` whose partition values appear in `df`."""
    snapshot = table.snapshot()
    partition_columns = [F.col(name).cast("string") for name in snapshot.partition_by]
    partitions = (
        set(map(tuple, df.select(*partition_columns).distinct().collect()))
        if partition_columns
        else {()}
    )
    return table.scan(
        snapshot, [s for s in snapshot.segments if s.partition_values in partitions]
    )


def deduplicate_against_table(
    batch_df: DataFrame, table: VersionedTable, key: str
) -> DataFrame:
    """Deduplicate a batch by `key` and drop keys already in `table`, regardless of their age.

    Duplicates are assumed to match in all columns. Each task deduplicates locally before the
    shuffle, and a stored duplicate can only be in one of the batch's partitions, so there is no
    unbounded streaming state.
    """
    existing_keys = semi_join_keys(
        read_matching_partitions(table, batch_df).select(key), batch_df.select(key)
    )
    return batch_df.dropDuplicates([key]).join(existing_keys, key, "left_anti")
