"""Backfill by replaying raw tables through a streaming job in micro-batches."""

from collections.abc import Callable, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from flightmart.concurrency import run_concurrently
from flightmart.sources.deliveries import split_by_receipt, split_into_deliveries
from flightmart.sources.raw import raw_path, read_raw
from flightmart.streaming.jobs import UNLIMITED_FILE_AGE, StreamingJob
from flightmart.workspace import new_work_folder

MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 4_000


class ReplaySource:
    """A streaming source that replays selected columns of a raw table in micro-batches.

    A table with enough files is read in place. A file can't be split across batches, so a table of
    one or two files is split into a staging directory instead, by `received_at` if available.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        name: str,
        columns: Sequence[str] = ("*",),
    ):
        self._table = read_raw(spark, data_dir, name)
        self.rows = self._table.select(*columns)
        self._in_place = len(self.rows.inputFiles()) >= MIN_BATCHES
        self._folder = (
            raw_path(data_dir, name)
            if self._in_place
            else new_work_folder(spark, "inbox")
        )

    def deliver(self, split_index: int) -> None:
        """Stage one of the `MIN_BATCHES` splits. No-op if the table is read in place."""
        if not self._in_place:
            split_df = self._shares[split_index].select(*self.rows.columns)
            split_df.write.parquet(f"{self._folder}/{split_index}")

    @cached_property
    def _shares(self) -> list[DataFrame]:
        split_fn = (
            split_by_receipt
            if "received_at" in self._table.columns
            else split_into_deliveries
        )
        return split_fn(self._table, MIN_BATCHES)

    def stream(self) -> DataFrame:
        """Return the stream. Call after the first delivery, which determines the batch size."""
        spark = self.rows.sparkSession
        schema = self.rows.schema
        path, num_batches = (
            (self._folder, MIN_BATCHES) if self._in_place else (f"{self._folder}/*", 1)
        )
        files_per_batch = (
            len(spark.read.schema(schema).parquet(path).inputFiles()) // num_batches
        )
        reader = spark.readStream.options(
            maxFilesPerTrigger=min(files_per_batch, MAX_FILES_PER_BATCH),
            maxFileAge=UNLIMITED_FILE_AGE,
        )
        return reader.schema(schema).parquet(path).select(*schema.names)


def replay(job_factory: Callable[..., StreamingJob], *sources: ReplaySource) -> None:
    """Build a job from the source streams and run it until all rows are processed.

    The job stops after its first batch and resumes from its checkpoint, so recovery problems
    surface early in a backfill.
    """
    spark = sources[0].rows.sparkSession
    checkpoint = new_work_folder(spark, "checkpoint")

    def deliver_splits(indices: range) -> None:
        run_concurrently(
            spark,
            *[
                partial(source.deliver, index)
                for source in sources
                for index in indices
            ],
        )

    deliver_splits(range(1))
    job = job_factory(*[source.stream() for source in sources])
    job.run_one_batch(checkpoint)
    deliver_splits(range(1, MIN_BATCHES))
    job.catch_up(checkpoint)
