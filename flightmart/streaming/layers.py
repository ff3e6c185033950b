"""Streaming jobs that load the warehouse layers: bronze from CSV files or lines, silver and fact."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightmart.concurrency import run_concurrently
from flightmart.entry_points import entry_point
from flightmart.plans.dimensions import Dimension
from flightmart.plans.fact import (
    CODE_COLUMNS,
    TRACEABLE_FACT_COLUMNS,
    TRACEABLE_MEASURES,
    fact_rows,
    create_and_read_dimensions,
)
from flightmart.plans.silver import is_missing_actual_time, with_display_columns
from flightmart.schemas import (
    MONTH_PARTITION_COLUMNS,
    CLOCK_COLUMNS,
    FLIGHT_CSV_LINES,
    FLIGHT_RECORD,
)
from flightmart.sources.csv_intake import (
    CHUNK_KEY,
    CHUNK_METRICS_SCHEMA,
    REJECTS_SCHEMA,
    CsvIngestion,
    read_text,
    with_chunk_key,
)
from flightmart.sources.csv_lines import (
    get_valid_records,
    land_lines,
    get_rejected_lines,
)
from flightmart.sources.deliveries import split_into_deliveries
from flightmart.sources.raw import read_raw
from flightmart.streaming.jobs import (
    UNLIMITED_FILE_AGE,
    StreamingJob,
    appending_job,
    deduplicate_against_table,
)
from flightmart.streaming.replay import ReplaySource, replay
from flightmart.tables.commits import Batch
from flightmart.tables.versioned import VersionedTable, create_temp_table
from flightmart.workspace import scratch_copy, new_work_folder

# Load a backlog of CSV files in batches of this size to limit the work lost on interruption.
BYTES_PER_BATCH = 256 << 30

# The flight columns that `fact_job` reads.
_FACT_INPUTS = (
    "flight_id",
    *CODE_COLUMNS,
    *TRACEABLE_MEASURES,
    "departure_time",
    "arrival_time",
)


class IncrementalFileLoader:
    """Loads each CSV file that lands under `source` exactly once, identifying files by name.

    Three tables are stored under `location`. Valid records go to `bronze` with their file_name, and
    malformed lines go to `quarantine`. File metrics are written to `ledger` last, so any file it
    lists is fully loaded. Duplicate file names are skipped, even in a different directory.
    """

    def __init__(self, spark: SparkSession, source: str, location: str):
        self.spark = spark
        self.source = source
        self.checkpoint = f"{location}/checkpoint"
        bronze_schema = StructType(
            [FLIGHT_CSV_LINES["file_name"], *FLIGHT_RECORD.fields]
        )
        self.bronze = VersionedTable(spark, f"{location}/bronze").declare(
            bronze_schema, MONTH_PARTITION_COLUMNS
        )
        self.quarantine = VersionedTable(spark, f"{location}/quarantine").declare(
            REJECTS_SCHEMA
        )
        self.ledger = VersionedTable(spark, f"{location}/ledger").declare(
            CHUNK_METRICS_SCHEMA
        )

    def job(self) -> StreamingJob:
        reader = self.spark.readStream.options(
            maxFileAge=UNLIMITED_FILE_AGE, maxBytesPerTrigger=BYTES_PER_BATCH
        )
        tables = [self.bronze, self.quarantine, self.ledger]
        return StreamingJob(read_text(reader, self.source), self._load, tables)

    def load_new_files(self) -> None:
        self.job().catch_up(self.checkpoint)

    def _load(self, batch_df: DataFrame, batch: Batch) -> None:
        if self.ledger.has_applied(batch):
            return
        incoming_chunks = with_chunk_key(batch_df.select("path").distinct())
        new_chunks = incoming_chunks.join(
            self.ledger.read(), list(CHUNK_KEY), "left_anti"
        )
        with scratch_copy(
            new_chunks.groupBy(*CHUNK_KEY).agg(F.min("path").alias("path"))
        ) as chunks_to_load:
            ingestion = CsvIngestion(batch_df, FLIGHT_RECORD, only=chunks_to_load)
            run_concurrently(
                self.spark,
                lambda: self.bronze.append(
                    ingestion.records(keep=["file_name"]), batch=batch
                ),
                lambda: self.quarantine.append(ingestion.rejects(), batch=batch),
            )
            self.ledger.append(ingestion.piece_figures(), batch=batch)


def line_ingestion_job(
    lines: DataFrame, bronze: VersionedTable, quarantine: VersionedTable
) -> StreamingJob:
    """Build a job that appends parsed CSV lines to `bronze` and malformed ones to `quarantine`."""
    bronze.declare(
        get_valid_records(lines, FLIGHT_RECORD).schema, MONTH_PARTITION_COLUMNS
    )
    quarantine.declare(get_rejected_lines(lines, FLIGHT_RECORD).schema)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        run_concurrently(
            bronze.spark,
            lambda: bronze.append(
                get_valid_records(batch_df, FLIGHT_RECORD), batch=batch
            ),
            lambda: quarantine.append(
                get_rejected_lines(batch_df, FLIGHT_RECORD), batch=batch
            ),
        )

    return StreamingJob(lines, process_batch, [bronze, quarantine])


def silver_job(flights: DataFrame, silver: VersionedTable) -> StreamingJob:
    """Build a job that appends deduplicated flights to `silver`.

    Flights missing an actual departure or arrival time are dropped.
    """
    silver.declare(with_display_columns(flights).schema, MONTH_PARTITION_COLUMNS)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if not silver.has_applied(batch):
            new_df = deduplicate_against_table(batch_df, silver, "flight_id")
            silver.append(with_display_columns(new_df), batch=batch)

    return StreamingJob(
        flights.where(~is_missing_actual_time()), process_batch, [silver]
    )


def fact_job(
    flights: DataFrame, members: Mapping[Dimension, DataFrame], fact: VersionedTable
) -> StreamingJob:
    """Build a job that appends bronze flights to `fact`, looking up dimensions in `members`."""
    fact_df = fact_rows(
        flights.where(~is_missing_actual_time()), members, TRACEABLE_FACT_COLUMNS
    )
    return appending_job(fact_df, fact, MONTH_PARTITION_COLUMNS)


@entry_point
def incremental_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV files in two deliveries, then rerun with no new files; return per-file metrics."""
    work_dir = new_work_folder(spark, "intake")
    loader = IncrementalFileLoader(spark, f"{work_dir}/flights.csv", work_dir)
    lines = read_raw(spark, data_dir, "flight_csv_lines")
    for delivery_df in split_into_deliveries(lines, 2, by=["file_name"]):
        land_lines(delivery_df, loader.source, FLIGHT_RECORD)
        loader.load_new_files()
    loader.load_new_files()

    loaded_counts = loader.bronze.read().groupBy("file_name").count()
    return (
        loader.ledger.read()
        .groupBy("file_name")
        .agg(F.sum("rows_rejected").alias("rows_rejected"))
        .join(loaded_counts, "file_name", "left")
        .select(
            "file_name",
            F.coalesce("count", F.lit(0)).alias("rows_loaded"),
            "rows_rejected",
        )
    )


@entry_point
def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CSV lines into bronze across restarts; return the final table."""
    bronze = create_temp_table(spark, "bronze")
    quarantine = create_temp_table(spark, "quarantine")
    lines = ReplaySource(spark, data_dir, "flight_csv_lines")
    replay(lambda stream: line_ingestion_job(stream, bronze, quarantine), lines)
    return bronze.read()


@entry_point
def stream_silver_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the flights into silver across restarts; return the derived columns."""
    silver = create_temp_table(spark, "silver")
    replay(
        lambda stream: silver_job(stream, silver),
        ReplaySource(spark, data_dir, "flights"),
    )
    timestamp_columns = [f"{name}_ts" for name in CLOCK_COLUMNS]
    return silver.read().select(
        "flight_id", "month", *timestamp_columns, "day_of_week_name"
    )


@entry_point
def stream_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the dimensions, stream flights into the fact table across restarts, and return it."""
    members = create_and_read_dimensions(spark, data_dir)
    fact = create_temp_table(spark, "fact")
    flights = ReplaySource(spark, data_dir, "flights", _FACT_INPUTS)
    replay(lambda stream: fact_job(stream, members, fact), flights)
    return fact.read()
