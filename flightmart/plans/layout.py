"""Storage layout jobs for flight data: file listings, compaction and format benchmarks."""

import time
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightmart.concurrency import run_concurrently
from flightmart.entry_points import entry_point
from flightmart.operators.joins import join_per_key
from flightmart.plans.bronze import stored_flights
from flightmart.plans.figures import compute_monthly_metrics
from flightmart.schemas import MONTH_PARTITION_COLUMNS, FLIGHTS
from flightmart.sources.csv_files import read_csv, write_csv
from flightmart.sources.deliveries import split_into_deliveries
from flightmart.sources.listing import list_files
from flightmart.sources.literals import create_literal_df
from flightmart.sources.raw import read_raw
from flightmart.tables.files import create_partitioned_writer, rebalance_by_partition
from flightmart.tables.upkeep import compact
from flightmart.tables.versioned import VersionedTable, create_temp_table
from flightmart.workspace import new_work_folder


def get_monthly_partition_stats(spark: SparkSession, path: str) -> DataFrame:
    """Return row count, file count, size and last modified time per Parquet month partition."""
    partition_schema = StructType([FLIGHTS["month"]])
    rows_by_month = spark.read.schema(FLIGHTS).parquet(path).groupBy("month")
    files_by_month = list_files(spark, path, partition_schema).groupBy("month")
    return join_per_key(
        rows_by_month.agg(F.count("*").alias("row_count")),
        files_by_month.agg(
            F.count("*").alias("file_count"),
            F.sum("bytes").alias("total_bytes"),
            F.max("modified_at").alias("last_modified"),
        ),
        MONTH_PARTITION_COLUMNS,
    )


def compact_by_origin(flights: VersionedTable) -> DataFrame:
    """Compact a flight table, clustering by origin, and return monthly metrics and file counts."""
    compacted_version = compact(flights, arrange_by=["origin_airport"]).version
    metrics = compute_monthly_metrics(flights.read())
    for name, version in (
        ("files_before", compacted_version - 1),
        ("files_after", compacted_version),
    ):
        file_counts = (
            flights.files(version).groupBy("month").agg(F.count("*").alias(name))
        )
        metrics = join_per_key(metrics, file_counts, MONTH_PARTITION_COLUMNS)
    return metrics


@entry_point
def partition_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write flights as Parquet and return row and file statistics per month partition."""
    return get_monthly_partition_stats(spark, _write_flights_parquet(spark, data_dir))


@entry_point
def compact_flight_table(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Append flights in batches, compact by origin and return monthly metrics and file counts."""
    flights = create_temp_table(spark, "flights").declare(
        FLIGHTS, MONTH_PARTITION_COLUMNS
    )
    for batch in split_into_deliveries(
        read_raw(spark, data_dir, "flights"), num_batches
    ):
        flights.append(batch)
    return compact_by_origin(flights)


@entry_point
def count_across_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write flights in three formats and return each format's row count and count duration.

    CSV requires parsing, Parquet reads its footers, and a versioned table uses its metadata.
    """
    writers = (_write_flights_csv, _write_flights_parquet, stored_flights)
    csv_path, parquet_path, table = run_concurrently(
        spark, *[partial(writer, spark, data_dir) for writer in writers]
    )
    count_fns = {
        "csv": lambda: read_csv(spark, csv_path, FLIGHTS, multiline=True).count(),
        "parquet": lambda: spark.read.schema(FLIGHTS).parquet(parquet_path).count(),
        "versioned": table.count,
    }
    return create_literal_df(
        spark,
        [(name, *_time_count(count_fn)) for name, count_fn in count_fns.items()],
        "storage_format string, row_count bigint, elapsed_seconds double",
    )


def _time_count(count_fn: Callable[[], int]) -> tuple[int, float]:
    start_time = time.perf_counter()
    count = count_fn()
    return count, time.perf_counter() - start_time


def _write_flights_csv(spark: SparkSession, data_dir: str) -> str:
    output_dir = new_work_folder(spark, "csv")
    write_csv(read_raw(spark, data_dir, "flights"), output_dir)
    return output_dir


def _write_flights_parquet(spark: SparkSession, data_dir: str) -> str:
    output_dir = new_work_folder(spark, "parquet")
    flights = rebalance_by_partition(
        read_raw(spark, data_dir, "flights"), MONTH_PARTITION_COLUMNS
    )
    create_partitioned_writer(flights, MONTH_PARTITION_COLUMNS).save(output_dir)
    return output_dir
