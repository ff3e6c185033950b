"""Bronze layer: load raw CSV into typed tables. Quarantines malformed lines; no other cleaning."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightmart.concurrency import run_concurrently
from flightmart.entry_points import entry_point
from flightmart.plans.figures import (
    compute_monthly_metrics,
    compute_metrics_per_version,
)
from flightmart.schemas import MONTH_PARTITION_COLUMNS, FLIGHT_RECORD
from flightmart.sources.csv_files import read_csv, write_csv
from flightmart.sources.csv_headers import read_csv_by_headers
from flightmart.sources.csv_intake import CsvIngestion, read_text
from flightmart.sources.csv_lines import get_valid_records, land_lines
from flightmart.sources.raw import RAW_TABLES, read_raw
from flightmart.storage import unique_name
from flightmart.tables.catalog import create_database
from flightmart.tables.plain import PlainTable
from flightmart.tables.versioned import VersionedTable, create_temp_table
from flightmart.workspace import new_work_folder


def load_flight_files(
    source_path: str, bronze: VersionedTable, quarantine: VersionedTable
) -> VersionedTable:
    """Load valid flight CSV records into `bronze` and malformed lines into `quarantine`.

    Existing tables are skipped, so rerunning an interrupted load writes only the missing ones.
    """
    loaders = {
        bronze: lambda ingestion: bronze.create(
            ingestion.records(), MONTH_PARTITION_COLUMNS
        ),
        quarantine: lambda ingestion: quarantine.create(ingestion.rejects()),
    }
    pending_loaders = [
        loader for table, loader in loaders.items() if not table.exists()
    ]
    if pending_loaders:
        ingestion = CsvIngestion(
            read_text(bronze.spark.read, source_path), FLIGHT_RECORD
        )
        run_concurrently(
            bronze.spark, *[partial(loader, ingestion) for loader in pending_loaders]
        )
    return bronze


def load_csv_by_headers(source_path: str, bronze: VersionedTable) -> VersionedTable:
    """Load CSV files using each file's header for column names, unless `bronze` already exists."""
    if not bronze.exists():
        df = read_csv_by_headers(bronze.spark, source_path)
        if "month" not in df.columns:
            raise ValueError(
                f"no header under {source_path} names a month to partition by"
            )
        bronze.create(df, MONTH_PARTITION_COLUMNS)
    return bronze


def load_lookup_files(
    source_path: str, schema: StructType, bronze: VersionedTable
) -> VersionedTable:
    """Load lookup data, such as airlines, into an unpartitioned table unless it already exists."""
    if not bronze.exists():
        bronze.create(read_csv(bronze.spark, source_path, schema, multiline=True))
    return bronze


def load_plain_flights(
    source_path: str, view_name: str, table: PlainTable
) -> PlainTable:
    """Register valid CSV records as a temp view and write them to `table` unless it exists."""
    spark = table.spark
    CsvIngestion(
        read_text(spark.read, source_path), FLIGHT_RECORD
    ).records().createOrReplaceTempView(view_name)
    return table.create(spark.table(view_name), MONTH_PARTITION_COLUMNS)


def land_source(spark: SparkSession, data_dir: str, name: str, source_dir: str) -> str:
    """Write 'flights', 'airlines' or 'airports' as CSV under `source_dir` and return the path."""
    path = f"{source_dir}/{name}.csv"
    if name == "flights":
        land_lines(read_raw(spark, data_dir, "flight_csv_lines"), path, FLIGHT_RECORD)
    else:
        write_csv(read_raw(spark, data_dir, name), path)
    return path


def stored_flights(spark: SparkSession, data_dir: str) -> VersionedTable:
    """Write the raw flights to a new bronze table partitioned by month."""
    return create_temp_table(spark, "flights").create(
        read_raw(spark, data_dir, "flights"), MONTH_PARTITION_COLUMNS
    )


def csv_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw CSV lines and return the valid flight records."""
    lines = read_raw(spark, data_dir, "flight_csv_lines")
    return get_valid_records(lines, FLIGHT_RECORD).select(*FLIGHT_RECORD.names)


@entry_point
def bronze_flights_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the flights as CSV, load them into a versioned bronze table and return its rows."""
    source_path = land_source(
        spark, data_dir, "flights", new_work_folder(spark, "source")
    )
    bronze = create_temp_table(spark, "flights")
    quarantine = create_temp_table(spark, "quarantine")
    return load_flight_files(source_path, bronze, quarantine).read()


@entry_point
def bronze_airlines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the airlines as CSV, load them into a versioned bronze table and return its rows."""
    return _land_and_load_lookup(spark, data_dir, "airlines")


@entry_point
def bronze_airports_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the airports as CSV, load them into a versioned bronze table and return its rows."""
    return _land_and_load_lookup(spark, data_dir, "airports")


@entry_point
def plain_flights_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the flight CSV load into a Parquet catalog table twice and return its monthly metrics."""
    work_dir = new_work_folder(spark, "plain")
    database = unique_name("flights_")
    source_path = land_source(spark, data_dir, "flights", work_dir)
    create_database(spark, database, f"{work_dir}/database")
    table = PlainTable(spark, database, "flights", f"{work_dir}/flights")
    for _ in range(2):
        load_plain_flights(source_path, "csv_flights", table)
    return compute_monthly_metrics(table.read())


@entry_point
def append_with_new_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append with schema evolution to add `received_at`; return monthly metrics per version."""
    bronze = create_temp_table(spark, "flights").create(
        csv_flights(spark, data_dir), MONTH_PARTITION_COLUMNS
    )
    bronze.append(read_raw(spark, data_dir, "flights"), widen=True)

    def compute_metrics(df: DataFrame) -> DataFrame:
        received_at = (
            F.col("received_at") if "received_at" in df.columns else F.lit(None)
        )
        return df.groupBy("month").agg(
            F.count("*").alias("row_count"),
            F.count(received_at).alias("stamped_rows"),
            F.lit(len(df.columns)).alias("column_count"),
        )

    return compute_metrics_per_version(bronze, compute_metrics)


def _land_and_load_lookup(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    source_path = land_source(spark, data_dir, name, new_work_folder(spark, "source"))
    return load_lookup_files(
        source_path, RAW_TABLES[name], create_temp_table(spark, name)
    ).read()
