"""End-to-end warehouse pipeline: three CSV sources to bronze, silver and the star schema."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flightmart.concurrency import run_concurrently
from flightmart.entry_points import entry_point
from flightmart.plans.bronze import land_source, load_flight_files, load_lookup_files
from flightmart.plans.dimensions import Dimension
from flightmart.plans.fact import DIMENSIONS, Star, fact_rows
from flightmart.plans.silver import build_silver, silver_rows
from flightmart.schemas import MONTH_PARTITION_COLUMNS, FLIGHT_RECORD
from flightmart.sources.csv_intake import CsvIngestion, read_text
from flightmart.sources.csv_lines import land_lines
from flightmart.sources.deliveries import split_into_deliveries
from flightmart.sources.literals import create_literal_df
from flightmart.sources.raw import RAW_TABLES, read_raw
from flightmart.storage import unique_name
from flightmart.tables.catalog import create_database, publish
from flightmart.tables.commits import Batch
from flightmart.tables.edits import replace_partitions
from flightmart.tables.upkeep import get_delta_since
from flightmart.tables.versioned import VersionedTable
from flightmart.workspace import new_work_folder

SOURCE_NAMES = ("flights", "airlines", "airports")

TABLE_NAMES = (
    "bronze_flights",
    "bronze_airlines",
    "bronze_airports",
    "silver_flights",
    "airlines_dim",
    "airports_dim",
    "flights_fact",
)
QUARANTINE = "flights_quarantine"


class Warehouse:
    """The warehouse's versioned tables, each stored at `<location>/<table name>`.

    A derived table's `marks` record the input table versions it was built from.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.tables = {
            name: VersionedTable(spark, f"{self.location}/{name}")
            for name in (*TABLE_NAMES, QUARANTINE)
        }

    def build(self, source_dir: str, database: str) -> Warehouse:
        """Build all tables from flights.csv, airlines.csv and airports.csv in `source_dir`.

        Each source may be a file or a folder of files. The tables are then offered as views in
        `database`. Progress is read from the tables themselves: after a stop, or on a rerun,
        finished steps are skipped, and a table is written again only if an input has changed.
        """
        run_concurrently(
            self.spark,
            partial(self._build_flights, source_dir),
            *[partial(self._build_dimension, source_dir, dim) for dim in DIMENSIONS],
        )
        self._update_fact()
        return self.publish(database)

    def add_delivery(self, source_path: str, name: str, database: str) -> Warehouse:
        """Load new flight CSV files into an existing warehouse without rewriting its data.

        Idempotent per delivery `name`: a retry only completes steps an interrupted run missed.
        """
        ingestion = CsvIngestion(read_text(self.spark.read, source_path), FLIGHT_RECORD)
        batch = Batch(f"delivery {name}", 0)
        run_concurrently(
            self.spark,
            lambda: self.tables["bronze_flights"].append(
                ingestion.records(), batch=batch
            ),
            lambda: self.tables[QUARANTINE].append(ingestion.rejects(), batch=batch),
        )
        self._update_silver()
        self._update_fact()
        return self.publish(database)

    def publish(self, database: str, *, versions: bool = False) -> Warehouse:
        """Create `database` if needed and register a view per table, and optionally per version."""
        create_database(self.spark, database, f"{self.location}/database")
        publish_table = partial(publish, database=database, versions=versions)
        tasks = [
            partial(publish_table, table, name=name)
            for name, table in self.tables.items()
        ]
        run_concurrently(self.spark, *tasks)
        return self

    def overview(self) -> DataFrame:
        """Return each table's current version and row count, using only commit metadata."""
        commits = {name: table.snapshot() for name, table in self.tables.items()}
        rows = [
            (name, commit.version, commit.row_count) for name, commit in commits.items()
        ]
        return create_literal_df(
            self.spark, rows, "table_name string, version int, row_count bigint"
        )

    def star(self) -> Star:
        """Return the fact and dimension tables as a star schema for reporting."""
        return Star(self.tables["flights_fact"].read(), self._members())

    def _members(self) -> dict[Dimension, DataFrame]:
        return {dim: self.tables[f"{dim.source}_dim"].read() for dim in DIMENSIONS}

    def _build_flights(self, source_dir: str) -> None:
        bronze = self.tables["bronze_flights"]
        load_flight_files(f"{source_dir}/flights.csv", bronze, self.tables[QUARANTINE])
        self._update_silver()

    def _build_dimension(self, source_dir: str, dimension: Dimension) -> None:
        name = dimension.source
        bronze = self.tables[f"bronze_{name}"]
        dim_table = self.tables[f"{name}_dim"]
        load_lookup_files(f"{source_dir}/{name}.csv", RAW_TABLES[name], bronze)
        input_versions = self._versions(f"bronze_{name}")
        if _find_changed_inputs(input_versions, _get_table_marks(dim_table)):
            dim_table.replace(dimension.first_load(bronze.read()), marks=input_versions)

    def _update_silver(self) -> None:
        silver = build_silver(
            self.tables["bronze_flights"], self.tables["silver_flights"]
        )
        cloned_version = int(silver.log.get(0).parameters["source_version"])
        processed_versions = {
            "bronze_flights": cloned_version,
            **_get_table_marks(silver),
        }
        self._follow(silver, processed_versions, silver_rows, "bronze_flights")

    def _update_fact(self) -> None:
        fact = self.tables["flights_fact"]
        build_fact_rows = partial(fact_rows, members=self._members())
        self._follow(
            fact,
            _get_table_marks(fact),
            build_fact_rows,
            "silver_flights",
            "airlines_dim",
            "airports_dim",
        )

    def _follow(
        self,
        target: VersionedTable,
        processed_versions: Mapping[str, int],
        transform: Callable[[DataFrame], DataFrame],
        source_name: str,
        *lookup_names: str,
    ) -> None:
        """Incrementally refresh `target` by applying `transform` to the source table's changes.

        New flights are appended, and month partitions with other changes are recomputed. An
        existing table is fully rebuilt only if the lookups, schema or partitioning change. The
        source is already partitioned by month, so no shuffle is needed.
        """
        source = self.tables[source_name]
        input_versions = self._versions(source_name, *lookup_names)
        changed_inputs = _find_changed_inputs(input_versions, processed_versions)
        if not changed_inputs:
            return
        delta = (
            get_delta_since(source, processed_versions[source_name])
            if changed_inputs == [source_name]
            else None
        )
        if (
            delta is None
            or target.snapshot().partition_by != source.snapshot().partition_by
        ):
            target.replace(
                transform(source.read()),
                MONTH_PARTITION_COLUMNS,
                marks=input_versions,
                rebalance=False,
            )
            return
        updates_df = transform(source.scan(source.snapshot(), delta.segments))
        if delta.rewritten:
            replace_partitions(
                target, delta.rewritten, updates_df, marks=input_versions
            )
        elif delta.segments:
            target.append(updates_df, marks=input_versions, rebalance=False)

    def _versions(self, *table_names: str) -> dict[str, int]:
        return {name: self.tables[name].snapshot().version for name in table_names}


def _get_table_marks(table: VersionedTable) -> Mapping[str, int]:
    return table.snapshot().marks if table.exists() else {}


def _find_changed_inputs(
    input_versions: Mapping[str, int], processed_versions: Mapping[str, int]
) -> list[str]:
    return [
        name
        for name, version in input_versions.items()
        if processed_versions.get(name) != version
    ]


def land_sources(spark: SparkSession, data_dir: str) -> str:
    """Write the three CSV sources to a new landing directory and return its path."""
    source_dir = new_work_folder(spark, "source")
    tasks = [
        partial(land_source, spark, data_dir, name, source_dir) for name in SOURCE_NAMES
    ]
    run_concurrently(spark, *tasks)
    return source_dir


@entry_point
def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the CSV sources, build a new warehouse from them and return the fact table."""
    warehouse = Warehouse(spark, new_work_folder(spark, "warehouse"))
    return (
        warehouse.build(land_sources(spark, data_dir), unique_name("warehouse_"))
        .star()
        .fact
    )


@entry_point
def warehouse_later_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from one batch of flight files, load a second and return the fact table."""
    initial_dir = new_work_folder(spark, "source")
    incremental_dir = new_work_folder(spark, "delivery")
    deliveries = split_into_deliveries(
        read_raw(spark, data_dir, "flight_csv_lines"), 2, ["file_name"]
    )
    run_concurrently(
        spark,
        partial(land_lines, deliveries[0], f"{initial_dir}/flights.csv", FLIGHT_RECORD),
        partial(land_lines, deliveries[1], incremental_dir, FLIGHT_RECORD),
        *[
            partial(land_source, spark, data_dir, dim.source, initial_dir)
            for dim in DIMENSIONS
        ],
    )
    database = unique_name("warehouse_")
    warehouse = Warehouse(spark, new_work_folder(spark, "warehouse")).build(
        initial_dir, database
    )
    return warehouse.add_delivery(incremental_dir, "second wave", database).star().fact
