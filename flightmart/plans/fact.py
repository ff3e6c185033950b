"""Gold flight fact table: silver flights with codes resolved to dimension surrogate keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.concurrency import run_concurrently
from flightmart.entry_points import entry_point
from flightmart.flights import get_latest_corrections
from flightmart.operators.joins import (
    join_per_key,
    anti_join_keys,
    select_non_null_keys,
)
from flightmart.plans.dimensions import (
    AIRLINE_DIMENSION,
    AIRPORT_DIMENSION,
    Dimension,
    insert_late_arriving_members,
    insert_inferred_members,
    upsert_dimension,
    stored_dimension,
)
from flightmart.plans.silver import silver_rows
from flightmart.schemas import MONTH_PARTITION_COLUMNS, CLOCK_COLUMNS, DELAY_CAUSES
from flightmart.sources.raw import read_raw
from flightmart.tables.edits import replace_keys
from flightmart.tables.versioned import VersionedTable, create_temp_table


@dataclass(frozen=True)
class DimensionRole:
    """A foreign key relationship from a flight to a dimension, such as its origin airport."""

    name: str
    code_column: str
    key_column: str
    dimension: Dimension


ORIGIN = DimensionRole(
    "origin", "origin_airport", "iata_airport_code_skey_origin", AIRPORT_DIMENSION
)
DESTINATION = DimensionRole(
    "destination",
    "destination_airport",
    "iata_airport_code_skey_dest",
    AIRPORT_DIMENSION,
)
AIRLINE = DimensionRole(
    "airline", "airline", "iata_airline_code_skey", AIRLINE_DIMENSION
)

ROLES = (ORIGIN, DESTINATION, AIRLINE)
DIMENSIONS = (AIRLINE_DIMENSION, AIRPORT_DIMENSION)
KEY_COLUMNS = tuple(role.key_column for role in ROLES)
CODE_COLUMNS = tuple(role.code_column for role in ROLES)

# Columns of the fact table published by the warehouse.
FACT_COLUMNS = (
    *KEY_COLUMNS,
    *CODE_COLUMNS,
    "year",
    "month",
    "day",
    "day_of_week_name",
    *(f"{time_column}_ts" for time_column in CLOCK_COLUMNS),
    "departure_delay",
    "arrival_delay",
    "cancelled",
    "diverted",
    "cancellation_reason",
    *DELAY_CAUSES.values(),
)

# A narrow fact table that retains flight_id so individual flights can be refreshed.
TRACEABLE_MEASURES = ("year", "month", "day", "departure_delay", "arrival_delay")
TRACEABLE_FACT_COLUMNS = ("flight_id", *KEY_COLUMNS, *TRACEABLE_MEASURES)


@dataclass(frozen=True)
class Star:
    """A fact DataFrame and its dimension DataFrames."""

    fact: DataFrame
    members: Mapping[Dimension, DataFrame]

    @classmethod
    def from_raw(cls, spark: SparkSession, data_dir: str) -> Star:
        """Build the star schema from the raw tables without materializing it."""
        members = {
            dimension: dimension.first_load(read_raw(spark, data_dir, dimension.source))
            for dimension in DIMENSIONS
        }
        return cls(
            fact_rows(silver_rows(read_raw(spark, data_dir, "flights")), members),
            members,
        )

    def describe(
        self, rows: DataFrame, role: DimensionRole, **attributes: str
    ) -> DataFrame:
        """Join dimension attributes, given as alias="attribute", to `rows` on the role's key."""
        lookup = self.members[role.dimension].select(
            F.col(role.dimension.key).alias(role.key_column),
            *[F.col(attribute).alias(alias) for alias, attribute in attributes.items()],
        )
        return rows.join(lookup, role.key_column)


def fact_rows(
    silver: DataFrame,
    members: Mapping[Dimension, DataFrame],
    columns: Sequence[str] = FACT_COLUMNS,
) -> DataFrame:
    """Look up the three surrogate keys for a batch or stream of silver flights.

    Uses exact-match inner joins, so an unknown code drops a flight and a duplicate code fans it
    out. Spark broadcasts dimensions that are small enough, which avoids shuffling the flights.
    """
    for role in ROLES:
        key_lookup = members[role.dimension].select(
            F.col(role.dimension.code).alias(role.code_column),
            F.col(role.dimension.key).alias(role.key_column),
        )
        silver = silver.join(key_lookup, role.code_column)
    return silver.select(*columns)


def build_fact_with_inferred_members(
    silver: DataFrame, tables: Mapping[Dimension, VersionedTable]
) -> DataFrame:
    """Insert inferred dimension members, then build exactly one fact row per silver row.

    Duplicate codes resolve to their lowest surrogate key. `inferred` flags rows that reference at
    least one inferred member.
    """

    def infer_missing_members(dimension: Dimension) -> None:
        code_columns = [
            role.code_column for role in ROLES if role.dimension == dimension
        ]
        insert_inferred_members(
            tables[dimension],
            dimension,
            silver.select(F.explode(F.array(*code_columns))),
        )

    _map_dimensions(silver.sparkSession, infer_missing_members)
    fact_df = silver.withColumn("inferred", F.lit(False))
    for role in ROLES:
        key_lookup = (
            tables[role.dimension]
            .read()
            .groupBy(F.col(role.dimension.code).alias(role.code_column))
            .agg(
                F.min(role.dimension.key).alias("key"),
                F.bool_or("inferred").alias("placeholder"),
            )
        )
        # The null-safe join maps null codes to the null-code member, which has the lowest key.
        fact_df = (
            join_per_key(fact_df, key_lookup, [role.code_column])
            .withColumnRenamed("key", role.key_column)
            .withColumn("inferred", F.expr("inferred OR placeholder IS TRUE"))
            .drop("placeholder")
        )
    return fact_df.select("flight_id", *KEY_COLUMNS, "inferred")


def refresh_fact(
    fact_table: VersionedTable,
    corrections: DataFrame,
    members: Mapping[Dimension, DataFrame],
) -> None:
    """Replace the fact rows of corrected flights with rows built from their latest corrections.

    The table must include `flight_id`. A correction may insert a flight, delete it or move it to
    another partition.
    """
    corrected = silver_rows(get_latest_corrections(corrections))
    replacements = fact_rows(corrected, members, fact_table.snapshot().schema.names)
    replace_keys(
        fact_table, select_non_null_keys(corrections, ["flight_id"]), replacements
    )


def backfill_fact(
    fact_table: VersionedTable,
    silver: DataFrame,
    members: Mapping[Dimension, DataFrame],
) -> None:
    """Append flights that were dropped because of a late-arriving airport, flagged `backfilled`.

    The table must include `flight_id`. Existing flights are skipped, however they were loaded.
    """
    late_airports = members[AIRPORT_DIMENSION].where("late")

    def filter_by_late_airports(rows: DataFrame) -> DataFrame:
        for role in (ORIGIN, DESTINATION):
            late_keys = late_airports.select(AIRPORT_DIMENSION.key, "late").toDF(
                role.key_column, role.name
            )
            rows = rows.join(late_keys, role.key_column, "left")
        return rows.where("origin OR destination").drop("origin", "destination")

    existing = fact_table.read().drop("backfilled")
    candidates = filter_by_late_airports(fact_rows(silver, members, existing.columns))
    missing_flights = anti_join_keys(
        candidates, filter_by_late_airports(existing).select("flight_id")
    )
    fact_table.append(missing_flights.withColumn("backfilled", F.lit(True)), widen=True)


def build_refreshed_star_schema(
    spark: SparkSession, data_dir: str, with_airport_updates: bool = False
) -> Star:
    """Write the star schema and apply corrections, optionally upserting airport updates first."""
    tables, fact_table = _create_star_tables(spark, data_dir)
    if with_airport_updates:
        updates = read_raw(spark, data_dir, "airport_updates")
        upsert_dimension(tables[AIRPORT_DIMENSION], AIRPORT_DIMENSION, updates)
    refresh_fact(
        fact_table, read_raw(spark, data_dir, "flight_corrections"), _members(tables)
    )
    return Star(fact_table.read(), _members(tables))


def create_dimension_tables(
    spark: SparkSession, data_dir: str
) -> dict[Dimension, VersionedTable]:
    """Write the initial loads of both dimensions to new tables."""
    return _map_dimensions(spark, partial(stored_dimension, spark, data_dir))


def create_and_read_dimensions(
    spark: SparkSession, data_dir: str
) -> dict[Dimension, DataFrame]:
    """Write both dimensions to new tables and read them back."""
    return _members(create_dimension_tables(spark, data_dir))


def _members(tables: Mapping[Dimension, VersionedTable]) -> dict[Dimension, DataFrame]:
    return {dimension: table.read() for dimension, table in tables.items()}


def _create_star_tables(
    spark: SparkSession, data_dir: str
) -> tuple[dict[Dimension, VersionedTable], VersionedTable]:
    """Create both dimension tables and a fact table that retains `flight_id`."""
    tables = create_dimension_tables(spark, data_dir)
    silver = silver_rows(read_raw(spark, data_dir, "flights"))
    fact_df = fact_rows(silver, _members(tables), TRACEABLE_FACT_COLUMNS)
    return tables, create_temp_table(spark, "fact").create(
        fact_df, MONTH_PARTITION_COLUMNS
    )


def _map_dimensions(spark: SparkSession, func: Callable[[Dimension], object]) -> dict:
    results = run_concurrently(
        spark, *[partial(func, dimension) for dimension in DIMENSIONS]
    )
    return dict(zip(DIMENSIONS, results))


@entry_point
def gold_flights_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write and return the fact table from silver flights and the dimension tables."""
    silver = silver_rows(read_raw(spark, data_dir, "flights"))
    fact_df = fact_rows(silver, create_and_read_dimensions(spark, data_dir))
    return create_temp_table(spark, "fact").replace(fact_df).read()


@entry_point
def fact_with_inferred_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write and return a fact table whose key lookups never drop or duplicate flights."""
    tables = create_dimension_tables(spark, data_dir)
    fact_df = build_fact_with_inferred_members(
        silver_rows(read_raw(spark, data_dir, "flights")), tables
    )
    return create_temp_table(spark, "fact").replace(fact_df).read()


@entry_point
def fact_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, apply corrections incrementally and return the refreshed table."""
    return build_refreshed_star_schema(spark, data_dir).fact


@entry_point
def late_airport_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema, insert airports found only in updates and backfill their flights."""
    tables, fact_table = _create_star_tables(spark, data_dir)
    updates = read_raw(spark, data_dir, "airport_updates")
    insert_late_arriving_members(tables[AIRPORT_DIMENSION], AIRPORT_DIMENSION, updates)
    backfill_fact(
        fact_table, silver_rows(read_raw(spark, data_dir, "flights")), _members(tables)
    )
    return fact_table.read().fillna({"backfilled": False})
