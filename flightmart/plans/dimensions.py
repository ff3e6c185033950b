"""Gold dimensions: initial loads, SCD Type 1 upserts, and late-arriving and inferred members."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.entry_points import entry_point
from flightmart.operators.dedup import last_per_key
from flightmart.operators.numbering import add_row_numbers
from flightmart.sources.literals import create_literal_df
from flightmart.sources.raw import RAW_TABLES, read_raw
from flightmart.tables.edits import merge
from flightmart.tables.versioned import VersionedTable, create_temp_table
from flightmart.workspace import stage_as_parquet

# Effective start timestamp (UTC) for records in the initial load.
FIRST_LOAD_START = "1900-01-01 00:00:00"

# Surrogate key of the member that represents null codes.
NULL_MEMBER_KEY = 0

SERVICE_COLUMNS = ("airline", "flight_number", "origin_airport", "destination_airport")


@dataclass(frozen=True)
class Dimension:
    """Source table and key column names for a dimension built from `iata_code` and attributes."""

    source: str
    key: str
    code: str

    @property
    def attributes(self) -> list[str]:
        return RAW_TABLES[self.source].names[1:]

    def first_load(self, bronze: DataFrame) -> DataFrame:
        """Build one current record per bronze row, with surrogate keys starting at 1.

        Duplicate and null codes are retained. Ordering by code and then by every attribute makes
        the keys deterministic.
        """
        members = bronze.select(F.col("iata_code").alias(self.code), *self.attributes)
        return self._numbered(members, start=1)

    def new_members(self, existing: DataFrame, candidates: DataFrame) -> DataFrame:
        """Build current records for codes not in `existing`, using the next surrogate keys.

        `candidates` must have the code column and one row per code. Attributes are optional.
        """
        unmatched = stage_as_parquet(
            candidates.join(existing, self.code, "left_anti"), "members"
        )
        return self._numbered(unmatched, start=self.next_key(existing))

    def next_key(self, existing: DataFrame) -> int:
        return (existing.agg(F.max(self.key)).first()[0] or 0) + 1

    def _numbered(self, members: DataFrame, start: int) -> DataFrame:
        numbered = add_row_numbers(members, members.columns, self.key, start)
        return numbered.withColumns(
            {self.key: F.col(self.key).cast("int"), **open_validity_columns()}
        )


AIRLINE_DIMENSION = Dimension("airlines", "iata_airline_code_skey", "iata_airline_code")
AIRPORT_DIMENSION = Dimension("airports", "iata_airport_code_skey", "iata_airport_code")


def open_validity_columns() -> dict[str, Column]:
    """Return validity columns for a current record, open-ended from `FIRST_LOAD_START`."""
    return {
        "current_record": F.lit("Y"),
        "start_date": F.lit(f"{FIRST_LOAD_START} UTC").cast("timestamp"),
        "end_date": F.lit(None).cast("timestamp"),
    }


def stored_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> VersionedTable:
    """Write a dimension's initial load to a new table."""
    members = dimension.first_load(read_raw(spark, data_dir, dimension.source))
    return create_temp_table(spark, f"{dimension.source}_dim").replace(members)


def upsert_dimension(
    table: VersionedTable, dimension: Dimension, updates: DataFrame
) -> None:
    """Upsert the latest update for each code, preserving existing surrogate keys."""
    latest_updates = stage_as_parquet(
        _get_latest_records(dimension, updates), "updates"
    )
    existing = table.read()
    source = dimension.new_members(existing, latest_updates).unionByName(
        latest_updates.join(existing, dimension.code, "left_semi"),
        allowMissingColumns=True,
    )
    merge(table, source, on=[dimension.code], update=dimension.attributes)


def insert_late_arriving_members(
    table: VersionedTable, dimension: Dimension, updates: DataFrame
) -> None:
    """Insert the latest update for each code missing from the dimension, flagged as `late`."""
    members = dimension.new_members(
        table.read(), _get_latest_records(dimension, updates)
    )
    table.append(members.withColumn("late", F.lit(True)), widen=True)


def insert_inferred_members(
    table: VersionedTable, dimension: Dimension, codes: DataFrame
) -> None:
    """Insert a placeholder member for each code missing from the dimension.

    `codes` must have a single column. The null-code member is also inserted if absent. All
    inserted rows are flagged in a new `inferred` column.
    """
    existing = table.read()
    distinct_codes = codes.toDF(dimension.code).dropna().distinct()
    null_member = create_literal_df(
        table.spark, [(NULL_MEMBER_KEY,)], f"{dimension.key} int"
    )
    members = dimension.new_members(existing, distinct_codes).unionByName(
        null_member.join(existing, dimension.key, "left_anti").withColumns(
            open_validity_columns()
        ),
        allowMissingColumns=True,
    )
    table.append(members.withColumn("inferred", F.lit(True)), widen=True)


def build_service_dimension(flights: DataFrame) -> DataFrame:
    """Build one current record per service, with consecutive keys ordered by `SERVICE_COLUMNS`."""
    services = flights.select(*SERVICE_COLUMNS).distinct()
    return add_row_numbers(services, SERVICE_COLUMNS, "service_skey").withColumns(
        open_validity_columns()
    )


def _get_latest_records(dimension: Dimension, updates: DataFrame) -> DataFrame:
    valid_updates = updates.where("iata_code IS NOT NULL")
    latest_updates = last_per_key(
        valid_updates, ["iata_code"], ["effective_at", "update_id"]
    )
    return latest_updates.select(
        F.col("iata_code").alias(dimension.code), *dimension.attributes
    )


@entry_point
def gold_airlines_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write and return the airline dimension."""
    return stored_dimension(spark, data_dir, AIRLINE_DIMENSION).read()


@entry_point
def gold_airports_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write and return the airport dimension."""
    return stored_dimension(spark, data_dir, AIRPORT_DIMENSION).read()


@entry_point
def service_dim_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write and return the service dimension, which grows with the flight data."""
    services = build_service_dimension(read_raw(spark, data_dir, "flights"))
    return create_temp_table(spark, "services_dim").replace(services).read()


@entry_point
def airport_dim_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest updates into the airport dimension (SCD Type 1) and return its members."""
    dimension = AIRPORT_DIMENSION
    table = stored_dimension(spark, data_dir, dimension)
    upsert_dimension(table, dimension, read_raw(spark, data_dir, "airport_updates"))
    return table.read().select(dimension.key, dimension.code, *dimension.attributes)
