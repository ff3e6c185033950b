"""Corrections, withdrawals, deletes and reloads applied to stored flight tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.entry_points import entry_point
from flightmart.flights import get_latest_corrections
from flightmart.operators.changes import find_ambiguous_keys
from flightmart.operators.joins import join_per_key
from flightmart.plans.bronze import csv_flights, stored_flights
from flightmart.plans.figures import compute_monthly_metrics
from flightmart.plans.silver import is_missing_actual_time
from flightmart.schemas import MONTH_PARTITION_COLUMNS, FLIGHTS
from flightmart.sources.raw import read_raw
from flightmart.storage import unique_name
from flightmart.tables.catalog import create_database
from flightmart.tables.commits import Commit
from flightmart.tables.edits import (
    AmbiguousMergeError,
    delete_keys,
    delete_where,
    merge,
    replace_where,
)
from flightmart.tables.plain import PlainTable
from flightmart.tables.versioned import VersionedTable
from flightmart.workspace import checkpoint_eagerly, new_work_folder

ARRIVAL_COLUMNS = ("arrival_time", "arrival_delay")

CLOCK_BEYOND_MIDNIGHT = "departure_time > 2400 OR arrival_time > 2400"


def merge_arrivals(flights: VersionedTable, corrections: DataFrame) -> Commit:
    """Upsert corrections: update arrival columns of matched flights and insert unmatched rows."""
    return merge(flights, corrections, on=["flight_id"], update=ARRIVAL_COLUMNS)


def reload_month(
    flights: VersionedTable, source: DataFrame, year: int, month: int
) -> Commit:
    """Overwrite one month with its rows from `source`, without rewriting other months' files."""
    return replace_where(flights, f"year = {year:d} AND month = {month:d}", source)


@entry_point
def merge_flight_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each flight's latest correction into the versioned table and return the result."""
    flights = stored_flights(spark, data_dir)
    corrections = read_raw(spark, data_dir, "flight_corrections")
    merge_arrivals(flights, get_latest_corrections(corrections, keep_unidentified=True))
    return flights.read()


@entry_point
def merge_ambiguity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to merge the raw corrections and return the flight IDs that make the merge ambiguous."""
    flights = stored_flights(spark, data_dir)
    corrections = read_raw(spark, data_dir, "flight_corrections")
    distinct_count = F.count_distinct("correction_id").alias("distinct_corrections")
    ambiguous_keys = find_ambiguous_keys(
        flights.read(), corrections, ["flight_id"], distinct_count
    )
    try:
        merge_arrivals(flights, corrections)
    except AmbiguousMergeError:
        return ambiguous_keys
    return ambiguous_keys.where(F.lit(False))


@entry_point
def delete_by_condition(
    spark: SparkSession, data_dir: str, condition: Column | str = CLOCK_BEYOND_MIDNIGHT
) -> DataFrame:
    """Delete flights matching `condition` from the versioned table and return the remaining rows."""
    flights = stored_flights(spark, data_dir)
    delete_where(flights, condition)
    return flights.read()


@entry_point
def delete_withdrawn_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete withdrawn flights from the versioned table and return the remaining rows."""
    flights = stored_flights(spark, data_dir)
    delete_keys(
        flights, read_raw(spark, data_dir, "flight_withdrawals").select("flight_id")
    )
    return flights.read()


@entry_point
def month_reload(
    spark: SparkSession, data_dir: str, year: int = 2024, month: int = 12
) -> DataFrame:
    """Reload one month of the versioned flight table from CSV lines and return monthly metrics."""
    flights = stored_flights(spark, data_dir)
    reload_month(flights, csv_flights(spark, data_dir), year, month)
    return compute_monthly_metrics(flights.read(), by_year=True)


@entry_point
def plain_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest corrections into a plain table and return its rows with `row_class`."""
    flights = _create_plain_flights_table(spark, data_dir)
    corrections = read_raw(spark, data_dir, "flight_corrections")
    source = get_latest_corrections(corrections, keep_unidentified=True)
    flights.upsert(source, on=["flight_id"], keep_class=True)
    return flights.read().select(*FLIGHTS.names, "row_class")


@entry_point
def plain_table_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete flights missing an actual time from a plain table and return monthly row counts."""
    flights = _create_plain_flights_table(spark, data_dir)
    # Materialize the counts first, because the delete removes the underlying files.
    counts_before = checkpoint_eagerly(
        flights.read().groupBy("month").agg(F.count("*").alias("rows_before"))
    )
    flights.delete_where(is_missing_actual_time())
    rows_after = F.coalesce("count", F.lit(0))
    return join_per_key(
        counts_before,
        flights.read().groupBy("month").count(),
        MONTH_PARTITION_COLUMNS,
        "left",
    ).select(
        "month",
        "rows_before",
        (F.col("rows_before") - rows_after).alias("rows_deleted"),
        rows_after.alias("rows_after"),
    )


def _create_plain_flights_table(spark: SparkSession, data_dir: str) -> PlainTable:
    work_dir = new_work_folder(spark, "plain")
    database = unique_name("flights_")
    create_database(spark, database, f"{work_dir}/database")
    table = PlainTable(spark, database, "flights", f"{work_dir}/flights")
    return table.create(read_raw(spark, data_dir, "flights"), MONTH_PARTITION_COLUMNS)
