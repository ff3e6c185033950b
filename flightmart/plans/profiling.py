"""Raw data profiling: null counts, cardinality, type inference, malformed rows and value audits."""

from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from flightmart.concurrency import run_concurrently
from flightmart.entry_points import entry_point
from flightmart.functions.registry import register_functions
from flightmart.operators.profile import profile_cardinality, profile_nulls
from flightmart.plans.figures import union_with_labels
from flightmart.plans.warehouse import SOURCE_NAMES, land_sources
from flightmart.schemas import FLIGHT_RECORD
from flightmart.sources.csv_files import read_csv
from flightmart.sources.csv_lines import infer_field_types, get_rejected_lines
from flightmart.sources.literals import create_literal_df
from flightmart.sources.raw import RAW_TABLES, read_raw
from flightmart.tables.versioned import create_temp_table

_SOURCE_COLUMNS_SCHEMA = (
    "source string, column_name string, inferred_type string, declared_type string, "
    "row_count bigint"
)

_CLOCK_VALUES = """
    SELECT clock, uses, hhmm_to_minutes(clock) AS day_minutes,
           twelve_hour_text(hhmm_to_minutes(clock)) AS clock_text
    FROM (
        SELECT clock, count(*) AS uses
        FROM {flights} UNPIVOT INCLUDE NULLS (
            clock FOR source
            IN (scheduled_departure, departure_time, scheduled_arrival, arrival_time)
        )
        GROUP BY clock
    )
"""

_WEEKDAY_AGREEMENT = """
    SELECT airline, day_of_week_name, calendar_name, count(*) AS row_count,
           coalesce(day_of_week_name = calendar_name, false) AS agrees
    FROM (
        SELECT airline, weekday_name(day_of_week) AS day_of_week_name,
               weekday_name(dayofweek(calendar_date(year, month, day))) AS calendar_name
        FROM {flights}
    )
    GROUP BY airline, day_of_week_name, calendar_name
"""


def explore_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the three CSV sources as temp views named `<name>_csv`, with inferred schemas.

    Returns the inferred and declared type of each column, along with its source's row count.
    An inferred type wider than the declared type indicates values that a load would reject.
    """

    def profile_source(name: str) -> list[tuple]:
        df = read_csv(spark, f"{source_dir}/{name}.csv", multiline=name != "flights")
        df.createOrReplaceTempView(f"{name}_csv")
        declared = {
            field.name: field.dataType.simpleString() for field in RAW_TABLES[name]
        }
        inferred = {column.lower(): dtype for column, dtype in df.dtypes}
        row_count = df.count()
        return [
            (name, column, dtype, declared.get(column), row_count)
            for column, dtype in inferred.items()
        ]

    profiles = run_concurrently(
        spark, *[partial(profile_source, name) for name in SOURCE_NAMES]
    )
    return create_literal_df(
        spark, chain.from_iterable(profiles), _SOURCE_COLUMNS_SCHEMA
    )


@entry_point
def csv_source_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the three CSV sources and return the type Spark infers for each column."""
    return explore_sources(spark, land_sources(spark, data_dir))


@entry_point
def missing_clock_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null actual departure and arrival times, omitting columns with no nulls."""
    actual_times = read_raw(spark, data_dir, "flights").select(
        "departure_time", "arrival_time"
    )
    return (
        profile_nulls(actual_times)
        .where("null_count > 0")
        .select("column_name", "null_count")
    )


@entry_point
def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of the flights, airlines and airports tables."""
    table_names = ("flights", "airlines", "airports")
    profiles = {
        name: profile_nulls(read_raw(spark, data_dir, name)) for name in table_names
    }
    return union_with_labels("table_name", profiles)


@entry_point
def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each flight column's cardinality to help choose keys and partition columns."""
    return profile_cardinality(read_raw(spark, data_dir, "flights"))


@entry_point
def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer field types per CSV file to detect schema drift."""
    return infer_field_types(
        read_raw(spark, data_dir, "flight_csv_lines"), FLIGHT_RECORD
    )


@entry_point
def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine CSV lines that fail schema validation and return them with location and reason."""
    rejected_lines = get_rejected_lines(
        read_raw(spark, data_dir, "flight_csv_lines"), FLIGHT_RECORD
    )
    return create_temp_table(spark, "quarantine").replace(rejected_lines).read()


@entry_point
def sql_clock_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each distinct HHMM value to minutes since midnight and 12-hour text using SQL."""
    register_functions(spark)
    return spark.sql(_CLOCK_VALUES, flights=read_raw(spark, data_dir, "flights"))


@entry_point
def sql_weekday_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airline's reported weekdays with those derived from flight dates using SQL."""
    register_functions(spark)
    return spark.sql(_WEEKDAY_AGREEMENT, flights=read_raw(spark, data_dir, "flights"))
