"""Table versioning jobs: cloning, time travel, history, change feed and version expiry."""

from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.concurrency import run_concurrently
from flightmart.entry_points import entry_point
from flightmart.flights import get_latest_corrections
from flightmart.operators.joins import join_per_key
from flightmart.plans.bronze import stored_flights
from flightmart.plans.figures import union_with_labels, compute_metrics_per_version
from flightmart.plans.row_changes import ARRIVAL_COLUMNS, merge_arrivals
from flightmart.plans.silver import (
    CLONED,
    MISSING_ACTUAL_TIME,
    build_silver,
    is_missing_actual_time,
    run_silver_steps,
)
from flightmart.sources.literals import create_literal_df
from flightmart.sources.raw import read_raw
from flightmart.storage import unique_name
from flightmart.tables.catalog import create_database, publish
from flightmart.tables.commits import ExpiredVersionError
from flightmart.tables.edits import delete_where
from flightmart.tables.upkeep import diff_versions, expire_versions
from flightmart.tables.versioned import create_temp_table
from flightmart.workspace import checkpoint_eagerly, new_work_folder


@entry_point
def deep_clone_isolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clone the flights table, delete different rows from each copy and count rows by month."""
    source = stored_flights(spark, data_dir)
    clone = create_temp_table(spark, "clone").clone_from(source)
    run_concurrently(
        spark,
        lambda: delete_where(clone, MISSING_ACTUAL_TIME),
        lambda: delete_where(source, "diverted = 1"),
    )
    tables = {"source": source, "clone": clone.clone_from(source)}
    months_by_table = {
        name: table.read().select("month") for name, table in tables.items()
    }
    return (
        union_with_labels("table_name", months_by_table)
        .groupBy("table_name", "month")
        .agg(F.count("*").alias("row_count"))
    )


@entry_point
def read_earlier_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and use time travel to compute monthly metrics for each version."""
    silver = build_silver(
        stored_flights(spark, data_dir), create_temp_table(spark, "silver")
    )
    return compute_metrics_per_version(
        silver,
        lambda df: df.groupBy("month").agg(
            F.count("*").alias("row_count"),
            F.count_if(is_missing_actual_time()).alias("missing_clock_rows"),
            F.lit(len(df.columns)).alias("column_count"),
        ),
    )


@entry_point
def table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bronze and silver and return each commit's operation, row counts and timestamp."""
    bronze = stored_flights(spark, data_dir)
    silver = build_silver(bronze, create_temp_table(spark, "silver"))
    commits = union_with_labels(
        "table_name", {"bronze": bronze.history(), "silver": silver.history()}
    )
    rows_deleted = F.coalesce(
        F.try_element_at("metrics", F.lit("rows_deleted")), F.lit(0)
    )
    return commits.withColumn("rows_deleted", rows_deleted).select(
        "table_name",
        "version",
        "operation",
        "row_count",
        "rows_deleted",
        "committed_at",
    )


@entry_point
def version_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct and clean the flights, then return each one's net change since the initial load."""
    flights = stored_flights(spark, data_dir)
    merge_arrivals(
        flights, get_latest_corrections(read_raw(spark, data_dir, "flight_corrections"))
    )
    delete_commit = delete_where(flights, MISSING_ACTUAL_TIME)
    arrival_columns = [
        F.col(side)[name].alias(f"{side}_{name}")
        for name in ARRIVAL_COLUMNS
        for side in ("old", "new")
    ]
    changes = diff_versions(
        flights, 0, delete_commit.version, ["flight_id"], shown=ARRIVAL_COLUMNS
    )
    return changes.select("flight_id", "change_type", *arrival_columns)


@entry_point
def expire_old_versions(spark: SparkSession, data_dir: str, keep: int = 2) -> DataFrame:
    """Build silver, retain the latest `keep` versions and report readability and rows per version."""
    silver = build_silver(
        stored_flights(spark, data_dir), create_temp_table(spark, "silver")
    )
    expire_versions(silver, keep)

    def get_read_status(version: int) -> DataFrame:
        try:
            return silver.read(version).selectExpr(
                "true AS readable", "count(*) AS row_count"
            )
        except ExpiredVersionError:
            return create_literal_df(
                spark, [(False, None)], "readable boolean, row_count bigint"
            )

    versions = range(silver.snapshot().version + 1)
    return union_with_labels(
        "version", {version: get_read_status(version) for version in versions}
    )


@entry_point
def sql_tables_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register silver in the catalog once, then query it after each build step and after expiry."""
    database = unique_name("flights_")
    silver = create_temp_table(spark, "silver")
    create_database(spark, database, new_work_folder(spark, "database"))

    def count_rows_by_month(view: str, alias: str) -> DataFrame:
        return spark.sql(
            f"SELECT month, count(*) AS {alias} FROM {database}.{view} GROUP BY 1"
        )

    def count_rows_by_version(alias: str) -> DataFrame:
        counts_by_version = {}
        for version in step_metrics:
            with suppress(AnalysisException):
                counts_by_version[version] = count_rows_by_month(
                    f"silver_v{version}", alias
                )
        return union_with_labels("version", counts_by_version)

    step_metrics = {}
    for version in run_silver_steps(stored_flights(spark, data_dir), silver):
        if version == CLONED:
            publish(silver, database, "silver", versions=True)
        column_count = F.lit(len(spark.sql(f"SELECT * FROM {database}.silver").columns))
        monthly_counts = checkpoint_eagerly(
            count_rows_by_month("silver", "current_rows")
        )
        step_metrics[version] = monthly_counts.withColumn(
            "current_columns", column_count
        )
    counts_before_expiry = checkpoint_eagerly(count_rows_by_version("version_rows"))
    expire_versions(silver, keep=2)

    operations = spark.sql(f"SELECT version, operation FROM {database}.silver_history")
    metrics = operations.join(union_with_labels("version", step_metrics), "version")
    for counts in (counts_before_expiry, count_rows_by_version("rows_after_expiry")):
        metrics = join_per_key(metrics, counts, ["version", "month"], "left")
    return metrics.select("version", "month", *metrics.drop("version", "month").columns)
