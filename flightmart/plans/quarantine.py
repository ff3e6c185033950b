"""Reprocess quarantined CSV lines using upstream corrections and move valid ones to bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightmart.concurrency import run_concurrently
from flightmart.entry_points import entry_point
from flightmart.operators.dedup import last_per_key
from flightmart.schemas import MONTH_PARTITION_COLUMNS, FLIGHT_RECORD
from flightmart.sources.csv_lines import get_valid_records, get_rejected_lines
from flightmart.sources.raw import read_raw
from flightmart.tables.edits import replace_keys
from flightmart.tables.versioned import VersionedTable, create_temp_table
from flightmart.workspace import scratch_copy

_LINE_KEY = ["file_name", "line_no"]


def load_lines(
    lines: DataFrame, bronze: VersionedTable, quarantine: VersionedTable
) -> None:
    """Load valid CSV lines into bronze and invalid ones into quarantine. Skip existing tables."""
    valid_records = get_valid_records(lines, FLIGHT_RECORD).withColumn(
        "status", F.lit("loaded")
    )
    run_concurrently(
        bronze.spark,
        lambda: bronze.create(valid_records, MONTH_PARTITION_COLUMNS),
        lambda: quarantine.create(get_rejected_lines(lines, FLIGHT_RECORD)),
    )


def reprocess_quarantine(
    bronze: VersionedTable, quarantine: VersionedTable, corrections: DataFrame
) -> None:
    """Load, discard or retain each quarantined line based on its latest correction.

    Bronze is written first, so an interrupted run loses no data. A retry just removes loaded
    lines from quarantine, ignoring newer corrections to them. Writes nothing if nothing changed.
    """
    quarantined = quarantine.read()
    matched_corrections = corrections.where("line_text IS NOT NULL").join(
        quarantined, _LINE_KEY, "left_semi"
    )
    latest = last_per_key(matched_corrections, _LINE_KEY, ["received_at", "mend_id"])
    pending_changes = (
        quarantined.join(
            latest.select(*_LINE_KEY, F.col("line_text").alias("mend")),
            _LINE_KEY,
            "left",
        )
        .join(
            _get_reprocessed_line_keys(bronze).withColumn("is_loaded", F.lit(True)),
            _LINE_KEY,
            "left",
        )
        .where("is_loaded OR mend != line_text")
    )
    with scratch_copy(pending_changes) as changes:
        if changes.isEmpty():
            return
        corrected = changes.where("is_loaded IS NULL").withColumn(
            "line_text", F.col("mend")
        )
        corrected = corrected.drop("mend", "is_loaded", "reason", "bad_column")
        valid_records = get_valid_records(corrected, FLIGHT_RECORD)
        bronze.append(valid_records.withColumn("status", F.lit("replayed")), widen=True)
        replace_keys(
            quarantine,
            changes.select(*_LINE_KEY),
            get_rejected_lines(corrected, FLIGHT_RECORD),
        )


def get_line_statuses(bronze: VersionedTable, quarantine: VersionedTable) -> DataFrame:
    """Return each line from both tables once with its `status`, even after an interrupted run."""
    quarantined = quarantine.read().join(
        _get_reprocessed_line_keys(bronze), _LINE_KEY, "left_anti"
    )
    lines = quarantined.withColumn("status", F.lit("quarantined")).unionByName(
        bronze.read(), allowMissingColumns=True
    )
    return lines.select(
        *_LINE_KEY, "status", "reason", "line_text", *FLIGHT_RECORD.names
    )


def _get_reprocessed_line_keys(bronze: VersionedTable) -> DataFrame:
    """Return replayed line keys. Bronze loaded from files lacks these columns until a replay."""
    line_statuses = bronze.read().to(
        StructType.fromDDL("file_name string, line_no long, status string")
    )
    return line_statuses.where("status = 'replayed'").drop("status")


@entry_point
def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV lines, reprocess the quarantine and return all retained lines with their status."""
    bronze = create_temp_table(spark, "bronze")
    quarantine = create_temp_table(spark, "quarantine")
    load_lines(read_raw(spark, data_dir, "flight_csv_lines"), bronze, quarantine)
    reprocess_quarantine(
        bronze, quarantine, read_raw(spark, data_dir, "flight_csv_mends")
    )
    return get_line_statuses(bronze, quarantine)
