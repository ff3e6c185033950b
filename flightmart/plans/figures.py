"""Control totals that jobs use to summarize a table's contents."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.tables.versioned import VersionedTable


def compute_monthly_metrics(flights: DataFrame, *, by_year: bool = False) -> DataFrame:
    """Return each month's row count and total arrival delay, which serves as a checksum."""
    group_columns = ["year", "month"] if by_year else ["month"]
    return flights.groupBy(*group_columns).agg(
        F.count("*").alias("row_count"),
        F.sum("arrival_delay").alias("arrival_delay_sum"),
    )


def union_with_labels(
    label_column: str, dfs_by_label: Mapping[object, DataFrame]
) -> DataFrame:
    """Union the DataFrames by name, prepending a `label_column` that holds each one's label."""
    labeled_dfs = [
        df.select(F.lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    ]
    return reduce(DataFrame.unionByName, labeled_dfs)


def compute_metrics_per_version(
    table: VersionedTable, compute_metrics: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute metrics for every readable table version, with a leading `version` column."""
    versions = range(table.log.oldest_readable(), table.snapshot().version + 1)
    return union_with_labels(
        "version",
        {version: compute_metrics(table.read(version)) for version in versions},
    )
