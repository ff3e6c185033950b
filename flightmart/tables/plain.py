"""Unversioned external Parquet tables in the catalog.

Spark can't delete from or merge into such a table, and overwriting it from itself loses data.
Changes are therefore written to a staging table, which is then renamed to replace the original.
The old files are retained until the swap completes. Those written by this run are then deleted,
and `leftover_folders` lists the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from functools import reduce
from operator import and_, or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.operators.changes import classify_upsert, apply_delete
from flightmart.operators.sizing import fits_broadcast
from flightmart.storage import (
    Folder,
    ManagedFolder,
    clean_up_folders,
    find_unreferenced_folders,
)
from flightmart.tables.catalog import add_partitions, identifier
from flightmart.tables.files import create_partitioned_writer, rebalance_by_partition
from flightmart.workspace import scratch_copy


class PlainTable:
    """The external table `database.name`, stored in a subfolder of `location`."""

    def __init__(self, spark: SparkSession, database: str, name: str, location: str):
        self.spark = spark
        self.name = identifier(database, name)
        self.location = location
        self._rebuilt = identifier(database, f"{name}__rebuilt")
        self._retired = identifier(database, f"{name}__retired")
        self._folder = Folder(spark, location)
        # Tables may share a location, so the folder prefix includes a checksum of the table name.
        self._prefix = f"rows-{zlib.crc32(self.name.encode()):08x}-"

    def create(self, df: DataFrame, partition_by: Sequence[str] = ()) -> PlainTable:
        """Create the table from `df`. If it already exists, `df` is not evaluated."""
        self.recover()
        if not self.spark.catalog.tableExists(self.name):
            self._write_rebuilt(rebalance_by_partition(df, partition_by), partition_by)
            self._rename(self._rebuilt, self.name)
        return self

    def read(self) -> DataFrame:
        """Read the table, or the staging table if a swap was interrupted between its renames."""
        exists = self.spark.catalog.tableExists
        is_mid_swap = not exists(self.name) and exists(self._retired)
        return self.spark.table(self._rebuilt if is_mid_swap else self.name)

    def delete_where(self, condition: Column) -> None:
        """Delete rows where `condition` is true. Rows where it evaluates to null are kept.

        Only affected partitions are rewritten; the others reuse their existing files.
        """
        self.recover()
        df = self.read()
        partition_by = self._partition_columns()
        partition_exprs = [
            F.col(name).cast("string").alias(name) for name in partition_by
        ]
        any_match = F.coalesce(F.bool_or(condition), F.lit(False))
        affected, unaffected = [], []
        for *values, path, has_deletes in (
            df.groupBy(*partition_exprs, _folder()).agg(any_match).collect()
        ):
            (affected if has_deletes else unaffected).append(
                ([*zip(partition_by, values)], unquote(path))
            )
        if affected:
            partition_filter = reduce(
                or_, (_build_match_condition(spec) for spec, _ in affected)
            )
            self._swap_in(
                apply_delete(df.where(partition_filter), condition), unaffected
            )

    def upsert(
        self, source_df: DataFrame, on: Sequence[str], *, keep_class: bool = False
    ) -> None:
        """Upsert `source_df`, replacing rows with matching keys and inserting the rest.

        With `keep_class`, a `row_class` column records the action this upsert took for each row.
        """
        self.recover()
        with scratch_copy(source_df) as changes_df:
            merged_df = classify_upsert(self.read().drop("row_class"), changes_df, on)
            # If the keys are broadcast, unchanged rows stay clustered by partition.
            if not fits_broadcast(changes_df.select(*on)):
                merged_df = rebalance_by_partition(merged_df, self._partition_columns())
            self._swap_in(merged_df if keep_class else merged_df.drop("row_class"))

    def recover(self) -> None:
        """Restore a consistent state after an interrupted write and drop any temporary tables.

        A write interrupted between the two renames is rolled forward; before that, it is rolled back.
        """
        exists = self.spark.catalog.tableExists
        if exists(self._retired) and not exists(self.name):
            self._rename(self._rebuilt, self.name)
        for temp_table in filter(exists, (self._rebuilt, self._retired)):
            self._forget(temp_table)

    def leftover_folders(self) -> list[str]:
        """List orphaned folders left by table swaps and interrupted writes."""
        self.recover()
        table_metadata = self.spark.sql(f"DESCRIBE EXTENDED {self.name}").collect()
        active_paths = [
            row.data_type for row in table_metadata if row.col_name == "Location"
        ]
        active_paths += [
            unquote(row[0])
            for row in self.read().select(_folder()).distinct().collect()
        ]
        return [f"{self._folder.path}/{path}" for path in self._unneeded(active_paths)]

    def _partition_columns(self) -> list[str]:
        if self.spark.catalog.getTable(self.name).tableType != "EXTERNAL":
            raise ValueError(
                f"{self.name} is not external, so a swap would remove its files"
            )
        return [
            column.name
            for column in self.spark.catalog.listColumns(self.name)
            if column.isPartition
        ]

    def _swap_in(
        self, df: DataFrame, retained_partitions: Sequence[tuple] = ()
    ) -> None:
        new_folder = self._write_rebuilt(df, self._partition_columns())
        add_partitions(self.spark, self._rebuilt, retained_partitions)
        self._rename(self.name, self._retired)
        self._rename(self._rebuilt, self.name)
        self._forget(self._retired)
        clean_up_folders(
            self._folder,
            self._unneeded([new_folder, *(path for _, path in retained_partitions)]),
        )

    def _write_rebuilt(self, df: DataFrame, partition_by: Sequence[str]) -> str:
        folder = ManagedFolder(self.spark, self._folder.path, self._prefix)
        create_partitioned_writer(df, partition_by).saveAsTable(
            self._rebuilt, path=folder.path
        )
        return folder.path

    def _unneeded(self, active_paths: Sequence[str]) -> list[str]:
        relative_paths = {
            self._prefix + path.rpartition(f"/{self._prefix}")[2]
            for path in active_paths
        }
        return find_unreferenced_folders(self._folder, self._prefix, relative_paths)

    def _rename(self, old_name: str, new_name: str) -> None:
        self.spark.sql(f"ALTER TABLE {old_name} RENAME TO {new_name}")

    def _forget(self, name: str) -> None:
        """Drop a catalog entry. The tables are external, so their files are untouched."""
        self.spark.sql(f"DROP TABLE {name}")


def _folder() -> Column:
    """Return the URI of the folder containing each row's source file."""
    path = F.col("_metadata.file_path")
    return F.left(path, F.length(path) - F.length("_metadata.file_name") - 1)


def _build_match_condition(partition_spec: Sequence[tuple[str, str | None]]) -> Column:
    return reduce(
        and_,
        (F.col(name).eqNullSafe(value) for name, value in partition_spec),
        F.lit(True),
    )
