"""Versioned tables, implemented as a commit log over plain Parquet folders.

    <location>/data/write_id=<id>/month=7/part_id=<n>/part-....parquet
    <location>/_commits/<version>.json

Each write goes to a new folder. A small commit record, written last, then lists the folders that
make up the new version. As a result, readers never see a partial write, a table can be overwritten
from a query on itself, and unchanged folders are shared between versions rather than copied.
Concurrent writers are not supported.
"""

from __future__ import annotations

import time
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from flightmart.sources.listing import list_files
from flightmart.sources.literals import create_literal_df
from flightmart.storage import ManagedFolder
from flightmart.tables.catalog import sync_catalog_entries
from flightmart.tables.commits import (
    PART_ID,
    WRITE_ID,
    Batch,
    Commit,
    CommitLog,
    ExpiredVersionError,
    Segment,
    UnknownVersionError,
)
from flightmart.tables.files import (
    SEGMENT_ROWS,
    create_partitioned_writer,
    rebalance_by_partition,
)
from flightmart.workspace import new_work_folder

_WRITE_FIELD = StructField(WRITE_ID, StringType())
_PART_FIELD = StructField(PART_ID, StringType())


class SchemaMismatchError(ValueError):
    """Raised when incoming data is incompatible with the target table's schema."""


class VersionedTable:
    """A table at `location`, which may not exist yet. See `tables.edits` for row-level changes."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.data_path = f"{self.location}/data"
        self.log = CommitLog(spark, self.location)

    def exists(self) -> bool:
        return self.log.latest() is not None

    def has_applied(self, batch: Batch | None) -> bool:
        """Return whether `batch` is already committed, so reapplying it would duplicate data."""
        return batch is not None and self.snapshot().includes(batch)

    def snapshot(self, version: int | None = None) -> Commit:
        """Return the commit for an unexpired version (default: latest)."""
        commit = self.log.latest() if version is None else self.log.get(version)
        if commit is None:
            raise UnknownVersionError(f"there is no table at {self.location}")
        if version is not None and version < self.log.oldest_readable():
            raise ExpiredVersionError(
                f"version {version} of {self.location} has expired"
            )
        return commit

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version` (default: latest)."""
        commit = self.snapshot(version)
        return self.scan(commit, commit.segments)

    def scan(self, commit: Commit, segments: Collection[Segment]) -> DataFrame:
        """Read the given segments of a commit."""
        return self.scan_with_places(commit, segments).drop(WRITE_ID, PART_ID)

    def scan_with_places(
        self, commit: Commit, segments: Collection[Segment]
    ) -> DataFrame:
        """Like `scan`, but keep the segment ID columns that `aggregate_by_segment` groups by."""
        return self._read_folders(commit.schema, [segment.path for segment in segments])

    def count(self, version: int | None = None) -> int:
        """Return the row count from commit metadata, without opening any data files."""
        return self.snapshot(version).row_count

    def files(self, version: int | None = None) -> DataFrame:
        """List a version's data files with their path, bytes, modified_at and partition values."""
        commit = self.snapshot(version)
        fields = [
            _WRITE_FIELD,
            *(commit.schema[name] for name in commit.partition_by),
            _PART_FIELD,
        ]
        folders = [f"{self.data_path}/{segment.path}" for segment in commit.segments]
        return list_files(self.spark, self.data_path, StructType(fields), folders)

    def history(self) -> DataFrame:
        """Return each commit's operation, parameters and row metrics, including expired commits."""
        current_version = self.snapshot().version
        return (
            self.log.history()
            .where(F.col("version") <= current_version)
            .orderBy("version")
        )

    def create(self, df: DataFrame, partition_by: Sequence[str] = ()) -> VersionedTable:
        """Write `df` as version 0. If the table already exists, `df` is not evaluated."""
        if not self.exists():
            self.replace(df, partition_by)
        return self

    def declare(
        self, schema: StructType | str, partition_by: Sequence[str] = ()
    ) -> VersionedTable:
        """Create an empty table if none exists, so it can be read before the first write."""
        if not self.exists():
            table_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self.commit(
                None, "CREATE TABLE", [], schema=table_schema, partition_by=partition_by
            )
        return self

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        *,
        marks: Mapping[str, int] | None = None,
        rebalance: bool = True,
    ) -> VersionedTable:
        """Create the table, or overwrite its data and schema. `df` may read from this table."""
        base = self.log.latest()
        self.commit(
            base,
            "REPLACE TABLE AS SELECT" if base else "CREATE TABLE AS SELECT",
            self.write_segments(df, partition_by, rebalance=rebalance),
            schema=df.schema,
            partition_by=partition_by,
            parameters={"partition_by": ", ".join(partition_by)},
            marks=marks,
        )
        return self

    def append(
        self,
        df: DataFrame,
        *,
        widen: bool = False,
        batch: Batch | None = None,
        marks: Mapping[str, int] | None = None,
        rebalance: bool = True,
    ) -> VersionedTable:
        """Append `df` in a single commit, matching columns by name.

        Missing columns are filled with nulls. New columns are rejected unless `widen` enables
        schema evolution; existing rows then read them as null. A replayed `batch` is skipped.
        """
        base = self.snapshot()
        if base.includes(batch):
            return self
        schema = merge_schemas(base.schema, df.schema, widen)
        aligned_df = df.to(schema.toNullable())
        new_segments = self.write_segments(
            aligned_df, base.partition_by, rebalance=rebalance
        )
        self.commit(
            base,
            "APPEND",
            [*base.segments, *new_segments],
            schema=schema,
            metrics={
                "rows_inserted": sum(segment.row_count for segment in new_segments)
            },
            batch=batch,
            marks=marks,
        )
        return self

    def clone_from(
        self, source: VersionedTable, version: int | None = None
    ) -> VersionedTable:
        """Deep clone a version of `source` into this table, unless this table already exists."""
        if not self.exists():
            source_commit = source.snapshot(version)
            source_df = source.scan(source_commit, source_commit.segments)
            self.commit(
                None,
                "CLONE",
                self.write_segments(
                    source_df, source_commit.partition_by, rebalance=False
                ),
                schema=source_commit.schema,
                partition_by=source_commit.partition_by,
                parameters={
                    "source": source.location,
                    "source_version": source_commit.version,
                },
            )
        return self

    def restore(self, version: int) -> VersionedTable:
        """Restore an earlier version as a new commit, without copying data.

        High-water marks are not rolled back, so replaying a reverted batch does not reapply it.
        """
        target_commit = self.snapshot(version)
        self.commit(
            self.snapshot(),
            "RESTORE",
            target_commit.segments,
            schema=target_commit.schema,
            partition_by=target_commit.partition_by,
            parameters={"version": version},
        )
        return self

    def write_segments(
        self, df: DataFrame, partition_by: Sequence[str], *, rebalance: bool = True
    ) -> list[Segment]:
        """Write `df` to a new folder that stays invisible to readers until it is committed.

        Pass `rebalance=False` to skip the shuffle if the data is already clustered by partition.
        """
        if {WRITE_ID, PART_ID} & set(df.columns):
            raise SchemaMismatchError(
                f"the column names {WRITE_ID} and {PART_ID} are reserved"
            )
        if rebalance:
            df = rebalance_by_partition(df, partition_by)
        folder = ManagedFolder(self.spark, self.data_path, f"{WRITE_ID}=")
        part_id = F.expr(
            f"monotonically_increasing_id() div {SEGMENT_ROWS.of(self.spark)}"
        )
        segmented_df = df.withColumn(PART_ID, part_id)
        create_partitioned_writer(segmented_df, [*partition_by, PART_ID]).save(
            folder.path
        )

        # Counting the written rows only reads Parquet footers and is unaffected by task retries.
        written_df = self._read_folders(df.schema, [folder.name])
        counts = aggregate_by_segment(written_df, partition_by)
        return [
            Segment(segment.values, row.row_count) for segment, row in counts.items()
        ]

    def commit(
        self,
        base: Commit | None,
        operation: str,
        segments: Sequence[Segment],
        *,
        schema: StructType | None = None,
        partition_by: Sequence[str] | None = None,
        parameters: Mapping[str, object] | None = None,
        metrics: Mapping[str, int] | None = None,
        batch: Batch | None = None,
        marks: Mapping[str, int] | None = None,
    ) -> Commit:
        """Commit `segments` as the next version. Schema and partitioning default to `base`'s."""
        marks = {**(base.marks if base else {}), **(marks or {})}
        if batch:
            marks[batch.writer] = batch.number
        commit = Commit(
            version=base.version + 1 if base else 0,
            committed_at=max(time.time(), base.committed_at if base else 0),
            operation=operation,
            parameters={name: str(value) for name, value in (parameters or {}).items()},
            metrics=dict(metrics or {}),
            schema=(base.schema if schema is None else schema).toNullable(),
            partition_by=list(
                base.partition_by if partition_by is None else partition_by
            ),
            segments=list(segments),
            marks=marks,
        )
        self.log.add(commit)
        sync_catalog_entries(self, commit)
        return commit

    def _read_folders(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        storage_schema = StructType([*schema.fields, _WRITE_FIELD, _PART_FIELD])
        if not folders:
            return create_literal_df(self.spark, [], storage_schema)
        paths = [f"{self.data_path}/{folder}" for folder in folders]
        reader = self.spark.read.schema(storage_schema).option(
            "basePath", self.data_path
        )
        return reader.parquet(*paths).to(storage_schema.toNullable())


def create_temp_table(spark: SparkSession, label: str) -> VersionedTable:
    """Return a handle to a table in the shared workspace. The table does not exist yet."""
    return VersionedTable(spark, new_work_folder(spark, label))


def aggregate_by_segment(
    df: DataFrame, partition_by: Sequence[str], *agg_exprs: Column
) -> dict[Segment, Row]:
    """Collect `row_count` and any additional aggregates for each segment."""
    segment_cols = [WRITE_ID, *partition_by, PART_ID]
    agg_df = df.groupBy(*segment_cols).agg(F.count("*").alias("row_count"), *agg_exprs)
    cast_df = agg_df.withColumns(
        {name: F.expr(f"string(`{name}`)") for name in partition_by}
    )
    return {Segment(tuple(zip(segment_cols, row))): row for row in cast_df.collect()}


def merge_schemas(
    existing: StructType, incoming: StructType, widen: bool = False
) -> StructType:
    """Return the merged schema. Reject type changes, and new columns unless `widen` is set."""
    table_types = {field.name: field.dataType.simpleString() for field in existing}
    for field in incoming:
        new_type = field.dataType.simpleString()
        if table_types.get(field.name, new_type) != new_type:
            raise SchemaMismatchError(
                f"{field.name} is {table_types[field.name]}, not {new_type}"
            )
    new_fields = [field for field in incoming if field.name not in table_types]
    if new_fields and not widen:
        raise SchemaMismatchError(
            f"the table lacks {[field.name for field in new_fields]}"
        )
    return StructType([*existing.fields, *new_fields])
