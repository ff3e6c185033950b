"""Create databases and register versioned tables in the catalog for SQL access.

Each entry is a view over an external table whose partitions are one version's segments. No data is
copied, partition pruning still works, and readers switch versions atomically. A table records its
entries in its `_names` folder, so any writer can update them on commit.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from itertools import batched
from typing import TYPE_CHECKING

from pyspark.sql import SparkSession

from flightmart.storage import Folder, unique_name
from flightmart.tables.commits import (
    HISTORY_COLUMNS,
    PART_ID,
    RECORD_COLUMNS,
    WRITE_ID,
    Commit,
)

if TYPE_CHECKING:
    from flightmart.tables.versioned import VersionedTable

# View property identifying the versioned table that owns the view.
_OWNER_PROPERTY = "flightmart.table"

# A large table has too many segments for a single statement or metastore call.
_PARTITIONS_PER_STATEMENT = 500


def identifier(*parts: str) -> str:
    """Return a quoted, optionally qualified SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create the database if it doesn't exist."""
    path = Folder(spark, location).qualified_path
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {identifier(name)} LOCATION {_to_sql_literal(path)}"
    )


def add_partitions(
    spark: SparkSession, table: str, partitions: Iterable[tuple[Sequence[tuple], str]]
) -> None:
    """Add partitions to a catalog table, each given as (column, value) pairs and a location."""

    def build_clause(partition_spec: Sequence[tuple], location: str) -> str:
        spec_sql = ", ".join(
            f"{identifier(column)} = {_to_sql_literal(value)}"
            for column, value in partition_spec
        )
        return f"PARTITION ({spec_sql}) LOCATION {_to_sql_literal(location)}"

    for chunk in batched(partitions, _PARTITIONS_PER_STATEMENT):
        clauses = " ".join(build_clause(*partition) for partition in chunk)
        spark.sql(f"ALTER TABLE {table} ADD {clauses}")


def publish(
    table: VersionedTable, database: str, name: str, *, versions: bool = False
) -> None:
    """Publish `table` as the view `database.name`, which is updated on every commit.

    With `versions`, the view `name_history` lists the commits, and `name_v0`, `name_v1` and so on
    expose each version until it expires.
    """
    entry = _CatalogEntry(database, name, versions)
    if entry not in _read_registered_names(table):
        _get_catalog_entries_folder(table).publish_text(
            f"{unique_name()}.json", json.dumps(asdict(entry))
        )

    stale_tables = entry.backing_tables(table.spark)
    _drop_catalog_entries(table.spark, entry.views(table.spark))
    current_version = table.snapshot().version
    for version in range(
        table.log.oldest_readable() if versions else current_version,
        current_version + 1,
    ):
        entry.show(
            table, table.snapshot(version), is_current=version == current_version
        )
    _drop_catalog_entries(table.spark, stale_tables)


def sync_catalog_entries(table: VersionedTable, commit: Commit) -> None:
    """Point the table's catalog entries at the newly committed version."""
    for entry in _get_active_names(table):
        stale_tables = entry.backing_tables(
            table.spark, "history" if entry.versions else "*"
        )
        entry.show(table, commit, is_current=True)
        _drop_catalog_entries(table.spark, stale_tables)


def unregister_versions(table: VersionedTable, versions: range) -> None:
    """Remove all catalog references to `versions` before their files are deleted."""
    for entry in _get_active_names(table):
        # A crash right after a commit may have left the view pointing at an earlier version.
        entry.show(table, table.snapshot(), is_current=True)
        for label in (f"v{version}" for version in versions):
            _drop_catalog_entries(table.spark, entry.views(table.spark, label))
            _drop_catalog_entries(table.spark, entry.backing_tables(table.spark, label))


@dataclass(frozen=True)
class _CatalogEntry:
    database: str
    name: str
    versions: bool

    def qualified(self, suffix: str = "") -> str:
        return identifier(self.database, self.name + suffix)

    def backing_tables(
        self, spark: SparkSession, label: str = "*"
    ) -> list[tuple[str, str]]:
        return [
            ("TABLE", identifier(self.database, table_name))
            for table_name in self._backing(spark, label)
        ]

    def views(self, spark: SparkSession, label: str = "*") -> list[tuple[str, str]]:
        """List the views whose suffix matches a backing table's label: 'history' or 'v<version>'."""
        suffixes = {
            table_name.rsplit("_", 2)[1] for table_name in self._backing(spark, label)
        }
        views = (self.qualified(f"_{suffix}") for suffix in suffixes)
        return [("VIEW", view) for view in views if _get_view_owner(spark, view)]

    def show(self, table: VersionedTable, commit: Commit, is_current: bool) -> None:
        spark = table.spark
        data_path = Folder(table.spark, table.data_path).qualified_path
        backing_table = self.qualified(unique_name(f"__files_v{commit.version}_"))
        partition_columns = ", ".join(
            map(identifier, [WRITE_ID, *commit.partition_by, PART_ID])
        )
        spark.sql(
            f"CREATE TABLE {backing_table} ({commit.schema.toDDL()}, {WRITE_ID} STRING, {PART_ID} STRING) "
            f"USING parquet PARTITIONED BY ({partition_columns}) LOCATION {_to_sql_literal(data_path)}"
        )
        add_partitions(
            spark,
            backing_table,
            [(s.values, f"{data_path}/{s.path}") for s in commit.segments],
        )

        snapshot_query = f"SELECT {', '.join(map(identifier, commit.schema.names))} FROM {backing_table}"
        queries = {"": snapshot_query} if is_current else {}
        if self.versions:
            queries[f"_v{commit.version}"] = snapshot_query
            if is_current:
                history_columns = ", ".join(HISTORY_COLUMNS)
                queries["_history"] = (
                    f"SELECT {history_columns} FROM {self._commit_files(table)}"
                )
        for suffix, query in queries.items():
            spark.sql(
                f"CREATE OR REPLACE VIEW {self.qualified(suffix)} "
                f"TBLPROPERTIES ({_to_sql_literal(_OWNER_PROPERTY)} = {_to_sql_literal(data_path)}) AS {query}"
            )

    def _commit_files(self, table: VersionedTable) -> str:
        """Create a new table over the commit log, so that no session has a stale file listing."""
        log_table = self.qualified(unique_name("__files_history_"))
        log_path = table.log.path
        location = _to_sql_literal(Folder(table.spark, log_path).qualified_path)
        table.spark.sql(
            f"CREATE TABLE {log_table} ({RECORD_COLUMNS}) USING json LOCATION {location}"
        )
        return log_table

    def _backing(self, spark: SparkSession, label: str) -> list[str]:
        pattern = _to_sql_literal(f"{self.name}__files_{label}_*")
        tables_df = spark.sql(
            f"SHOW TABLES IN {identifier(self.database)} LIKE {pattern}"
        )
        return [row.tableName for row in tables_df.collect()]


def _get_catalog_entries_folder(table: VersionedTable) -> Folder:
    return Folder(table.spark, f"{table.location}/_names")


def _read_registered_names(table: VersionedTable) -> list[_CatalogEntry]:
    folder = _get_catalog_entries_folder(table)
    entry_files = [name for name in folder.names() if name.endswith(".json")]
    return [
        _CatalogEntry(**json.loads(folder.read_text(entry_file)))
        for entry_file in entry_files
    ]


def _get_active_names(table: VersionedTable) -> list[_CatalogEntry]:
    """Return the registered entries that exist in this catalog and are still owned by `table`."""
    active_entries = {}
    for entry in sorted(
        _read_registered_names(table), key=lambda entry: entry.versions
    ):
        view_name = entry.qualified("_history" if entry.versions else "")
        if (
            _get_view_owner(table.spark, view_name)
            == Folder(table.spark, table.data_path).qualified_path
        ):
            active_entries[entry.qualified()] = entry
    return list(active_entries.values())


def _get_view_owner(spark: SparkSession, view: str) -> str | None:
    if not spark.catalog.tableExists(view):
        return None
    return dict(spark.sql(f"SHOW TBLPROPERTIES {view}").collect()).get(_OWNER_PROPERTY)


def _drop_catalog_entries(
    spark: SparkSession, entries: Iterable[tuple[str, str]]
) -> None:
    """Drop views and external tables from the catalog without deleting any files."""
    for object_type, name in entries:
        spark.sql(f"DROP {object_type} IF EXISTS {name}")


def _to_sql_literal(value: str | None) -> str:
    return (
        "NULL"
        if value is None
        else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )
