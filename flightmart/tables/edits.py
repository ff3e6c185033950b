"""Copy-on-write row-level operations on a versioned table, each committed as one version.

A column-pruned scan finds the segments (about one file each) that contain affected rows, and only
those are rewritten. Existing rows aren't shuffled if the changes are small enough to broadcast.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from flightmart.operators.changes import (
    find_ambiguous_keys,
    get_rows_to_insert,
    count_source_rows_per_key,
    apply_delete,
    apply_updates,
)
from flightmart.operators.joins import (
    semi_join_keys,
    join_per_key,
    anti_join_keys,
    select_non_null_keys,
)
from flightmart.operators.sizing import fits_broadcast
from flightmart.tables.commits import Batch, Commit, Segment
from flightmart.tables.files import rebalance_by_partition
from flightmart.tables.versioned import (
    VersionedTable,
    merge_schemas,
    aggregate_by_segment,
)
from flightmart.workspace import scratch_copy


class AmbiguousMergeError(ValueError):
    """Multiple source rows match one target row. `offenders` lists the keys with their counts."""

    def __init__(self, location: str, ambiguous_keys_df: DataFrame):
        super().__init__(f"several source rows match the same row of {location}")
        self.offenders = ambiguous_keys_df


def delete_where(table: VersionedTable, condition: Column | str) -> Commit:
    """Delete rows where `condition` is true. Rows where it evaluates to null are kept."""
    return _plan_edit_by_condition(table, "DELETE", condition).commit()


def replace_where(
    table: VersionedTable, condition: Column | str, source_df: DataFrame
) -> Commit:
    """Replace the rows matching `condition` with the rows of `source_df` that match it."""
    return _plan_edit_by_condition(table, "REPLACE WHERE", condition).commit(
        added=source_df.where(condition)
    )


def delete_keys(table: VersionedTable, keys_df: DataFrame) -> Commit:
    """Delete rows that match `keys_df` on all of its columns. Null keys never match."""
    return _plan_edit_by_keys(
        table, "DELETE", select_non_null_keys(keys_df, keys_df.columns)
    ).commit()


def replace_keys(
    table: VersionedTable,
    keys_df: DataFrame,
    source_df: DataFrame,
    batch: Batch | None = None,
    marks: Mapping[str, int] | None = None,
) -> Commit:
    """Delete rows matching `keys_df` and insert `source_df`. An already applied `batch` is skipped.

    Matching is null-safe, so grouping keys that contain nulls can be used.
    """
    if table.has_applied(batch):
        return table.snapshot()
    return _plan_edit_by_keys(table, "REPLACE KEYS", keys_df).commit(
        added=source_df, batch=batch, marks=marks
    )


def replace_partitions(
    table: VersionedTable,
    partitions: Collection[str],
    source_df: DataFrame,
    marks: Mapping[str, int] | None = None,
) -> Commit:
    """Drop `partitions` (e.g. 'month=7') and insert `source_df`, already clustered by partition."""
    base = table.snapshot()
    retained_segments = [
        segment for segment in base.segments if segment.partition not in partitions
    ]
    new_segments = table.write_segments(
        source_df.to(base.schema), base.partition_by, rebalance=False
    )
    metrics = {
        "rows_deleted": base.row_count
        - sum(segment.row_count for segment in retained_segments),
        "rows_inserted": sum(segment.row_count for segment in new_segments),
    }
    return table.commit(
        base,
        "REPLACE PARTITIONS",
        retained_segments + new_segments,
        parameters={"partitions": ", ".join(sorted(partitions))},
        metrics=metrics,
        marks=marks,
    )


def merge(
    table: VersionedTable,
    source_df: DataFrame,
    on: Sequence[str],
    update: Sequence[str],
) -> Commit:
    """Upsert `source_df`: set the `update` columns on matched rows and insert unmatched rows.

    Raises `AmbiguousMergeError` without changing the table if a target row has multiple matches.
    `source_df` is materialized once, so the check and the write see the same rows.
    """
    base = table.snapshot()
    target_df = table.scan_with_places(base, base.segments)
    with scratch_copy(source_df) as changes_df:
        matched_df = join_per_key(
            target_df, count_source_rows_per_key(changes_df, on), on
        )
        matches = aggregate_by_segment(
            matched_df, base.partition_by, F.max("source_rows").alias("most")
        )
        if any(stats.most > 1 for stats in matches.values()):
            raise AmbiguousMergeError(
                table.location, find_ambiguous_keys(target_df, source_df, on)
            )
        affected_df = table.scan(base, matches)
        edit = _PendingEdit(
            table,
            base,
            "MERGE",
            {"on": ", ".join(on), "update": ", ".join(update)},
            matches,
            kept=apply_updates(affected_df, changes_df, on, update),
            in_place=fits_broadcast(changes_df.select(*on, *update)),
        )
        return edit.commit(
            added=get_rows_to_insert(affected_df, changes_df, on), updates=True
        )


@dataclass(frozen=True)
class _PendingEdit:
    """An uncommitted edit: the affected segments of `base` and the rows to retain from them.

    `in_place` means the retained rows weren't shuffled and are still clustered by partition.
    """

    table: VersionedTable
    base: Commit
    operation: str
    parameters: Mapping[str, object]
    matches: Mapping[Segment, Row]
    kept: DataFrame
    in_place: bool

    def commit(
        self,
        added: DataFrame | None = None,
        *,
        updates: bool = False,
        batch: Batch | None = None,
        marks: Mapping[str, int] | None = None,
    ) -> Commit:
        """Rewrite the affected segments, insert the `added` rows and commit.

        Matched rows are counted as updated if `updates` is set, and as deleted otherwise.
        """
        new_segments = self._write(added)
        matched_count = sum(stats.row_count for stats in self.matches.values())
        deleted_count = 0 if updates else matched_count
        row_count_delta = sum(new.row_count for new in new_segments) - sum(
            old.row_count for old in self._old()
        )
        metrics = {
            "rows_deleted": deleted_count,
            "rows_updated": matched_count - deleted_count,
            "rows_inserted": row_count_delta + deleted_count,
        }
        retained_segments = [
            segment for segment in self.base.segments if segment not in self.matches
        ]
        return self.table.commit(
            self.base,
            self.operation,
            retained_segments + new_segments,
            parameters=self.parameters,
            metrics=metrics,
            batch=batch,
            marks=marks,
        )

    def _old(self) -> list[Segment]:
        return [segment for segment in self.base.segments if segment in self.matches]

    def _write(self, added: DataFrame | None) -> list[Segment]:
        partition_by = self.base.partition_by
        df = self.kept
        if added is not None:
            merge_schemas(self.base.schema, added.schema)
            added = (
                rebalance_by_partition(added, partition_by) if self.in_place else added
            )
            df = df.unionByName(added, allowMissingColumns=True)
        elif not self.matches:
            return []
        return self.table.write_segments(df, partition_by, rebalance=not self.in_place)


def _plan_edit_by_condition(
    table: VersionedTable, operation: str, condition: Column | str
) -> _PendingEdit:
    base = table.snapshot()
    predicate = F.expr(condition) if isinstance(condition, str) else condition
    matched_df = table.scan_with_places(base, base.segments).where(predicate)
    matches = aggregate_by_segment(matched_df, base.partition_by)
    retained_df = apply_delete(table.scan(base, matches), predicate)
    return _PendingEdit(
        table,
        base,
        operation,
        {"condition": condition},
        matches,
        retained_df,
        in_place=True,
    )


def _plan_edit_by_keys(
    table: VersionedTable, operation: str, keys_df: DataFrame
) -> _PendingEdit:
    base = table.snapshot()
    matched_df = semi_join_keys(table.scan_with_places(base, base.segments), keys_df)
    matches = aggregate_by_segment(matched_df, base.partition_by)
    retained_df = anti_join_keys(table.scan(base, matches), keys_df)
    parameters = {"keys": ", ".join(keys_df.columns)}
    return _PendingEdit(
        table,
        base,
        operation,
        parameters,
        matches,
        retained_df,
        fits_broadcast(keys_df),
    )
