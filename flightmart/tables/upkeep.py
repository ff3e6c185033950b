"""Versioned table maintenance: compaction, version expiration and diffs between versions."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import batched, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.operators.changes import diff_rows
from flightmart.operators.joins import join_per_key, anti_join_keys
from flightmart.operators.sizing import SizeThreshold
from flightmart.sources.literals import create_literal_df
from flightmart.storage import (
    Folder,
    CleanupResult,
    clean_up_folders,
    find_unreferenced_folders,
)
from flightmart.tables.catalog import unregister_versions
from flightmart.tables.commits import PART_ID, WRITE_ID, Commit, Segment
from flightmart.tables.files import SEGMENT_ROWS
from flightmart.tables.versioned import VersionedTable, aggregate_by_segment

TARGET_FILE_BYTES = 256 << 20
COMPACTION_FAN_IN = 8
SMALL_SEGMENT_RATIO = 1 / 32

# One task fetches and sorts all rows of a compacted file, which take several times its on-disk size.
FILE_ROWS = SizeThreshold("spark.flightmart.fileRows", 2_000_000)

# Each large partition gets its own shuffle. This caps the number of shuffles in one query plan.
_SHUFFLES_PER_WRITE = 64

# Operation name for commits that rewrite files without changing any data.
COMPACT = "COMPACT"


@dataclass(frozen=True)
class TableDelta:
    """The changes to a table since an earlier version.

    The current data is the earlier rows outside the `rewritten` partitions, plus those in `segments`.
    """

    rewritten: set[str]
    segments: list[Segment]


def diff_versions(
    table: VersionedTable,
    old_version: int,
    new_version: int,
    keys: Sequence[str],
    shown: Sequence[str] | None = None,
) -> DataFrame:
    """Return `change_type` and the `old` and `new` row for each key that differs between versions.

    `shown` limits the output columns, but all columns are still compared. Segments shared by both
    versions can't differ, so only their keys are read.
    """
    old = table.snapshot(old_version)
    new = table.snapshot(new_version)
    shared_segments = set(old.segments) & set(new.segments)
    changes_df = diff_rows(
        table.scan(old, set(old.segments) - shared_segments),
        table.scan(new, set(new.segments) - shared_segments),
        keys,
        shown,
    )
    # A key that gained or lost a duplicate is unchanged if it also appears in a shared segment.
    return anti_join_keys(changes_df, table.scan(new, shared_segments).select(*keys))


def get_delta_since(table: VersionedTable, version: int) -> TableDelta | None:
    """Return the changes since `version`, or None if the schema or partitioning changed.

    Compaction alone doesn't count as a change.
    """
    commits = [table.log.get(v) for v in range(version, table.snapshot().version + 1)]
    rewritten_partitions, added_segments = set(), set()
    for before, after in pairwise(commits):
        if (before.schema, before.partition_by) != (after.schema, after.partition_by):
            return None
        removed_segments = set(before.segments) - set(after.segments)
        if after.operation == COMPACT:
            # Once compacted together, new rows can't be distinguished from existing rows.
            removed_segments &= added_segments
        else:
            added_segments |= set(after.segments) - set(before.segments)
        rewritten_partitions |= {segment.partition for segment in removed_segments}
    current_segments = commits[-1].segments
    return TableDelta(
        rewritten_partitions,
        [
            s
            for s in current_segments
            if s in added_segments or s.partition in rewritten_partitions
        ],
    )


def compact_small_segments(table: VersionedTable) -> None:
    """Run size-tiered compaction to cheaply limit the segment count under continuous appends.

    Small segments of similar size are merged once a partition has enough of them. A row is only
    rewritten when its segment grows severalfold, and never once the segment is large.
    """
    base = table.snapshot()
    max_segment_rows = SEGMENT_ROWS.of(table.spark)
    size_tiers: dict[tuple, set[Segment]] = defaultdict(set)
    for segment in base.segments:
        if segment.row_count < SMALL_SEGMENT_RATIO * max_segment_rows:
            size_tiers[
                segment.partition, int(math.log(segment.row_count, COMPACTION_FAN_IN))
            ].add(segment)
    groups = [group for group in size_tiers.values() if len(group) >= COMPACTION_FAN_IN]
    if not groups:
        return
    small_segments = set().union(*groups)
    num_buckets = math.ceil(
        max(sum(segment.row_count for segment in group) for group in groups)
        / max_segment_rows
    )
    bucket = F.pmod(F.xxhash64(WRITE_ID, PART_ID), num_buckets)
    df = table.scan_with_places(base, small_segments).repartition(
        *base.partition_by, bucket
    )
    new_segments = table.write_segments(
        df.drop(WRITE_ID, PART_ID), base.partition_by, rebalance=False
    )
    table.commit(
        base,
        COMPACT,
        [segment for segment in base.segments if segment not in small_segments]
        + new_segments,
    )


def compact(
    table: VersionedTable,
    arrange_by: Sequence[str],
    file_bytes: int = TARGET_FILE_BYTES,
) -> Commit:
    """Rewrite partitions into files of about `file_bytes`, sorted by `arrange_by`.

    Each file then covers a narrow range of those columns, which enables data skipping. A partition
    is skipped only if it is already compacted with the same sort order. Files are also limited to
    about `FILE_ROWS` rows, but a partition's file count never increases.
    """
    base = table.snapshot()
    size_aggs = F.count("*").alias("files"), F.sum("bytes").alias("bytes")
    segment_stats = aggregate_by_segment(
        table.files(base.version), base.partition_by, *size_aggs
    )
    segments_by_partition: dict[str, list[Segment]] = defaultdict(list)
    for segment in base.segments:
        segments_by_partition[segment.partition].append(segment)

    retained_segments = []
    single_file_segments = []
    repartitioned_dfs = []
    for segments in segments_by_partition.values():
        num_files, total_bytes = (
            sum(segment_stats[s][metric] for s in segments)
            for metric in ("files", "bytes")
        )
        files_by_row_limit = sum(
            segment.row_count for segment in segments
        ) / FILE_ROWS.of(table.spark)
        target_num_files = min(
            num_files, math.ceil(max(total_bytes / file_bytes, files_by_row_limit))
        )
        is_sorted = all(
            segment.arranged_by == tuple(arrange_by) for segment in segments
        )
        if is_sorted and num_files < 2 * target_num_files:
            retained_segments += segments
        elif target_num_files > 1:
            repartitioned_dfs.append(
                _repartition_by_range(
                    table.scan(base, segments), arrange_by, target_num_files
                )
            )
        else:
            single_file_segments += segments
    if single_file_segments:
        repartitioned_dfs.append(
            _read_one_task_per_partition(table, base, single_file_segments)
        )

    new_segments = []
    for chunk in batched(repartitioned_dfs, _SHUFFLES_PER_WRITE):
        combined_df = reduce(DataFrame.unionByName, chunk)
        sorted_df = combined_df.sortWithinPartitions(*base.partition_by, *arrange_by)
        new_segments += table.write_segments(
            sorted_df, base.partition_by, rebalance=False
        )
    sorted_segments = [
        replace(segment, arranged_by=tuple(arrange_by)) for segment in new_segments
    ]
    parameters = {"arrange_by": ", ".join(arrange_by)}
    return table.commit(
        base, COMPACT, retained_segments + sorted_segments, parameters=parameters
    )


def expire_versions(table: VersionedTable, keep: int) -> CleanupResult:
    """Expire all but the latest `keep` versions and clean up folders that are no longer referenced.

    The commit history is preserved. Folders are deleted only if this run wrote them. Those from
    earlier runs are returned, and listed under `_expired`, for the owner to delete.
    """
    if keep < 1:
        raise ValueError("at least the current version must be kept")
    oldest = table.log.oldest_readable()
    current = table.snapshot().version
    expired = range(oldest, current - keep + 1)
    retained = range(current - keep + 1, current + 1)
    if not expired:
        return CleanupResult([], [])

    unreferenced_paths = _get_segment_paths(table, expired) - _get_segment_paths(
        table, retained
    )
    # Block reads before deleting any files, so no reader starts on a partially deleted version.
    unregister_versions(table, expired)
    table.log.expire_through(expired[-1], sorted(unreferenced_paths))
    return clean_up_folders(Folder(table.spark, table.data_path), unreferenced_paths)


def leftover_folders(table: VersionedTable) -> list[str]:
    """List orphaned folders left by expired versions and interrupted writes.

    An in-progress write looks like an interrupted one, so only call this when no write is running.
    """
    readable_versions = range(table.log.oldest_readable(), table.snapshot().version + 1)
    data_folder = Folder(table.spark, table.data_path)
    active_paths = _get_segment_paths(table, readable_versions)
    return [
        f"{data_folder.path}/{path}"
        for path in find_unreferenced_folders(data_folder, f"{WRITE_ID}=", active_paths)
    ]


def _repartition_by_range(
    df: DataFrame, arrange_by: Sequence[str], num_partitions: int
) -> DataFrame:
    # Add a salt so that a hot key can be split across range partitions.
    salted_df = df.withColumn("_cut", F.xxhash64(F.monotonically_increasing_id()))
    return salted_df.repartitionByRange(num_partitions, *arrange_by, "_cut").drop(
        "_cut"
    )


def _read_one_task_per_partition(
    table: VersionedTable, base: Commit, segments: list[Segment]
) -> DataFrame:
    """Read `segments` and assign each table partition to its own task.

    Hash or range partitioning would put some table partitions in the same task.
    """
    df = table.scan(base, segments)
    partitions = {segment.partition_values for segment in segments}
    if len(partitions) == 1:
        return df.repartition(1)
    join_keys = {
        f"_value_{i}": F.col(name).cast("string")
        for i, name in enumerate(base.partition_by)
    }
    schema = ", ".join(["_task int", *(f"{name} string" for name in join_keys)])
    task_lookup_df = create_literal_df(
        table.spark, [(i, *values) for i, values in enumerate(partitions)], schema
    )
    assigned_df = join_per_key(
        df.withColumns(join_keys), F.broadcast(task_lookup_df), list(join_keys), "left"
    )
    return (
        assigned_df.drop(*join_keys)
        .repartitionById(len(partitions), "_task")
        .drop("_task")
    )


def _get_segment_paths(table: VersionedTable, versions: range) -> set[str]:
    return {
        segment.path
        for version in versions
        for segment in table.log.get(version).segments
    }
