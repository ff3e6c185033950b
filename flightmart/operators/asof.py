"""As-of joins: match each row to its key's nearest record in time, without a per-key cross join.

Time is range-partitioned into slices of roughly equal row count. Rows and records are unioned and
sorted by time within each key and slice, and records are forward-filled onto the rows. Each slice
is seeded with the last record before it, computed from the records alone. The rows are therefore
shuffled only once, and a hot key is distributed across all slices. Times are integers.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.operators.sizing import (
    count_rows_and_detect_hot_keys,
    repartition_by_row_count,
)

MAX_SLICES = 1024

# Sample size for the slice boundaries, and the number of duplicates in it that indicates skew.
_SAMPLE_ROWS = 20 * MAX_SLICES
_SKEW_THRESHOLD_ROWS = 40

# Minimum average rows per key and slice, since each slice of a key needs its own seed record.
_ROWS_PER_KEY_AND_SLICE = 16


@dataclass(frozen=True)
class TimeSlices:
    """Ascending time slice boundaries. Rows with equal times are salted by their `identity` columns.

    `has_flood` is true if duplicates of a single row would fill entire slices. `row_count` is the
    total number of rows across all slices.
    """

    cuts: Sequence[float]
    identity: Sequence[str]
    has_flood: bool
    row_count: int

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], time: str, salt_cols: Sequence[str]
    ) -> TimeSlices:
        row_count, key_count = rows.agg(
            F.count("*"), F.approx_count_distinct(F.hash(*keys))
        ).first()
        sample = rows.sample(min(1.0, _SAMPLE_ROWS / max(1, row_count)), seed=0).dropna(
            subset=[time]
        )
        salted_times = np.sort(
            sample.selectExpr(_moment(time, salt_cols)).toArrow()[0].to_numpy()
        )
        num_slices = min(
            MAX_SLICES, row_count // (_ROWS_PER_KEY_AND_SLICE * max(1, key_count))
        )
        boundaries = salted_times[
            :: max(1, math.ceil(len(salted_times) / max(1, num_slices)))
        ][1:]
        is_skewed = (
            salted_times[_SKEW_THRESHOLD_ROWS:] == salted_times[:-_SKEW_THRESHOLD_ROWS]
        ).any()
        return cls(
            np.unique(boundaries).tolist(), salt_cols, bool(is_skewed), row_count
        )

    def numbered(self, rows: DataFrame, time_expr: str) -> DataFrame:
        """Add the `_slice` that contains the SQL expression `time_expr`, using binary search."""
        # A JSON literal keeps the boundaries in one plan node until Spark constant-folds it.
        boundaries = f"from_json('{json.dumps(self.cuts)}', 'array<double>')"
        rows = rows.withColumns({"_moment": F.expr(time_expr), "_slice": F.lit(0)})
        for bit in reversed(range(len(self.cuts).bit_length())):
            candidate = f"_slice + {1 << bit}"
            search_step = f"if(get({boundaries}, {candidate} - 1) <= _moment, {candidate}, _slice)"
            rows = rows.withColumn("_slice", F.expr(search_step))
        return rows.drop("_moment")


def with_record_in_force(
    rows: DataFrame,
    records: DataFrame,
    keys: Sequence[str],
    time: str,
    name: str,
    slices: TimeSlices | None = None,
) -> DataFrame:
    """Join each distinct row to its key's latest record at or before `time`, as the struct `name`.

    The struct holds the records' non-key columns, which also break ties between records with the
    same time. It is null if there is no match; a null key or time never matches.
    `slices` can be reused across joins of the same rows and does not affect the result.
    """
    return _carried(rows, records, keys, time, name, slices, forwards=True)


def with_following_record(
    rows: DataFrame, records: DataFrame, keys: Sequence[str], time: str, name: str
) -> DataFrame:
    """Like `with_record_in_force`, but with the first record strictly after each row."""
    # The records are usually the larger side here, so the slices must balance them too.
    combined = records.unionByName(rows, allowMissingColumns=True)
    slices = TimeSlices.of(
        combined, keys, time, [col for col in rows.columns if col != time]
    )
    return _carried(rows, records, keys, time, name, slices, forwards=False)


def _carried(
    rows: DataFrame,
    records: DataFrame,
    keys: Sequence[str],
    time: str,
    name: str,
    slices: TimeSlices | None,
    forwards: bool,
) -> DataFrame:
    slices = slices or TimeSlices.of(rows, keys, time, rows.columns)
    direction, nearest, step = (F.asc, F.max, 1) if forwards else (F.desc, F.min, -1)
    record = F.struct(*records.drop(*keys).columns).alias("_record")
    record_agg = nearest("_record").alias("_record")
    right_df = records.dropna(subset=[*keys, time]).select(*keys, time, record)

    # Slicing can't split records that share a time, so pre-aggregate hot ones before the shuffle.
    record_count, is_hot = count_rows_and_detect_hot_keys(right_df, [*keys, time])
    if is_hot is not None:
        deduplicated = right_df.where(is_hot).groupBy(*keys, time).agg(record_agg)
        right_df = right_df.where(~is_hot).unionByName(deduplicated)
    right_df = repartition_by_row_count(
        slices.numbered(right_df, f"`{time}`"), [*keys, "_slice"], record_count
    )
    right_df = right_df.groupBy(*keys, "_slice", time).agg(record_agg)

    # In fill order, a slice's last record seeds all later slices through the next one with records.
    last_slice = F.lit(len(slices.cuts) if forwards else 0)
    next_slice = F.lead("_slice").over(
        Window.partitionBy(*keys).orderBy(direction("_slice"))
    )
    slice_ends = right_df.groupBy(*keys, "_slice").agg(
        nearest(F.struct(time, "_record")).alias("_nearest")
    )
    seed_records = (
        repartition_by_row_count(slice_ends, keys, record_count)
        .withColumn("_up_to", F.coalesce(next_slice, last_slice))
        .where("_slice != _up_to")
        .withColumn("_slice", F.explode(F.sequence(F.col("_slice") + step, "_up_to")))
        .select(*keys, "_nearest.*", "_slice")
    )

    # Rows are deduplicated after the shuffle anyway, so only do it early if duplicates cause skew.
    left_df = rows.distinct() if slices.has_flood else rows
    left_df = slices.numbered(left_df, _moment(time, slices.identity))
    combined = left_df.unionByName(
        right_df.unionByName(seed_records), allowMissingColumns=True
    )
    partitioned = (
        repartition_by_row_count(
            combined, [*keys, "_slice"], max(slices.row_count, record_count)
        )
        .distinct()
        .withColumn("_is_row", F.col("_record").isNull())
    )
    window = Window.partitionBy(*keys, "_slice").orderBy(
        direction(time), direction("_is_row")
    )
    fill_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched_record = F.when(
        F.col(time).isNotNull(), F.last("_record", ignorenulls=True).over(fill_window)
    )
    return (
        partitioned.withColumn(name, matched_record)
        .where("_is_row")
        .select(*rows.columns, name)
    )


def _moment(time: str, salt_cols: Sequence[str]) -> str:
    """Build SQL for `time` plus a fractional salt, so a slice boundary can split equal times."""
    columns = ", ".join(f"`{name}`" for name in salt_cols)
    return f"`{time}` + pmod(xxhash64({columns}), 4096) / 8192D"
