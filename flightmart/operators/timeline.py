"""Skew-tolerant window operations over each key's ordered rows.

A window sends all rows of a key to one task. Here, hot keys are range-partitioned into slices of
consecutive rows. The window runs within each slice, and one summary row per slice carries state
across slice boundaries. Other keys use a regular window in the same shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flightmart.operators.joins import join_per_key
from flightmart.operators.sizing import (
    count_rows_and_detect_hot_keys,
    get_shuffle_partitions,
    repartition_by_row_count,
    estimate_task_count,
)
from flightmart.workspace import checkpoint_eagerly

_SLICE = "_slice"
_UNSLICED = -1
_SLICES_PER_TASK = 2


@dataclass(frozen=True)
class Timeline:
    """Chainable window operations over each key's rows in ascending order. Finish with `rows()`."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order_by: Sequence[str]
    _sliced: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Timeline:
        """Build per-key timelines from `df`, dropping exact duplicates. Null keys form one group.

        `order_by` must be unique within each key after deduplication.
        """
        row_count, is_hot = count_rows_and_detect_hot_keys(df, keys)
        if is_hot is None:
            return cls(
                repartition_by_row_count(df, keys, row_count).distinct(),
                keys,
                order_by,
                False,
            )

        # Range boundaries are sampled, so checkpoint to keep the slices stable before using them.
        spark = df.sparkSession
        num_slices = _SLICES_PER_TASK * max(
            get_shuffle_partitions(spark), estimate_task_count(spark, row_count)
        )
        hot_df = checkpoint_eagerly(
            df.where(is_hot)
            .distinct()
            .repartitionByRange(num_slices, *keys, *order_by)
            .withColumn(_SLICE, F.spark_partition_id())
        )
        cold_df = df.where(~is_hot).withColumn(_SLICE, F.lit(_UNSLICED))
        combined = repartition_by_row_count(
            cold_df.unionByName(hot_df), [*keys, _SLICE], row_count
        ).distinct()
        return cls(combined, keys, order_by, True)

    def rows(self) -> DataFrame:
        return self._rows.drop(_SLICE)

    def where(self, condition: Column) -> Timeline:
        """Filter rows by `condition`. Later operations see only the matching rows."""
        return replace(self, _rows=self._rows.where(condition))

    def with_position(self, name: str) -> Timeline:
        """Add a 1-based bigint row number within each key."""
        return self._with(
            name,
            within=F.row_number().over(self._within_slice()).cast("long"),
            summary=F.count("*"),
            carry=F.sum("_summary").over(self._slices_passed()),
            combine=lambda row_number, offset: row_number
            + F.coalesce(offset, F.lit(0)),
        )

    def with_previous(self, name: str, *columns: str) -> Timeline:
        """Add a struct of the previous row's `columns`; null in a key's first row."""
        values = F.struct(*columns)
        return self._with(
            name,
            within=F.lag(values).over(self._within_slice()),
            summary=F.max_by(values, F.struct(*self._order_by)),
            carry=F.lag("_summary").over(self._across_slices()),
        )

    def with_next(self, name: str, *columns: str) -> Timeline:
        """Add a struct of the next row's `columns`; null in a key's last row."""
        values = F.struct(*columns)
        return self._with(
            name,
            within=F.lead(values).over(self._within_slice()),
            summary=F.min_by(values, F.struct(*self._order_by)),
            carry=F.lead("_summary").over(self._across_slices()),
        )

    def with_last_known(self, name: str, value: Column) -> Timeline:
        """Forward-fill: add the latest non-null `value` at or before each row."""
        fill_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self._with(
            name,
            within=F.last(value, ignorenulls=True).over(fill_window),
            summary=F.max_by(
                value, F.when(value.isNotNull(), F.struct(*self._order_by))
            ),
            carry=F.last("_summary", ignorenulls=True).over(self._slices_passed()),
        )

    def with_next_known(self, name: str, value: Column) -> Timeline:
        """Backward-fill: add the earliest non-null `value` at or after each row."""
        # Sort descending, because Spark recomputes an unbounded-following frame for every row.
        fill_window = self._within_slice(F.desc).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self._with(
            name,
            within=F.last(value, ignorenulls=True).over(fill_window),
            summary=F.min_by(
                value, F.when(value.isNotNull(), F.struct(*self._order_by))
            ),
            carry=F.last("_summary", ignorenulls=True).over(
                self._slices_passed(F.desc)
            ),
        )

    def _with(
        self,
        name: str,
        within: Column,
        summary: Column,
        carry: Column,
        combine: Callable[[Column, Column], Column] = F.coalesce,
    ) -> Timeline:
        """Add the per-slice window expression `within` as `name`, corrected across slices.

        `summary` aggregates each slice, `carry` derives a carry-over value from the other slices'
        summaries, and `combine` merges that value with `within`.
        """
        df = self._rows.withColumn(name, within)
        if self._sliced:
            # Only keys that span a slice boundary carry over, so there is at most one row per slice.
            carryover_df = (
                self._rows.where(F.col(_SLICE) != _UNSLICED)
                .groupBy(*self._keys, _SLICE)
                .agg(summary.alias("_summary"))
                .select(*self._keys, _SLICE, carry.alias("_carried"))
                .where(F.col("_carried").isNotNull())
            )
            df = join_per_key(
                df, F.broadcast(carryover_df), [*self._keys, _SLICE], "left"
            ).select(
                *[column for column in df.columns if column != name],
                combine(F.col(name), F.col("_carried")).alias(name),
            )
        return replace(self, _rows=df)

    def _within_slice(self, direction: Callable[[str], Column] = F.asc) -> WindowSpec:
        partition_cols = [*self._keys, _SLICE] if self._sliced else self._keys
        return Window.partitionBy(*partition_cols).orderBy(
            *map(direction, self._order_by)
        )

    def _across_slices(self, direction: Callable[[str], Column] = F.asc) -> WindowSpec:
        return Window.partitionBy(*self._keys).orderBy(direction(_SLICE))

    def _slices_passed(self, direction: Callable[[str], Column] = F.asc) -> WindowSpec:
        return self._across_slices(direction).rowsBetween(Window.unboundedPreceding, -1)
