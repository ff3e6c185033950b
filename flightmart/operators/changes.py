"""Row-level changes as DataFrame operations: delete, merge, upsert and snapshot diff.

Keys are compared with SQL equality, so null keys never match. Joins keep the large side on the
left and are never full outer joins, because Spark can't split skewed partitions in those.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.operators.joins import (
    semi_join_keys,
    join_per_key,
    anti_join_keys,
    select_non_null_keys,
)
from flightmart.operators.sizing import (
    count_rows_and_detect_hot_keys,
    hint_hash_join_if_safe,
    repartition_by_row_width,
)


def apply_delete(df: DataFrame, condition: Column) -> DataFrame:
    """Drop the rows that match `condition`, keeping those where it is false or null."""
    return df.where(~F.coalesce(condition, F.lit(False)))


def count_source_rows_per_key(
    source: DataFrame, on: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return the `source_rows` count and any additional aggregates for each non-null key."""
    non_null_df = source.dropna(subset=list(on))
    return non_null_df.groupBy(*on).agg(F.count("*").alias("source_rows"), *aggs)


def find_ambiguous_keys(
    target: DataFrame, source: DataFrame, on: Sequence[str], *source_aggs: Column
) -> DataFrame:
    """Return the target keys that match multiple source rows, with row counts for both sides.

    `source_aggs` are additional aggregates over each key's source rows.
    """
    duplicate_keys = count_source_rows_per_key(source, on, *source_aggs).where(
        "source_rows > 1"
    )
    matches = join_per_key(target.select(*on), duplicate_keys, on)
    return matches.groupBy(*duplicate_keys.columns).agg(
        F.count("*").alias("target_rows")
    )


def apply_updates(
    target: DataFrame, source: DataFrame, on: Sequence[str], update_cols: Sequence[str]
) -> DataFrame:
    """Return all target rows, overwriting `update_cols` of matched rows with the source values.

    Null source values also overwrite. Each target row must match at most one source row; see
    `find_ambiguous_keys`.
    """
    new_values = hint_hash_join_if_safe(
        source.select(*on, F.struct(*update_cols).alias("_new")), on
    )
    is_matched = F.col("_new").isNotNull()
    updated = target.join(new_values, list(on), "left").withColumns(
        {
            name: F.when(is_matched, F.col("_new")[name]).otherwise(F.col(name))
            for name in update_cols
        }
    )
    return updated.select(*target.columns)


def get_rows_to_insert(
    target: DataFrame, source: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the source rows that match no target row, projected to the target's columns."""
    return anti_join_keys(source, _matched_keys(target, source, on)).select(
        *target.columns
    )


def classify_upsert(
    target: DataFrame, source: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Upsert whole rows and label each result with a `row_class`: 'new', 'replaced' or 'untouched'.

    A source row appears once, however many target rows it replaces.
    """
    untouched = anti_join_keys(target, select_non_null_keys(source, on))
    replaced_keys = (
        _matched_keys(target, source, on)
        .distinct()
        .withColumn("_class", F.lit("replaced"))
    )
    incoming = join_per_key(source, replaced_keys, on, "left")
    return untouched.select(
        *target.columns, F.lit("untouched").alias("row_class")
    ).unionByName(
        incoming.select(
            *target.columns, F.coalesce("_class", F.lit("new")).alias("row_class")
        )
    )


def diff_rows(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    shown: Sequence[str] | None = None,
) -> DataFrame:
    """Return each changed key with its `change_type` and its `old` and `new` rows as structs.

    Within each input, rows that share a key must be exact duplicates. Comparison is null-safe, and
    a missing column is treated as null. All columns are compared, even if only some are `shown`.
    """
    combined = old_df.withColumn("_is_new", F.lit(False)).unionByName(
        new_df.withColumn("_is_new", F.lit(True)), allowMissingColumns=True
    )
    output_cols = combined.drop("_is_new").columns if shown is None else [*keys, *shown]
    is_new = F.col("_is_new")
    row = F.struct(*output_cols)
    # Listing the keys first lets both aggregations share one shuffle and one sort.
    unmatched = (
        _repartition_by_keys(combined, keys)
        .groupBy(*keys, *combined.drop("_is_new", *keys).columns)
        .agg(
            F.max(F.when(~is_new, row)).alias("_old"),
            F.max(F.when(is_new, row)).alias("_new"),
        )
        .where("_old IS NULL OR _new IS NULL")
    )
    changes = unmatched.groupBy(*keys).agg(
        F.max("_old").alias("old"), F.max("_new").alias("new")
    )
    change_type = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .otherwise("update")
    )
    return changes.select(*keys, change_type.alias("change_type"), "old", "new")


def _repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition wide rows by `keys` into partitions of bounded size. May drop some duplicates.

    Deduplicating before the shuffle makes each task buffer its entire input, so it is only done
    for hot keys, whose duplicates would otherwise all land in one partition.
    """
    row_count, is_hot = count_rows_and_detect_hot_keys(df, keys)
    if is_hot is not None:
        df = df.where(~is_hot).unionByName(df.where(is_hot).distinct())
    return repartition_by_row_width(df, keys, row_count)


def _matched_keys(target: DataFrame, source: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the target keys present in the source. Unlike the target, small if the source is."""
    return semi_join_keys(target.select(*on), select_non_null_keys(source, on))
