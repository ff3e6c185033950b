"""Deduplication by key, using aggregation so rows are combined map-side before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.operators.joins import split_by_keys
from flightmart.workspace import stage_as_parquet


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key in ascending `order_by` order. Null keys form one group."""
    return _one_per_key(df, keys, order_by, F.max_by)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key in ascending `order_by` order, nulls first."""
    return _one_per_key(df, keys, order_by, F.min_by)


def split_possible_duplicates(
    df: DataFrame, *keys: Column | str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key is guaranteed unique and rows that may be duplicates.

    Only a hash of the keys is counted. When duplicates are rare, this lets callers restrict an
    expensive aggregation over wide rows to the second DataFrame.
    """
    hashed = df.withColumn("_key_hash", F.xxhash64(*keys))
    counts = hashed.groupBy("_key_hash").count()
    duplicate_hashes = stage_as_parquet(
        counts.where("count > 1").drop("count"), "repeats"
    )
    unique_df, possible_duplicates = split_by_keys(hashed, duplicate_hashes)
    return unique_df.drop("_key_hash"), possible_duplicates.drop("_key_hash")


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_fn(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    )
    return deduplicated.select(
        *[name if name in keys else f"_row.{name}" for name in df.columns]
    )
