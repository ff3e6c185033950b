"""Column profiling. Each profile scans the table once, regardless of the number of columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.operators.sizing import partial_agg_bucket

# A sketch has at most 2^14 registers, for a standard error below 1%.
SKETCH_PRECISION = 14


def distinct_sketch(column: Column) -> Column:
    """Aggregate non-null values of any type into a mergeable HyperLogLog sketch."""
    return F.hll_sketch_agg(
        F.when(column.isNotNull(), F.xxhash64(column)), SKETCH_PRECISION
    )


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return the `row_count`, `null_count` and `null_share` of each column."""
    stats = _profile_columns(
        df,
        lambda column: [
            F.count("*").alias("row_count"),
            F.count(column).alias("value_count"),
        ],
    )
    null_count = F.col("row_count") - F.col("value_count")
    return stats.select(
        "column_name",
        "row_count",
        null_count.alias("null_count"),
        F.try_divide(null_count, "row_count").alias("null_share"),
    )


def profile_cardinality(df: DataFrame) -> DataFrame:
    """Return the exact non-null count and the approximate distinct count of each column."""
    columns = [F.col(f"`{name}`") for name in df.columns]
    partial_aggs = [
        F.struct(
            F.count(column).alias("values"), distinct_sketch(column).alias("sketch")
        ).alias(name)
        for name, column in zip(df.columns, columns)
    ]
    bucket_stats = (
        df.withColumn("_lane", partial_agg_bucket())
        .groupBy("_lane")
        .agg(*partial_aggs)
        .drop("_lane")
    )
    return _profile_columns(
        bucket_stats,
        lambda stats: [
            F.coalesce(F.sum(stats["values"]), F.lit(0)).alias("value_count"),
            F.hll_sketch_estimate(F.hll_union_agg(stats["sketch"])).alias(
                "distinct_estimate"
            ),
        ],
    )


def _profile_columns(
    df: DataFrame, build_aggs: Callable[[Column], list[Column]]
) -> DataFrame:
    profiles = [
        F.struct(F.lit(name).alias("column_name"), *build_aggs(F.col(f"`{name}`")))
        for name in df.columns
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))
