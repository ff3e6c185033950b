"""Split a stored table into deliveries (input batches) to backfill incremental jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions.dates import epoch_micros


def split_into_deliveries(
    rows: DataFrame, count: int, by: Sequence[str] = ()
) -> list[DataFrame]:
    """Hash-partition `rows` into `count` DataFrames of similar size, with each row in exactly one.

    Rows with the same values in `by` (all columns by default) go to the same DataFrame.
    """
    bucket = F.pmod(F.xxhash64(*(by or rows.columns)), count)
    return [rows.where(bucket == index) for index in range(count)]


def split_by_receipt(rows: DataFrame, count: int) -> list[DataFrame]:
    """Split like `split_into_deliveries`, but into ascending ranges of `received_at`.

    Ties within a millisecond are broken by a hash of the first column.
    """
    tie_breaker = F.pmod(F.xxhash64(rows.columns[0]), 1000)
    sort_key = F.coalesce(epoch_micros(F.col("received_at")), F.lit(0)) + tie_breaker
    quantiles = [index / count for index in range(1, count)]
    boundaries = (
        rows.agg(F.percentile_approx(sort_key, quantiles, accuracy=100)).first()[0]
        or []
    )
    bucket = sum(
        ((sort_key > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    return [rows.where(bucket == index) for index in range(count)]
