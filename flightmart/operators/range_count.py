"""Event counts over short time ranges, without joining every range to every event.

Events are aggregated into prefix sums per key, time block and tick. Each row then joins exactly one
block and finds its range bounds by binary search. A block's size is bounded by its length in
ticks, and the join is a plain equi-join that Spark can split when it is skewed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.functions.dates import period_number
from flightmart.operators.joins import join_per_key

# Blocks overlap to cover ranges that cross a boundary. Longer blocks duplicate fewer events.
_BLOCK_SIZE_MULTIPLIER = 2


def with_range_counts(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    lengths: Mapping[str, Column],
    reach: int,
) -> DataFrame:
    """Add a column per entry in `lengths` counting the key's events in [time, time + length).

    Both inputs must have the `keys` and an integer `time` column. Lengths are clamped to
    [0, `reach`]. A null key or length gives a count of 0.
    """
    block_length = _BLOCK_SIZE_MULTIPLIER * reach
    tick = F.col(time)
    block_id = period_number(tick, block_length)
    covering_blocks = F.sequence(
        period_number(tick - reach + 1, block_length), block_id
    )
    cumulative_window = Window.partitionBy(*keys, "_block").orderBy(time)
    prefix_sums = (
        events.dropna(subset=[*keys, time])
        .groupBy(*keys, time)
        .count()
        .withColumn("_block", F.explode(covering_blocks))
        .select(
            *keys,
            "_block",
            tick.alias("tick"),
            F.sum("count").over(cumulative_window).alias("total"),
        )
        .groupBy(*keys, "_block")
        .agg(F.sort_array(F.collect_list(F.struct("tick", "total"))).alias("_totals"))
    )
    joined = join_per_key(
        df.withColumn("_block", block_id), prefix_sums, [*keys, "_block"], "left"
    )

    range_ends = {
        name: tick + F.least(F.greatest(length, F.lit(0)), F.lit(reach))
        for name, length in lengths.items()
    }
    sums_at_bounds = _with_prefix_sums(
        joined, {"_start": tick, **range_ends}, block_length + reach - 1
    )
    counts = [(F.col(name) - F.col("_start")).alias(name) for name in lengths]
    return sums_at_bounds.select(*df.columns, *counts)


def _with_prefix_sums(
    df: DataFrame, bounds: Mapping[str, Column], max_entries: int
) -> DataFrame:
    """For each bound, add the prefix sum from the last `_totals` entry whose tick is below it.

    The entry is found by bitwise binary search, starting from the most significant bit.
    """
    df = df.withColumns({f"{name}_bound": bound for name, bound in bounds.items()})
    df = df.withColumns(dict.fromkeys(bounds, F.lit(0)))
    for bit in reversed(range(max_entries.bit_length())):
        df = df.withColumns(
            {name: _binary_search_step(name, 1 << bit) for name in bounds}
        )
    return df.withColumns(
        {
            name: F.expr(f"coalesce(get(_totals, {name} - 1).total, 0)")
            for name in bounds
        }
    )


def _binary_search_step(count_col: str, step: int) -> Column:
    """Advance `count_col` by `step` if all entries up to the new count are below its bound."""
    last_tick = f"get(_totals, {count_col} + {step} - 1).tick"
    return F.expr(
        f"if({last_tick} < {count_col}_bound, {count_col} + {step}, {count_col})"
    )
