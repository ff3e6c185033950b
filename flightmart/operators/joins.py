"""Joins between a large, possibly skewed table and a small set of keys or aggregates.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. After
an aggregation on the same keys, Spark would reuse that partitioning and send an entire hot key to
one task. A null-safe comparison hashes differently, so these joins can always be split.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.operators.sizing import BROADCAST_ROWS, fits_broadcast

# Offsets of the 6-bit fields in a key's hash that select its bits in a 64-bit Bloom filter word.
_BLOOM_BIT_OFFSETS = (40, 46, 52, 58)


def join_per_key(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table that has one row per key, using null-safe equality."""
    key_aliases = {name: f"_key_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def semi_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match a row of `keys` on all its columns, using null-safe equality."""
    return join_per_key(df, keys.distinct(), keys.columns, "left_semi")


def anti_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in `keys`: the complement of `semi_join_keys`."""
    return join_per_key(df, keys.distinct(), keys.columns, "left_anti")


def split_by_keys(
    df: DataFrame, keys: DataFrame, *, exact: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Return the `anti_join_keys` and `semi_join_keys` results, for wide rows with few matches.

    If `keys` is too large to broadcast, a Bloom filter of bounded size is built from it, and only
    possible matches are shuffled for the exact join. Both sides must have the same key types.
    With `exact=False`, false positives stay in the second result, which saves that join and a scan.
    """
    if fits_broadcast(keys):
        return anti_join_keys(df, keys), semi_join_keys(df, keys)
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.pmod("_hash", max(1, BROADCAST_ROWS.of(df.sparkSession)))
    bit_positions = (
        f"int(shiftright(_hash, {offset}) & 63)" for offset in _BLOOM_BIT_OFFSETS
    )
    mask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    keys_by_word = keys.withColumn("_hash", key_hash).groupBy(word_index.alias("_word"))
    bloom_filter = F.broadcast(keys_by_word.agg(F.bit_or(mask).alias("_bits")))
    probed = (
        df.withColumn("_hash", key_hash)
        .withColumn("_word", word_index)
        .join(bloom_filter, "_word", "left")
    )
    may_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(mask) == mask
    unmatched, candidates = (
        probed.where(condition).select(df.columns)
        for condition in (~may_match, may_match)
    )
    if not exact:
        return unmatched, candidates
    return unmatched.unionByName(anti_join_keys(candidates, keys)), semi_join_keys(
        candidates, keys
    )


def select_non_null_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Select the join keys `on` where none is null, for joins in which nulls must not match."""
    return df.select(*on).where(" AND ".join(f"`{name}` IS NOT NULL" for name in on))
