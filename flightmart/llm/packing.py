"""Pack documents into training sequences with the minimum bin slack heuristic.

The packing depends only on the number of pieces of each length. The whole corpus is therefore
planned at once from the length histogram, whose size is bounded by the capacity. Each piece is then
assigned a slot by its rank among pieces of the same length.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.llm.bpe import ID_TYPE
from flightmart.llm.tasks import materialise_and_clean_shuffle
from flightmart.operators.sizing import get_shuffle_partitions
from flightmart.sources.literals import create_literal_df
from flightmart.tables.catalog import identifier

# Slack allowed per sequence, as a fraction of capacity. The last value gives first-fit decreasing.
_SLACK_FRACTIONS = (0, 1 / 256, 1 / 64, 1 / 16, 1)

_SLOTS_SCHEMA = "length long, low long, high long, copies long, first_sequence long, first_offset long"


@dataclass(frozen=True)
class PackingPattern:
    """Piece counts by length for one sequence, and the number of sequences packed that way."""

    pieces: Mapping[int, int]
    repeats: int


def split_into_pieces(encoded_df: DataFrame, capacity: int, end_id: int) -> DataFrame:
    """Append `end_id` to each document's `ids` and split them into pieces that fit a sequence.

    Returns `doc_id`, `piece` (zero-based), `start`, `length` and the piece's `ids`. Only documents
    that exceed `capacity` are split, and only the first piece may be short. Null or empty ids
    produce a single piece containing `end_id`.
    """
    id_size = ID_TYPE.itemsize
    end_bytes = np.array([end_id], ID_TYPE).tobytes()
    ids = F.concat(F.coalesce("ids", F.lit(b"")), F.lit(end_bytes))
    terminated_df = encoded_df.select("doc_id", ids.alias("ids"))
    num_tokens = (F.length("ids") / id_size).cast("long")
    last_piece = ((num_tokens - 1) / capacity).cast("int")
    pieces = terminated_df.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), last_piece))
    )
    stop = num_tokens - (last_piece - F.col("piece")) * capacity
    start = F.greatest(stop - capacity, F.lit(0))
    return pieces.select(
        "doc_id",
        "piece",
        start.alias("start"),
        (stop - start).alias("length"),
        F.substring("ids", start * id_size + 1, (stop - start) * id_size).alias("ids"),
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`, leaving no gaps within a sequence.

    `pieces` must have a `length` column. Other columns pass through, except that any existing
    `sequence_id` or `offset` is replaced. Duplicate rows each get their own slot. Both new columns
    are null if the length is null or not between 1 and `capacity`. Empty input returns no rows.
    """
    spark, pieces = pieces.sparkSession, pieces.drop("sequence_id", "offset")
    sortable_cols = [
        name for name, dtype in pieces.dtypes if not re.search("map<|variant", dtype)
    ]
    # Full-length pieces may dominate the table, so salt each length to avoid skew.
    salt = F.pmod(
        F.xxhash64(*map(identifier, sortable_cols)), get_shuffle_partitions(spark)
    )
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    salted_df = pieces.select(
        F.struct("*").alias("row"), length.alias("length"), salt.alias("lane")
    )
    salted_df = materialise_and_clean_shuffle(salted_df, "pieces")

    counts = dict(salted_df.where("length > 0").groupBy("length").count().collect())
    slots = create_literal_df(
        spark, _iter_slots(minimum_slack_plan(counts, capacity)), _SLOTS_SCHEMA
    )
    ranked_df = _rank_within_length(
        salted_df, [F.col("row")[name] for name in sortable_cols]
    )
    rank, length = F.col("rank"), ranked_df["length"]
    join_condition = (
        (length == slots["length"]) & (rank >= F.col("low")) & (rank < F.col("high"))
    )
    return ranked_df.join(F.broadcast(slots), join_condition, "left").select(
        "row.*",
        F.expr("first_sequence + (rank - low) div copies").alias("sequence_id"),
        (F.col("first_offset") + F.expr("(rank - low) % copies") * length).alias(
            "offset"
        ),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per `sequence_id` with `ids`, `doc_ids` and `offsets`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    grouped_df = (
        packed_df.dropna(subset=["sequence_id"]).groupBy("sequence_id").agg(parts)
    )
    return grouped_df.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def minimum_slack_plan(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Build a plan that fills each sequence in turn as fully as the remaining pieces allow.

    Requiring the tightest fit can exhaust the short pieces early. If that plan exceeds the lower
    bound on the sequence count, also try plans that allow some slack per sequence in favour of
    longer pieces (Fleszar and Hindi, 2002), and return the one with the fewest sequences.
    """
    lower_bound = math.ceil(
        sum(length * count for length, count in counts.items()) / capacity
    )
    plans = {}
    for slack_fraction in _SLACK_FRACTIONS:
        plan = _build_plan(Counter(counts), capacity, int(slack_fraction * capacity))
        plans.setdefault(sum(pattern.repeats for pattern in plan), plan)
        if lower_bound in plans:
            break
    return plans[min(plans)]


def _build_plan(
    remaining: Counter[int], capacity: int, slack: int
) -> list[PackingPattern]:
    """Build a plan, seeding each sequence with the longest remaining piece (the hardest to place).

    A pattern stays optimal while its pieces are available, so it is repeated until they run out.
    At least one length's count then drops below what the pattern needs and to less than half its
    previous value, so the plan size is bounded by the capacity.
    """
    plan = []
    while remaining:
        longest = Counter([max(remaining)])
        pieces = longest + _solve_subset_sum(
            remaining - longest, capacity - max(remaining), slack
        )
        repeats = min(remaining[length] // copies for length, copies in pieces.items())
        remaining -= Counter(
            {length: copies * repeats for length, copies in pieces.items()}
        )
        plan.append(PackingPattern(pieces, repeats))
    return plan


def _solve_subset_sum(
    available: Mapping[int, int], capacity: int, slack: int
) -> Counter[int]:
    """Select pieces that fill `capacity` to within `slack` tokens of the best possible fit.

    `sums` is a bitset where bit n is set if a subset of the pieces so far sums to n. Backtracking
    from the longest piece, each is selected if the shorter ones can still reach the target.
    """
    sums = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length in sorted(available):
        for _ in range(min(available[length], capacity // length)):
            steps.append((length, sums))
            sums |= (sums << length) & capacity_mask

    selected = Counter()
    target = sums.bit_length() - 1 - slack
    for length, shorter_sums in reversed(steps):
        if length <= capacity and (shorter_sums << length) % (2 << capacity) >> max(
            target, 0
        ):
            selected[length] += 1
            target = target - length
            capacity = capacity - length
    return selected


def _iter_slots(plan: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range [`low`, `high`) and starting position for each pattern and length."""
    assigned, first_sequence = Counter(), 0
    for pattern in plan:
        offset = 0
        for length, copies in sorted(pattern.pieces.items(), reverse=True):
            low = assigned[length]
            assigned[length] += copies * pattern.repeats
            yield length, low, assigned[length], copies, first_sequence, offset
            offset += copies * length
        first_sequence += pattern.repeats


def _rank_within_length(salted_df: DataFrame, order_by: list[Column]) -> DataFrame:
    """Rank pieces from 0 within each `length`, offsetting each salt bucket by the earlier ones."""
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    bucket_sizes = salted_df.groupBy("length", "lane").count()
    bucket_offsets = bucket_sizes.select(
        "length", "lane", (running_count - F.col("count")).alias("before")
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy(*order_by)
    )
    rank = (F.col("before") + rank_in_bucket - 1).alias("rank")
    return salted_df.join(bucket_offsets, ["length", "lane"]).select(
        "row", "length", rank
    )
