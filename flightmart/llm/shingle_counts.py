"""How often shingles occur in all texts, and which ones are wanted, without a row per shingle.

Each chunk of texts tallies its distinct shingles, so a very frequent one costs one tally per chunk.
Tallies travel to buckets as packed arrays, and the totals go back only to the chunks that asked.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.arrays import to_binary_array, changes, flatten_bytes
from flightmart.llm.claims import CHUNK_BYTES
from flightmart.llm.tasks import arrow_schema, to_record_batch
from flightmart.operators.sizing import BROADCAST_ROWS

# `first` is the earliest document with the shingle. No window around it is a smaller set than
# `smallest`. That and `count` stop at the largest value of their type.
_COUNT_DTYPE = np.dtype(
    [
        ("shingle", "<u8"),
        ("first", "<i8"),
        ("count", "<u4"),
        ("smallest", "<u2"),
        ("is_asked", "?"),
    ]
)
_PACKED_COUNTS_SCHEMA = "chunk long, bucket long, tallies binary"

# So many 64-bit words per shingle make a sieve let through one other shingle in 512.
_BLOOM_FILTER_WORDS = 8


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of bounded size. It lets all its shingles through, and others as it fills."""

    words: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame) -> Self:
        """The sieve for the column `shingle`."""
        size = max(
            1,
            min(
                _BLOOM_FILTER_WORDS * rows.count(), BROADCAST_ROWS.of(rows.sparkSession)
            ),
        )
        word = F.shiftrightunsigned("shingle", 6) % size
        bits = F.bit_or(F.expr("shiftleft(1L, int(shingle & 63))"))
        places, values = rows.groupBy(word).agg(bits).toArrow().columns
        words = np.zeros(size, np.uint64)
        words[places.to_numpy()] = values.to_numpy().view(np.uint64)
        return cls(words)

    def lets_through(self, hashes: np.ndarray) -> np.ndarray:
        return self.words[(hashes >> 6) % len(self.words)] >> (hashes & 63) & 1 == 1


def aggregate_counts(*columns: np.ndarray) -> np.ndarray:
    """One tally per shingle, given `shingle`, `first`, `count`, `smallest` and `is_asked`."""
    return _aggregate_in_order(np.argsort(columns[0]), *columns)


def map_with_totals(
    regions: DataFrame,
    tally: Callable[[pa.RecordBatch], np.ndarray],
    respond: Callable[[pa.RecordBatch, np.ndarray], Iterable[list]],
    fields: str,
) -> DataFrame:
    """The columns `fields` that `respond` makes of each chunk of `regions` and its totals.

    `tally` gives a chunk's shingles as `tallied` does. The totals are tallies over all chunks, and
    cover every shingle that the chunk asked about and that an earlier document has.
    """
    total_bytes = regions.agg(F.sum(F.length("text"))).first()[0] or 0
    count = max(1, math.ceil(total_bytes / CHUNK_BYTES.of(regions.sparkSession)))
    chunks = regions.withColumn("chunk", F.pmod("region", count))
    parcel_schema = arrow_schema(_PACKED_COUNTS_SCHEMA)
    schema = arrow_schema(fields)

    def parcels_of(senders: np.ndarray, tallies: np.ndarray) -> pa.Table:
        buckets = ((tallies["shingle"] >> 32) * count >> 32).view(np.int64)
        firsts = np.flatnonzero(changes(senders, buckets))
        offsets = np.append(firsts, len(tallies)) * _COUNT_DTYPE.itemsize
        columns = [
            senders[firsts],
            buckets[firsts],
            to_binary_array(tallies.view(np.uint8), offsets),
        ]
        return pa.Table.from_batches([to_record_batch(columns, parcel_schema)])

    def send(key: tuple, rows: pa.Table) -> pa.Table:
        tallies = tally(pa.concat_batches(rows.to_batches()))
        return parcels_of(np.full(len(tallies), key[0].as_py()), tallies)

    def add_up(parcels: pa.Table) -> pa.Table:
        data, offsets = flatten_bytes(parcels["tallies"])
        senders = np.repeat(
            parcels["chunk"].to_numpy(), np.diff(offsets) // _COUNT_DTYPE.itemsize
        )
        answered, totals = _lookup_totals(data.view(_COUNT_DTYPE))
        return parcels_of(senders[answered], totals)

    # Responses may far outnumber the shingles, and unlike a cogroup this can give them bit by bit.
    def hand_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.concat_batches(list(batches))
        if len(totals := flatten_bytes(rows["tallies"])[0].view(_COUNT_DTYPE)):
            for columns in respond(rows.filter(rows["tallies"].is_null()), totals):
                yield to_record_batch(columns, schema)

    sent = chunks.groupBy("chunk").applyInArrow(send, _PACKED_COUNTS_SCHEMA)
    answers = sent.groupBy("bucket").applyInArrow(add_up, _PACKED_COUNTS_SCHEMA)
    together = chunks.unionByName(answers, allowMissingColumns=True)
    return together.groupBy("chunk").applyInArrow(hand_back, fields)


def _aggregate_in_order(order: np.ndarray, *columns: np.ndarray) -> np.ndarray:
    """As `tallied`, given the `order` of the shingles."""
    shingle, first, count, smallest, is_asked = (column[order] for column in columns)
    groups = np.flatnonzero(changes(shingle))
    tallies = np.empty(len(groups), _COUNT_DTYPE)
    tallies["shingle"], tallies["first"] = shingle[groups], np.minimum.reduceat(
        first, groups
    )
    tallies["count"] = np.add.reduceat(count.astype(np.int64), groups).clip(
        max=2**32 - 1
    )
    tallies["smallest"] = np.minimum.reduceat(smallest, groups).clip(max=2**16 - 1)
    tallies["is_asked"] = np.logical_or.reduceat(is_asked, groups)
    return tallies


def _lookup_totals(tallies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which tallies asked about a shingle that may have come earlier, and their totals."""
    columns = [np.ascontiguousarray(tallies[name]) for name in _COUNT_DTYPE.names]
    shingle, first, count, _, is_asked = columns
    order = np.argsort(shingle)
    totals = _aggregate_in_order(order, *columns)
    total_of = np.empty_like(order)
    total_of[order] = np.cumsum(changes(shingle[order])) - 1
    answered = np.flatnonzero(
        is_asked & ((totals["first"][total_of] < first) | (count > 1))
    )
    return answered, totals.take(total_of[answered])
