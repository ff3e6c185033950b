"""Candidate generation for similar shingle windows, using an exact prefix filter.

A similar window can miss only a few of a query window's shingles, so it must contain one of the
rarest few. These are the query window's probes, and only their postings (`holders`) need to be
compared with it. A window with too many shingles that appear in no earlier text gets no probes,
however common its other shingles are.

A source window with duplicate shingles is a smaller set and may miss more. Such windows are indexed
individually, with their `size` and the shingle's `slot` (its offset in the window), so the extra
probes match only those. Only postings that could match a probe are emitted; otherwise a run of one
repeated word would fill every slot.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm import arrays
from flightmart.llm.compact_windows import Shingles, interval_coverage, build_shingles
from flightmart.llm.shingle_counts import BloomFilter, map_with_totals, aggregate_counts
from flightmart.llm.tasks import (
    arrow_schema,
    to_record_batch,
    materialise_and_clean_shuffle,
)

# Wildcard slot representing all windows without duplicate shingles.
_ANY_SLOT = -1

# Number of windows or shingles expanded in memory at a time.
_BLOCK_SIZE = 1 << 12

# Widens the bounds so that floating-point error cannot cause false negatives.
_TOLERANCE = 1e-9

_SHINGLES_SCHEMA = "shingle long, doc_id long, region long, word int"
_PROBES_SCHEMA = (
    f"{_SHINGLES_SCHEMA}, text_key long, slot int, window int, start long, end long, least int, "
    "most int, count long"
)


@dataclass(frozen=True)
class PrefixFilter:
    """Finds all positions where a window of `width` shingles could reach `similarity`."""

    shingle_words: int
    width: int
    similarity: float

    def probes_and_holders(self, regions: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the probes of all query windows and the postings of their shingles in `regions`.

        A `region` is the `text` starting at byte `start` of a `doc_id` and `text_key`. If
        `has_candidate` is set, its windows are queried unless they start within the `settled` byte
        ranges. A probe matches postings with the same `shingle` and `slot` whose `size` is between
        `least` and `most`. A posting's `count` is the frequency of its shingle.
        """
        probes = materialise_and_clean_shuffle(
            map_with_totals(regions, self._tallies, self._probes, _PROBES_SCHEMA),
            "probes",
        )
        bound_exprs = map(
            F.expr, ["min(least) least", "max(most) most", "max(doc_id) latest"]
        )
        probe_bounds = materialise_and_clean_shuffle(
            probes.groupBy("shingle", "slot", "count").agg(*bound_exprs), "probed"
        )
        size = F.when(F.col("slot") == _ANY_SLOT, self.width).otherwise(
            F.get("sizes", "slot")
        )
        postings = (
            self._places_in(regions, BloomFilter.of(probe_bounds))
            .join(probe_bounds, "shingle")
            .withColumn("size", size)
            .where("doc_id < latest AND size BETWEEN least AND most")
            .where((F.col("slot") == _ANY_SLOT) | (F.col("size") < self.width))
        )
        return (
            probes.drop("count"),
            postings.select(
                "shingle", "doc_id", "region", "word", "count", "slot", "size"
            ),
        )

    def _places_in(self, regions: DataFrame, bloom_filter: BloomFilter) -> DataFrame:
        fields = f"{_SHINGLES_SCHEMA}, sizes array<int>"
        schema = arrow_schema(fields)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from (
                    to_record_batch(columns, schema)
                    for columns in self._places(batch, bloom_filter)
                )

        return regions.select("doc_id", "region", "text").mapInArrow(
            process_partition, fields
        )

    def _tallies(self, batch: pa.RecordBatch) -> np.ndarray:
        """Count all shingles in the batch, requesting totals for those in query windows."""
        shingles = self._shingles(batch)
        is_queried = self._covered(self._is_open(batch, shingles))
        min_sizes = arrays.sliding_reduce(
            self._padded_sizes(shingles), np.minimum, self.width
        )
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(shingles.bounds))
        columns = (
            shingles.hashes,
            doc_ids,
            np.ones(len(doc_ids), np.uint8),
            min_sizes,
            is_queried,
        )
        positions = np.flatnonzero(_window_start_mask(shingles, 1))
        return aggregate_counts(*(column[positions] for column in columns))

    def _places(
        self, batch: pa.RecordBatch, bloom_filter: BloomFilter
    ) -> Iterator[list]:
        """Yield the shingle occurrences that pass the Bloom filter.

        Each includes the set sizes of its enclosing windows if any of them contains duplicates.
        """
        width = self.width
        shingles = self._shingles(batch)
        sizes = self._padded_sizes(shingles)
        has_slots = arrays.sliding_reduce(sizes, np.minimum, width) < width
        for positions in _iter_index_blocks(
            _window_start_mask(shingles, 1) & bloom_filter.lets_through(shingles.hashes)
        ):
            enclosing_sizes = sliding_window_view(sizes, width)[
                positions[has_slots[positions]], ::-1
            ]
            offsets = arrays.sizes_to_offsets(width * has_slots[positions])
            size_lists = pa.ListArray.from_arrays(offsets, enclosing_sizes.ravel())
            yield [*_shingle_columns(batch, shingles, positions), size_lists]

    def _probes(self, batch: pa.RecordBatch, totals: np.ndarray) -> Iterator[list]:
        width = self.width
        similarity = self.similarity - _TOLERANCE
        shingles = self._shingles(batch)
        is_query_window = self._is_open(batch, shingles)
        is_queried = self._covered(is_query_window)
        counts, min_sizes = _lookup_seen_shingles(
            batch, shingles, np.flatnonzero(is_queried), totals
        )
        sizes = self._distinct(shingles, is_queried)
        can_match = is_query_window & (
            self._distinct(shingles, counts > 0) >= similarity * sizes
        )
        ranks = _rarity_ranks(
            shingles, counts, np.flatnonzero(self._covered(can_match))
        )
        doc_offsets = _document_offsets(batch)
        for windows in _iter_index_blocks(can_match):
            packed = np.sort(
                sliding_window_view(ranks, width)[windows] << 32 | np.arange(width)
            )
            positions = windows[:, None] + (packed & 0xFFFFFFFF)
            size = sizes[windows, None]
            is_first = np.ones(positions.shape, bool)
            is_first[:, 1:] = np.diff(packed >> 32) > 0

            # The maximum overlap with a source that lacks all rarer shingles bounds its size.
            max_overlap = size - np.cumsum(is_first, axis=1) + 1
            row, rank = np.nonzero(
                is_first & (counts[positions] > 0) & (max_overlap >= similarity * size)
            )
            window, position, max_overlap = (
                windows[row],
                positions[row, rank],
                max_overlap[row, rank],
            )
            max_size = np.minimum(
                max_overlap / similarity + max_overlap - sizes[window], width
            ).astype(np.int64)
            text_idx = np.searchsorted(shingles.bounds, window, "right") - 1
            key_columns = [
                *_shingle_columns(batch, shingles, position),
                batch["text_key"].to_numpy()[text_idx],
            ]
            bounds = [
                window - shingles.bounds[text_idx],
                shingles.starts[window] - doc_offsets[text_idx],
                shingles.ends[window + width + self.shingle_words - 2]
                - doc_offsets[text_idx],
                np.ceil(similarity * sizes[window]).astype(np.int64),
                max_size,
                counts[position],
            ]
            has_small_source = min_sizes[position] <= np.minimum(max_size, width - 1)
            yield [
                column[has_small_source]
                for column in (*key_columns, position - window, *bounds)
            ]
            any_slot = np.full(len(position), _ANY_SLOT)
            yield [
                column[max_size == width]
                for column in (*key_columns, any_slot, *bounds)
            ]

    def _shingles(self, batch: pa.RecordBatch) -> Shingles:
        return build_shingles(*arrays.flatten_bytes(batch["text"]), self.shingle_words)

    def _covered(self, window_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the shingles that lie in any selected window."""
        return arrays.sliding_reduce(
            np.pad(window_mask, (self.width - 1, 0)), np.logical_or, self.width
        )

    def _padded_sizes(self, shingles: Shingles) -> np.ndarray:
        """Return the set size of the window ending at each shingle, or `width` if there is none."""
        width = self.width
        sizes = self._distinct(shingles, _window_start_mask(shingles, 1))
        sizes = np.where(_window_start_mask(shingles, width), sizes, width).astype(
            np.int32
        )
        return np.pad(sizes, (width - 1, 0), constant_values=width)

    def _is_open(self, batch: pa.RecordBatch, shingles: Shingles) -> np.ndarray:
        text_idx, *endpoints = _explode_struct_lists(batch["settled"])
        first, last = np.searchsorted(
            shingles.starts, np.array(endpoints) + _document_offsets(batch)[text_idx]
        )
        has_candidate = np.repeat(
            np.asarray(batch["has_candidate"]), np.diff(shingles.bounds)
        )
        is_settled = interval_coverage(first, last, len(has_candidate)) > 0
        return _window_start_mask(shingles, self.width) & has_candidate & ~is_settled

    def _distinct(self, shingles: Shingles, mask: np.ndarray) -> np.ndarray:
        """Count the distinct shingles in each window, among those selected by `mask`."""
        width, gaps = self.width, shingles.steps_back
        duplicates = np.flatnonzero(gaps < width)
        may_repeat = np.zeros(len(mask), bool)
        may_repeat[duplicates] = may_repeat[duplicates - gaps[duplicates]] = True
        positions = np.flatnonzero(mask & may_repeat)
        packed = np.sort(pd.factorize(shingles.hashes[positions])[0] << 32 | positions)
        position = packed & 0xFFFFFFFF
        previous = np.where(arrays.changes(packed >> 32), -1, np.roll(position, 1))
        repeated_counts = interval_coverage(
            np.maximum(previous, position - width) + 1, position, len(mask)
        )
        unique_cumsum = np.cumsum(
            np.pad(mask & ~may_repeat, (1, width - 1)), dtype=np.int32
        )
        return repeated_counts + (unique_cumsum[width:] - unique_cumsum[:-width])


def _lookup_seen_shingles(
    batch: pa.RecordBatch, shingles: Shingles, positions: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Look up `count` and `smallest` for the shingles at `positions` that an earlier text contains.

    The result is indexed by word, with 0 for all other shingles.
    """
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(shingles.bounds))
    totals_idx = pd.Index(totals["shingle"].copy()).get_indexer(
        shingles.hashes[positions]
    )
    is_seen = (totals_idx >= 0) & (totals["first"][totals_idx] < doc_ids[positions])
    stats = np.zeros((2, len(doc_ids)), np.int64)
    stats[:, positions[is_seen]] = [
        totals[name][totals_idx[is_seen]] for name in ("count", "smallest")
    ]
    return stats


def _rarity_ranks(
    shingles: Shingles, counts: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Rank the distinct shingles at `positions` by ascending frequency."""
    order = positions[np.lexsort((shingles.hashes[positions], counts[positions]))]
    ranks = np.zeros(len(counts), np.int64)
    ranks[order] = np.cumsum(arrays.changes(counts[order], shingles.hashes[order]))
    return ranks


def _window_start_mask(shingles: Shingles, width: int) -> np.ndarray:
    """Return a mask of the words that start a full window of `width` shingles within their text."""
    ends = np.repeat(shingles.bounds[1:], np.diff(shingles.bounds))
    return np.arange(len(ends)) + width + shingles.words_per_shingle - 1 <= ends


def _iter_index_blocks(mask: np.ndarray) -> Iterator[np.ndarray]:
    positions = np.flatnonzero(mask)
    return (
        positions[start : start + _BLOCK_SIZE]
        for start in range(0, len(positions), _BLOCK_SIZE)
    )


def _shingle_columns(
    batch: pa.RecordBatch, shingles: Shingles, positions: np.ndarray
) -> list[np.ndarray]:
    """Return the `shingle`, `doc_id`, `region` and `word` columns for `positions`."""
    text_idx = np.searchsorted(shingles.bounds, positions, "right") - 1
    doc_id, region = (batch[name].to_numpy()[text_idx] for name in ("doc_id", "region"))
    return [
        shingles.hashes[positions].view(np.int64),
        doc_id,
        region,
        positions - shingles.bounds[text_idx],
    ]


def _document_offsets(batch: pa.RecordBatch) -> np.ndarray:
    """Return the offset in the batch's byte buffer at which each region's document would start."""
    return arrays.flatten_bytes(batch["text"])[1][:-1] - batch["start"].to_numpy()


def _explode_struct_lists(lists: pa.ListArray) -> list[np.ndarray]:
    """Explode lists of structs into parent row indices followed by one array per field."""
    return [
        column.to_numpy()
        for column in (lists.value_parent_indices(), *lists.flatten().flatten())
    ]
