"""Exact substring deduplication with suffix arrays.

A single suffix array over the corpus would not fit in memory, and would mostly index unique text.
The corpus is therefore first reduced to passages and partitioned into bins, such that all
occurrences of any window of `min_length` bytes land in the same bin:

- A window's anchor (minimiser) is the smallest hash among its shorter substrings. Identical windows
  share an anchor, and adjacent windows usually do.
- A window's partition key (`route`) is the first document containing its anchor. The window is
  dropped if only one document contains that anchor. Consecutive windows with the same route are
  merged into one passage, so copied text is shuffled in one piece.
- Identical passages are deduplicated before scanning. A bin that is still oversized is
  repartitioned by anchor and, as a last resort, by individual window.

Each bin's enhanced suffix array then yields its maximal repeats with all their occurrences. Hashes
are used only for partitioning: repeats are identified by comparing bytes.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm import arrays
from flightmart.llm.claims import (
    Chunk,
    FirstClaims,
    distinct_texts,
    map_with_first_claims,
)
from flightmart.llm.repeat_extension import extend_to_maximal_repeats
from flightmart.llm.spans import remove_spans
from flightmart.llm.suffix_array import (
    IntervalTree,
    SuffixArray,
    enhanced_suffix_array,
    interval_tree,
)
from flightmart.llm.tasks import (
    arrow_schema,
    to_record_batch,
    materialise_and_clean_shuffle,
)
from flightmart.operators.sizing import SizeThreshold

# Maximum total bytes of distinct passages indexed by one suffix array.
MAX_BIN_BYTES = SizeThreshold("spark.flightmart.suffixBinBytes", 3 << 20)

# The target bin size is the limit divided by this factor, to allow for skew.
_HEADROOM = 6

# Very large texts are split into passages of about this size. In repetitive text, most are identical.
_PASSAGE_BYTES = 1 << 18

_WINDOW_BATCH_SIZE = 1 << 15
_ROW_BATCH_SIZE = 1 << 16

_PASSAGES_SCHEMA = "start long, route long, passage binary"
_OCCURRENCES_SCHEMA = "digest binary, start long, length long, source_id long, repeat_id long, is_open boolean"


@dataclass(frozen=True)
class _AnchorRuns:
    """Runs of `count` windows with the same anchor `key`, starting at offset `place` in `text`."""

    key: np.ndarray
    text: np.ndarray
    place: np.ndarray
    count: np.ndarray


@dataclass(frozen=True)
class _BinIndex:
    """A bin's suffix array, the document of each suffix, and the LCP interval tree.

    A passage found in multiple documents gets a duplicate suffix entry (`is_echo`), attributed to
    the last of them, so that it is detected as a repeat. An interval `is_open` if its match reaches
    the end of one of its suffixes: the passage ends there, but the text may continue.
    """

    suffixes: SuffixArray
    docs: np.ndarray
    is_echo: np.ndarray
    tree: IntervalTree
    is_open: np.ndarray


# Selects the occurrences to report, as batches of suffix indices and interval indices.
_OccurrenceReporter = Callable[[_BinIndex], Iterator[tuple[np.ndarray, np.ndarray]]]


def remove_repeats(docs: DataFrame, min_length: int = 50) -> DataFrame:
    """Remove substrings of at least `min_length` bytes that also occur under a smaller `doc_id`.

    Full texts are compared as unmodified UTF-8. Matches never cross document boundaries, and
    repeats within a single document are kept. All rows are returned, with the columns added by
    `remove_spans`. Rows with a null `doc_id` or `text` are left intact and don't affect other rows.
    Rows that share a `doc_id` are not deduplicated against each other.
    """
    occurrences = _find_occurrences(
        distinct_texts(docs), min_length, _covering_occurrences
    )
    duplicates = occurrences.where(F.col("source_id") < F.col("doc_id"))
    return remove_spans(
        docs, duplicates.withColumn("end", F.col("start") + F.col("length"))
    )


def find_maximal_repeats(docs: DataFrame, min_length: int = 50) -> DataFrame:
    """Find all occurrences of cross-document maximal repeats of at least `min_length` bytes.

    Returns `repeat_id`, `length`, `source_id` (the repeat's smallest `doc_id`), and the occurrence's
    `doc_id` and byte `start`. Each repeat is reported once, by the bin containing its first bytes,
    and is extended against the full documents if it reaches the end of a passage. Nulls are
    ignored, and duplicate rows count once.

    Nested repeats, as in highly repetitive text, can have far more occurrences than the text has
    bytes. `remove_repeats` never enumerates those.
    """
    texts = distinct_texts(docs)
    occurrences = extend_to_maximal_repeats(
        _find_occurrences(texts, min_length, _all_occurrences), texts
    )
    return occurrences.select("repeat_id", "length", "source_id", "doc_id", "start")


def _find_occurrences(
    texts: DataFrame, min_length: int, reporter: _OccurrenceReporter
) -> DataFrame:
    if min_length < 1:
        raise ValueError("a repeat has at least one byte")
    # Trade-off: longer anchors give fewer chance matches, while shorter ones change less often.
    anchor_length = math.ceil(0.64 * min_length)

    def compute_anchors(chunk: Chunk) -> _AnchorRuns:
        return _anchor_runs(chunk.data, chunk.offsets, min_length, anchor_length)

    def extract_shared_passages(
        chunk: Chunk, runs: _AnchorRuns, first_claims: FirstClaims
    ) -> list:
        text_idx, start, size, route = _extract_passages(runs, first_claims, min_length)
        buffer_start = chunk.offsets[text_idx] + start
        passages = arrays.excerpts(chunk.data, buffer_start, buffer_start + size)
        return [
            chunk.doc_ids[text_idx],
            chunk.text_keys[text_idx],
            start,
            route,
            passages,
        ]

    fields = f"doc_id long, text_key long, {_PASSAGES_SCHEMA}"
    shared = map_with_first_claims(
        texts, compute_anchors, extract_shared_passages, fields, with_places=False
    )
    passages = shared.withColumns(
        {"first_doc": F.col("doc_id"), "last_doc": F.col("doc_id")}
    )
    split_anchor_lengths = [anchor_length, min_length]
    return _scan_passages(
        passages, ["doc_id", "text_key"], min_length, split_anchor_lengths, reporter
    )


def _scan_passages(
    passages: DataFrame,
    key_columns: Sequence[str],
    min_length: int,
    split_anchor_lengths: Sequence[int],
    reporter: _OccurrenceReporter,
) -> DataFrame:
    """Find occurrences in `passages`, with offsets into the texts identified by `key_columns`."""
    digest = F.unhex(F.sha2("passage", 256))
    passages = materialise_and_clean_shuffle(
        passages.withColumn("digest", digest), "passages"
    )
    doc_range_exprs = F.min("first_doc").alias("first_doc"), F.max("last_doc").alias(
        "last_doc"
    )
    distinct = passages.groupBy("digest", "route", "passage").agg(*doc_range_exprs)
    distinct = materialise_and_clean_shuffle(
        distinct.withColumn("size", F.length("passage")), "distinct-passages"
    )

    limit = MAX_BIN_BYTES.of(passages.sparkSession)
    n_bins = 1 + _HEADROOM * (distinct.agg(F.sum("size")).first()[0] or 0) // limit
    binned = distinct.withColumn("bin", F.pmod(F.xxhash64("route"), n_bins))
    level = len(split_anchor_lengths)
    split_occurrences = None
    if split_anchor_lengths:
        bin_sizes = binned.groupBy("bin").agg(F.sum("size").alias("size"))
        oversized_bins = materialise_and_clean_shuffle(
            bin_sizes.where(F.col("size") > limit).select("bin"), "crowded"
        )
        if not oversized_bins.isEmpty():
            splits = _split_passages_by_anchor(
                binned.join(oversized_bins, "bin", "semi"),
                min_length,
                split_anchor_lengths[0],
            )
            split_occurrences = _scan_passages(
                splits, ["whole"], min_length, split_anchor_lengths[1:], reporter
            )
            binned = binned.join(oversized_bins, "bin", "anti")

    occurrences = _scan_bins(binned, level, min_length, reporter)
    if split_occurrences is not None:
        occurrences = occurrences.unionByName(
            split_occurrences.withColumnRenamed("whole", "digest")
        )
    passage_offsets = passages.select(
        *key_columns, "digest", F.col("start").alias("shift")
    )
    rebased = passage_offsets.join(occurrences, "digest").withColumn(
        "start", F.col("start") + F.col("shift")
    )
    return rebased.drop("digest", "shift")


def _split_passages_by_anchor(
    passages_df: DataFrame, min_length: int, anchor_length: int
) -> DataFrame:
    """Split passages wherever their anchor changes, using the anchor as the new `route`."""
    fields = f"whole binary, first_doc long, last_doc long, {_PASSAGES_SCHEMA}"
    schema = arrow_schema(fields)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = arrays.flatten_bytes(batch["passage"])
            runs = _anchor_runs(data, offsets, min_length, anchor_length)
            for batch_start in range(0, len(runs.key), _ROW_BATCH_SIZE):
                rows = slice(batch_start, batch_start + _ROW_BATCH_SIZE)
                buffer_start = offsets[runs.text[rows]] + runs.place[rows]
                passages = arrays.excerpts(
                    data, buffer_start, buffer_start + runs.count[rows] + min_length - 1
                )
                parent_columns = (
                    batch.drop_columns("passage").take(runs.text[rows]).columns
                )
                routes = runs.key[rows].view(np.int64)
                yield to_record_batch(
                    [*parent_columns, runs.place[rows], routes, passages], schema
                )

    return passages_df.select("digest", "first_doc", "last_doc", "passage").mapInArrow(
        split_batches, fields
    )


def _scan_bins(
    binned: DataFrame, level: int, min_length: int, reporter: _OccurrenceReporter
) -> DataFrame:
    schema = arrow_schema(_OCCURRENCES_SCHEMA)

    def scan_bin(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        passages = pa.Table.from_batches(batches).sort_by("digest")
        digests = passages["digest"].combine_chunks()
        index = _build_bin_index(passages, min_length)
        suffixes, tree = index.suffixes, index.tree
        base_id = level << 60 | key[0].as_py() << 28
        for suffix, repeat in reporter(index):
            position_columns = (
                digests.take(suffixes.passage[suffix]),
                suffixes.start[suffix],
            )
            repeat_columns = (
                tree.length[repeat],
                tree.first_doc[repeat],
                base_id + repeat,
            )
            yield to_record_batch(
                [*position_columns, *repeat_columns, index.is_open[repeat]], schema
            )

    return (
        binned.drop("route", "size")
        .groupBy("bin")
        .applyInArrow(scan_bin, _OCCURRENCES_SCHEMA)
    )


def _anchor_runs(
    data: np.ndarray, offsets: np.ndarray, width: int, anchor_length: int
) -> _AnchorRuns:
    """Return run-length encoded anchors for all windows of `width` bytes that fit within a text."""
    # Also end a run wherever windows start or stop crossing a text boundary.
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[np.maximum(offsets - width + 1, 0)] = True
    starts = [np.empty(0, np.int64)]
    keys = [np.empty(0, np.uint64)]
    for block_start in range(0, len(data) - width + 1, _WINDOW_BATCH_SIZE):
        block = data[block_start : block_start + _WINDOW_BATCH_SIZE + width - 1]
        hashes = arrays.byte_window_hashes(block, anchor_length)
        min_hashes = arrays.sliding_reduce(
            hashes, np.minimum, width - anchor_length + 1
        )
        run_starts = np.flatnonzero(
            arrays.changes(min_hashes)
            | is_boundary[block_start : block_start + len(min_hashes)]
        )
        starts.append(block_start + run_starts)
        keys.append(arrays.mixed(min_hashes[run_starts]))
    start = np.concatenate(starts)
    key = np.concatenate(keys)
    count = np.diff(start, append=len(data) - width + 1)
    text_idx = np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(start, offsets))
    )
    in_bounds = start + width <= offsets[text_idx + 1]
    return _AnchorRuns(
        key[in_bounds],
        text_idx[in_bounds],
        (start - offsets[text_idx])[in_bounds],
        count[in_bounds],
    )


def _extract_passages(
    runs: _AnchorRuns, first_claims: FirstClaims, width: int
) -> tuple[np.ndarray, ...]:
    """Merge consecutive shared runs with the same route into (text index, start, size, route)."""
    text_idx = runs.text[first_claims.which]
    position = runs.place[first_claims.which]
    count = runs.count[first_claims.which]
    skipped_windows = position - arrays.sizes_to_offsets(count)[:-1]
    routes = first_claims.doc_id
    first_runs = np.flatnonzero(
        arrays.changes(text_idx, routes, skipped_windows, position // _PASSAGE_BYTES)
    )
    return (
        text_idx[first_runs],
        position[first_runs],
        np.add.reduceat(count, first_runs) + width - 1,
        routes[first_runs],
    )


def _build_bin_index(passages: pa.Table, min_length: int) -> _BinIndex:
    data, offsets = arrays.flatten_bytes(passages["passage"])
    first_doc = passages["first_doc"].to_numpy()
    last_doc = passages["last_doc"].to_numpy()
    base_suffixes = enhanced_suffix_array(data, offsets, min_length)

    needs_duplicate = (base_suffixes.start == 0) & (first_doc < last_doc)[
        base_suffixes.passage
    ]
    base_idx = np.repeat(np.arange(len(needs_duplicate)), 1 + needs_duplicate)
    passage = base_suffixes.passage[base_idx]
    is_duplicate = ~arrays.changes(base_idx)
    lcp = np.where(
        np.roll(is_duplicate, -1),
        np.diff(offsets)[passage],
        base_suffixes.shared[base_idx],
    )
    suffixes = SuffixArray(
        passage, base_suffixes.start[base_idx], base_suffixes.left[base_idx], lcp
    )
    doc_ids = np.where(is_duplicate, last_doc[passage], first_doc[passage])
    tree = interval_tree(suffixes, doc_ids)
    reaches_passage_end = (
        suffixes.start + tree.length[tree.deepest] == np.diff(offsets)[passage]
    )
    is_open = (
        np.bincount(tree.deepest[reaches_passage_end], minlength=len(tree.length)) > 0
    )
    return _BinIndex(suffixes, doc_ids, is_duplicate, tree, is_open)


def _all_occurrences(index: _BinIndex) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every suffix of every left-diverse interval, skipping descendants of open intervals.

    An interval nested in an open one may be missing occurrences cut off by the end of a passage.
    """
    tree = index.tree
    is_complete = tree.climb_until(index.is_open)[tree.parent] == 0
    repeats = np.flatnonzero(tree.is_left_diverse & is_complete & (tree.length > 0))
    sizes = tree.high - tree.low
    batch_starts = np.flatnonzero(
        arrays.changes(np.cumsum(sizes[repeats]) // _ROW_BATCH_SIZE)
    )
    for batch in np.split(repeats, batch_starts[1:]):
        suffix = arrays.concat_ranges(tree.low[batch], sizes[batch])
        repeat = np.repeat(batch, sizes[batch])
        yield suffix[~index.is_echo[suffix]], repeat[~index.is_echo[suffix]]


def _covering_occurrences(index: _BinIndex) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each suffix's longest maximal repeat in an earlier document, covering shorter ones."""
    suffixes, tree = index.suffixes, index.tree
    longest = tree.climb_until(tree.is_left_diverse)[tree.deepest]
    earlier_doc_ancestor = tree.parent[
        tree.climb_until(tree.first_doc[tree.parent] < tree.first_doc)
    ]
    repeat = np.where(
        tree.first_doc[longest] < index.docs, longest, earlier_doc_ancestor[longest]
    )

    # Drop redundant occurrences that are contained in another one from the same passage.
    position = suffixes.passage << 32 | suffixes.start
    candidates = np.flatnonzero((repeat > 0) & ~index.is_echo)
    candidates = candidates[np.argsort(position[candidates])]
    max_end = np.maximum.accumulate(
        position[candidates] + tree.length[repeat[candidates]]
    )
    selected = np.concatenate(
        [candidates[arrays.changes(max_end)], np.flatnonzero(index.is_echo)]
    )
    yield selected, repeat[selected]
