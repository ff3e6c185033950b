"""Enhanced suffix array and longest common prefix (LCP) interval tree for one bin of passages.

Suffixes that share a prefix are contiguous in the array. Each such LCP interval is a right-maximal
repeat. If its suffixes are not all preceded by the same byte, it is also left-maximal: it is a
maximal repeat, and the interval lists all its occurrences
(Abouelhoda, Kurtz and Ohlebusch, 2004).
"""

from dataclasses import dataclass
from operator import attrgetter

import numpy as np
import pandas as pd
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from flightmart.llm.arrays import byte_window_hashes, changes, excerpts, concat_ranges

# Sentinel for the preceding byte at the start of a passage or in a left-diverse interval.
DIVERSE = -1


@dataclass(frozen=True)
class SuffixArray:
    """Sorted suffixes, each identified by its `passage` and its `start` offset in that passage.

    `left` is the byte preceding a suffix. `shared` is the length of its LCP with the next suffix,
    or 0 if that is below the minimum repeat length.
    """

    passage: np.ndarray
    start: np.ndarray
    left: np.ndarray
    shared: np.ndarray


@dataclass(frozen=True)
class IntervalTree:
    """LCP interval tree. Interval n spans suffixes [`low[n]`, `high[n]`) with LCP `length[n]`.

    Interval 0 is the root, of length 0. `deepest` maps each suffix to its innermost interval.
    """

    deepest: np.ndarray
    length: np.ndarray
    low: np.ndarray
    high: np.ndarray
    first_doc: np.ndarray
    parent: np.ndarray
    is_left_diverse: np.ndarray

    def climb_until(self, condition: np.ndarray) -> np.ndarray:
        """Return each interval's nearest ancestor-or-self that meets `condition`, or the root."""
        ancestors = np.where(condition, np.arange(len(condition)), self.parent)
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors


@dataclass(slots=True)
class _Interval:
    number: int
    length: int
    low: int
    left: int
    first_doc: int
    high: int = 0
    parent: int = 0


def enhanced_suffix_array(
    data: np.ndarray, offsets: np.ndarray, min_length: int
) -> SuffixArray:
    """Build the suffix array of the passages at `offsets`, for repeats of `min_length`+ bytes.

    The array is sparse. A suffix is omitted if its first `min_length` bytes are always preceded by
    the same byte, since no maximal repeat starts there. A duplicated text keeps only its first
    suffix.
    """
    left = np.roll(data, 1).astype(np.int16)
    left[offsets[:-1]] = DIVERSE
    starts = _branching_starts(data, offsets, left, min_length)
    passage = np.searchsorted(offsets, starts, "right") - 1
    order, lcp = _sorted_suffixes(data, starts, offsets[passage + 1], min_length)
    lcp[lcp < min_length] = 0
    starts, passage = starts[order], passage[order]
    return SuffixArray(
        passage, starts - offsets[passage], left[starts], np.append(lcp, 0)
    )


def interval_tree(suffixes: SuffixArray, doc_ids: np.ndarray) -> IntervalTree:
    """Build the LCP interval tree in one stack-based pass. `doc_ids` has one entry per suffix."""
    intervals = [_Interval(0, 0, 0, DIVERSE, 0)]
    stack, deepest = intervals.copy(), []

    def attach_to_parent(lcp: int, low: int, left: int, first_doc: int) -> int:
        """Attach a suffix or closed interval to its parent, opening the parent if needed."""
        top = stack[-1]
        if lcp > top.length:
            top = _Interval(len(intervals), lcp, low, left, first_doc)
            intervals.append(top)
            stack.append(top)
        if left != top.left:
            top.left = DIVERSE
        if first_doc < top.first_doc:
            top.first_doc = first_doc
        return top.number

    entries = zip(suffixes.shared.tolist(), suffixes.left.tolist(), doc_ids.tolist())
    for index, (lcp, left, doc_id) in enumerate(entries):
        deepest.append(attach_to_parent(lcp, index, left, doc_id))
        while lcp < stack[-1].length:
            closed = stack.pop()
            closed.high = index + 1
            closed.parent = attach_to_parent(
                lcp, closed.low, closed.left, closed.first_doc
            )

    def collect_field(name: str) -> np.ndarray:
        return np.fromiter(map(attrgetter(name), intervals), np.int64)

    columns = map(collect_field, ("length", "low", "high", "first_doc", "parent"))
    return IntervalTree(np.array(deepest), *columns, collect_field("left") == DIVERSE)


def _branching_starts(
    data: np.ndarray, offsets: np.ndarray, left: np.ndarray, width: int
) -> np.ndarray:
    """Return the start offsets of left-diverse windows of `width` bytes.

    A window is left-diverse if its occurrences have different preceding bytes or one of them
    starts a passage. Windows are grouped by hash; a collision only retains a few extra suffixes.
    """
    starts = concat_ranges(offsets[:-1], np.diff(offsets) - width + 1)
    group_ids, hashes = pd.factorize(byte_window_hashes(data, width)[starts])
    left = left[starts]
    reference_left = np.empty(len(hashes), np.int16)
    reference_left[group_ids] = left
    is_left_diverse = np.zeros(len(hashes), bool)
    is_left_diverse[
        group_ids[(left != reference_left[group_ids]) | (left == DIVERSE)]
    ] = True
    return starts[is_left_diverse[group_ids]]


def _sorted_suffixes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and LCP array of the suffixes from `starts` to `ends`.

    Equal windows are either all retained or all omitted. Each suffix is therefore a sequence of
    phrases, each extending through the next retained window, and equal suffixes split identically.
    Phrases are sorted bytewise, and the sequences by prefix doubling.
    """
    count = len(starts)
    is_last = np.roll(changes(ends), -1)
    phrases = excerpts(
        data, starts, np.where(is_last, ends, np.roll(starts, -1) + width)
    )
    # Append a sentinel of rank 0 to mark the end of a phrase sequence.
    rank = np.append(
        pc.rank(phrases, tiebreaker="dense").to_numpy().astype(np.int32), np.int32(0)
    )
    jump = np.append(np.where(is_last, count, np.arange(1, count + 1)), count).astype(
        np.int32
    )
    levels = []
    while True:
        levels.append((rank, jump))
        next_rank = np.unique(
            rank * np.int64(count + 1) + rank[jump], return_inverse=True
        )[1]
        if next_rank.max() == rank.max():
            break
        rank = next_rank.astype(np.int32)
        jump = jump[jump]

    order = np.argsort(rank[:count], kind="stable")
    lcp = (ends - starts)[order[:-1]]
    unequal = np.flatnonzero(np.diff(rank[order]))
    idx_a, idx_b = order[unequal], order[unequal + 1]
    for rank, jump in reversed(levels):
        equal = rank[idx_a] == rank[idx_b]
        idx_a = np.where(equal, jump[idx_a], idx_a)
        idx_b = np.where(equal, jump[idx_b], idx_b)
    max_lengths = np.minimum(ends[idx_a] - starts[idx_a], ends[idx_b] - starts[idx_b])
    matched_bytes = starts[idx_a] - starts[order[unequal]]
    lcp[unequal] = matched_bytes + _common_prefixes(
        data, starts[idx_a], starts[idx_b], max_lengths
    )
    return order, lcp


def _common_prefixes(
    data: np.ndarray,
    starts_a: np.ndarray,
    starts_b: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Compute the LCP length of each offset pair, up to `max_lengths`, using doubling strides."""
    lengths = np.zeros(len(starts_a), np.int64)
    active = np.arange(len(starts_a))
    stride = 16
    padded = np.concatenate(
        [data, np.zeros(max_lengths.max(initial=0) + stride, np.uint8)]
    )
    while len(active):
        windows = sliding_window_view(padded, stride)
        matched = lengths[active]
        mismatches = (
            windows[starts_a[active] + matched] != windows[starts_b[active] + matched]
        )
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), stride)
        active = active[~has_mismatch & (lengths[active] < max_lengths[active])]
        stride = 2 * stride
    return np.minimum(lengths, max_lengths)
