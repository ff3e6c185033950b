"""Compute the min-hashes of all subsequences of a text as compact windows (Peng et al., 2023).

Every token is hashed. All subsequences that contain the smallest hash of a text have it as their
min-hash, and the same applies recursively to its left and right. This recursion forms the Cartesian
tree of the hashes. Each node is a compact window, representing all subsequences that lie within its
subtree and contain its token. Here the tokens are word shingles.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from flightmart.llm import arrays

_TO_LOWER_AND_SPACES = bytes.maketrans(
    arrays.WHITE_SPACE, b" " * len(arrays.WHITE_SPACE)
).lower()

# Texts are shingled in blocks of about this size, so that the arrays fit in the CPU cache.
_BLOCK_BYTES = 1 << 17

# Break ties between equal hashes with a hash of their position; otherwise a text that repeats one
# word would produce a degenerate tree. The hash is invertible, so a minimum's position can be
# recovered from its value.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)
_HIGH_32_BITS_MASK = np.uint64(0xFFFFFFFF << 32)


@dataclass(frozen=True)
class Shingles:
    """The words of many texts in flat arrays. Text n spans `bounds[n]` to `bounds[n + 1]`.

    Word i covers the bytes from `starts[i]` up to `ends[i]`. `hashes[i]` is the hash of the shingle
    starting at word i, and is invalid if that shingle runs past the end of its text.
    """

    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    words_per_shingle: int

    @cached_property
    def steps_back(self) -> np.ndarray:
        """A lower bound on the distance from each shingle to its previous occurrence."""
        entries = np.sort(
            self.hashes << 32 | np.arange(len(self.hashes), dtype=np.uint64)
        )
        repeats = np.flatnonzero(~arrays.changes(entries >> 32))
        distances = np.full(len(entries), np.iinfo(np.uint32).max, np.uint32)
        distances[entries[repeats].astype(np.uint32)] = (
            entries[repeats] - entries[repeats - 1]
        )
        return distances


@dataclass(frozen=True)
class Windows:
    """Fixed-width subsequences starting from `first` to `last` have their min-hash at `centre`."""

    first: np.ndarray
    last: np.ndarray
    centre: np.ndarray


def build_shingles(
    data: np.ndarray, offsets: np.ndarray, words_per_shingle: int
) -> Shingles:
    """Shingle the texts delimited by `offsets`, ASCII-lowercased and split on ASCII whitespace."""
    block_starts = np.flatnonzero(arrays.changes(offsets // _BLOCK_BYTES))
    blocks = [
        offsets[low : high + 1] for low, high in pairwise([*block_starts, len(offsets)])
    ]
    parts = (_shingle_block(data, block, words_per_shingle) for block in blocks)
    starts, ends, hashes = map(np.concatenate, zip(*parts))
    return Shingles(
        np.searchsorted(starts, offsets), starts, ends, hashes, words_per_shingle
    )


def compact_windows(shingles: Shingles, width: int, functions: int) -> list[Windows]:
    """Return, per hash function, the sorted windows for all subsequences of `width` shingles."""
    starts = shingles.bounds[:-1]
    ends = shingles.bounds[1:] - shingles.words_per_shingle + 1
    windows = []
    hashes = np.empty_like(shingles.hashes)
    for multiplier in arrays.mixed(
        np.arange(1, functions + 1, dtype=np.uint64)
    ) | np.uint64(1):
        np.multiply(shingles.hashes, multiplier, out=hashes)
        left, centre, right = _cartesian_nodes(hashes, starts, ends, width)
        first = np.maximum(left, centre - width + 1)
        last = np.minimum(centre, right - width)
        windows.append(Windows(first, last, centre))
    return windows


def intersect_windows(
    band: list[Windows], shingles: Shingles, width: int
) -> tuple[Windows, np.ndarray]:
    """Return the intersections of an LSH band's windows, and their combined signatures.

    Each hash function's windows cover every start position exactly once, so an intersection begins
    wherever any window begins. Centres are taken from the first hash function.
    """
    merged = np.sort(
        np.concatenate([windows.first << 16 | n for n, windows in enumerate(band)])
    )
    first = merged >> 16
    function_ids = merged & 0xFFFF
    group_ends = np.flatnonzero(np.roll(arrays.changes(first), -1))
    first = first[group_ends]
    last = np.iinfo(np.int64).max
    signature = np.uint64(0)
    for n, windows in reversed(list(enumerate(band))):
        window_idx = np.cumsum(function_ids == n)[group_ends] - 1
        last = np.minimum(last, windows.last[window_idx])
        centre = windows.centre[window_idx]
        signature = arrays.mixed(signature + shingles.hashes[centre])

    # The tree picks an arbitrary occurrence of a repeated shingle. Merge equal adjacent windows and
    # move each centre to the first occurrence, so that identical passages get identical windows.
    skipped_starts = first - arrays.sizes_to_offsets(last - first + 1)[:-1]
    run_starts = np.flatnonzero(arrays.changes(signature, skipped_starts))
    first = first[run_starts]
    last = last[np.roll(run_starts, -1) - 1]
    centre = centre[run_starts]
    if len(repeats := np.flatnonzero(shingles.steps_back[centre] <= centre - first)):
        candidates = sliding_window_view(shingles.hashes, width)[first[repeats]]
        matches_centre = candidates == shingles.hashes[centre[repeats], None]
        centre[repeats] = first[repeats] + matches_centre.argmax(axis=1)
    return Windows(first, last, centre), signature[run_starts]


def sliding_jaccard(
    left: np.ndarray, right: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Compute the exact sliding-window Jaccard similarity of two aligned token sequences.

    For each position, return the similarity of the two sets of `width` tokens starting there, and
    whether the token in `left` occurs anywhere in `right`.
    """
    length = len(left)
    tokens, vocabulary = pd.factorize(np.column_stack([left, right]).ravel())
    entries = np.sort(tokens << 32 | np.arange(2 * length))

    def count_distinct(sorted_entries: np.ndarray) -> np.ndarray:
        """Count distinct tokens per window by counting only each token's first occurrence in it."""
        positions = (sorted_entries & 0xFFFFFFFF) >> 1
        previous = np.where(
            arrays.changes(sorted_entries >> 32), -1, np.roll(positions, 1)
        )
        return interval_coverage(
            np.maximum(previous, positions - width) + 1, positions, length
        )

    union = count_distinct(entries)
    intersection = (
        sum(count_distinct(entries[entries & 1 == side]) for side in (0, 1)) - union
    )
    in_right = np.zeros(len(vocabulary), bool)
    in_right[tokens[1::2]] = True
    return intersection / union, in_right[tokens[::2]]


def interval_coverage(first: np.ndarray, last: np.ndarray, length: int) -> np.ndarray:
    """Count the inclusive intervals `[first, last]` that cover each of `length` positions."""
    deltas = np.bincount(first, minlength=length + 1) - np.bincount(
        last + 1, minlength=length + 1
    )
    return np.cumsum(deltas[:length])


def _shingle_block(
    data: np.ndarray, offsets: np.ndarray, words_per_shingle: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the `starts`, `ends` and `hashes` of the texts delimited by `offsets`."""
    base = offsets[0]
    text = data[offsets[0] : offsets[-1]].tobytes()
    normalised = np.frombuffer(text.translate(_TO_LOWER_AND_SPACES), np.uint8)
    in_word = np.concatenate([[False], normalised != ord(" "), [False]])
    is_edge = in_word[1:] != in_word[:-1]
    is_edge[offsets - base] = True
    starts = np.flatnonzero(is_edge & in_word[1:])
    ends = np.flatnonzero(is_edge & in_word[:-1])
    word_hashes = _word_hashes(normalised, starts, ends - starts)
    padded = np.concatenate([word_hashes, np.zeros(words_per_shingle, np.uint64)])
    return (
        starts + base,
        ends + base,
        arrays.sliding_hashes(padded, words_per_shingle)[:-1],
    )


def _word_hashes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each word by summing the hashes of its 8-byte parts, each mixed with its offset."""

    def hash_parts(word_idx: np.ndarray | slice, offsets: np.ndarray) -> np.ndarray:
        part_sizes = np.minimum(8, sizes[word_idx] - offsets)
        values = arrays.leading_bytes(data, starts[word_idx] + offsets, part_sizes)
        return arrays.mixed(
            arrays.mixed(values.byteswap(inplace=True)) + offsets.view(np.uint64)
        )

    hashes = hash_parts(slice(None), np.zeros(1, np.int64))
    long_idx = np.flatnonzero(sizes > 8)
    extra_parts = (sizes[long_idx] - 1) // 8
    extra_hashes = hash_parts(
        np.repeat(long_idx, extra_parts), 8 * arrays.concat_ranges(1, extra_parts)
    )
    hashes[long_idx] += np.add.reduceat(
        extra_hashes, arrays.sizes_to_offsets(extra_parts)[:-1]
    )
    return hashes


def _cartesian_nodes(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return `left`, `centre` and `right`, in order, for all subtrees of at least `width` tokens.

    The trees of all texts are built together, level by level, by splitting each remaining interval
    at its minimum. Intervals are indexed both into all tokens and into the min-hash candidates.
    """
    candidates = _min_hash_candidates(hashes, width)
    tie_breaks = np.arange(len(candidates), dtype=np.uint32) * np.uint32(
        _HASH_MULTIPLIER
    )
    ranks = np.append(
        hashes[candidates] & _HIGH_32_BITS_MASK | tie_breaks, _HIGH_32_BITS_MASK
    )
    left, right = np.zeros((2, len(candidates)), np.int64)
    low = np.searchsorted(candidates, starts)
    high = np.searchsorted(candidates, ends)
    while len(active := np.flatnonzero(ends - starts >= width)):
        starts = starts[active]
        ends = ends[active]
        low = low[active]
        high = high[active]
        min_ranks = np.minimum.reduceat(ranks, _interleave(low, high))[::2]
        node = (
            min_ranks.astype(np.uint32) * np.uint32(_HASH_MULTIPLIER_INVERSE)
        ).astype(np.int64)
        left[node], right[node], centre = starts, ends, candidates[node]
        starts = _interleave(starts, centre + 1)
        ends = _interleave(centre, ends)
        low = _interleave(low, node + 1)
        high = _interleave(node, high)
    nodes = np.flatnonzero(right > 0)
    return left[nodes], candidates[nodes], right[nodes]


def _min_hash_candidates(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the positions that may be the minimum of `width` hashes, based on the top 16 bits."""
    if len(hashes) < width:
        return np.arange(0)
    high_bits = hashes.astype("<u8", copy=False).view("<u2")[3::4].copy()
    padding = np.zeros(width - 1, high_bits.dtype)
    minima = np.concatenate(
        [padding, arrays.sliding_reduce(high_bits, np.minimum, width), padding]
    )
    return np.flatnonzero(high_bits == arrays.sliding_reduce(minima, np.maximum, width))


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    result = np.empty(2 * len(even), even.dtype)
    result[::2], result[1::2] = even, odd
    return result
