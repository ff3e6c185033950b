"""The merge step of byte-pair encoding (BPE), vectorised over many independent fragments."""

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd

from flightmart.llm.arrays import sizes_to_offsets, concat_ranges

_NO_MERGE = np.iinfo(np.uint32).max

# Vectorised merging is quadratic in the fragment length, so longer fragments use a heap.
_MAX_VECTORISED_LENGTH = 48


class Merges:
    """Merge rules `(left id, right id, merged id)`, applied by rank, leftmost first on ties."""

    def __init__(self, rules: Sequence[tuple[int, int, int]], vocabulary_size: int):
        left, right, self._merged = np.array(rules, np.int32).reshape(-1, 3).T
        self._fence = vocabulary_size
        self._pairs = pd.Index(self._pair(left, right))
        if not self._pairs.is_unique:
            raise ValueError("a pair of tokens has two merge rules")
        self._rank_of = dict(zip(self._pairs.tolist(), range(len(rules))))

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the fragments of `symbols` delimited by `offsets`; return ids and new offsets."""
        ids = symbols.copy()
        starts = offsets[:-1]
        sizes = np.diff(offsets)
        merged_sizes = self._merge_in_step(ids, starts, sizes)
        for fragment_idx in np.flatnonzero(sizes > _MAX_VECTORISED_LENGTH):
            fragment = ids[starts[fragment_idx] : offsets[fragment_idx + 1]]
            tokens = self._merge_by_heap(fragment.tolist())
            fragment[: len(tokens)], merged_sizes[fragment_idx] = tokens, len(tokens)
        return ids[concat_ranges(starts, merged_sizes)], sizes_to_offsets(merged_sizes)

    def _merge_in_step(
        self, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Merge the short fragments in place and return the resulting sizes of all fragments.

        Fragments of equal length form the rows of a matrix, each ending in a sentinel that never
        merges. Each iteration applies one merge per row, then appends the next shorter fragments.
        """
        longest = sizes[sizes <= _MAX_VECTORISED_LENGTH].max(initial=1)
        merged_sizes = sizes.copy()
        active = np.empty(0, np.int64)
        tokens = np.empty((0, longest + 1), np.int32)
        ranks = np.empty((0, longest + 1), np.uint32)
        for size in range(longest, 0, -1):
            new_idx = np.flatnonzero(sizes == size)
            new_tokens = np.full((len(new_idx), size + 1), self._fence, np.int32)
            new_tokens[:, :size] = ids[starts[new_idx, None] + np.arange(size)]
            active = np.concatenate([active, new_idx])
            tokens = np.concatenate([tokens, new_tokens])
            ranks = np.concatenate(
                [ranks, self._ranks(new_tokens, np.roll(new_tokens, -1))]
            )

            rows = np.arange(len(active))
            pos = ranks.argmin(axis=1)
            best_ranks = ranks[rows, pos]
            done = best_ranks == _NO_MERGE
            ids[starts[active[done], None] + np.arange(size)] = tokens[done, :size]
            merged_sizes[active[done]] = size

            keep_mask = np.ones(tokens.shape, bool)
            keep_mask[done] = keep_mask[rows, pos + 1] = False
            tokens = tokens[keep_mask].reshape(-1, size)
            ranks = ranks[keep_mask].reshape(-1, size)
            active = active[~done]
            pos = pos[~done]
            merged = self._merged[best_ranks[~done]]
            rows = rows[: len(active)]
            tokens[rows, pos] = merged
            ranks[rows, pos - 1] = self._ranks(tokens[rows, pos - 1], merged)
            ranks[rows, pos] = self._ranks(merged, tokens[rows, pos + 1])
        return merged_sizes

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Merge one fragment using a doubly linked list with sentinels and a min-heap of pairs."""
        tokens = [self._fence, *symbols, self._fence]
        prev_pos = list(range(-1, len(tokens) - 1))
        next_pos = list(range(1, len(tokens) + 1))

        def get_rank(pos: int) -> int | None:
            return self._rank_of.get(
                tokens[pos] * (self._fence + 1) + tokens[next_pos[pos]]
            )

        positions = range(1, len(symbols))
        heap = sorted(
            (rank, pos) for pos in positions if (rank := get_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank != get_rank(pos):
                continue
            removed_pos = next_pos[pos]
            tokens[pos], tokens[removed_pos] = int(self._merged[rank]), self._fence
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for neighbour in (prev_pos[pos], pos):
                if (rank := get_rank(neighbour)) is not None:
                    heapq.heappush(heap, (rank, neighbour))
        return [token for token in tokens if token != self._fence]

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * np.int64(self._fence + 1) + right

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's rank. Unknown pairs map to -1, which wraps around to `_NO_MERGE`."""
        ranks = self._pairs.get_indexer(self._pair(left, right).ravel())
        return ranks.astype(np.uint32).reshape(left.shape)
