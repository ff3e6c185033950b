"""Brute-force reference implementations of the text operators, for small inputs."""

import itertools
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping

import xxhash

Texts = Mapping[int, str | None]

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_rule_counts(text: str | None) -> dict[str, int]:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    starts = range(len(words) - 4)
    ngrams = Counter(tuple(words[n : n + 5]) for n in starts)
    repeated = {
        n + k for n in starts if ngrams[tuple(words[n : n + 5])] > 1 for k in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


def fingerprint(text: str | None) -> int:
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [words[n : n + 3] for n in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [xxhash.xxh64(" ".join(s).encode(), seed=42).intdigest() for s in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_pairs_within_distance(
    fingerprints: Mapping[int, int], max_distance: int
) -> set[tuple[int, int]]:
    return {
        (left_id, right_id)
        for left_id, right_id in itertools.combinations(sorted(fingerprints), 2)
        if ((fingerprints[left_id] ^ fingerprints[right_id]) % 2**64).bit_count()
        <= max_distance
    }


def find_connected_components(
    nodes: Iterable[int], edges: set[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def remove_repeated_spans(
    texts: Texts, width: int
) -> dict[int, tuple[bytes, list[tuple[int, int]]]]:
    """Return the retained bytes and the removed spans for each document."""
    seen_windows, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [data[n : n + width] for n in range(len(data) - width + 1)]
        removal_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen_windows:
                removal_mask[start : start + width] = b"x" * width
        seen_windows.update(windows)
        retained_bytes = bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )
        result[doc_id] = retained_bytes, [
            run.span() for run in re.finditer(b"x+", removal_mask)
        ]
    return result


def maximal_repeats(
    texts: Mapping[int, str], min_length: int
) -> dict[str, set[tuple[int, int]]]:
    """Map each maximal repeat shared by multiple ASCII texts to its (doc_id, offset) positions."""
    occurrences = defaultdict(set)
    for doc_id, text in texts.items():
        for start, end in itertools.combinations(range(len(text) + 1), 2):
            if end - start >= min_length:
                occurrences[text[start:end]].add((doc_id, start))

    def is_boundary(hits: set[tuple[int, int]], shift: int) -> bool:
        adjacent_chars = {
            texts[doc][pos + shift : pos + shift + 1] for doc, pos in hits
        }
        return len(adjacent_chars) > 1 or "" in adjacent_chars

    return {
        substring: hits
        for substring, hits in occurrences.items()
        if len({doc for doc, _ in hits}) > 1
        and is_boundary(hits, -1)
        and is_boundary(hits, len(substring))
    }


def build_shingle_set(words: list[str]) -> set[tuple[str, ...]]:
    return {tuple(words[n : n + 5]) for n in range(len(words) - 4)}


def max_window_similarity(text: str, source: str, window_size: int = 50) -> float:
    """Return the highest shingle Jaccard similarity between windows of `window_size` words."""
    windows = [
        [
            build_shingle_set(words[n : n + window_size])
            for n in range(len(words) - window_size + 1)
        ]
        for words in (text.lower().split(), source.lower().split())
    ]
    return max(
        (len(a & b) / len(a | b) for a, b in itertools.product(*windows)), default=0
    )


def find_nearest_neighbours(
    vectors: Mapping[int, list[float]], query_id: int, k: int
) -> list[tuple[float, int]]:
    candidate_ids = (vec_id for vec_id in vectors if vec_id != query_id)
    return sorted((math.dist(vectors[query_id], vectors[i]), i) for i in candidate_ids)[
        :k
    ]


def count_best_fit_decreasing_bins(lengths: Iterable[int], capacity: int) -> int:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (free for free in remaining_capacities if free >= length), default=capacity
        )
        if best_fit < capacity:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - length)
    return len(remaining_capacities)
