"""Array helpers for the work that a task does on one batch of texts."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\v\f\r"

# 2**64 divided by the golden ratio, the usual multiplier for spreading integers.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def byte_lookup_table(members: bytes) -> np.ndarray:
    """A table that tells for each byte value whether it is among `members`."""
    return np.isin(np.arange(256), list(members))


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values' bytes end to end, and the offsets at which they meet. Null counts as empty."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of `items`, cut at `offsets`, which count items."""
    buffers = [
        None,
        pa.py_buffer(offsets * np.int64(items.itemsize)),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def excerpts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes from each start to its end. Excerpts may overlap."""
    whole = data.tobytes()
    parts = (whole[start:end] for start, end in zip(starts.tolist(), ends.tolist()))
    return pa.array(parts, pa.large_binary(), size=len(starts))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """For each start in turn, so many consecutive integers."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where parts of these sizes start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def changes(*columns: np.ndarray) -> np.ndarray:
    """True in the first place, and wherever some column differs from the place before."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit integers."""
    values = values * _GOLDEN_RATIO_64
    values ^= values >> np.uint64(32)
    values *= _GOLDEN_RATIO_64
    return values


def leading_bytes(
    data: np.ndarray, places: np.ndarray | slice, sizes: np.ndarray
) -> np.ndarray:
    """The 1 to 8 bytes that start at each place, as an integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data), "<u8", padded, strides=1)
    return eights[places] << (64 - 8 * sizes).astype(np.uint64)


def sliding_reduce(
    values: np.ndarray, combine: Callable, width: int, covered: int = 1
) -> np.ndarray:
    """Fold every window of `width` places by doubling, given values that cover `covered` each.

    The last two halves may overlap, which suits a minimum or a hash.
    """
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def sliding_hashes(values: np.ndarray, width: int, covered: int = 1) -> np.ndarray:
    """A 64-bit hash of every window of `width` places."""
    return mixed(
        sliding_reduce(values, lambda head, tail: mixed(head) + tail, width, covered)
    )


def byte_window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every window of `width` bytes."""
    covered = min(8, width)
    whole = slice(0, max(0, len(data) - covered + 1))
    return sliding_hashes(leading_bytes(data, whole, np.array(covered)), width, covered)
