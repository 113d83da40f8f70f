"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def get_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, start + 1, ...` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Like `np.unique`, but always sort-based, which is much faster for hash values."""
    sorted_values = np.sort(values, axis=None)
    return sorted_values[mark_run_starts(sorted_values)]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into a single hash."""
    return splitmix64(first * np.uint64(_BASE) + second)


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of each sliding window, in linear time for any `width`."""
    num_windows = len(values) - width + 1
    if num_windows <= 0:
        return np.empty(0, np.uint64)
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, len(values)), out=prefix_sums[1:])
    return splitmix64(
        (prefix_sums[width:] - prefix_sums[:num_windows])
        * _powers(_INVERSE_BASE, num_windows)
    )


def make_rolling_hasher(
    width: int, max_length: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a reusable Karp-Rabin hasher (no finalizer) for `width` to `max_length` values."""
    powers = _powers(_BASE, max_length + 1)[1:]
    inverses = _powers(_INVERSE_BASE, max_length)

    def hash_windows(values: np.ndarray) -> np.ndarray:
        prefix_sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=prefix_sums[1:])
        return (prefix_sums[width:] - prefix_sums[:-width]) * inverses[
            : len(prefix_sums) - width
        ]

    return hash_windows


def rolling_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum hash in each `width`-sized window, taking the first on ties."""
    index_mask = np.uint64(2**32 - 1)
    minima = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & index_mask).view(np.int64)


def to_binary_array(data: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of `data` between consecutive row offsets."""
    data = np.ascontiguousarray(data)
    byte_offsets = (
        row_offsets.astype(np.int64) * data.itemsize * int(np.prod(data.shape[1:]))
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data.reshape(-1))]
    return pa.Array.from_buffers(pa.large_binary(), len(row_offsets) - 1, buffers).cast(
        pa.binary()
    )


def gather_byte_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Gather byte slices into an Arrow array. They may overlap and should be of similar length."""
    max_length = int(lengths.max(initial=1))
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, max_length)), max_length
    )[starts]
    mask = np.arange(max_length, dtype=lengths.dtype) < lengths[:, None]
    return to_binary_array(windows[mask], lengths_to_offsets(lengths))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of Arrow strings, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
