"""NumPy helpers for hashing and for runs of equal or consecutive values."""

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64-bit values with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += _GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def row_hashes(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash for each row of equal-length integer columns."""
    hashes = mix64(columns[0])
    for column in columns[1:]:
        hashes = mix64(hashes ^ column.astype(np.uint64, copy=False))
    return hashes


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` hashes, indexed by the window's start position."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, window_size):
        combined *= _FIRST
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)


def narrowed(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest unsigned dtype that fits them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=bounds[1:])
    return bounds


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def run_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum integer or boolean values between consecutive `bounds`. Empty runs sum to 0."""
    return np.diff(sizes_to_bounds(values)[bounds])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its offset within that run."""
    run_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        run_indices,
        np.arange(len(run_indices)) - sizes_to_bounds(sizes)[run_indices],
    )


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking all occurrences of duplicated values."""
    order = np.argsort(values)
    sorted_values = values[order]
    duplicate_indices = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    mask = np.zeros(len(values), bool)
    mask[order[duplicate_indices]] = mask[order[duplicate_indices + 1]] = True
    return mask


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one representative index per distinct value, and each element's dictionary code."""
    encoded = pa.array(values).dictionary_encode()
    unique_indices = np.zeros(len(encoded.dictionary), np.int64)
    codes = encoded.indices.to_numpy()
    unique_indices[codes] = np.arange(len(codes))
    return unique_indices, codes


def positions_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value and its indices. Values must be non-negative integers."""
    values = narrowed(values)
    order = np.argsort(values, kind="stable")
    for start, end in itertools.pairwise(run_bounds(values[order])):
        yield int(values[order[start]]), order[start:end]


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Split into slices whose total weight, excluding the first element, is below `max_weight`."""
    bounds = run_bounds(np.cumsum(weights, dtype=np.int64) // max_weight)
    return itertools.starmap(slice, itertools.pairwise(bounds.tolist()))
