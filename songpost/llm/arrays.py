"""Shared helpers for processing ragged NumPy arrays inside tasks."""

from collections.abc import Iterator

import numpy as np


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by `starts` and `lengths`."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_start)


def reduce_by_key(
    ufunc: np.ufunc, parts: list[tuple[np.ndarray, np.ndarray]]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge (keys, values) arrays, reducing by key with `ufunc`. Each part's keys must be ascending and unique."""
    if len(parts) == 1:
        return parts[0]
    keys, values = map(np.concatenate, zip(*parts))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = run_starts(keys)
    return keys[starts], ufunc.reduceat(values[order], starts)


def slice_by_cost(costs: np.ndarray, target_cost: int) -> Iterator[slice]:
    """Split items into contiguous slices whose total cost is within one item of `target_cost`."""
    starts = run_starts((np.cumsum(costs) - costs) // target_cost).tolist()
    return map(slice, starts, [*starts[1:], len(costs)])
