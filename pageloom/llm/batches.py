"""Helpers that keep a Python task's memory usage independent of the size of its Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def release_memory_after(results: Iterator) -> Iterator:
    """Yield a task's results, then release unused memory. Reused workers would otherwise retain their peak usage."""
    yield from results
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_texts(texts: pa.Array) -> Iterator[str]:
    """Decode texts lazily, mapping nulls to empty strings and invalid UTF-8 to replacement characters."""
    return (
        str(text.as_buffer(), "utf-8", "replace") if text.is_valid else ""
        for text in texts
    )


def slice_by_bytes(values: pa.Array, target_bytes: int = 2 << 20) -> Iterator[slice]:
    """Yield consecutive slices of a string array, about `target_bytes` each. A single value is never split."""
    starts = find_run_starts(
        np.cumsum(pc.binary_length(values).fill_null(0).to_numpy()) // target_bytes
    )
    return (slice(start, end) for start, end in pairwise([*starts, len(values)]))


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the indices where any of the equal-length `keys` arrays changes value, including index 0."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each pair of `starts` and `lengths`."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
