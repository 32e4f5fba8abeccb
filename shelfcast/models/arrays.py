"""Helpers for the NumPy code that runs inside Spark tasks."""

import gc
from functools import cache

import numpy as np
import pyarrow as pa


def to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    lengths = np.unique(np.diff(lists.offsets.to_numpy()))
    if lists.null_count or len(lengths) > 1:
        raise ValueError(
            "every row needs a features array, and all need the same length"
        )
    return (
        lists.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(lists), lengths.sum())
    )


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` for known-valid indices. Skipping bounds checks halves the time."""
    return values.take(indices, axis=0, mode="wrap")


@cache
def settle_worker() -> None:
    """Tune garbage collection and allocation for short tasks, once per Python worker.

    Spark runs GC after every task, and traversing the objects imported by NumPy, pandas and Arrow
    takes ten times as long as a short pass; freezing excludes them. Freeing one large buffer makes
    the C allocator retain smaller ones for reuse, which avoids repeated page faults.
    """
    gc.collect()
    gc.freeze()
    np.empty(30 * 2**20, np.uint8)
