"""NumPy helpers shared by several operators."""

from __future__ import annotations

import numpy as np


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the SplitMix64 finalizer to distribute them uniformly."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand `[start, stop)` ranges into two parallel arrays: each element's range index and its value."""
    lengths = stops - starts
    range_indices = np.repeat(np.arange(len(lengths)), lengths)
    return range_indices, (stops - lengths.cumsum())[range_indices] + np.arange(
        len(range_indices)
    )
