"""Small array helpers that several operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def joint_numbers(values: np.ndarray, n_values: int, more: np.ndarray, n_more: int) -> tuple[np.ndarray, int]:
    """One number for each pair of a value and one more, and the bound of these numbers."""
    if n_values * n_more >= 1 << 62:
        values = np.unique(values, return_inverse=True)[1]
        n_values = len(values)
    return values * n_more + more, n_values * n_more


def slices(texts: pa.Array, size: int) -> Iterator[slice]:
    """Consecutive rows with about ``size`` bytes of text; a longer text stands alone or ends its slice."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    cuts = [0, *(np.flatnonzero(np.diff(sizes // size)) + 1), len(texts)]
    return (slice(int(a), int(b)) for a, b in zip(cuts, cuts[1:]))
