"""Vectors in Arrow columns as numpy matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Components that are turned into a matrix at once.
SLICE_COMPONENTS = 1 << 20
# Scaled components beyond this count as this, so that they fit into 64 bits.
LARGEST = 2.0**62


def finite_vectors(batches: Iterator[pa.RecordBatch], dimension: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and vectors (doubles, one a row) of batches of ``(id, vector)``, in slices of bounded size.

    Leaves out null vectors, those of another length and those with a null or non-finite component.
    """
    rows = max(1, SLICE_COMPONENTS // max(1, dimension))
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            part = part.filter(pc.fill_null(pc.equal(pc.list_value_length(part.column(1)), dimension), False))
            values = part.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            matrix = values.reshape(part.num_rows, dimension)
            good = np.isfinite(matrix).all(axis=1)
            if good.any():
                yield part.column(0).filter(pa.array(good)), matrix[good]


def scaled_floor(matrix: np.ndarray, scale: int, largest: float = LARGEST) -> np.ndarray:
    """``floor(scale * component)`` as 64-bit integers."""
    return np.clip(np.floor(matrix * scale), -largest, largest).astype(np.int64)
