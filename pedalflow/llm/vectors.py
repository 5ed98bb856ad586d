"""Reading embeddings from Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .links import matrix


def usable_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each vector length: the row numbers and, as doubles, the vectors that have a direction.

    Vectors that are null, empty, all zero, or hold a null or non-finite
    component are left out.
    """
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    for n in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == n)
        values = matrix(column.take(pa.array(rows))).astype(np.float64)
        good = np.isfinite(values).all(axis=1) & values.any(axis=1)
        if good.any():
            yield rows[good], values[good]
