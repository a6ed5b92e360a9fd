"""Handing Arrow data to NumPy inside tasks."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# Rows that a task holds at a time: enough to amortise NumPy's call overhead, and about 12 MB.
CHUNK_ROWS = 250_000


def matrix(columns: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Numeric columns as a float matrix with one row per column. Null becomes NaN."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], dtype=np.float64
    )


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """A partition of numeric rows as non-empty matrices of about ``CHUNK_ROWS`` rows."""
    held, n_rows = [], 0
    for batch in batches:
        held.append(matrix(batch.columns))
        n_rows += batch.num_rows
        if n_rows >= CHUNK_ROWS:
            yield np.hstack(held)
            held, n_rows = [], 0
    if n_rows:
        yield np.hstack(held)


def group_values_by_index(
    owner: np.ndarray, values: pa.Array, n_owners: int
) -> pa.ListArray:
    """One list per owner from 0 to ``n_owners - 1``, given values that are sorted by their owner."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owner, np.arange(n_owners + 1)).astype(np.int32), values
    )
