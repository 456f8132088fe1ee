"""Helpers for converting columns between Arrow and NumPy inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches into chunks of about ``target_rows`` rows to amortize per-tree overhead."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= target_rows:
            yield pa.concat_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.concat_batches(buffer)


def coalesce_column_batches(
    batches: Iterable[tuple[pa.Array, ...]], target_rows: int
) -> Iterator[list[pa.Array]]:
    """Apply ``coalesce_batches`` to the column tuples that a UDF receives."""
    chunks = coalesce_batches(
        (pa.record_batch(list(columns), [""] * len(columns)) for columns in batches),
        target_rows,
    )
    return (chunk.columns for chunk in chunks)


def to_numeric_array(column: pa.Array) -> np.ndarray:
    """Convert a numeric column to a NumPy array, with nulls as NaN."""
    return column.to_numpy(zero_copy_only=False)


def take_unchecked(
    values: np.ndarray, indices: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Gather values at indices known to be in bounds. NumPy's ``wrap`` mode is up to three times as fast."""
    return values.take(indices, axis, mode="wrap")


def bin_indices(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return each value's bin index, the number of edges below it. Missing values go to bin 0."""
    return np.where(np.isnan(values), 0, np.searchsorted(edges, values))


def list_rows(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def to_matrix(column: pa.Array) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return to_numeric_array(column.flatten()).reshape(len(column), -1)
