"""Executor-side helpers for ragged arrays, stored as flat values plus row offsets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 4 * 1024 * 1024


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the positions of the given ranges into one array."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values, or of equal rows in a matrix."""
    if not len(values):
        return np.zeros(1, np.int64)
    differs = values[1:] != values[:-1]
    change_indices = np.flatnonzero(
        differs if values.ndim == 1 else differs.any(axis=1)
    )
    return np.concatenate([[0], change_indices + 1, [len(values)]])


def to_bytes_and_offsets(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and row offsets of a string or binary column that has no nulls."""
    column = _combine_chunks(column.cast(pa.large_binary()))
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of each row's values."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data]
    )


def to_list_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list column from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def column_to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a list column with equal-length rows to a matrix."""
    return _combine_chunks(column).flatten().to_numpy().reshape(len(column), -1)


def matrix_to_column(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to a list column."""
    return to_list_column(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so each has at most ``limit`` bytes or list items, excluding its last row."""
    for batch in batches:
        is_list = pa.types.is_list(batch[column].type)
        lengths = (pc.list_value_length if is_list else pc.binary_length)(batch[column])
        splits = find_run_offsets(
            lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1] // limit
        )
        for start, end in zip(splits[:-1], splits[1:]):
            yield batch.slice(start, end - start)


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
