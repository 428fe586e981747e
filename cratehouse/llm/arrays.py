"""Executor-side helpers for NumPy views of Arrow strings and size-bounded batches."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cratehouse.runtime import register_module_by_value

register_module_by_value(__name__)

BLOCK_BYTES = 4 << 20


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def array_from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from the slices of ``data`` between consecutive byte offsets, without copying them."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Return row slices of at most ``block_bytes`` plus one text each, regardless of the session's batch size."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    start_rows = np.flatnonzero(
        np.diff(byte_offsets // block_bytes, prepend=-1)
    ).tolist()
    return [slice(*bounds) for bounds in pairwise([*start_rows, len(texts)])]


def iter_blocks(
    batches: Iterable[pa.RecordBatch], column: str, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty blocks by applying :func:`block_slices` to ``column``."""
    for batch in batches:
        for row_slice in block_slices(batch[column], block_bytes):
            yield batch[row_slice]
