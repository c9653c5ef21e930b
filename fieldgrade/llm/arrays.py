"""NumPy and Arrow helpers for executor tasks.

Ragged arrays are stored as flat values plus *offsets*: row ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**21
# 2**64 divided by the golden ratio: an odd multiplier that distributes consecutive integers evenly.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to uint64 values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row as float64. A row's rounding error is independent of other rows."""
    return np.bincount(parent_row_indices(offsets), values, len(offsets) - 1).astype(
        np.float64
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort indices and sorted values of 64-bit hashes.

    ``sort`` is much faster than ``argsort``, so each index is packed into its hash's low bits.
    A fallback ``argsort`` corrects the rare misordered hashes that differ only in those bits.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    hashes = hashes.take(order)
    if np.any(hashes[1:] < hashes[:-1]):
        exact_order = np.argsort(hashes, kind="stable")
        return order[exact_order], hashes[exact_order]
    return order, hashes


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def flatten_bytes(array: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array without nulls."""
    array = array.cast(pa.large_binary())
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1, 8 * array.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each row's values."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_batches(
    batches: Iterable[Batch], target_bytes: int = SLICE_BYTES
) -> Iterator[Batch]:
    """Split string arrays, or record batches with a ``text`` column, by text size.

    Each slice contains at most ``target_bytes`` of text plus one additional row.
    """
    for batch in batches:
        texts = batch["text"] if isinstance(batch, pa.RecordBatch) else batch
        slice_ids = (
            lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // target_bytes
        )
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(slice_ids)), len(batch)]
        ):
            yield batch.slice(start, end - start)
