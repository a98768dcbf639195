"""Conversions between Arrow columns and flat NumPy arrays, for kernels that run on executors."""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

# Target bytes of text per kernel call. A kernel's temporary arrays are tens of times larger.
SLICE_BYTES = 2 << 20


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), dtype=bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of appearance, and each input value's index into them."""
    encoded = pc.dictionary_encode(pa.array(values))
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def isin_bytes(byte_set: bytes, data: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the bytes of ``data`` that are in ``byte_set``."""
    lookup_table = bytes(byte in byte_set for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), dtype=bool)


def bundle(**arrays: np.ndarray) -> bytes:
    """Serialize named arrays into a single compressed value for a binary column."""
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return zstandard.compress(buffer.getbuffer(), 1)


def unbundle(value: pa.Scalar) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(zstandard.decompress(value.as_py()))) as arrays:
        return dict(arrays)


def unpack_binary(
    column: pa.Array, dtype: type | np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary column into values and element offsets. Nulls are treated as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from flat values and element offsets. Inverse of :func:`unpack_binary`."""
    buffers = [
        None,
        pa.py_buffer(np.asarray(offsets, np.int64) * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and element offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_row_slices(
    column: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices of about ``target_bytes`` each. Values are never split."""
    offsets = lengths_to_offsets(pc.binary_length(column).fill_null(0).to_numpy())[:-1]
    for start, stop in pairwise(
        [*np.flatnonzero(run_start_mask(offsets // target_bytes)).tolist(), len(column)]
    ):
        yield slice(start, stop)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``target_bytes`` of the given column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_row_slices(batch[column], target_bytes)
    )
