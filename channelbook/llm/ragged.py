"""NumPy helpers for ragged arrays: variable-length rows stored as one flat array plus row offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text that a task processes at a time, regardless of Spark's batch size.
CHUNK_BYTES = 2 << 20

_VECTORIZED_HASH_BYTES = 32


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = np.cumsum(lengths, dtype=np.int64)
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(starts[i], starts[i] + lengths[i])`` for each ``i``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def true_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the maximal runs of true values, split at row boundaries."""
    is_boundary = np.append(run_starts(mask), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    run_indices = np.flatnonzero(mask[boundaries[:-1]])
    return (
        boundaries[run_indices],
        boundaries[run_indices + 1] - boundaries[run_indices],
    )


def slices_by_weight(
    weights: np.ndarray | list[int], max_weight: int
) -> Iterator[slice]:
    """Yield consecutive slices with total weight up to ``max_weight``. A row over the limit gets its own slice."""
    cumulative, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(cumulative, cumulative[start] + max_weight, "right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of about ``chunk_bytes`` bytes each, without splitting any text."""
    return slices_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array. Nulls are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def eight_byte_windows(
    data: np.ndarray, dtype: str = "<u8", padding: int = 0
) -> np.ndarray:
    """Return the 8-byte sliding window at each position as one integer, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, dtype, padded, strides=1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that distributes 64-bit values evenly."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte range. Optimized for millions of short ranges, such as words."""
    windows = eight_byte_windows(data)
    hashes = mix64(lengths.astype(np.uint64))
    rows = slice(None)
    for offset in range(0, _VECTORIZED_HASH_BYTES, 8):
        excess_bits = 8 * np.maximum(offset + 8 - lengths[rows], 0).astype(np.uint64)
        hashes[rows] = mix64(
            hashes[rows] ^ (windows[starts[rows] + offset] << excess_bits)
        )
        rows = np.flatnonzero(lengths > offset + 8)
    for row in rows:
        hashes[row] = xxhash.xxh3_64_intdigest(
            data[starts[row] : starts[row] + lengths[row]]
        )
    return hashes
