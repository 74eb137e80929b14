"""Executor-side NumPy and Arrow helpers shared by the operators."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.memory import release_memory

# Odd 64-bit constants: the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` into one array."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + (starts - offsets[:-1]).repeat(counts)


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run in which all keys are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = keys[0][1:] != keys[0][:-1]
    for key in keys[1:]:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def find_consecutive_runs(
    positions: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find runs as in ``find_runs``, also requiring ``positions`` to increment by one within each run."""
    return find_runs(positions - np.arange(len(positions)), *keys)


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padding the end of ``data``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Build an Arrow binary array from slices of ``data``, which may overlap."""
    concatenated = (
        pa.LargeListViewArray.from_arrays(starts, sizes, pa.array(data))
        .flatten()
        .to_numpy()
    )
    buffers = [None, pa.py_buffer(counts_to_offsets(sizes)), pa.py_buffer(concatenated)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
        pa.binary()
    )


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so each has at most ``size`` bytes of ``column`` plus one row, to bound task memory."""
    for batch in batches:
        if batch.num_rows:
            byte_offsets = counts_to_offsets(
                pc.binary_length(batch[column]).fill_null(0).to_numpy()
            )[:-1]
            for start, count in zip(*find_runs(byte_offsets // size)):
                yield batch.slice(start, count)
    release_memory()
