"""Array helpers used inside Spark tasks: ragged ranges, run detection, rolling hashes and lookups."""

import numpy as np
import pyarrow as pa

# SplitMix64 generator constants.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any interval ``[start, end)``."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so that any subset of the output bits can serve as a hash."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash for each pair of integers."""
    return mix64(mix64(first) + second.astype(np.uint64))


def rolling_hash(values: np.ndarray, width: int, step: int = 1) -> np.ndarray:
    """Compute a polynomial hash of every full sliding window of ``width`` values spaced ``step`` apart."""
    if width == 1:
        return values
    suffix_width = 1 if width % 2 else width // 2
    prefix_hashes = rolling_hash(values, width - suffix_width, step)
    suffix_hashes = (values if width % 2 else prefix_hashes)[
        (width - suffix_width) * step :
    ]
    hashes = prefix_hashes[: len(suffix_hashes)] * pow(
        _GOLDEN_GAMMA, suffix_width, 2**64
    )
    hashes += suffix_hashes
    return hashes


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of every full sliding window of ``width`` consecutive values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def lookup_hashes(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return each hash's index in a sorted table, or -1. A bitmap filters out most misses before the binary search."""
    bitmask = (16 << len(table).bit_length()) - 1
    bitmap = np.zeros(bitmask + 1, bool)
    bitmap[table.view(np.int64) & bitmask] = True
    candidates = np.flatnonzero(bitmap[hashes.view(np.int64) & bitmask])
    positions = np.minimum(np.searchsorted(table, hashes[candidates]), len(table) - 1)
    indices = np.full(len(hashes), -1)
    indices[candidates] = np.where(
        table[positions] == hashes[candidates], positions, -1
    )
    return indices


def sliding_byte_view(data: bytes, dtype: str) -> np.ndarray:
    """Return a view of ``data`` as overlapping ``dtype`` values with a one-byte stride."""
    count = max(0, len(data) - np.dtype(dtype).itemsize + 1)
    return np.ndarray(count, dtype, data, strides=(1,))


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each slice of ``values`` into one binary value, which Spark transfers without per-element overhead."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(
    array: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array into values and offsets. The inverse of ``to_binary_array``."""
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    if len(array) == 0:
        return np.empty(0, dtype), np.zeros(1, np.int64)
    array = array.cast(pa.large_binary())
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize
