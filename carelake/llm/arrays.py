"""NumPy and Arrow utilities for vectorized processing of text batches within a task.

Variable-length sequences are concatenated into one flat array. Their *offsets* are the start index
of each sequence, followed by the total length.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

WHITE_SPACE = b" \t\n\v\f\r"


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def count_per_sequence(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of `mask` within each sequence."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most `limit`; an oversized item gets its own."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def find_in_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the values found in a sorted array, and their indices in that array."""
    indices = np.searchsorted(sorted_array, values)
    found = indices < len(sorted_array)
    found[found] = sorted_array[indices[found]] == values[found]
    return found, indices[found]


def get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string array that contains no nulls."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy Arrow binary array from a byte buffer and its offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_list(values: pa.Array) -> list:
    """Convert a string array to a Python list, several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def factorize(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode the values, returning zero-based codes and the distinct values."""
    encoded = (
        values if isinstance(values, pa.Array) else pa.array(values)
    ).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the bytes in `members`."""
    return np.isin(np.arange(256), list(members))


def utf8_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return data & 0xC0 != 0x80


def code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


def hash_values(values: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_list(values)), np.uint64, len(values)
    )


def combine_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Mix one more value into each 64-bit sequence hash."""
    mixed = (hashes * np.uint64(0x9E3779B97F4A7C15) + values) * np.uint64(
        0xBF58476D1CE4E5B9
    )
    return mixed ^ (mixed >> np.uint64(31))


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts, with the word count of each text."""

    values: pa.LargeBinaryArray
    counts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        """Split texts into words, defined as maximal runs of non-separator bytes."""
        data, offsets = get_string_buffers(texts)
        is_word_byte = ~byte_lookup_table(separators).take(data)
        prev_is_word_byte = np.append(False, is_word_byte)
        prev_is_word_byte[offsets] = False
        is_word_start = is_word_byte & ~prev_is_word_byte[:-1]
        word_offsets = np.flatnonzero(np.append(is_word_start[is_word_byte], True))
        return cls(
            to_binary_array(data[is_word_byte], word_offsets),
            count_per_sequence(is_word_start, offsets),
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of `width` words that lies within one text."""
        return concat_ranges(
            sizes_to_offsets(self.counts)[:-1], np.maximum(self.counts - width + 1, 0)
        )


class BoundedCache:
    """Memoizes an expensive function, clearing all entries once the capacity is exceeded."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._known: dict[Hashable, object] = {}

    def results(self, keys: list, compute: Callable[[list], Iterable]) -> list:
        """Return the result for each key, passing all cache misses to `compute` in one batch."""
        cache = self._known
        if len(cache) > self._capacity:
            cache.clear()
        missing_keys = [key for key in keys if key not in cache]
        if missing_keys:
            cache.update(zip(missing_keys, compute(missing_keys), strict=True))
        return [cache[key] for key in keys]
