"""Executor-side helpers for the corpus operators: size-bounded text batches and ragged arrays."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_by_size(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Yield index ranges whose total size exceeds ``target_size`` by at most their last element."""
    if len(sizes):
        split_points = (
            np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // target_size)) + 1
        )
        yield from pairwise([0, *split_points.tolist(), len(sizes)])


def slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``max_bytes`` of ``column`` each.

    Python workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak
    allocation, so unused memory is released before each batch.
    """
    for batch in batches:
        pa.default_memory_pool().release_unused()
        for start, end in split_by_size(
            pc.binary_length(batch[column]).to_numpy() + 1, max_bytes
        ):
            yield batch.slice(start, end - start)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string array, which must have no nulls."""
    binary = values.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def range_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` as integers between consecutive ``offsets``. Empty ranges sum to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offsets of an Arrow list array into its flattened values."""
    return sizes_to_offsets(pc.list_value_length(lists).to_numpy())


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class WordCache:
    """Memoizes an expensive per-word function. Resets once it exceeds ``capacity`` bytes."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 24 * 2**20
    ):
        self._compute, self._capacity = compute, capacity
        self._words = self._values = None

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary
        if (
            self._words is None
            or self._words.nbytes + self._values.nbytes > self._capacity
        ):
            self._words, self._values = distinct, self._compute(distinct)
            return self._values.take(encoded.indices)
        cache_indices = (
            pc.index_in(distinct, self._words).fill_null(-1).to_numpy().copy()
        )
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = distinct.take(misses)
            self._words = pa.concat_arrays([self._words, new_words])
            self._values = pa.concat_arrays([self._values, self._compute(new_words)])
        return self._values.take(cache_indices).take(encoded.indices)
