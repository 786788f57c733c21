"""Per-shard suffix arrays, and the minimizer seeds that route equal windows to the same shard.

A window is a substring of ``width`` bytes. Suffixes are sorted by their first window only, because
longer matches add no information about which bytes are duplicated.
"""

from collections.abc import Iterator

import numpy as np

from callsight.llm.batches import concat_ranges

MAX_RUN_LENGTH = 256
_CHUNK_SIZE = 2**15
_STRIDE = 2**12
_HASH_BASE = 0x9E3779B97F4A7C15


class TieredSuffixIndex:
    """Incremental index of ``data`` using suffix arrays of doubling size (Bentley and Saxe).

    ``levels[i]`` is either None or the sorted suffixes of ``2 ** i`` batches. Only one batch is
    sorted at a time, and each suffix takes part in a logarithmic number of linear merges.
    ``repeated`` flags the indexed suffixes that share their first window with another suffix.
    """

    def __init__(self, data: np.ndarray, width: int):
        self._data, self._width = data, width
        self._windows = np.ndarray(
            len(data) - width + 1, f"V{width}", data, strides=(1,)
        )
        self.levels: list[np.ndarray | None] = []
        self.repeated = np.zeros(len(data), bool)

    def add(self, starts: np.ndarray) -> None:
        """Index a batch of suffixes and flag duplicates within it and against earlier batches."""
        suffixes = starts[np.argsort(self._windows[starts], kind="stable")]
        self._mark_equal(suffixes[:-1], suffixes[1:])
        for level in self.levels:
            if level is not None:
                self._mark_equal(
                    suffixes, level.take(self._scan(level, suffixes), mode="clip")
                )
        for level_index, level in enumerate(self.levels):
            if level is None:
                self.levels[level_index] = suffixes
                return
            suffixes = np.insert(level, self._scan(level, suffixes), suffixes)
            self.levels[level_index] = None
        self.levels.append(suffixes)

    def _scan(self, level: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        """Return each suffix's insertion position in ``level``, using a linear merge scan."""
        positions = np.full(len(suffixes), len(level))
        level_pos = suffix_pos = 0
        while level_pos < len(level) and suffix_pos < len(suffixes):
            block = self._windows[level[level_pos : level_pos + _STRIDE]]
            ranks = np.searchsorted(
                block, self._windows[suffixes[suffix_pos : suffix_pos + _STRIDE]]
            )
            block_ranks = ranks[ranks < len(block)]
            positions[suffix_pos : suffix_pos + len(block_ranks)] = (
                level_pos + block_ranks
            )
            level_pos = level_pos + ranks[-1]
            suffix_pos = suffix_pos + len(block_ranks)
        return positions

    def _mark_equal(self, left_starts: np.ndarray, right_starts: np.ndarray) -> None:
        last = self._width - 1
        candidates = np.flatnonzero(
            self._data[left_starts + last] == self._data[right_starts + last]
        )
        for i in range(0, len(candidates), _STRIDE):
            left = left_starts[candidates[i : i + _STRIDE]]
            right = right_starts[candidates[i : i + _STRIDE]]
            is_equal = self._windows[left] == self._windows[right]
            self.repeated[left[is_equal]] = self.repeated[right[is_equal]] = True


def find_minimizer_runs(
    data: np.ndarray, offsets: np.ndarray, width: int, seed_length: int
) -> tuple[np.ndarray, ...]:
    """Group the windows of the texts delimited by ``offsets`` into runs with the same seed.

    A window's seed (minimizer) is the minimum hash of its ``seed_length``-byte substrings. It
    depends only on the window's content, so equal windows have equal seeds, and adjacent windows
    usually do. A run that could contain duplicate windows is split in two at the first point where
    the minimizing substring leaves the window but the seed stays the same. A seed that occurs in
    only one run therefore has no duplicate windows.

    Returns each run's text index, start byte within that text, window count (at most
    ``MAX_RUN_LENGTH``) and seed.
    """
    chunk_runs = [
        np.empty((3, 0), np.int64),
        *_find_chunk_runs(data, offsets, width, seed_length),
    ]
    starts, sizes, seeds = np.concatenate(chunk_runs, axis=1)
    n_parts = -(-sizes // MAX_RUN_LENGTH)
    part_offsets = MAX_RUN_LENGTH * concat_ranges(np.zeros_like(n_parts), n_parts)
    starts = np.repeat(starts, n_parts) + part_offsets
    seeds = np.repeat(seeds, n_parts)
    sizes = np.minimum(np.repeat(sizes, n_parts) - part_offsets, MAX_RUN_LENGTH)
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + width <= offsets[text_idx + 1]
    return (
        text_idx[in_bounds],
        (starts - offsets[text_idx])[in_bounds],
        sizes[in_bounds],
        seeds[in_bounds],
    )


def _find_chunk_runs(
    data: np.ndarray, offsets: np.ndarray, width: int, seed_length: int
) -> Iterator[np.ndarray]:
    """Yield each chunk's runs, also split where windows start or stop crossing a text boundary."""
    powers = np.cumprod(np.full(_CHUNK_SIZE + width, _HASH_BASE, np.uint64))
    inverses = (
        np.cumprod(np.full(_CHUNK_SIZE + width, pow(_HASH_BASE, -1, 2**64), np.uint64))
        * powers[0]
    )
    boundaries = np.sort(np.concatenate([offsets, offsets - width + 1]))
    for offset in range(0, len(data) - width + 1, _CHUNK_SIZE):
        chunk = data[offset : offset + _CHUNK_SIZE + width - 1]
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1:])
        scaled_hashes = prefix_sums[seed_length:] - prefix_sums[:-seed_length]
        hashes = (scaled_hashes * inverses[: len(scaled_hashes)]).view(np.int64)
        seeds = _sliding_min(hashes, width - seed_length + 1)
        is_run_start = np.concatenate([[True], seeds[1:] != seeds[:-1]])
        is_run_start[
            boundaries[
                slice(*np.searchsorted(boundaries, [offset, offset + len(seeds)]))
            ]
            - offset
        ] = True
        seed_repeats = (
            np.flatnonzero((hashes[: len(seeds) - 1] == seeds[1:]) & ~is_run_start[1:])
            + 1
        )
        run_ids = np.searchsorted(np.flatnonzero(is_run_start), seed_repeats)
        is_run_start[seed_repeats[np.diff(run_ids, prepend=0) > 0]] = True
        starts = np.flatnonzero(is_run_start)
        yield np.stack(
            [starts + offset, np.diff(starts, append=len(seeds)), seeds[starts]]
        )


def _sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values
