"""SimHash fingerprints of word windows, and an index for Hamming radius search."""

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np

from callsight.llm.batches import sizes_to_offsets, concat_ranges

MAX_WINDOW_WEIGHT = 255
_BYTE_LSB_MASK = np.uint64(0x0101010101010101)
# Bit offset and width of each fingerprint block.
_BLOCKS = ((0, 21), (21, 21), (42, 22))


def compute_window_fingerprints(
    word_hashes: np.ndarray, weights: np.ndarray, window_sizes: Iterable[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window size with the fingerprints of all sliding windows of that size.

    A bit is set if the words with that bit account for more than half of the window's weight, which
    must not exceed ``MAX_WINDOW_WEIGHT``. Each bit has a one-byte vote counter, packed eight per
    integer. A window's votes are the difference of two prefix sums, so carries cancel out.
    """
    hash_bytes = np.ascontiguousarray(word_hashes.view(np.uint8).reshape(-1, 8).T)
    votes = (
        np.unpackbits(hash_bytes.ravel()).view(np.uint64).reshape(8, len(word_hashes))
    )
    votes *= weights.astype(np.uint64)
    vote_sums = np.zeros((8, len(word_hashes) + 1), np.uint64)
    np.cumsum(votes, axis=1, out=vote_sums[:, 1:])
    weight_sums = sizes_to_offsets(weights).view(np.uint64)
    for size in window_sizes:
        window_votes = vote_sums[:, size:] - vote_sums[:, :-size]
        window_votes += (
            127 - (weight_sums[size:] - weight_sums[:-size] >> 1)
        ) * _BYTE_LSB_MASK
        fingerprints = np.empty((window_votes.shape[1], 8), np.uint8)
        for byte_idx, byte_votes in enumerate(window_votes):
            fingerprints[:, byte_idx] = np.packbits(byte_votes.view(np.int8) < 0)
        yield size, fingerprints.view(np.int64).ravel()


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet) for exact search within ``radius``.

    Two fingerprints within the radius differ by at most a third of it in at least one of three
    blocks. Each block's table indexes a fingerprint under every value within that distance of its
    own block value, so a search takes three lookups.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        for shift, width in _BLOCKS:
            flip_masks = [
                sum(1 << bit for bit in bits)
                for distance in range(radius // len(_BLOCKS) + 1)
                for bits in combinations(range(width), distance)
            ]
            block_values = (fingerprints >> shift & 2**width - 1).astype(np.int32)
            keys = (block_values[:, None] ^ np.array(flip_masks, np.int32)).ravel()
            unique_keys, counts = np.unique(keys, return_counts=True)
            occupied = np.zeros(2**width, bool)
            occupied[unique_keys] = True
            postings = (np.argsort(keys) // len(flip_masks)).astype(np.int32)
            self._tables.append(
                (occupied, unique_keys, sizes_to_offsets(counts), postings)
            )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return query and fingerprint indices of all pairs within the radius. Pairs may repeat."""
        pairs = []
        for (shift, width), (occupied, unique_keys, offsets, postings) in zip(
            _BLOCKS, self._tables
        ):
            keys = queries >> shift & 2**width - 1
            query_idx = np.flatnonzero(occupied.take(keys))
            buckets = np.searchsorted(
                unique_keys, keys.take(query_idx).astype(np.int32)
            )
            starts = offsets.take(buckets)
            counts = offsets.take(buckets + 1) - starts
            query_idx = np.repeat(query_idx, counts)
            candidate_idx = postings.take(concat_ranges(starts, counts))
            differing_bits = queries.take(query_idx) ^ self._fingerprints.take(
                candidate_idx
            )
            within_radius = (
                np.bitwise_count(differing_bits.view(np.uint64)) <= self._radius
            )
            pairs.append(
                np.stack([query_idx[within_radius], candidate_idx[within_radius]])
            )
        return tuple(np.concatenate(pairs, axis=1))
