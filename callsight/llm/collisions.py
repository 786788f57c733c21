"""MinHash signatures and a collision-counting similarity join within a block of texts."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from callsight.llm.batches import (
    sizes_to_offsets,
    range_sums,
    concat_ranges,
    split_by_size,
)
from callsight.llm.hashing import Hashes, hash_words, mix64, build_shingle_sets

_WHITE_SPACE = b" \t\n\v\f\r"
_VALUE_BITS = 48
_CACHED_SHINGLES = 2**15


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Settings for near-duplicate detection.

    Texts match if the Jaccard similarity of their shingle sets is at least ``min_percent``. The
    false negative probability is at most ``miss_chance`` at that threshold, and much lower for more
    similar pairs. Increasing ``coordinates`` (the signature length) reduces the number of pairs
    that need an exact set comparison.
    """

    shingle_words: int = 5
    min_percent: int = 75
    coordinates: int = 96
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words <= 0 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingle_words must be positive and min_percent lie in 1..100"
            )
        if not 0 < self.coordinates <= 1000 or self.min_collisions == 0:
            raise ValueError(
                "coordinates must be at most 1000, and enough to reach miss_chance"
            )

    @property
    def min_collisions(self) -> int:
        """The highest collision threshold with a false negative rate of at most ``miss_chance``."""
        n, p = self.coordinates, self.min_percent / 100
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_chance for cdf in accumulate(binomial_pmf))

    def links(
        self, intersection_sizes: np.ndarray, size_sums: np.ndarray
    ) -> np.ndarray:
        return 100 * intersection_sizes >= self.min_percent * (
            size_sums - intersection_sizes
        )


def compute_sketches(
    texts: pa.Array, settings: NearDuplicateSettings
) -> tuple[Hashes, np.ndarray]:
    """Return each text's shingle set and MinHash signature, one token per coordinate-value pair."""
    word_hashes, _ = hash_words(pc.ascii_lower(texts), _WHITE_SPACE)
    shingle_sets = build_shingle_sets(word_hashes, settings.shingle_words)
    coordinates = np.arange(settings.coordinates, dtype=np.uint64)
    multipliers = mix64(coordinates + np.uint64(1)) | np.uint64(1)
    non_empty = np.flatnonzero(shingle_sets.sizes)
    offsets = sizes_to_offsets(shingle_sets.sizes[non_empty])
    min_hashes = np.zeros((settings.coordinates, len(non_empty)), np.uint64)
    for start, end in split_by_size(np.diff(offsets), _CACHED_SHINGLES):
        shingles = shingle_sets.values[offsets[start] : offsets[end]]
        chunk_offsets = offsets[start:end] - offsets[start]
        permuted = np.empty_like(shingles)
        for row, multiplier in zip(min_hashes, multipliers):
            np.multiply(shingles, multiplier, out=permuted)
            np.minimum.reduceat(permuted, chunk_offsets, out=row[start:end])
    signatures = np.zeros((len(texts), settings.coordinates), np.uint64)
    signatures[non_empty] = (
        mix64(min_hashes.T) >> (64 - _VALUE_BITS) | coordinates << _VALUE_BITS
    )
    return shingle_sets, signatures.view(np.int64)


@dataclass(frozen=True)
class BlockMember:
    """A text in a block, with its current ``component`` id and its rarest tokens (``prefix``)."""

    component: int
    probes: bool
    prefix: np.ndarray
    signature: np.ndarray
    shingles: np.ndarray


class BlockJoin:
    """Similarity join between probe and non-probe members, or a self-join if all are probes."""

    def __init__(
        self,
        members: Sequence[BlockMember],
        settings: NearDuplicateSettings,
        min_collisions: int,
    ):
        self._members = members
        self._rule = settings
        self._min_collisions = min_collisions
        self._components = np.array([member.component for member in members])
        self._signatures = np.stack([member.signature for member in members])
        order = np.argsort(self._signatures, axis=None)
        self._tokens = self._signatures.ravel()[order]
        self._posted = order // settings.coordinates

        self._sizes = np.array([len(member.shingles) for member in members])
        shingles = np.concatenate([member.shingles for member in members])
        _, codes, counts = np.unique(shingles, return_inverse=True, return_counts=True)
        is_shared = counts[codes] > 1
        self._shared = Hashes(
            codes[is_shared], sizes_to_offsets(is_shared)[sizes_to_offsets(self._sizes)]
        )
        self._n_shared = self._shared.sizes
        self._last_probe = np.full(len(counts), -1, np.int32)

    def merges(self) -> Iterator[tuple[int, int]]:
        """Merge matching components into the smallest id and yield each ``(old_id, new_id)``."""
        old_components = self._components.copy()
        is_target = np.array([not member.probes for member in self._members])
        probes = np.flatnonzero(~is_target)
        for probe in probes:
            eligible = is_target & (self._components != self._components[probe])
            max_overlap = np.minimum(self._n_shared, self._n_shared[probe])
            eligible &= self._rule.links(max_overlap, self._sizes + self._sizes[probe])
            if eligible.any():
                candidates = self._colliding(probe, eligible)
                self._join_confirmed(probe, candidates[:1])
                self._join_confirmed(probe, candidates[1:])
            is_target[probe] = len(probes) == len(self._members)
        changed = old_components != self._components
        yield from set(
            zip(old_components[changed].tolist(), self._components[changed].tolist())
        )

    def _colliding(self, probe: int, eligible: np.ndarray) -> np.ndarray:
        """Return members that meet the collision threshold with ``probe``, most collisions first.

        Only the short posting lists of the prefix tokens are merged. Members absent from all of
        them cannot meet the threshold, so the frequent tokens are checked only for the members
        found in those lists.
        """
        member = self._members[probe]
        starts = np.searchsorted(self._tokens, member.prefix)
        lengths = np.searchsorted(self._tokens, member.prefix, "right") - starts
        prefix_hits = np.bincount(
            self._posted[concat_ranges(starts, lengths)], minlength=len(eligible)
        )
        candidates = np.flatnonzero(eligible & (prefix_hits > 0))
        suffix = member.signature.copy()
        suffix[member.prefix >> _VALUE_BITS] = -1
        collisions = prefix_hits[candidates] + (
            self._signatures[candidates] == suffix
        ).sum(axis=1)
        order = np.argsort(-collisions)
        return candidates[order[collisions[order] >= self._min_collisions]]

    def _join_confirmed(self, probe: int, candidates: np.ndarray) -> None:
        """Verify candidates by exact Jaccard similarity and merge the matching components.

        Candidates already in the probe's component are skipped.
        """
        candidates = candidates[self._components[candidates] != self._components[probe]]
        if not len(candidates):
            return
        self._last_probe[self._shared[probe]] = probe
        lengths = self._n_shared[candidates]
        candidate_shingles = self._shared.values[
            concat_ranges(self._shared.offsets[candidates], lengths)
        ]
        overlap = range_sums(
            self._last_probe[candidate_shingles] == probe, sizes_to_offsets(lengths)
        )
        matches = candidates[
            self._rule.links(overlap, self._sizes[candidates] + self._sizes[probe])
        ]
        components_to_merge = {self._components[probe], *self._components[matches]}
        min_component = min(components_to_merge)
        for component in components_to_merge - {min_component}:
            self._components[self._components == component] = min_component
