"""A gap-weighted subsequence kernel on words (Lodhi et al.) and a Nystroem-approximated SVM.

A word has one feature per three-letter subsequence: the sum, over its occurrences, of ``DECAY``
raised to the number of skipped letters. Both word boundaries count as letters. The kernel is the
cosine similarity of these vectors, so a single insertion or deletion lowers it only slightly.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from callsight.llm.batches import sizes_to_offsets

DECAY = 0.5
MAX_LETTERS = 16
# A word boundary marker, a to z, and 37 buckets that all other letters map to by code point.
_ALPHABET_SIZE = 64
_CHUNK_VALUES = 2**16
_CHUNK_POINTS = 2**10


def _iter_subsequence_features(
    words: Sequence[str],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield word indices, subsequence ids, gap weights and norms per chunk of same-length words."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.int32)
    is_ascii_lower = (code_points >= ord("a")) & (code_points <= ord("z"))
    symbols = np.where(
        is_ascii_lower,
        code_points - ord("a") + 1,
        27 + code_points % (_ALPHABET_SIZE - 27),
    )
    offsets = sizes_to_offsets(lengths)
    for length in np.unique(lengths[lengths > 0]).tolist():
        first, second, third = np.array(list(combinations(range(length + 2), 3))).T
        weights = (DECAY ** (third - first - 2)).astype(np.float32)
        group = np.flatnonzero(lengths == length)
        chunk_size = _CHUNK_VALUES // len(weights) + 1
        for start in range(0, len(group), chunk_size):
            rows = group[start : start + chunk_size]
            letters = np.zeros((length + 2, len(rows)), np.intp)
            letters[1:-1] = symbols[offsets[rows] + np.arange(length)[:, None]]
            feature_ids = (
                (letters * _ALPHABET_SIZE**2)[first]
                + (letters * _ALPHABET_SIZE)[second]
                + letters[third]
            )
            yield rows, feature_ids, weights, _compute_kernel_norms(letters)


def _compute_kernel_norms(letters: np.ndarray) -> np.ndarray:
    """Compute the L2 norm of each word's feature vector.

    The squared norm sums, over matching middle letters, the product of the decay-weighted matches
    before and after them.
    """
    size = len(letters)
    gaps = np.arange(size)[:, None] - np.arange(size) - 1
    decay = np.where(gaps >= 0, DECAY ** np.abs(gaps), 0).astype(np.float32)
    matches = (letters[:, None] == letters[None]).astype(np.float32)

    def sum_matches(weights: np.ndarray) -> np.ndarray:
        return weights @ (weights @ matches.reshape(size, -1)).reshape(matches.shape)

    return np.sqrt(
        np.einsum(
            "ijn,ijn,ijn->n", matches, sum_matches(decay), sum_matches(decay.T.copy())
        )
    )


class NystroemFeatureMap:
    """Maps words to kernel values against landmarks, whitened by the landmark Gram matrix."""

    def __init__(self, words: Sequence[str]):
        chunks = list(_iter_subsequence_features(words))
        self._active = np.unique(
            np.concatenate([feature_ids.ravel() for _, feature_ids, _, _ in chunks])
        )
        self._row_of = np.full(_ALPHABET_SIZE**3, len(self._active))
        self._row_of[self._active] = np.arange(len(self._active))
        self._vectors = np.zeros((len(self._active) + 1, len(words)), np.float32)
        for rows, feature_ids, weights, norms in chunks:
            np.add.at(
                self._vectors,
                (self._row_of[feature_ids], rows),
                weights[:, None] / norms,
            )
        eigvals, eigvecs = np.linalg.eigh(
            (self._vectors.T @ self._vectors).astype(float)
        )
        self._whitening = (eigvecs / np.sqrt(eigvals.clip(1e-9)))[
            :, eigvals > 1e-4
        ].astype(np.float32)
        self.n_axes = self._whitening.shape[1]

    def kernel(self, words: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix between words (rows) and landmarks (columns)."""
        kernel_matrix = np.zeros((len(words), self._vectors.shape[1]), np.float32)
        for rows, feature_ids, weights, norms in _iter_subsequence_features(words):
            for row, feature_rows, norm in zip(
                rows, self._row_of[feature_ids.T], norms
            ):
                kernel_matrix[row] = weights @ self._vectors[feature_rows] / norm
        return kernel_matrix

    def embed(self, words: Sequence[str]) -> np.ndarray:
        return self.kernel(words) @ self._whitening

    def subsequence_weights(self, coef: np.ndarray) -> np.ndarray:
        """Precompute one weight per subsequence so that scoring does not iterate over landmarks."""
        weights = np.zeros(_ALPHABET_SIZE**3, np.float32)
        weights[self._active] = self._vectors[:-1] @ (self._whitening @ coef)
        return weights


@dataclass(frozen=True)
class KernelMachine:
    """A kernel SVM whose weighted sum over landmarks is stored as one weight per subsequence."""

    weights: np.ndarray
    bias: float

    @classmethod
    def constant(cls, margin: float) -> "KernelMachine":
        return cls(np.zeros(_ALPHABET_SIZE**3, np.float32), margin)

    @classmethod
    def fit(
        cls,
        feature_map: NystroemFeatureMap,
        words: Sequence[str],
        labels: np.ndarray,
        costs: np.ndarray,
    ) -> "KernelMachine":
        """Fit an SVM on ``labels`` of 1 and -1, with per-word misclassification ``costs``."""
        features = np.ones((len(words), feature_map.n_axes + 1), np.float32)
        for start in range(0, len(words), _CHUNK_POINTS):
            chunk = slice(start, start + _CHUNK_POINTS)
            features[chunk, :-1] = feature_map.embed(words[chunk])
        coef = _minimize_squared_hinge(
            features, labels.astype(np.float32), costs.astype(np.float32)
        )
        return cls(feature_map.subsequence_weights(coef[:-1]), float(coef[-1]))

    def margins(self, words: Sequence[str]) -> np.ndarray:
        scores = np.full(len(words), self.bias)
        for rows, feature_ids, weights, norms in _iter_subsequence_features(words):
            scores[rows] += weights @ self.weights.take(feature_ids) / norms
        return scores


def _minimize_squared_hinge(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Solve the primal SVM by Newton's method (Keerthi and DeCoste) with a halving line search."""

    def loss(coef: np.ndarray) -> float:
        return coef @ coef + costs @ np.maximum(1 - labels * (features @ coef), 0) ** 2

    coef = np.zeros(features.shape[1], np.float32)
    for _ in range(50):
        support_idx = np.flatnonzero(labels * (features @ coef) < 1)
        hessian = np.eye(len(coef), dtype=np.float32)
        rhs = np.zeros_like(coef)
        for rows in np.array_split(support_idx, len(support_idx) // _CHUNK_POINTS + 1):
            weighted_features = features[rows].T * costs[rows]
            hessian += weighted_features @ features[rows]
            rhs += weighted_features @ labels[rows]
        step = np.linalg.solve(hessian, rhs) - coef
        next_coef = min((coef + step / 2**halvings for halvings in range(6)), key=loss)
        if loss(next_coef) > 0.999 * loss(coef):
            break
        coef = next_coef
    return coef
