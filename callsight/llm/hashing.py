"""Vectorized 64-bit hashing of words and word shingles for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from callsight.llm.batches import get_bytes_and_offsets, sizes_to_offsets, concat_ranges

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Hashes:
    """Ragged array of hashes. Text ``i`` maps to ``values[offsets[i] : offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def __getitem__(self, text: int) -> np.ndarray:
        return self.values[self.offsets[text] : self.offsets[text + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom permutation of the 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(texts: pa.Array, separators: bytes) -> tuple[Hashes, np.ndarray]:
    """Split texts on ``separators`` and return each word's hash and length in bytes."""
    data, offsets = get_bytes_and_offsets(texts)
    starts, lengths = word_ranges(data, offsets, separators)
    return (
        Hashes(hash_ranges(data, starts, lengths), np.searchsorted(starts, offsets)),
        lengths,
    )


def word_ranges(
    data: np.ndarray, offsets: np.ndarray, separators: bytes
) -> tuple[np.ndarray, ...]:
    """Return each word's start and length, splitting on ``separators`` and at text ``offsets``."""
    is_word_byte = np.ones(256, bool)
    is_word_byte[list(separators)] = False
    in_word = np.concatenate([[False], is_word_byte.take(data), [False]])
    continues_word = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word[1:] & ~continues_word)
    return starts, np.flatnonzero(in_word[:-1] & ~continues_word) - starts


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each range by summing its 8-byte block hashes, salted by distance from the range end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        blocks = (
            uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return mix64(blocks + remaining_bytes.astype(np.uint64) * _HASH_MULTIPLIER)

    hashes = hash_blocks(starts, lengths)
    multi_block_idx = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[multi_block_idx] - 1) // 8
    block_offsets = 8 * concat_ranges(np.ones_like(n_extra_blocks), n_extra_blocks)
    range_idx = np.repeat(multi_block_idx, n_extra_blocks)
    extra_hashes = hash_blocks(
        starts[range_idx] + block_offsets, lengths[range_idx] - block_offsets
    )
    hashes[multi_block_idx] += np.add.reduceat(
        extra_hashes, sizes_to_offsets(n_extra_blocks)[:-1]
    )
    return hashes


def hash_ngrams(words: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of ``width`` consecutive word hashes."""
    count = max(len(words) - width + 1, 0)
    combined = np.zeros(count, np.uint64)
    for shift in range(width):
        combined *= _HASH_MULTIPLIER
        combined += words[shift : shift + count]
    return mix64(combined)


def build_shingle_sets(words: Hashes, width: int) -> Hashes:
    """Return the sorted, distinct shingle hashes of each text.

    A non-empty text with fewer than ``width`` words produces a single shingle.
    """
    ngrams = hash_ngrams(words.values, width)
    shingle_sets = [np.empty(0, np.uint64)]
    for start, n_words in zip(words.offsets.tolist(), words.sizes.tolist()):
        if n_words >= width:
            sorted_ngrams = np.sort(ngrams[start : start + n_words - width + 1])
            shingle_sets.append(
                sorted_ngrams[
                    np.concatenate([[True], sorted_ngrams[1:] != sorted_ngrams[:-1]])
                ]
            )
        else:
            shingle_sets.append(
                hash_ngrams(words.values[start : start + n_words], max(n_words, 1))
            )
    return Hashes(
        np.concatenate(shingle_sets),
        np.cumsum([len(shingles) for shingles in shingle_sets]),
    )
