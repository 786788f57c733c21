"""Byte-level and word-level symbol sequences for duplicate substring detection.

Text ``i`` spans symbols ``offsets[i] .. offsets[i + 1]``. ``hashes`` are consistent across tasks.
``codes`` are collision-free, but only comparable within the given texts.
"""

import numpy as np
import pyarrow as pa

from callsight.llm.batches import get_bytes_and_offsets
from callsight.llm.hashing import hash_ranges, word_ranges

_WHITE_SPACE = b" \t\n\x0b\x0c\r"


class ByteSymbols:
    """Symbol sequence with one symbol per byte."""

    def __init__(self, texts: pa.Array):
        self._data, self.offsets = get_bytes_and_offsets(texts)

    def hashes(self) -> np.ndarray:
        return self._data

    def codes(self) -> np.ndarray:
        return self._data

    def in_bytes(
        self, text_idx: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> np.ndarray:
        """Convert symbol ranges ``start .. stop`` to byte ranges within each text."""
        return np.array([start, stop], np.int32)


class WordSymbols:
    """Symbol sequence with one symbol per word, split on ASCII whitespace."""

    def __init__(self, texts: pa.Array):
        self._data, self._text_starts = get_bytes_and_offsets(texts)
        self._starts, self._lengths = word_ranges(
            self._data, self._text_starts, _WHITE_SPACE
        )
        self.offsets = np.searchsorted(self._starts, self._text_starts)

    def hashes(self) -> np.ndarray:
        return hash_ranges(self._data, self._starts, self._lengths)

    def codes(self) -> np.ndarray:
        raw = self._data.tobytes()
        word_slices = map(
            slice, self._starts.tolist(), (self._starts + self._lengths).tolist()
        )
        words = pa.array([raw[word_slice] for word_slice in word_slices], pa.binary())
        return words.dictionary_encode().indices.to_numpy().astype(">u4")

    def in_bytes(
        self, text_idx: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> np.ndarray:
        """Convert symbol ranges ``start .. stop`` to byte ranges within each text."""
        start = self.offsets[text_idx] + start
        last = self.offsets[text_idx] + stop - 1
        bounds = np.array(
            [self._starts[start], self._starts[last] + self._lengths[last]]
        )
        return (bounds - self._text_starts[text_idx]).astype(np.int32)
