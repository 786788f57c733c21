"""Linear-time token counting for greedy WordPiece, without materializing the tokens.

The vocabulary is a trie with failure links (Song et al., Fast WordPiece Tokenization). When a node
has no transition for the next byte, its failure link gives the node where matching resumes after
the longest matching pieces are popped from the prefix. Its pop count is the number of those pieces.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from callsight.llm.batches import WordCache, list_offsets, range_sums, slices
from callsight.llm.corpus import select_texts

UNKNOWN = -1
_WORD_START, _WORD_REST, _NOWHERE = 0, 1, -1
_SLICE_BYTES = 4 * 2**20


@dataclass(frozen=True)
class PieceAutomaton:
    """A trie with two roots: one for word-initial pieces and one for continuation pieces."""

    edges: dict[int, int]
    links: list[int]
    pops: list[int]

    @classmethod
    def from_word_pieces(
        cls, pieces: Iterable[str], marker: str = "##"
    ) -> "PieceAutomaton":
        """Build from a vocabulary whose continuation pieces are prefixed with ``marker``."""
        pieces = list(pieces)
        return cls.build(
            [
                piece.encode()
                for piece in pieces
                if piece and not piece.startswith(marker)
            ],
            [
                piece[len(marker) :].encode()
                for piece in pieces
                if piece.startswith(marker)
            ],
        )

    @classmethod
    def from_spaced_pieces(cls, pieces: Iterable[bytes]) -> "PieceAutomaton":
        """Build from a byte-level vocabulary whose word-initial pieces start with a space."""
        pieces = list(pieces)
        return cls.build(
            [piece[1:] for piece in pieces if piece.startswith(b" ")],
            [piece for piece in pieces if not piece.startswith(b" ")],
        )

    @classmethod
    def build(
        cls, initial: Iterable[bytes], continuation: Iterable[bytes]
    ) -> "PieceAutomaton":
        """Build the trie and its failure links.

        An empty initial piece is a bare word marker, used when no other initial piece matches.
        """
        children: list[dict[int, int]] = [{}, {}]
        terminal_nodes = set()
        for root, pieces in (
            (_WORD_START, initial),
            (_WORD_REST, filter(None, continuation)),
        ):
            for piece in pieces:
                node = root
                for byte in piece:
                    node = children[node].setdefault(byte, len(children))
                    if node == len(children):
                        children.append({})
                terminal_nodes.add(node)

        links = [_NOWHERE] * len(children)
        pops = [0] * len(children)
        for node in terminal_nodes:
            links[node], pops[node] = _WORD_REST, 1
        queue = deque([_WORD_START, _WORD_REST])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    continue
                fallback, n_pops = links[parent], pops[parent]
                while fallback != _NOWHERE and byte not in children[fallback]:
                    fallback, n_pops = links[fallback], n_pops + pops[fallback]
                if fallback != _NOWHERE:
                    links[node], pops[node] = children[fallback][byte], n_pops
        edges = {
            parent << 8 | byte: node
            for parent, transitions in enumerate(children)
            for byte, node in transitions.items()
        }
        return cls(edges, links, pops)

    def count(self, word: bytes) -> int:
        """Return the longest-match-first piece count, or ``UNKNOWN`` if tokenization fails."""
        if not word:
            return 0
        edges = self.edges
        links = self.links
        pops = self.pops
        node, n_pieces = _WORD_START, 0
        for byte in word:
            while (next_node := edges.get(node << 8 | byte)) is None:
                node, n_pieces = links[node], n_pieces + pops[node]
                if node == _NOWHERE:
                    return UNKNOWN
            node = next_node
        while node not in (_WORD_REST, _NOWHERE):
            node, n_pieces = links[node], n_pieces + pops[node]
        return n_pieces if node == _WORD_REST else UNKNOWN


def count_tokens(docs: DataFrame, automaton: PieceAutomaton) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` per row, without a shuffle.

    Words are split on ASCII whitespace and have no length limit. A word that cannot be tokenized
    counts as one unknown token. All counts are zero for null and empty texts. Rows with null ids
    and duplicate rows are counted like any other row, and empty input gives an empty result.
    """

    def count_pieces(words: pa.Array) -> pa.Array:
        return pa.array(
            map(automaton.count, words.cast(pa.binary()).to_pylist()), pa.int64()
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_cache = WordCache(count_pieces)
        for batch in slices(batches, _SLICE_BYTES):
            words = pc.ascii_split_whitespace(batch["text"])
            piece_counts = count_cache(words.flatten()).to_numpy()
            offsets = list_offsets(words)
            is_unknown = piece_counts == UNKNOWN
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": range_sums(piece_counts != 0, offsets),
                    "n_tokens": range_sums(
                        np.where(is_unknown, 1, piece_counts), offsets
                    ),
                    "n_unknown": range_sums(is_unknown, offsets),
                }
            )

    return select_texts(docs).mapInArrow(
        count_partition, "doc_id long, n_words long, n_tokens long, n_unknown long"
    )
