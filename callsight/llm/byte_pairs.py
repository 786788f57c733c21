"""Byte-level byte-pair encoding (BPE) and decoding, run as DuckDB queries in each Spark task.

Each task splits its texts into words and encodes each distinct word once. Words are stored as one
row per token position, and a recursive query applies merges until none remain. No shuffle is
required.
"""

from collections.abc import Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsight.llm.batches import (
    WordCache,
    to_list_array,
    get_bytes_and_offsets,
    list_offsets,
    sizes_to_offsets,
    slices,
    split_by_size,
)
from callsight.llm.corpus import select_texts

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SLICE_BYTES = 2 * 2**20
_DECODE_BATCH_SIZE = 2**17
_LONG_WORD_BYTES = 128

# Each iteration merges the leftmost lowest-rank pair in every word. A merged token's id is its
# rank. The pair's right row is kept because it already references the token after the pair.
_MERGE_LEFTMOST_SQL = """
WITH RECURSIVE state(word, position, token, following, done) AS (
    SELECT word, position, token, following, false FROM letters
    UNION ALL
    SELECT s.word,
           CASE WHEN s.position > best.position THEN s.position - 1 ELSE s.position END,
           CASE WHEN s.position = best.position + 1 THEN best.rank ELSE s.token END,
           CASE WHEN s.position = best.position - 1 THEN best.rank ELSE s.following END,
           best.word IS NULL
    FROM state s
    LEFT JOIN (
        SELECT word, min(rank) AS rank,
               (min((rank::BIGINT << 32) + position) & 4294967295)::INTEGER AS position
        FROM state JOIN merges USING (token, following)
        WHERE NOT done
        GROUP BY word
    ) best USING (word)
    WHERE NOT s.done AND s.position IS DISTINCT FROM best.position
)
SELECT word, position, token FROM state WHERE done
"""

# Merging one pair per iteration is quadratic in word length. A trained vocabulary ranks every
# token after its parts, so subsequent iterations would merge the remaining occurrences of the same
# pair from left to right. For long words, merge them all in one iteration, taking every other
# occurrence where they overlap.
_MERGE_ALL_SQL = """
WITH RECURSIVE state(word, position, stop, token, done) AS (
    SELECT word, position, position + 1, token, false FROM letters
    UNION ALL (
        WITH pairs AS (
            SELECT a.word, a.position, a.stop AS middle, b.stop, m.rank
            FROM state a
            JOIN state b ON a.word = b.word AND a.stop = b.position
            JOIN merges m ON m.token = a.token AND m.following = b.token
            WHERE NOT a.done
        ), lowest AS (
            SELECT *, position - (middle - position)
                      * row_number() OVER (PARTITION BY word ORDER BY position) AS run
            FROM pairs
            SEMI JOIN (SELECT word, min(rank) AS rank FROM pairs GROUP BY word) USING (word, rank)
        ), taken AS (
            FROM lowest QUALIFY row_number() OVER (PARTITION BY word, run ORDER BY position) % 2 = 1
        )
        SELECT word, position, stop, rank, false FROM taken
        UNION ALL
        SELECT word, position, stop, token, word NOT IN (SELECT word FROM taken)
        FROM state
        ANTI JOIN (SELECT word, unnest([position, middle]) AS position FROM taken)
            USING (word, position)
        WHERE NOT done
    )
)
SELECT word, position, token FROM state WHERE done
"""

_DECODE_SQL = """
SELECT line,
       CASE WHEN count(digits) = count(*) THEN unhex(string_agg(digits, '' ORDER BY position)) END
FROM tokens LEFT JOIN vocabulary USING (token)
GROUP BY line
"""


@dataclass(frozen=True)
class BytePairCodec:
    """BPE lookup tables: the bytes of each token and the merge rules for token pairs.

    ``neighbours[a, b]`` is true if any token contains byte ``a`` followed by byte ``b``. Merges
    never span other byte pairs, so words are split there, which shortens most very long words.
    """

    vocabulary: pa.Table
    merges: pa.Table
    byte_tokens: np.ndarray
    neighbours: np.ndarray
    pattern: str

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> Self:
        """Build a codec from trained BPE ``ranks``, which must include all 256 single bytes."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        merge_rules = [
            (ranks[token[:split_at]], ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        columns = np.array(merge_rules, np.int32).reshape(-1, 3).T
        token_ids = pa.array(ranks.values(), pa.int32())
        neighbours = np.zeros((256, 256), bool)
        for pair in {pair for token in ranks for pair in pairwise(token)}:
            neighbours[pair] = True
        return cls(
            pa.table({"token": token_ids, "digits": [token.hex() for token in ranks]}),
            pa.table(list(columns), ["token", "following", "rank"]),
            np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            neighbours,
            pattern,
        )


class _CodecSession:
    """Per-task in-process DuckDB connection with the codec tables loaded."""

    def __init__(self, codec: BytePairCodec):
        self._codec = codec
        self._split = regex.compile(codec.pattern).findall
        self._tokens_of = WordCache(self._encode_words)
        self._db = duckdb.connect(config={"threads": 1})
        self._db.from_arrow(codec.merges).create("merges")
        self._db.from_arrow(codec.vocabulary).create("vocabulary")

    def close(self) -> None:
        self._db.close()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words_per_text = [
            pa.array(self._split(text), pa.string()) for text in texts.to_pylist()
        ]
        tokens = self._tokens_of(pa.concat_arrays(words_per_text))
        text_offsets = sizes_to_offsets(
            np.array([len(words) for words in words_per_text])
        )
        return to_list_array(tokens.flatten(), list_offsets(tokens)[text_offsets])

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, word_offsets = get_bytes_and_offsets(words)
        is_boundary = np.concatenate(
            [[True], ~self._codec.neighbours[data[:-1], data[1:]], [True]]
        )
        is_boundary[word_offsets] = True
        offsets = np.flatnonzero(is_boundary[: len(data) + 1])
        sizes = np.diff(offsets)
        word_ids = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        tokens = self._codec.byte_tokens[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        positions = (np.arange(len(data)) - offsets[word_ids]).astype(np.int32)
        byte_table = pa.table(
            {
                "word": word_ids,
                "position": positions,
                "token": tokens,
                "following": next_tokens,
            }
        )
        is_long_word = sizes[word_ids] > _LONG_WORD_BYTES
        merged = self._query(
            _MERGE_LEFTMOST_SQL, letters=byte_table.filter(~is_long_word)
        )
        if is_long_word.any():
            merged_long = self._query(
                _MERGE_ALL_SQL, letters=byte_table.filter(is_long_word)
            )
            merged = pa.concat_tables([merged, merged_long])
        word_ids, positions, tokens = (column.to_numpy() for column in merged.columns)
        starts = offsets[word_ids] + positions
        order = np.argsort(starts)
        return to_list_array(
            tokens[order], np.searchsorted(starts[order], word_offsets)
        )

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        decoded: list[bytes | None] = [b""] * len(sequences)
        sizes = np.diff(list_offsets(sequences))
        for start, end in split_by_size(sizes, _DECODE_BATCH_SIZE):
            tokens = sequences[start:end].flatten()
            row_ids = np.repeat(np.arange(start, end, dtype=np.int32), sizes[start:end])
            positions = np.arange(len(tokens), dtype=np.int32)
            token_table = pa.table(
                {"line": row_ids, "position": positions, "token": tokens}
            )
            result = self._query(_DECODE_SQL, tokens=token_table)
            for index, data in zip(*result.to_pydict().values()):
                decoded[index] = data
        return pa.array(decoded, pa.binary())

    def _query(self, sql: str, **tables: pa.Table) -> pa.Table:
        for name, table in tables.items():
            self._db.register(name, table)
        return self._db.sql(sql).to_arrow_table()


def encode(
    docs: DataFrame, codec: BytePairCodec, *, and_decode: bool = False
) -> DataFrame:
    """Tokenize each document and return ``doc_id`` and ``token_ids``.

    If ``and_decode`` is set, the same task also decodes the ids into a binary ``decoded`` column.
    Special token strings are treated as ordinary text. Null and empty texts produce no tokens, and
    texts and words are never truncated. Null ids and duplicate rows are encoded like any other
    row. Empty input returns an empty result.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(_CodecSession(codec)) as session:
            for batch in slices(batches, _SLICE_BYTES):
                columns = {
                    "doc_id": batch["doc_id"],
                    "token_ids": session.encode(batch["text"]),
                }
                if and_decode:
                    columns["decoded"] = session.decode(columns["token_ids"])
                yield pa.record_batch(columns)

    schema = "doc_id long, token_ids array<int>" + (
        ", decoded binary" if and_decode else ""
    )
    return select_texts(docs).mapInArrow(encode_partition, schema)


def decode(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode each row's ``token_ids`` and return ``doc_id`` and the binary ``decoded`` column.

    A null or empty list decodes to empty bytes. A list with a null or unknown id decodes to null.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(_CodecSession(codec)) as session:
            for batch in batches:
                decoded = session.decode(batch["token_ids"])
                yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    token_ids = F.coalesce("token_ids", F.array()).cast("array<int>").alias("token_ids")
    sequences = encoded.select(F.col("doc_id").cast("long"), token_ids)
    return sequences.mapInArrow(decode_partition, "doc_id long, decoded binary")
