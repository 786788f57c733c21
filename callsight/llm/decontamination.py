"""Detect benchmark contamination in documents using SimHash fingerprints of sliding windows.

Each item is fingerprinted with the largest window in ``WINDOW_SIZES`` that fits it, and each
document at every position for every size in use. A Hamming index finds all window pairs within the
radius. Each pair gives a candidate position in the document, which is verified against the item's
weighted shingles. A small benchmark is collected and sent to every task, so no text is shuffled. A
large one stays distributed, and a join on shingles finds the candidate items for each document.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsight.llm.batches import to_list_array, list_offsets, slices, split_by_size
from callsight.llm.corpus import (
    select_keyed_texts,
    settled,
    with_join_hint,
    text_or_empty,
    drop_rows_by_key,
)
from callsight.llm.hashing import (
    Hashes,
    hash_ngrams,
    hash_words,
    mix64,
    build_shingle_sets,
)
from callsight.llm.simhash import HammingIndex, compute_window_fingerprints
from callsight.operators.joins import join_lookup

SHINGLE_WORDS = 5
WINDOW_SIZES = (5, 8, 12, 16, 24, 32, 48, 64)
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_SLICE_BYTES = 2**19
_CHUNK_WORDS = 2**13
_MATCH_FIELDS = "item_id long, similarity double, first_word long"


@dataclass(frozen=True)
class ContaminationSettings:
    """Similarity threshold and search limits for contamination detection.

    Similarity is the fraction of an item's five-word shingles found in one item-sized span of the
    document, weighted by inverse document frequency (IDF) across items so that shared instructions
    count less. Verbatim copies have Hamming distance 0 and are always found; ``radius`` controls
    recall for edited copies. A task indexes at most about ``bytes_per_pass`` of benchmark text. A
    benchmark within that size is collected, and the search scans the corpus once. A larger one is
    joined to the corpus, which takes two scans. Both strategies give the same results.
    """

    min_similarity: float = 0.75
    radius: int = 8
    bytes_per_pass: int = 2**21

    def __post_init__(self) -> None:
        if not (
            0 < self.min_similarity <= 1
            and 0 <= self.radius < 12
            and self.bytes_per_pass > 0
        ):
            raise ValueError(
                "need 0 < min_similarity <= 1, radius in 0..11 and bytes_per_pass > 0"
            )


DEFAULT_SETTINGS = ContaminationSettings()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Find the benchmark items contained in each document.

    Returns ``doc_id``, ``contaminated``, ``n_items``, the highest ``similarity`` and ``matches``
    for every input row. ``benchmark`` must have ``item_id`` and ``text`` columns. Each match holds
    the ``item_id``, its ``similarity`` and ``first_word``, the position of the first matched word
    in the document. Ties go to the earliest position. Case and ASCII punctuation are ignored.

    Null or empty texts and items under five words never match. Long documents and items are not
    truncated. Null ids are valid ids, duplicate documents get identical results and duplicate items
    count once. An empty benchmark gives no matches, and an empty corpus gives an empty result.
    """
    matches = F.sort_array(
        F.collect_set(F.struct("item_id", "similarity", "first_word"))
    )
    doc_matches = (
        _find_benchmark_matches(docs, benchmark, settings)
        .groupBy("key")
        .agg(matches.alias("matches"))
    )
    matches_or_empty = F.coalesce("matches", F.array())
    return join_lookup(
        select_keyed_texts(docs).select("key"), doc_matches, ["key"]
    ).select(
        "key.doc_id",
        (F.size(matches_or_empty) > 0).alias("contaminated"),
        F.size(matches_or_empty).cast("long").alias("n_items"),
        F.zeroifnull(F.array_max("matches.similarity")).alias("similarity"),
        matches_or_empty.alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_contamination``, preserving all columns."""
    return drop_rows_by_key(
        docs,
        _find_benchmark_matches(docs, benchmark, settings).select("key").distinct(),
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, settings: ContaminationSettings
) -> DataFrame:
    items = settled(_with_shingle_counts(benchmark))
    n_items, n_bytes = items.agg(
        F.count("*"), F.zeroifnull(F.sum(F.octet_length("text")))
    ).first()
    keyed_docs = select_keyed_texts(docs)
    if n_bytes <= settings.bytes_per_pass:
        return settled(_search_items(keyed_docs, items.toArrow(), n_items, settings))
    bucket = F.pmod(
        F.xxhash64("item"), math.ceil(n_bytes / settings.bytes_per_pass)
    ).alias("share")
    pairs = join_lookup(
        _find_candidate_pairs(keyed_docs, items, n_items, settings),
        items,
        ["item"],
        "inner",
    )
    candidates = pairs.groupBy("key", bucket).agg(
        F.collect_list(F.struct(*items.columns)).alias("items"),
        F.sum(F.octet_length("text")).alias("item_bytes"),
    )
    return settled(
        _search_candidate_items(
            keyed_docs.join(with_join_hint(candidates), "key"), n_items, settings
        )
    )


def _with_shingle_counts(benchmark: DataFrame) -> DataFrame:
    """Return usable items with ``counts``, the number of items containing each sorted shingle."""

    def add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _SLICE_BYTES):
            words, _ = _hash_and_weight_words(batch["text"])
            shingle_sets = build_shingle_sets(words, SHINGLE_WORDS)
            shingles = to_list_array(
                shingle_sets.values.view(np.int64), shingle_sets.offsets
            )
            yield batch.append_column("shingles", shingles).filter(
                words.sizes >= SHINGLE_WORDS
            )

    item_id = F.col("item_id").cast("long")
    text = text_or_empty().alias("text")
    distinct_items = benchmark.select(item_id, text).distinct()
    items = distinct_items.mapInArrow(
        add_shingles, "item_id long, text string, shingles array<long>"
    )
    items = settled(items.withColumn("item", F.monotonically_increasing_id()))
    shingles = items.select("item", F.posexplode("shingles"))
    counts_by_item = join_lookup(
        shingles, shingles.groupBy("col").count(), ["col"]
    ).groupBy("item")
    counts = F.sort_array(F.collect_list(F.struct("pos", "count")))["count"].alias(
        "counts"
    )
    return items.drop("shingles").join(counts_by_item.agg(counts), "item")


def _find_candidate_pairs(
    docs: DataFrame, items: DataFrame, n_items: int, settings: ContaminationSettings
) -> DataFrame:
    """Return (``key``, ``item``) pairs where the document has one of the item's rarest shingles.

    This prefix filter loses no matches: the remaining shingles cannot reach ``min_similarity``.
    """

    def extract_rarest_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _SLICE_BYTES):
            shingle_sets = build_shingle_sets(
                _hash_and_weight_words(batch["text"])[0], SHINGLE_WORDS
            )
            idf = _rarity(batch["counts"], n_items)
            rarest_shingles = []
            for i in range(len(batch)):
                order = np.argsort(idf[i], kind="stable")
                cumulative_weight = np.cumsum(idf[i][order]) / idf[i].sum()
                rarest_shingles.append(
                    shingle_sets[i][order][
                        cumulative_weight >= settings.min_similarity - 1e-9
                    ].view(np.int64)
                )
            yield pa.record_batch({"item": batch["item"], "shingles": rarest_shingles})

    def extract_all_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _SLICE_BYTES):
            shingle_sets = build_shingle_sets(
                _hash_and_weight_words(batch["text"])[0], SHINGLE_WORDS
            )
            shingles = to_list_array(
                shingle_sets.values.view(np.int64), shingle_sets.offsets
            )
            yield pa.record_batch({"key": batch["key"], "shingles": shingles})

    shingle = F.explode("shingles").alias("shingle")
    item_shingles = items.mapInArrow(
        extract_rarest_shingles, "item long, shingles array<long>"
    )
    doc_shingles = docs.mapInArrow(
        extract_all_shingles, f"{_key_field_ddl(docs)}, shingles array<long>"
    )
    pairs = doc_shingles.select("key", shingle).join(
        with_join_hint(item_shingles.select("item", shingle)), "shingle"
    )
    return pairs.select("key", "item").distinct()


def _search_items(
    docs: DataFrame, items: pa.Table, n_items: int, settings: ContaminationSettings
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = None
        for batch in slices(batches, _SLICE_BYTES):
            index = index or _ItemIndex(items, n_items, settings)
            yield from _find_batch_matches(batch, items, index)

    return docs.mapInArrow(search_partition, f"{_key_field_ddl(docs)}, {_MATCH_FIELDS}")


def _search_candidate_items(
    docs: DataFrame, n_items: int, settings: ContaminationSettings
) -> DataFrame:
    """Search documents for the candidates in the ``items`` column. May return duplicate matches."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _SLICE_BYTES):
            for start, end in split_by_size(
                batch["item_bytes"].to_numpy(), _SLICE_BYTES
            ):
                chunk = batch.slice(start, end - start)
                candidates = pa.Table.from_struct_array(chunk["items"].flatten())
                items = candidates.take(
                    np.unique(candidates["item"].to_numpy(), return_index=True)[1]
                )
                yield from _find_batch_matches(
                    chunk, items, _ItemIndex(items, n_items, settings)
                )

    return docs.mapInArrow(search_partition, f"{_key_field_ddl(docs)}, {_MATCH_FIELDS}")


def _find_batch_matches(
    batch: pa.RecordBatch, items: pa.Table, index: "_ItemIndex"
) -> Iterator[pa.RecordBatch]:
    if matches := index.matches(batch["text"]):
        text_idx, item_idx = (list(column) for column in zip(*matches))
        similarity, first_word = (list(column) for column in zip(*matches.values()))
        yield pa.record_batch(
            {
                "key": batch["key"].take(text_idx),
                "item_id": items["item_id"].combine_chunks().take(item_idx),
                "similarity": similarity,
                "first_word": first_word,
            }
        )


def _key_field_ddl(df: DataFrame) -> str:
    return f"key {df.schema['key'].dataType.simpleString()}"


def _rarity(counts: pa.ListArray, n_items: int) -> Hashes:
    return Hashes(np.log1p(n_items / counts.flatten().to_numpy()), list_offsets(counts))


def _hash_and_weight_words(texts: pa.Array) -> tuple[Hashes, np.ndarray]:
    """Return word hashes and their SimHash weights.

    Short words weigh less because they tend to be common and would make all windows look alike.
    """
    words, lengths = hash_words(pc.utf8_lower(texts), _SEPARATORS)
    return words, np.where(lengths > 3, 3, 1)


def _fingerprints(
    words: np.ndarray, weights: np.ndarray, window_sizes: list[int]
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (chunk start, window size, fingerprints) for each chunk of words and window size.

    Fingerprints are salted by window size to keep different sizes far apart in Hamming distance.
    """
    salts = mix64(np.array(window_sizes, np.uint64)).view(np.int64)
    for chunk_start in range(0, len(words), _CHUNK_WORDS):
        chunk = slice(chunk_start, chunk_start + _CHUNK_WORDS + WINDOW_SIZES[-1])
        fingerprints_by_size = compute_window_fingerprints(
            words[chunk], weights[chunk], window_sizes
        )
        for salt, (size, fingerprints) in zip(salts, fingerprints_by_size):
            yield chunk_start, size, fingerprints[:_CHUNK_WORDS] ^ salt


class _ItemIndex:
    """In-memory search index over a set of benchmark items."""

    def __init__(self, items: pa.Table, n_items: int, settings: ContaminationSettings):
        self._min_similarity = settings.min_similarity
        words, weights = _hash_and_weight_words(items["text"].combine_chunks())
        self._lengths = words.sizes
        self._shingles = build_shingle_sets(words, SHINGLE_WORDS)
        self._rarity = _rarity(items["counts"].combine_chunks(), n_items)

        item_idx = np.repeat(np.arange(len(items)), self._lengths)
        size_idx = np.searchsorted(WINDOW_SIZES, self._lengths, "right") - 1
        window_sizes = np.take(WINDOW_SIZES, size_idx)[item_idx]
        offset = np.arange(len(item_idx)) - words.offsets[item_idx]
        last_offset = self._lengths[item_idx] - window_sizes
        is_indexed = (offset == last_offset) | (offset < last_offset) & (
            offset % (window_sizes // 4) == 0
        )
        self._sizes = np.unique(window_sizes).tolist()
        fingerprints = np.zeros(len(item_idx), np.int64)
        for chunk_start, size, chunk_fingerprints in _fingerprints(
            words.values, weights, self._sizes
        ):
            chunk = slice(chunk_start, chunk_start + len(chunk_fingerprints))
            np.copyto(
                fingerprints[chunk],
                chunk_fingerprints,
                where=window_sizes[chunk] == size,
            )
        self._item = item_idx[is_indexed]
        self._offset = offset[is_indexed]
        self._size = window_sizes[is_indexed]
        self._index = HammingIndex(fingerprints[is_indexed], settings.radius)

    def matches(self, texts: pa.Array) -> dict[tuple[int, int], tuple[float, int]]:
        """Map each matching (text index, item index) to its best (similarity, first word index)."""
        words, weights = _hash_and_weight_words(texts)
        best_matches: dict[tuple[int, int], tuple[float, int]] = {}
        for text_idx, item_idx, start in sorted(set(self._candidates(words, weights))):
            best_similarity, _ = best_matches.get((text_idx, item_idx), (0.0, 0))
            if best_similarity < 1:
                similarity, first_word = self._compare(words[text_idx], item_idx, start)
                if similarity >= self._min_similarity and similarity > best_similarity:
                    best_matches[text_idx, item_idx] = similarity, first_word
        return best_matches

    def _candidates(
        self, words: Hashes, weights: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, estimated start word) for windows within the radius."""
        for chunk_start, _, fingerprints in _fingerprints(
            words.values, weights, self._sizes
        ):
            query_idx, window_idx = self._index.search(fingerprints)
            if len(query_idx):
                positions = chunk_start + query_idx
                text_idx = np.searchsorted(words.offsets, positions, "right") - 1
                starts = positions - words.offsets[text_idx] - self._offset[window_idx]
                in_bounds = (
                    positions + self._size[window_idx] <= words.offsets[text_idx + 1]
                )
                yield from zip(
                    *np.stack([text_idx, self._item[window_idx], starts])[
                        :, in_bounds
                    ].tolist()
                )

    def _compare(
        self, words: np.ndarray, item_idx: int, start: int
    ) -> tuple[float, int]:
        """Return the similarity and first matched word index for an item aligned at ``start``.

        The span is padded by a quarter of the item's length on each side to allow for insertions.
        """
        length = self._lengths[item_idx]
        span_start = max(start - length // 4, 0)
        shingles = hash_ngrams(
            words[span_start : start + length + length // 4], SHINGLE_WORDS
        )
        _, item_positions, span_positions = np.intersect1d(
            self._shingles[item_idx], shingles, return_indices=True
        )
        idf = self._rarity[item_idx]
        return round(
            idf[item_positions].sum() / idf.sum(), 12
        ), span_start + span_positions.min(initial=len(shingles))
