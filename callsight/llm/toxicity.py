"""Toxicity scoring with a string-kernel support vector machine that is robust to obfuscation.

A sentence is scored by its most toxic word (a multiple-instance SVM, Andrews et al.): every word in
a clean sentence must be classified as clean, and at least one word in a toxic sentence as toxic.
Normalization removes inserted punctuation and joins spaced-out letters, and the subsequence kernel
tolerates inserted, doubled and missing letters. A document's score depends only on its two most
toxic words, so adding clean text cannot dilute it.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callsight.llm.batches import (
    WordCache,
    to_list_array,
    get_bytes_and_offsets,
    list_offsets,
    sizes_to_offsets,
    slices,
)
from callsight.llm.corpus import (
    sample_labelled_docs,
    settled,
    with_join_hint,
    text_or_empty,
    select_texts,
)
from callsight.llm.near_duplicates import find_near_duplicates
from callsight.llm.subsequences import MAX_LETTERS, KernelMachine, NystroemFeatureMap

MAX_TRAINING_DOCUMENTS = 8_000
_SLICE_BYTES = 4 * 2**20


@dataclass(frozen=True)
class SvmSettings:
    """SVM training hyperparameters.

    Each fit uses the most toxic word of every toxic sentence as a positive example. The initial
    negatives are the ``max_words`` most frequent clean words. Each of the ``refits`` further fits
    rescores all words, reselects the positives and adds the ``max_words`` hardest negatives.
    """

    n_landmarks: int = 768
    max_words: int = 2_000
    refits: int = 2
    cost: float = 4.0


DEFAULT_SETTINGS = SvmSettings()


@dataclass(frozen=True)
class ToxicityModel:
    """An SVM and the logistic calibration that maps a text's top two margins to a probability."""

    machine: KernelMachine
    worst_slope: float = 4.0
    second_slope: float = 0.0
    intercept: float = 0.0


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    settings: SvmSettings = DEFAULT_SETTINGS,
) -> ToxicityModel:
    """Fit a model on up to ``max_documents`` documents whose ``label`` in ``labels`` is 0 or 1.

    Exact and near duplicates with the same label count once. All sentences of a clean document are
    treated as clean. In a toxic document, the highest-scoring sentence and any others with a
    positive margin are treated as toxic. Null labels are ignored, and each id contributes one text.
    With fewer than two classes, every text is scored with the smoothed positive rate.
    """
    grouped = sample_labelled_docs(docs, labels, max_documents).groupBy(
        "doc_id", "label"
    )
    sample = settled(
        _deduplicate_sample(settled(grouped.agg(F.max("text").alias("text"))))
    )
    sentences = sample.withColumn(
        "text", F.explode(F.split("text", r"(?<=\w\w[.!?]) |\n"))
    )
    svm = _fit_svm(sentences.withColumnRenamed("doc_id", "bag"), settings)
    scored = _with_margins(sample, svm).select("label", "worst", "second").toArrow()
    return ToxicityModel(
        svm, *_fit_platt_scaling(*(column.to_numpy() for column in scored.columns))
    )


def fit_sentences(
    sentences: DataFrame, settings: SvmSettings = DEFAULT_SETTINGS
) -> KernelMachine:
    """Fit an SVM on rows with ``text`` and a ``label`` of 0 or 1. Null labels are ignored."""
    labelled = sentences.select(
        F.col("label").cast("int"), text_or_empty().alias("text")
    ).dropna()
    return _fit_svm(
        labelled.withColumn("bag", F.monotonically_increasing_id()), settings
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted``, ``worst_word`` and ``margin`` for each row.

    ``score`` is in [0, 1], and ``predicted`` is 1 for scores of at least 0.5. ``margin`` is the
    margin of ``worst_word``, in [-1, 1]. Filter on a positive margin to flag any single insult,
    regardless of how the score was calibrated. No shuffle is required.

    Null and empty texts score as clean and have a null ``worst_word``. Ties go to the first word.
    Long texts are not truncated, and long words are scored in overlapping chunks. Rows with null
    ids and duplicate rows are scored like any other row, and empty input gives an empty result.
    """
    weighted_margins = model.worst_slope * F.col("worst") + model.second_slope * F.col(
        "second"
    )
    score = 1 / (1 + F.exp(-model.intercept - weighted_margins))
    return _with_margins(select_texts(docs), model.machine).select(
        "doc_id",
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
        "worst_word",
        F.col("worst").alias("margin"),
    )


def extract_normalized_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into lowercase, letter-only words, joining runs of single letters."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    normalized = pc.utf8_trim(pc.utf8_lower(encoded.dictionary), ".,")
    is_non_alpha = pc.invert(pc.utf8_is_alpha(normalized))
    stripped = pc.replace_substring_regex(normalized.filter(is_non_alpha), r"\PL+", "")
    normalized = pc.replace_with_mask(normalized, is_non_alpha, stripped)

    lengths = pc.utf8_length(normalized).take(encoded.indices).to_numpy()
    offsets = sizes_to_offsets(lengths > 0)[list_offsets(tokens)]
    data, bounds = get_bytes_and_offsets(
        normalized.take(encoded.indices.filter(lengths > 0))
    )
    is_single_letter = np.concatenate([[False], lengths[lengths > 0] == 1, [False]])
    is_word_start = ~(is_single_letter[:-1] & is_single_letter[1:])
    is_word_start[offsets] = True
    bounds = bounds[is_word_start].astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
    return to_list_array(words, sizes_to_offsets(is_word_start)[offsets])


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Keep one document per near-duplicate cluster and label.

    The label is part of the key because a clean text with an added insult is still a near duplicate.
    """
    clusters = find_near_duplicates(sample).join(
        sample.select("doc_id", "label"), "doc_id"
    )
    canonical_ids = clusters.groupBy("component_id", "label").agg(
        F.min("doc_id").alias("doc_id")
    )
    return sample.join(F.broadcast(canonical_ids), "doc_id", "left_semi")


def _with_words(df: DataFrame) -> DataFrame:
    """Replace ``text`` with a normalized ``words`` array, splitting long words into chunks."""

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _SLICE_BYTES):
            full_words = extract_normalized_words(batch["text"])
            encoded = full_words.flatten().dictionary_encode()
            chunks = _split_long_words(encoded.dictionary).take(encoded.indices)
            words = to_list_array(
                chunks.flatten(), list_offsets(chunks)[list_offsets(full_words)]
            )
            yield batch.drop_columns("text").append_column("words", words)

    return df.mapInArrow(
        tokenize_partition, f"{df.drop('text').schema.toDDL()}, words array<string>"
    )


def _fit_svm(sentences: DataFrame, settings: SvmSettings) -> KernelMachine:
    """Fit a multiple-instance SVM on each sentence's ``text`` and the ``label`` of its ``bag``."""
    tokenized = settled(
        _with_words(sentences.withColumn("row", F.monotonically_increasing_id()))
    )
    occurrences = tokenized.withColumn(
        "word", F.explode(F.array_distinct("words"))
    ).drop("words")
    is_toxic = F.col("label") == 1
    count_exprs = F.count_if(is_toxic).alias("n_toxic"), F.count_if(~is_toxic).alias(
        "n_clean"
    )
    word_counts = settled(
        occurrences.drop("row").distinct().groupBy("word").agg(*count_exprs)
    )
    n_toxic, n_clean = (
        tokenized.select("bag", "label").distinct().agg(*count_exprs).first()
    )
    initial_margins = _with_initial_margin(
        word_counts, (n_toxic + 0.5) / (n_toxic + n_clean + 1)
    )

    # Tolerate label noise: an insult found in a few texts labelled clean is not a negative example.
    is_benign = F.col("n_toxic") <= 2 * F.col("n_clean")
    toxic = _select_most_toxic_words(occurrences.filter(is_toxic), initial_margins)
    clean = _select_top_words(
        word_counts.filter(is_benign), "n_clean", settings.max_words
    )
    if not toxic or not clean:
        return KernelMachine.constant(-1.0)
    svm = _fit_word_svm(toxic, clean, settings)
    for _ in range(settings.refits):
        scored = settled(_with_word_margin(word_counts, svm))
        toxic = _select_most_toxic_words(occurrences.filter(is_toxic), scored)
        clean = (
            _select_top_words(scored.filter(is_benign), "margin", settings.max_words)
            | clean
        )
        svm = _fit_word_svm(toxic, clean, settings)
    return svm


def _with_initial_margin(word_counts: DataFrame, base_rate: float) -> DataFrame:
    """Add a heuristic ``margin`` for each word, used before the first SVM fit.

    It is the log-likelihood ratio of the word's toxic rate against the ``base_rate`` over all bags,
    minus a multiple-comparisons correction. Words that are common in clean bags rank last.
    """
    n_toxic = F.col("n_toxic")
    n_clean = F.col("n_clean")
    rate = (n_toxic + base_rate) / (n_toxic + n_clean + 1)
    log_ratio = n_toxic * F.ln(rate / base_rate) + n_clean * F.ln(
        (1 - rate) / (1 - base_rate)
    )
    raw_margin = F.when(
        (n_toxic > 2 * n_clean) & (rate > base_rate), log_ratio
    ).otherwise(rate - 1)
    return word_counts.withColumn(
        "margin", raw_margin - math.log(word_counts.count() + 1)
    )


def _with_word_margin(word_counts: DataFrame, svm: KernelMachine) -> DataFrame:
    @F.arrow_udf("double")
    def margin_udf(words: pa.Array) -> pa.Array:
        return _compute_word_margins(svm, words)

    return word_counts.withColumn("margin", F.round(margin_udf("word"), 3))


def _select_most_toxic_words(
    occurrences: DataFrame, scored: DataFrame
) -> dict[str, int]:
    """Return the most toxic word of each toxic sentence with its bag count, most frequent first.

    A sentence in a toxic bag counts as toxic if its margin is positive or the highest in the bag.
    """
    margins = with_join_hint(scored.filter("n_toxic > 0").select("word", "margin"))
    by_sentence = occurrences.join(margins, "word").groupBy("bag", "row")
    sentence_max = by_sentence.agg(F.max(F.struct("margin", "word")).alias("worst"))
    with_bag_max = sentence_max.withColumn(
        "of_bag", F.max("worst").over(Window.partitionBy("bag"))
    )
    toxic = with_bag_max.filter("worst.margin > 0 OR worst = of_bag").select(
        "bag", "worst.word"
    )
    bag_counts = toxic.distinct().groupBy("word").count().collect()
    return dict(sorted(bag_counts, key=lambda row: (-row["count"], row.word)))


def _select_top_words(
    words: DataFrame, sort_column: str, max_words: int
) -> dict[str, int]:
    top_rows = words.orderBy(F.desc(sort_column), "word").limit(max_words).collect()
    return {row.word: row.n_clean for row in top_rows}


def _fit_word_svm(
    toxic: dict[str, int], clean: dict[str, int], settings: SvmSettings
) -> KernelMachine:
    """Fit a word-level SVM.

    Both inputs must be in descending order of importance, as the top words become the landmarks.
    """
    landmarks = [*list(toxic)[: settings.n_landmarks // 2], *clean][
        : settings.n_landmarks
    ]
    examples = [(word, -1, 1 + math.log(count)) for word, count in clean.items()]
    for word, count in toxic.items():
        examples.append((word, 1, 2 + 2 * math.log(count)))
        variants = [
            variant
            for variant in _generate_insertion_variants(word)
            if variant not in clean
        ]
        examples += [
            (variant, 1, math.log(count) / len(variants)) for variant in variants
        ]
    # Variants of a word seen only once have zero weight, so drop them to save memory.
    words, signs, weights = zip(*(example for example in examples if example[2] > 0))
    costs = settings.cost * np.array(weights)
    return KernelMachine.fit(
        NystroemFeatureMap(landmarks), words, np.array(signs), costs
    )


def _generate_insertion_variants(word: str) -> Iterator[str]:
    for pos in range(1, len(word)):
        yield word[:pos] + chr(ord("a") + zlib.crc32(word.encode(), pos) % 26) + word[
            pos:
        ]


def _split_long_words(words: pa.Array) -> pa.ListArray:
    """Split words too long for the kernel into chunks with 50% overlap, keeping others whole."""
    step = MAX_LETTERS // 2
    n_chunks = np.maximum((pc.utf8_length(words).to_numpy() - 1) // step, 1)
    chunks = [
        word[start : start + MAX_LETTERS]
        for word, count in zip(words.to_pylist(), n_chunks.tolist())
        for start in range(0, count * step, step)
    ]
    return to_list_array(pa.array(chunks, pa.string()), sizes_to_offsets(n_chunks))


def _compute_word_margins(svm: KernelMachine, words: pa.Array) -> pa.Array:
    """Compute each word's margin as the maximum over its chunks."""
    chunks = _split_long_words(words)
    margins = svm.margins(chunks.flatten().to_pylist())
    return pa.array(np.maximum.reduceat(margins, list_offsets(chunks)[:-1]))


def _with_margins(df: DataFrame, svm: KernelMachine) -> DataFrame:
    """Replace ``text`` with ``worst_word`` and the top two word margins, ``worst`` and ``second``.

    Margins are clipped to [-1, 1] because training does not rank them outside that range. A missing
    word has a margin of -1.
    """

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        margin_cache = WordCache(lambda words: _compute_word_margins(svm, words))
        for batch in slices(batches, _SLICE_BYTES):
            words = extract_normalized_words(batch["text"])
            margins = np.maximum(margin_cache(words.flatten()).to_numpy(), -1)
            (worst, second), worst_idx = np.full((2, len(batch)), -1.0), np.full(
                len(batch), -1
            )
            for row, (start, stop) in enumerate(pairwise(list_offsets(words).tolist())):
                if stop > start:
                    worst_idx[row] = start + margins[start:stop].argmax()
                    worst[row], margins[worst_idx[row]] = margins[worst_idx[row]], -1
                    second[row] = margins[start:stop].max()
            passthrough_cols = {
                name: batch[name] for name in batch.column_names if name != "text"
            }
            worst_words = words.flatten().take(pa.array(worst_idx, mask=worst_idx < 0))
            margin_cols = {"worst": worst.clip(max=1), "second": second.clip(max=1)}
            yield pa.record_batch(
                passthrough_cols | {"worst_word": worst_words} | margin_cols
            )

    margin_schema = "worst_word string, worst double, second double"
    return df.mapInArrow(
        score_partition, f"{df.drop('text').schema.toDDL()}, {margin_schema}"
    )


def _fit_platt_scaling(labels: np.ndarray, *margins: np.ndarray) -> list[float]:
    """Fit the slopes and intercept by Platt scaling, whose smoothed targets keep them finite.

    A more toxic word must never lower the score, so margins with a negative slope are excluded.
    """
    n_toxic = labels.sum()
    targets = np.where(
        labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (len(labels) - n_toxic + 2)
    )
    features = np.column_stack([*margins, np.ones(len(labels))])
    coefs = np.zeros(features.shape[1])
    inv_hessian_bound = np.linalg.inv(
        features.T @ features / 4 + 1e-3 * np.eye(len(coefs))
    )
    for _ in range(1000):
        probabilities = (1 + np.tanh(features @ coefs / 2)) / 2
        coefs += inv_hessian_bound @ ((targets - probabilities) @ features)
    if coefs[:-1].min() < 0:
        return _fit_platt_scaling(
            labels, *[margin * (slope > 0) for margin, slope in zip(margins, coefs)]
        )
    return coefs.tolist()
