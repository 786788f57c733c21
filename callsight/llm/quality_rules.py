"""Filter out short, repetitive or out-of-distribution documents using only Spark SQL.

Similarity to trusted text is the log-likelihood ratio of a document's hashed n-grams under two
multinomials, one fitted on trusted text and one on the raw corpus (Xie et al., Data Selection for
Language Models via Importance Resampling). The ratio is normalized by the number of n-grams and
compared with a fixed threshold.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsight.llm.corpus import (
    WORD_PATTERN,
    row_key,
    settled,
    with_join_hint,
    select_texts,
    drop_rows_by_key,
    words,
)
from callsight.operators.joins import join_lookup

MAX_BUCKETS = 2**22
# Store weights as integer millionths of a nat so that sums do not depend on row order.
_WEIGHT_SCALE = 1_000_000
_POSITION_BITS = 31


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet.

    ``min_log_ratio`` is in nats per n-gram. Text similar to the trusted text scores about 0, and
    the default rejects text whose n-grams are on average less than half as likely in trusted text.
    ``smoothing`` is added to each bucket's observed and expected counts. This suppresses n-grams
    too rare for their absence from the trusted text to be significant.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -math.log(2)
    buckets: int = 2**16
    smoothing: float = 1.0

    def __post_init__(self) -> None:
        if not 0 < self.buckets <= MAX_BUCKETS or self.smoothing <= 0:
            raise ValueError(
                f"buckets must lie in 1..{MAX_BUCKETS} and smoothing be positive"
            )


DEFAULT_RULES = QualityRules()


def select_trusted_docs(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents labelled with ``quality`` 1, for use as trusted text."""
    trusted_ids = labels.filter(F.col("quality") == 1).select("doc_id")
    return select_texts(docs).join(with_join_hint(trusted_ids), "doc_id", "left_semi")


def evaluate_quality(
    docs: DataFrame, trusted: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return ``doc_id``, quality counts, ``base_failed``, ``kept`` and ``log_ratio`` for each row.

    ``word_chars`` counts the code points in the ``n_words`` words, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` the words in three-word windows that occur more than once. ``base_failed``
    flags rows with too few words or too many repeated words. Other rows are ``kept`` if their
    ``log_ratio`` against the ``text`` column of ``trusted`` is at least the threshold.

    Null and empty texts have all-zero metrics and fail. Long texts are not truncated. Null ids and
    duplicate rows are evaluated like any other row. Without trusted text every ratio is 0, and
    empty input returns an empty result.
    """
    return _apply_quality_rules(docs, trusted, rules).drop("key")


def drop_low_quality(
    docs: DataFrame, trusted: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, preserving all columns."""
    return drop_rows_by_key(
        docs, _apply_quality_rules(docs, trusted, rules).filter(~F.col("kept"))
    )


def _apply_quality_rules(
    docs: DataFrame, trusted: DataFrame, rules: QualityRules
) -> DataFrame:
    keyed_docs = select_texts(docs).withColumn("key", row_key())
    ratios = _compute_log_ratios(
        keyed_docs, compute_ngram_weights(keyed_docs, trusted, rules), rules.buckets
    )
    n_words = F.col("n_words")
    log_ratio = F.coalesce("log_ratio", F.lit(0.0))
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    counts = _compute_quality_counts(keyed_docs)
    return join_lookup(counts, ratios, ["key"]).select(
        *counts.columns,
        base_failed.alias("base_failed"),
        (~base_failed & (log_ratio >= rules.min_log_ratio)).alias("kept"),
        log_ratio.alias("log_ratio"),
    )


def compute_ngram_weights(
    raw: DataFrame, trusted: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return each ``bucket`` and its ``weight``: ln(trusted / raw probability), in millionths."""
    corpus_counts = [
        _extract_ngram_buckets(df.select("text"), rules.buckets)
        .groupBy("bucket")
        .agg(F.count("*").alias(name))
        for name, df in (("n_raw", raw), ("n_trusted", trusted))
    ]
    counts = settled(
        corpus_counts[0].join(corpus_counts[1], "bucket", "full").fillna(0)
    )
    raw_total, trusted_total = counts.agg(F.sum("n_raw"), F.sum("n_trusted")).first()
    expected = F.col("n_raw") * (trusted_total / raw_total if raw_total else 0.0)
    ratio = (F.col("n_trusted") + rules.smoothing) / (expected + rules.smoothing)
    return counts.select(
        "bucket", F.round(F.ln(ratio) * _WEIGHT_SCALE).cast("long").alias("weight")
    )


def _compute_log_ratios(
    docs: DataFrame, weights: DataFrame, n_buckets: int
) -> DataFrame:
    """Compute the mean n-gram log ratio for each document.

    The weights have at most ``MAX_BUCKETS`` rows and are broadcast, so only per-document
    aggregates are shuffled.
    """
    ngrams = _extract_ngram_buckets(docs.select("key.*", "text"), n_buckets).join(
        F.broadcast(weights), "bucket"
    )
    mean = (F.sum("weight") / F.count("*") / _WEIGHT_SCALE).alias("log_ratio")
    ratios = ngrams.groupBy("doc_id", "content").agg(mean)
    return ratios.select(F.struct("doc_id", "content").alias("key"), "log_ratio")


def _extract_ngram_buckets(docs: DataFrame, n_buckets: int) -> DataFrame:
    """Explode ``text`` into one hash ``bucket`` per unigram, bigram and pair of word endings.

    Markup and all-caps text produce words so rare that hash collisions mask them. The last
    characters of adjacent words have low enough cardinality to preserve that signal.
    """
    other_cols = [column for column in docs.columns if column != "text"]
    tokenized = docs.select(*other_cols, words("text").alias("word"))
    previous_words = F.slice(F.array_prepend("word", " "), 1, F.size("word")).alias(
        "before"
    )
    bigrams = tokenized.select(
        *other_cols, F.inline_outer(F.arrays_zip(previous_words, "word"))
    )
    last_chars = [F.substring(column, -1, 1) for column in ("before", "word")]
    hashes = F.array(
        F.xxhash64("word"), F.xxhash64("before", "word"), F.hash(*last_chars)
    )
    hashed = bigrams.filter(F.col("word").isNotNull()).select(
        *other_cols, F.explode(hashes).alias("hash")
    )
    return hashed.select(*other_cols, F.pmod("hash", F.lit(n_buckets)).alias("bucket"))


def _compute_quality_counts(docs: DataFrame) -> DataFrame:
    tokenized = docs.select(
        "key",
        words("text").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).alias("n_symbols"),
    )
    hashed = tokenized.withColumn("hashes", _sorted_window_hashes(F.col("words")))
    windowed = hashed.withColumn(
        "windows", _colliding_windows(F.col("words"), F.col("hashes"))
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
    }
    return windowed.select(
        "key",
        "key.doc_id",
        *[count.cast("long").alias(name) for name, count in counts.items()],
    )


def _sorted_window_hashes(tokens: Column) -> Column:
    """Return one sorted integer per three-word window, with its hash above its position bits.

    Packing both into an integer keeps the sort fast.
    """
    first_words = F.slice(tokens, 1, F.greatest(F.size(tokens) - 2, F.lit(0)))

    def pack_hash_and_position(word: Column, pos: Column) -> Column:
        window_hash = F.xxhash64(word, tokens[pos + 1], tokens[pos + 2])
        return F.shiftleft(window_hash, _POSITION_BITS).bitwiseOR(pos)

    return F.sort_array(F.transform(first_words, pack_hash_and_position))


def _colliding_windows(tokens: Column, hashes: Column) -> Column:
    """Return the ``text`` and position ``at`` of windows that share a hash, sorted by text."""

    def build_window(pos: Column) -> Column:
        text = F.concat_ws(" ", tokens[pos], tokens[pos + 1], tokens[pos + 2])
        return F.struct(text.alias("text"), pos.alias("at"))

    collisions = _find_adjacent_duplicates(
        hashes, lambda packed: F.shiftright(packed, _POSITION_BITS)
    )
    starts = F.transform(
        collisions, lambda packed: packed.bitwiseAND(2**_POSITION_BITS - 1)
    )
    return F.sort_array(F.transform(F.array_distinct(starts), build_window))


def _count_repeated_words(windows: Column) -> Column:
    duplicates = _find_adjacent_duplicates(windows, lambda window: window["text"])
    word_positions = F.transform(
        duplicates["at"], lambda pos: F.array(pos, pos + 1, pos + 2)
    )
    return F.size(F.array_distinct(F.flatten(word_positions)))


def _find_adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements whose ``key`` matches an adjacent element's, once per match."""
    indices = F.sequence(F.lit(1), F.size(sorted_array) - 1)
    match_indices = F.filter(
        indices, lambda i: key(sorted_array[i]) == key(sorted_array[i - 1])
    )
    duplicates = F.flatten(
        F.transform(
            match_indices, lambda i: F.array(sorted_array[i - 1], sorted_array[i])
        )
    )
    return F.when(F.size(sorted_array) > 1, duplicates).otherwise(F.array())
