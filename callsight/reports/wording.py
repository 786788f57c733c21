"""Text reports: topic spelling variants and patient language in unresolved or distressed calls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsight.functions.emotion import is_distress, is_scored
from callsight.functions.text import words
from callsight.functions.values import evaluate_once, is_patient
from callsight.operators.components import (
    find_connected_components,
    build_single_edit_edges,
)
from callsight.operators.joins import semi_join, join_lookup
from callsight.sources.shared import checkpoint


def topic_variant_groups(findings: DataFrame) -> DataFrame:
    """Group topics linked by single-character edits and map each to its group's most frequent."""
    with_topic = findings.dropna(subset="topic")
    topics = checkpoint(with_topic.groupBy("topic").agg(F.count("*").alias("n_calls")))
    components = checkpoint(
        find_connected_components(
            topics, "topic", build_single_edit_edges(topics, "topic")
        )
    )
    canonical_topics = components.groupBy("group").agg(
        F.min_by("topic", F.struct(-F.col("n_calls"), "topic")).alias(
            "canonical_topic"
        ),
        F.sum("n_calls").alias("group_calls"),
    )
    return join_lookup(components, canonical_topics, ["group"]).drop("group")


def unresolved_phrases(
    segments: DataFrame, findings: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return bigrams that make up at least ``min_share`` of patient bigrams in unresolved calls.

    Bigrams are partially aggregated before the shuffle, and ``n_total`` reuses the same shuffle,
    so the text is scanned once. This is cheap enough to compute exact counts.
    """
    unresolved = findings.filter(~F.col("resolved"))
    patient_segments = semi_join(
        segments.filter(is_patient()), "audio_filename", unresolved, "file_name"
    )
    tokenized = patient_segments.select(
        evaluate_once(words(F.col("text"))).alias("words")
    )
    n_bigrams = F.size("words") - 1
    bigrams = F.arrays_zip(
        F.slice("words", 1, n_bigrams).alias("first"),
        F.slice("words", 2, n_bigrams).alias("second"),
    )
    counts = (
        tokenized.filter(n_bigrams > 0)
        .select(F.inline(bigrams))
        .groupBy(F.concat_ws(" ", "first", "second").alias("phrase"))
        .agg(F.count("*").alias("approx_count"))
    )
    with_total = counts.withColumn(
        "n_total", counts.agg(F.sum("approx_count")).scalar()
    )
    return with_total.filter(F.col("approx_count") >= min_share * F.col("n_total"))


def distress_words(emotions: DataFrame) -> DataFrame:
    """Score how strongly each word spoken by patients is associated with distress.

    ``n_distress`` and ``n_other`` count the scored patient segments that contain the word.
    ``log_odds`` is the log odds ratio of distress for segments with and without the word, smoothed
    by adding 0.5 to each count. ``z_score`` divides it by its standard error, so that rare words
    do not rank highest by chance.
    """
    # Add an empty-string token to every segment so that its counts give the totals.
    word = F.explode(F.array_union(words(F.coalesce("text", F.lit(""))), F.lit([""])))
    counts = checkpoint(
        emotions.filter(is_scored() & is_patient())
        .withColumn("word", word)
        .groupBy("word")
        .agg(
            F.count_if(is_distress()).alias("n_distress"),
            F.count_if(~is_distress()).alias("n_other"),
        )
    )
    count_cols = ["n_distress", "n_other"]
    totals = counts.agg(
        F.struct(*[F.max(name).alias(name) for name in count_cols])
    ).scalar()
    with_word = [F.col(name) + 0.5 for name in count_cols]
    without_word = [F.col("totals")[name] - F.col(name) + 0.5 for name in count_cols]
    log_odds = F.log(
        (with_word[0] / with_word[1]) / (without_word[0] / without_word[1])
    )
    std_error = F.sqrt(sum(1 / count for count in with_word + without_word))
    return (
        counts.withColumn("totals", totals)
        .filter(F.col("word") != "")
        .select(
            "word",
            *count_cols,
            log_odds.alias("log_odds"),
            (log_odds / std_error).alias("z_score")
        )
    )
