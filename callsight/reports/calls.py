"""Call-level reports: audio emotions, text insights and a combined overview."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsight.functions.answers import (
    CORE_FIELDS,
    RESOLVED_WORDS,
    SENTIMENT_FIELDS,
    SENTIMENTS,
    UNRESOLVED_WORDS,
)
from callsight.functions.emotion import is_distress, is_scored
from callsight.functions.text import normalize_text
from callsight.functions.values import is_patient


def call_distress(emotions: DataFrame) -> DataFrame:
    """Return each call's most frequent emotion and confidence-weighted share of distress segments."""

    def weighted_distress_share(condition: Column) -> Column:
        weight = F.when(condition, F.col("confidence").cast("double"))
        return F.sum(weight * is_distress().cast("int")) / F.sum(weight)

    scored_label = F.when(is_scored(), F.col("emotion_label"))
    return (
        emotions.filter(F.col("audio_filename").isNotNull())
        .groupBy("audio_filename")
        .agg(
            F.count("*").alias("n_segments"),
            F.count(scored_label).alias("n_scored"),
            weighted_distress_share(is_scored()).alias("distress"),
            weighted_distress_share(is_scored() & is_patient()).alias(
                "patient_distress"
            ),
            F.mode(scored_label, deterministic=True).alias("top_emotion"),
        )
    )


def call_findings(insights: DataFrame) -> DataFrame:
    """Normalize the model's free-text insights and aggregate them into one record per call.

    Conflicting rows resolve to the most severe value: the worst sentiment, and unresolved over
    resolved. Only topics of one or two words are kept.
    """
    sentiments = F.lit(list(SENTIMENTS))
    topic = F.col("call_topic")
    resolution = F.col("issue_resolved")

    def worst_sentiment(field: str) -> Column:
        position = F.nullif(F.array_position(sentiments, F.col(field)), F.lit(0))
        return F.get(sentiments, F.min(position).cast("int") - 1).alias(field)

    is_resolved = F.when(resolution.isin(*UNRESOLVED_WORDS), False).when(
        resolution.isin(*RESOLVED_WORDS), True
    )
    return (
        insights.filter(F.col("file_name").isNotNull())
        .select(
            "file_name",
            *[normalize_text(F.col(field)).alias(field) for field in CORE_FIELDS],
        )
        .groupBy("file_name")
        .agg(
            *map(worst_sentiment, SENTIMENT_FIELDS),
            F.min(F.when(topic.rlike(r"\A[^ ]+( [^ ]+)?\z"), topic)).alias("topic"),
            F.min(is_resolved).alias("resolved"),
        )
    )


def call_overview(emotions: DataFrame, insights: DataFrame) -> DataFrame:
    """Join each call's audio and text results and add ``priority``: distress, plus 1 if unresolved."""
    audio_results = call_distress(emotions).withColumnRenamed(
        "audio_filename", "file_name"
    )
    text_results = call_findings(insights).withColumn("has_text", F.lit(True))
    priority = F.coalesce("distress", F.lit(0.0)) + F.col("resolved").eqNullSafe(
        False
    ).cast("int")
    return audio_results.join(text_results, "file_name", "full").select(
        "file_name",
        F.col("n_segments").isNotNull().alias("has_audio"),
        F.col("has_text").isNotNull().alias("has_text"),
        "distress",
        "top_emotion",
        "patient_sentiment",
        "topic",
        "resolved",
        priority.alias("priority"),
    )
