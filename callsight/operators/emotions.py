"""Build and deduplicate emotion table rows, and join them to segments."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsight import schemas
from callsight.functions.emotion import (
    FALLBACK_EMOTION,
    TEMPERATURE,
    decode_emotion,
    is_fallback,
    is_scored,
)
from callsight.functions.text import truncate_text
from callsight.functions.values import all_finite, has_finite_times
from callsight.operators.groups import first_per_group
from callsight.operators.joins import semi_join, join_lookup

# Join key for segments across tables. The emotion table stores the times as 32-bit floats.
SEGMENT_KEY = ["audio_filename", "speaker", "start_sec", "end_sec"]

_STORED_SEGMENT_KEY = ["audio_filename", "speaker", "stored_start", "stored_end"]


def processing_timestamp() -> str:
    """Return the current UTC time as an ISO 8601 string, used to tag all rows of a run."""
    return datetime.now(UTC).replace(tzinfo=None).isoformat(timespec="microseconds")


def to_emotion_schema(
    classified: DataFrame, timestamp: str, max_text: int | None = None
) -> DataFrame:
    """Conform classified segments to the emotion table schema."""
    timestamped = classified.withColumns(
        {
            "text": truncate_text(F.col("text"), max_text),
            "processing_timestamp": F.lit(timestamp),
        }
    )
    return timestamped.select(
        [F.col(field.name).cast(field.dataType) for field in schemas.EMOTIONS]
    )


def get_pending_files(segments: DataFrame, emotions: DataFrame) -> DataFrame:
    """Return diarized files that have no emotion rows, with their segment count ``n_segments``."""
    files = segments.groupBy("audio_filename").agg(F.count("*").alias("n_segments"))
    processed_files = emotions.select("audio_filename").distinct()
    return files.join(processed_files, "audio_filename", "left_anti")


def get_failed_files(emotions: DataFrame) -> DataFrame:
    """Return files that have only fallback rows, with their row count ``n_old``."""
    files = emotions.groupBy("audio_filename").agg(
        F.count("*").alias("n_old"), F.bool_and(is_fallback()).alias("failed")
    )
    return files.filter(F.col("failed") & F.col("audio_filename").isNotNull()).drop(
        "failed"
    )


def get_missing_segments(segments: DataFrame, emotions: DataFrame) -> DataFrame:
    """Return segments of processed files that have no emotion row, typically late arrivals."""
    stored_keys = _with_stored_times(emotions).select(_STORED_SEGMENT_KEY).distinct()
    candidates = _with_stored_times(segments.filter(has_finite_times()))
    missing = join_lookup(
        candidates, stored_keys, _STORED_SEGMENT_KEY, "left_anti", nulls_match=True
    )
    return semi_join(missing.select(segments.columns), "audio_filename", emotions)


def get_latest_emotions(emotions: DataFrame) -> DataFrame:
    """Deduplicate to the latest row per segment, dropping rows with a null file name.

    Ties are broken by highest confidence, then by label in ascending order.
    """
    order_by = [
        F.col("processing_timestamp").desc_nulls_last(),
        F.col("confidence").desc_nulls_last(),
        F.col("emotion_label").asc_nulls_last(),
    ]
    with_filename = emotions.filter(F.col("audio_filename").isNotNull())
    return first_per_group(with_filename, [*SEGMENT_KEY, "text"], order_by)


def with_stored_label(segments: DataFrame, emotions: DataFrame) -> DataFrame:
    """Add ``stored_label``: the highest-confidence scored emotion, breaking ties alphabetically."""
    scored = _with_stored_times(emotions.filter(is_scored()))
    best = first_per_group(
        scored, _STORED_SEGMENT_KEY, [F.desc("confidence"), F.asc("emotion_label")]
    )
    labels = best.select(
        *_STORED_SEGMENT_KEY, F.col("emotion_label").alias("stored_label")
    )
    labelled = join_lookup(_with_stored_times(segments), labels, _STORED_SEGMENT_KEY)
    return labelled.select(*segments.columns, "stored_label")


def classify_from_scores(
    segments: DataFrame, scores: DataFrame, temperature: float = TEMPERATURE
) -> DataFrame:
    """Classify each segment from its latest valid logged score, and add a ``has_score`` flag."""
    latest_first = [F.col("scored_at").desc_nulls_last(), F.desc("score_id")]
    latest_scores = first_per_group(
        scores.filter(all_finite(F.col("logits"))), SEGMENT_KEY, latest_first
    )
    decoded = latest_scores.withColumns(decode_emotion(F.col("logits"), temperature))
    predictions = decoded.select(*SEGMENT_KEY, "emotion_label", "confidence")
    return join_lookup(
        segments, predictions, SEGMENT_KEY, nulls_match=True
    ).withColumns(
        {
            "has_score": F.col("emotion_label").isNotNull(),
            "emotion_label": F.coalesce("emotion_label", F.lit(FALLBACK_EMOTION)),
            "confidence": F.coalesce("confidence", F.lit(0.0)),
        }
    )


def _with_stored_times(df: DataFrame) -> DataFrame:
    start = F.col("start_sec").cast("float")
    end = F.col("end_sec").cast("float")
    return df.withColumns({"stored_start": start, "stored_end": end})
