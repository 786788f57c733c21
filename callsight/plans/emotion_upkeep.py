"""Idempotent jobs that load, backfill and repair the emotion table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsight import schemas
from callsight.functions.emotion import TEMPERATURE
from callsight.models.acoustic import AcousticModel
from callsight.operators.emotions import (
    SEGMENT_KEY,
    to_emotion_schema,
    classify_from_scores,
    get_failed_files,
    get_missing_segments,
    get_latest_emotions,
    get_pending_files,
    processing_timestamp,
)
from callsight.operators.files import FileSet
from callsight.operators.joins import semi_join, join_lookup
from callsight.operators.segments import classify_and_checkpoint, filter_with_recordings
from callsight.plans.audio_job import filter_usable_files
from callsight.settings import DEFAULT_AUDIO, AudioSettings
from callsight.sources.audio_folder import AudioSource, read_recordings
from callsight.sources.inputs import Input, emotion_table, read_input, read_segments
from callsight.sources.shared import checkpoint


def load_scores(
    spark: SparkSession,
    segments: Input,
    scores: Input,
    target: str,
    temperature: float = TEMPERATURE,
) -> str:
    """Append pending files from a hosted model's logged logits; return the new rows' timestamp.

    Segments without a usable score get the fallback emotion. Files with no usable score stay pending.
    """
    emotions = emotion_table(spark, target)
    segments = read_segments(spark, segments)
    scores = read_input(spark, scores, schemas.SCORES)
    pending_files = FileSet(
        checkpoint(
            get_pending_files(segments, emotions.read()).select("audio_filename")
        )
    )
    pending_segments = pending_files.select(segments, "audio_filename").drop(
        "created_at"
    )
    pending_scores = pending_files.select(scores, "audio_filename")
    classified = checkpoint(
        classify_from_scores(pending_segments, pending_scores, temperature)
    )
    timestamp = processing_timestamp()
    scored_file_segments = semi_join(
        classified, "audio_filename", classified.filter("has_score")
    )
    emotions.append(to_emotion_schema(scored_file_segments, timestamp))
    return timestamp


def deduplicate_emotions(spark: SparkSession, target: str) -> int:
    """Keep only the latest row per segment with a file name; return the remaining row count."""
    emotions = emotion_table(spark, target)
    return emotions.replace(get_latest_emotions(emotions.read()))


def redo_failed_files(
    spark: SparkSession,
    segments: Input,
    audio: AudioSource,
    target: str,
    model: AcousticModel,
    settings: AudioSettings = DEFAULT_AUDIO,
) -> DataFrame:
    """Rescore files that have only fallback rows, such as after a model failure.

    New rows replace their files' existing rows in a single commit; a file with no new rows is left
    unchanged. Returns each failed file with its ``n_old`` count and a ``redone`` flag.
    """
    emotions = emotion_table(spark, target)
    recordings = read_recordings(spark, audio)
    failed_files = checkpoint(get_failed_files(emotions.read()))
    failed_with_audio = semi_join(
        failed_files, "audio_filename", recordings, "file_name"
    )
    retry_files = FileSet(failed_with_audio.select("audio_filename"))
    retry_segments = retry_files.select(
        read_segments(spark, segments), "audio_filename"
    ).drop("created_at")
    classified, _ = classify_and_checkpoint(retry_segments, recordings, model, settings)
    new_rows = to_emotion_schema(
        filter_usable_files(classified), processing_timestamp(), settings.max_text
    )
    if not new_rows.isEmpty():
        emotions.replace_keys(new_rows, "audio_filename")
    rescored_files = new_rows.select(
        "audio_filename", F.lit(True).alias("redone")
    ).distinct()
    return failed_files.join(rescored_files, "audio_filename", "left").fillna(
        {"redone": False}
    )


def append_late_segments(
    spark: SparkSession,
    segments: Input,
    audio: AudioSource,
    target: str,
    model: AcousticModel,
    settings: AudioSettings = DEFAULT_AUDIO,
) -> DataFrame:
    """Score and append late-arriving segments of files that were already processed.

    Returns every missing segment with an ``appended`` flag and, if appended, its emotion. A segment
    is appended only if its audio is still available and covers its time range.
    """
    emotions = emotion_table(spark, target)
    recordings = read_recordings(spark, audio)
    segments = read_segments(spark, segments).drop("created_at")
    missing_segments = checkpoint(get_missing_segments(segments, emotions.read()))
    segments_with_audio = filter_with_recordings(
        missing_segments.select(SEGMENT_KEY).distinct(), recordings
    )
    classified, _ = classify_and_checkpoint(
        segments_with_audio, recordings, model, settings
    )
    predictions = classified.select(*SEGMENT_KEY, "emotion_label", "confidence")
    result = join_lookup(
        missing_segments, predictions, SEGMENT_KEY, nulls_match=True
    ).withColumn("appended", F.col("emotion_label").isNotNull())
    emotions.append(
        to_emotion_schema(
            result.filter("appended"), processing_timestamp(), settings.max_text
        )
    )
    return result
