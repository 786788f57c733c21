"""Streaming jobs that score audio and aggregate the resulting emotions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callsight.functions.emotion import TEMPERATURE, decode_emotion
from callsight.models.acoustic import AcousticModel
from callsight.plans.audio_job import run_audio_job
from callsight.settings import DEFAULT_AUDIO, AudioSettings
from callsight.sources.inputs import Input
from callsight.sources.tables import Table
from callsight.streaming.batches import Schedule


def score_arriving_audio(
    recordings: DataFrame,
    segments: Input,
    target: str,
    model: AcousticModel,
    schedule: Schedule,
    settings: AudioSettings = DEFAULT_AUDIO,
) -> StreamingQuery:
    """Run the audio job on each micro-batch of incoming recordings.

    The job skips files already in the target, so replaying a batch is idempotent. Each recording is
    attempted only once: if it arrives before its segments, the batch job must pick it up later.
    """

    def write_batch(batch_df: DataFrame, _: int) -> None:
        spark = batch_df.sparkSession
        new_files = batch_df.select("file_name")
        run_audio_job(
            spark, segments, batch_df, target, model, settings=settings, only=new_files
        )

    return schedule.start(recordings.select("file_name", "audio_bytes"), write_batch)


def score_audio_from_notifications(
    file_names: DataFrame,
    segments: Input,
    audio_dir: str,
    target: str,
    model: AcousticModel,
    schedule: Schedule,
    settings: AudioSettings = DEFAULT_AUDIO,
) -> StreamingQuery:
    """Score the files in ``audio_dir`` named by a stream of ``file_name`` values.

    Works like ``score_arriving_audio``. The names may come from ``stream_file_names`` or from
    storage upload notifications, and may contain duplicates. Only named files that are still
    pending are read.
    """

    def write_batch(batch_df: DataFrame, _: int) -> None:
        spark = batch_df.sparkSession
        new_files = batch_df.distinct()
        run_audio_job(
            spark, segments, audio_dir, target, model, settings=settings, only=new_files
        )

    return schedule.start(file_names.select("file_name").dropna(), write_batch)


def count_emotions_hourly(
    scores: DataFrame, target: str, schedule: Schedule, temperature: float = TEMPERATURE
) -> StreamingQuery:
    """Maintain segment counts, failure counts and mean confidence per clock hour and emotion."""
    decoded = scores.dropna(subset="scored_at").withColumns(
        decode_emotion(F.col("logits"), temperature)
    )
    # Whole percentages sum exactly, so the mean does not depend on how rows were batched.
    confidence_pct = F.when(~F.col("failed"), F.round(100 * F.col("confidence")))
    counts = decoded.groupBy(F.window("scored_at", "1 hour"), "emotion_label").agg(
        F.count("*").alias("n_segments"),
        F.count_if("failed").alias("n_failed"),
        (F.avg(confidence_pct) / 100).alias("mean_confidence"),
    )
    hourly = counts.select(
        F.col("window.start").alias("hour_start"), *counts.columns[1:]
    )
    table = Table(scores.sparkSession, target).ensure(hourly.schema)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        table.merge(batch_df, ["hour_start", "emotion_label"], insert=True)

    return schedule.start(hourly, write_batch, "update")
