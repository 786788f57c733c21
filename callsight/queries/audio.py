"""Queries on recordings and their segments."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsight.functions.emotion import decode_emotion
from callsight.functions.signal import resample_bandlimited, resample_linear
from callsight.models.acoustic import LinearEmotionModel
from callsight.operators import segments
from callsight.operators.emotions import SEGMENT_KEY, get_pending_files
from callsight.operators.probes import INTEGER_LEVELS, MAGNITUDES
from callsight.operators.recordings import (
    extract_features_with_errors,
    extract_features_per_second,
)
from callsight.reports import operations, speakers
from callsight.settings import DEFAULT_AUDIO
from callsight.sources.codecs import decode_any
from callsight.sources.inputs import Dataset

# After filtering, a per-second RMS below this threshold is only floating-point noise.
_NOISE_FLOOR = 1e-6


def pending_audio_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diarized files that have no emotion result yet."""
    dataset = Dataset(spark, data_dir)
    return get_pending_files(dataset.audio_segments(), dataset.emotion_history())


def audio_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the outcomes of all pending files and segments in an audio job run."""
    dataset = Dataset(spark, data_dir)
    recordings = dataset.audio_files()
    return operations.audio_run_summary(
        dataset.audio_segments(), recordings, dataset.emotion_history()
    )


def audio_channel_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact signal levels per second and channel for the 16-bit PCM recordings."""
    return extract_features_per_second(
        Dataset(spark, data_dir).audio_files(), INTEGER_LEVELS
    )


def compressed_audio_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``audio_channel_seconds`` for all WAVE codecs, with a ``reason`` per skipped file."""
    return extract_features_with_errors(
        Dataset(spark, data_dir).audio_files(), INTEGER_LEVELS, decode_any
    )


def audio_resample_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMS and checksum per second and channel after linear resampling to 16 kHz."""
    recordings = Dataset(spark, data_dir).audio_files()
    return extract_features_per_second(recordings, MAGNITUDES, resample_linear).drop(
        "sum_abs"
    )


def audio_resample_bandlimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMS and checksum per second and channel after band-limited resampling to 16 kHz."""
    recordings = Dataset(spark, data_dir).audio_files()
    features = extract_features_per_second(
        recordings, MAGNITUDES, resample_bandlimited
    ).drop("sum_abs")
    is_noise = F.col("rms") < _NOISE_FLOOR
    return features.withColumns(
        {
            column: F.when(is_noise, 0.0).otherwise(F.col(column))
            for column in ("rms", "checksum")
        }
    )


def segment_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel, length and checksum of each segment, sliced from its speaker's channel."""
    return segments.slice_segments(
        *_load_segments_and_recordings(Dataset(spark, data_dir))
    )


def segment_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each segment for the acoustic model, on both the raw and the 16-bit scale."""
    validated = segments.validate_segments(
        *_load_segments_and_recordings(Dataset(spark, data_dir))
    )
    full_scale_reason = segments.quality_check_reason(
        replace(DEFAULT_AUDIO, full_scale=32768)
    )
    return validated.withColumn("reason_full_scale", full_scale_reason).drop("peak")


def speaker_channel_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each stereo recording has both speakers on the channels the job expects."""
    return speakers.channel_check(
        *_load_segments_and_recordings(Dataset(spark, data_dir))
    )


def branch_channel_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``speaker_channel_check`` for the branches, whose recorders are sometimes miswired."""
    dataset = Dataset(spark, data_dir)
    recordings = dataset.branch_audio_files()
    return speakers.channel_check(
        segments.filter_with_recordings(dataset.audio_segments(), recordings),
        recordings,
    )


def segment_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak amplitude and the linear model's logits for each valid segment."""
    dataset = Dataset(spark, data_dir)
    model = LinearEmotionModel.from_table(dataset.emotion_weights())
    scored = segments.score_segments(*_load_segments_and_recordings(dataset), model)
    return scored.filter(F.col("reason") == segments.VALID).select(
        *SEGMENT_KEY, "peak", "logits"
    )


def long_segment_emotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify segments that exceed the model's input length by scoring them in chunks."""
    dataset = Dataset(spark, data_dir)
    model = LinearEmotionModel.from_table(dataset.emotion_weights())
    return segments.classify_long_segments(
        *_load_segments_and_recordings(dataset), model
    )


def emotion_from_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each logged score to an emotion and confidence, using the fallback for invalid logits."""
    decoded = decode_emotion(F.col("logits"))
    scores = Dataset(spark, data_dir).segment_scores()
    return scores.withColumns(decoded).select("score_id", *decoded)


def _load_segments_and_recordings(dataset: Dataset) -> tuple[DataFrame, DataFrame]:
    recordings = dataset.audio_files()
    return (
        segments.filter_with_recordings(
            dataset.audio_segments().select(SEGMENT_KEY), recordings
        ),
        recordings,
    )
