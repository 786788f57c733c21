"""Audio slicing, quality checks, scoring and emotion classification for diarized segments."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

from callsight.functions.emotion import (
    decode_emotion,
    get_emotion_label,
    softmax_probabilities,
)
from callsight.functions.signal import MODEL_SAMPLE_RATE, peak, peak_normalize, rms
from callsight.functions.values import all_finite
from callsight.models.acoustic import AcousticModel
from callsight.models.loading import ModelUnavailable, get_model_loader
from callsight.operators.joins import semi_join, join_lookup
from callsight.operators.probes import LOUDNESS, MAGNITUDES, FeatureFn, FeatureExtractor
from callsight.operators.recordings import map_rows
from callsight.operators.spans import (
    SPAN_KEY,
    extract_chunked_span_features,
    extract_span_features,
    mask_unneeded_spans,
    with_span,
)
from callsight.schemas import build_schema
from callsight.settings import DEFAULT_AUDIO, AudioSettings
from callsight.sources.shared import checkpoint_with_metrics

# Quality check results, in evaluation order.
TOO_SHORT = "Too short"
TOO_LONG = "Too long"
SILENT = "Silent segment"
TOO_QUIET = "Signal too quiet"
VALID = "Valid"


def filter_with_recordings(segments: DataFrame, recordings: DataFrame) -> DataFrame:
    """Return the segments that have a matching recording.

    The other operators in this module also skip unmatched segments, but at a higher cost.
    """
    return semi_join(segments, "audio_filename", recordings, "file_name")


def quality_check_reason(settings: AudioSettings) -> Column:
    """Return the quality check result based on ``n_samples``, ``peak`` and ``rms``."""
    return (
        F.when(F.col("n_samples") < settings.min_samples, TOO_SHORT)
        .when(F.col("n_samples") > settings.max_samples, TOO_LONG)
        .when(F.col("peak") == 0, SILENT)
        .when(F.col("rms") < settings.raw_min_rms, TOO_QUIET)
        .otherwise(VALID)
    )


def slice_segments(
    segments: DataFrame, recordings: DataFrame, settings: AudioSettings = DEFAULT_AUDIO
) -> DataFrame:
    """Return in-bounds segments of any length, with ``channel``, ``n_samples`` and ``checksum``."""
    spans = with_span(segments)
    chunks = extract_chunked_span_features(spans, recordings, MAGNITUDES, settings)
    checksum = F.sum(F.col("checksum") + F.col("offset") * F.col("sum_abs"))
    slices = (
        chunks.groupBy(*SPAN_KEY, "channel", "n_pieces")
        .agg(
            F.count("*").alias("n_found"),
            F.coalesce(checksum, F.lit(0.0)).alias("checksum"),
        )
        .filter(F.col("n_found") == F.col("n_pieces"))
    )
    joined_df = join_lookup(spans, slices, SPAN_KEY, "inner")
    return joined_df.select(*segments.columns, "channel", "n_samples", "checksum")


def validate_segments(
    segments: DataFrame,
    recordings: DataFrame,
    settings: AudioSettings = DEFAULT_AUDIO,
    extractor: FeatureExtractor = LOUDNESS,
) -> DataFrame:
    """Return in-bounds segments with ``n_samples``, ``peak``, ``rms`` and the quality ``reason``.

    Segments of invalid length are rejected from their timestamps, without reading their samples.
    """
    has_valid_length = F.col("n_samples").between(
        settings.min_samples, settings.max_samples
    )
    spans = mask_unneeded_spans(with_span(segments), has_valid_length)
    features = extract_span_features(spans, recordings, extractor, settings)
    reason = quality_check_reason(settings).alias("reason")
    return features.select(
        *segments.columns, "n_samples", *extractor.columns.names, reason
    )


def score_segments(
    segments: DataFrame,
    recordings: DataFrame,
    model: AcousticModel,
    settings: AudioSettings = DEFAULT_AUDIO,
) -> DataFrame:
    """Run ``validate_segments``, adding the model's ``logits`` or ``error`` for valid segments."""
    return validate_segments(
        segments, recordings, settings, _build_scoring_extractor(model, settings)
    )


def classify_segments(
    segments: DataFrame,
    recordings: DataFrame,
    model: AcousticModel,
    settings: AudioSettings = DEFAULT_AUDIO,
) -> DataFrame:
    """Return in-bounds segments with ``emotion_label``, ``confidence``, ``reason`` and ``error``.

    Segments that fail validation or inference fall back to neutral with confidence 0.
    """
    scored_df = score_segments(segments, recordings, model, settings)
    decoded_df = scored_df.withColumns(
        decode_emotion(F.col("logits"), settings.temperature)
    )
    return decoded_df.select(
        *segments.columns, "emotion_label", "confidence", "reason", "error"
    )


def classify_and_checkpoint(
    segments: DataFrame,
    recordings: DataFrame,
    model: AcousticModel,
    settings: AudioSettings,
) -> tuple[DataFrame, int]:
    """Return the checkpointed ``classify_segments`` output and the number of inference failures.

    Checkpointing ensures that inference runs only once. If the model fails on every valid segment,
    it is health-checked with a sine tone. If that also fails, ``ModelUnavailable`` is raised so
    that the fallback rows do not mark the files as processed.
    """
    is_valid = F.col("reason") == VALID
    classified_df, (n_valid, n_failed, example_error) = checkpoint_with_metrics(
        classify_segments(segments, recordings, model, settings),
        F.count(F.when(is_valid, 1)),
        F.count(F.when(is_valid & (F.col("confidence") == 0), 1)),
        F.min("error"),
    )
    if 0 < n_valid == n_failed and not _passes_health_check(
        segments.sparkSession, model, settings
    ):
        raise ModelUnavailable(
            f"the acoustic model scores nothing: {example_error or 'unusable logits'}"
        )
    return classified_df, n_failed


def _passes_health_check(
    spark: SparkSession, model: AcousticModel, settings: AudioSettings
) -> bool:
    extractor = _build_scoring_extractor(model, settings)
    sample_times = (
        np.arange((settings.min_samples + settings.max_samples) // 2)
        / MODEL_SAMPLE_RATE
    )
    tone = 32767 * np.sin(2 * np.pi * 220 * sample_times)
    single_row_df = spark.range(1, numPartitions=1)
    scored_df = map_rows(
        single_row_df,
        lambda rows: [extractor.start()(tone) for _ in rows],
        extractor.columns,
    )
    return scored_df.select(all_finite(F.col("logits"))).first()[0]


def classify_long_segments(
    segments: DataFrame,
    recordings: DataFrame,
    model: AcousticModel,
    settings: AudioSettings = DEFAULT_AUDIO,
) -> DataFrame:
    """Classify segments longer than ``max_samples`` by averaging their chunks' probabilities."""
    spans = with_span(segments).filter(F.col("n_samples") > settings.max_samples)
    chunks = extract_chunked_span_features(
        spans, recordings, _build_scoring_extractor(model, settings), settings
    )
    logits = F.when(all_finite(F.col("logits")), F.col("logits"))
    chunk_probs = chunks.select(
        *SPAN_KEY,
        "n_pieces",
        F.posexplode_outer(softmax_probabilities(logits, settings.temperature)).alias(
            "class", "p"
        ),
    )
    mean_probs = chunk_probs.groupBy(*SPAN_KEY, "n_pieces", "class").agg(
        F.count("*").alias("n"), F.avg("p").alias("p")
    )
    predictions = mean_probs.groupBy(*SPAN_KEY, "n_pieces").agg(
        F.sum(F.when(F.col("class") == 0, F.col("n")).otherwise(0)).alias("n_scored"),
        F.sum(F.when(F.col("class").isNull(), F.col("n")).otherwise(0)).alias(
            "n_rejected"
        ),
        F.max_by("class", F.struct("p", -F.col("class"))).alias("class"),
        F.max("p").alias("p"),
    )
    in_bounds_df = predictions.filter(
        F.col("n_scored") + F.col("n_rejected") == F.col("n_pieces")
    )
    return join_lookup(spans, in_bounds_df, SPAN_KEY, "inner").select(
        *segments.columns,
        F.col("n_pieces").cast("int"),
        F.col("n_scored").cast("int"),
        get_emotion_label(F.col("class")).alias("emotion_label"),
        F.coalesce("p", F.lit(0.0)).alias("confidence"),
    )


def _build_scoring_extractor(
    model: AcousticModel, settings: AudioSettings
) -> FeatureExtractor:
    """Build an extractor for the ``LOUDNESS`` features and the model's output.

    A model load failure fails the task, and therefore the job.
    """
    load_model = get_model_loader(model)

    def init_scorer() -> FeatureFn:
        predict = load_model()

        def score_clip(clip: np.ndarray) -> tuple:
            peak_level, rms_level = peak(clip), rms(clip)
            if (
                len(clip) < settings.min_samples
                or peak_level == 0
                or rms_level < settings.raw_min_rms
            ):
                return peak_level, rms_level, None, None
            try:
                return (
                    peak_level,
                    rms_level,
                    [float(x) for x in predict(peak_normalize(clip))],
                    None,
                )
            except ModelUnavailable:
                raise
            except Exception as error:
                return peak_level, rms_level, None, f"{type(error).__name__}: {error}"

        return score_clip

    prediction_schema = build_schema(logits=ArrayType(DoubleType()), error=StringType())
    return FeatureExtractor(
        StructType([*LOUDNESS.columns, *prediction_schema]), init_scorer
    )
