"""Emotion classifiers trained on human-labelled audio segments."""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from callsight.functions.emotion import EMOTIONS
from callsight.functions.signal import MODEL_SAMPLE_RATE, peak_normalize, rms
from callsight.functions.values import all_finite
from callsight.learning.classifier import is_held_out, predict, train
from callsight.operators.emotions import SEGMENT_KEY
from callsight.operators.probes import LOUDNESS, FeatureFn, FeatureExtractor
from callsight.operators.segments import (
    VALID,
    validate_segments,
    filter_with_recordings,
)
from callsight.schemas import build_schema
from callsight.settings import DEFAULT_AUDIO, AudioSettings
from callsight.sources.shared import checkpoint

EMBEDDING_SIZE = 16

# 32 ms frames, and progressively wider frequency bands covering the telephony range.
_FRAME_SAMPLES = 512
_BAND_EDGES_HZ = (0, 125, 190, 250, 315, 410, 530, 750, 1100, 1700, 2600, 4000)


def has_embedding(size: int = EMBEDDING_SIZE) -> Column:
    """Return whether ``embedding`` has the expected size and only finite values."""
    return (F.size("embedding") == size) & all_finite(F.col("embedding"))


def train_emotion_head(scores: DataFrame, model_path: str) -> DataFrame:
    """Train a classification head on the embeddings and predict a label for each segment."""
    examples = scores.filter(
        F.col("audio_filename").isNotNull() & has_embedding()
    ).select(
        "score_id",
        is_held_out("audio_filename"),
        F.col("reviewed_label").alias("label"),
        array_to_vector("embedding").alias("features"),
    )
    return predict(train(examples, model_path, regularization=0.01), examples).select(
        "score_id",
        "held_out",
        F.col("predicted").alias("predicted_label"),
        F.col("beliefs")[F.col("predicted")].alias("probability"),
    )


def train_prosody_classifier(
    scores: DataFrame,
    recordings: DataFrame,
    model_path: str,
    settings: AudioSettings = DEFAULT_AUDIO,
) -> DataFrame:
    """Train a classifier on prosody features and predict a label for each valid segment.

    Use ``ProsodyEmotionModel.from_saved`` to load the saved model for the audio job.
    """
    segments = filter_with_recordings(
        scores.select("score_id", "reviewed_label", *SEGMENT_KEY), recordings
    )
    validated = validate_segments(segments, recordings, settings, _PROSODY_PROBE)
    examples = checkpoint(
        validated.filter(F.col("reason") == VALID).select(
            "score_id",
            is_held_out("audio_filename"),
            F.col("reviewed_label").alias("label"),
            array_to_vector("prosody").alias("features"),
        )
    )
    predictions = predict(train(examples, model_path, regularization=0.01), examples)
    return predictions.select(
        "score_id", "held_out", F.col("predicted").alias("predicted_label")
    )


def prosody(clip: np.ndarray) -> np.ndarray:
    """Extract level, loudness, pitch and spectral balance features from a peak-normalized clip."""
    padded = np.pad(clip, (0, max(2 * _FRAME_SAMPLES - len(clip), 0)))
    frames = sliding_window_view(padded, _FRAME_SAMPLES)[::_FRAME_SAMPLES]
    power = np.abs(np.fft.rfft(frames * np.hanning(_FRAME_SAMPLES))) ** 2 + 1e-12
    freqs_hz = np.fft.rfftfreq(_FRAME_SAMPLES, 1 / MODEL_SAMPLE_RATE)
    energy = power.sum(axis=1)
    loudness = np.sqrt(energy / energy.max())
    pitch = np.log1p(power @ freqs_hz / energy)
    mean_pitch = np.average(pitch, weights=energy)
    band_energy = np.add.reduceat(
        power.sum(axis=0), np.searchsorted(freqs_hz, _BAND_EDGES_HZ)
    )
    return np.array(
        [
            np.abs(clip).mean(),
            rms(clip),
            np.abs(np.diff(padded)).mean(),
            loudness.mean(),
            loudness.std(),
            np.abs(np.diff(loudness)).mean(),
            mean_pitch,
            np.sqrt(np.average((pitch - mean_pitch) ** 2, weights=energy)),
            *np.sqrt(band_energy / band_energy.sum()),
        ]
    )


def _create_prosody_extractor() -> FeatureFn:
    extract_loudness = LOUDNESS.start()
    return lambda clip: (*extract_loudness(clip), prosody(peak_normalize(clip)))


_PROSODY_PROBE = FeatureExtractor(
    StructType([*LOUDNESS.columns, *build_schema(prosody=ArrayType(DoubleType()))]),
    _create_prosody_extractor,
)


@dataclass(frozen=True)
class ProsodyEmotionModel:
    """Linear acoustic model for the audio job that scores emotions from ``prosody`` features."""

    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def from_saved(cls, model_path: str) -> "ProsodyEmotionModel":
        """Load a model saved by ``train_prosody_classifier``.

        Emotions absent from the training data are never predicted.
        """
        regression, label_decoder = PipelineModel.load(model_path).stages
        weights = np.zeros((len(EMOTIONS), regression.numFeatures))
        biases = np.full(len(EMOTIONS), -1e6)
        class_params = zip(
            label_decoder.getLabels(),
            regression.coefficientMatrix.toArray(),
            np.nan_to_num(regression.interceptVector.toArray(), posinf=0.0),
        )
        for label, coefficients, bias in class_params:
            if label in EMOTIONS:
                weights[EMOTIONS.index(label)], biases[EMOTIONS.index(label)] = (
                    coefficients,
                    bias,
                )
        return cls(weights, biases)

    def __call__(self, clip: np.ndarray) -> np.ndarray:
        return self.weights @ prosody(clip) + self.biases
