"""Acoustic models that map a 16 kHz clip with samples in [-1, 1] to one logit per emotion."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from callsight.functions.signal import MODEL_SAMPLE_RATE, rms
from callsight.models.loading import Loadable, import_optional_package
from callsight.sources.inputs import read_parameters

AcousticModel = Callable[[np.ndarray], Sequence[float]] | Loadable

MAX_CLASSES = 1000


@dataclass(frozen=True)
class LinearEmotionModel:
    """A lightweight linear model on a clip's mean absolute level, RMS and mean absolute slope."""

    # One row per class: the bias, followed by the three feature weights.
    weights: tuple[tuple[float, float, float, float], ...]

    @classmethod
    def from_table(cls, weights: DataFrame) -> "LinearEmotionModel":
        """Build the model from a table with the ``schemas.EMOTION_WEIGHTS`` schema."""
        params = weights.select("class_index", "bias", "w_level", "w_rms", "w_slope")
        return cls(
            tuple(row[1:] for row in sorted(read_parameters(params, MAX_CLASSES)))
        )

    def load(self) -> Callable[[np.ndarray], np.ndarray]:
        if not self.weights:
            raise ValueError("the model has no classes")
        weights = np.array(self.weights)

        def predict(clip: np.ndarray) -> np.ndarray:
            return weights @ (
                1.0,
                np.abs(clip).mean(),
                rms(clip),
                np.abs(np.diff(clip)).mean(),
            )

        return predict


@dataclass(frozen=True)
class OnnxEmotionModel:
    """A pretrained speech model exported to ONNX, with a float32 input of shape ``[1, samples]``.

    ``uri`` is an absolute path or a URI that every executor can read. ``standardize`` scales each
    clip to zero mean and unit variance, as self-supervised speech models expect.
    """

    uri: str
    standardize: bool = True
    providers: tuple[str, ...] = ("CPUExecutionProvider",)
    threads: int = 1

    def load(self) -> Callable[[np.ndarray], np.ndarray]:
        onnxruntime = import_optional_package("onnxruntime")
        filesystem, path = FileSystem.from_uri(self.uri)
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = self.threads
        with filesystem.open_input_stream(path) as stream:
            session = onnxruntime.InferenceSession(
                stream.read(), options, list(self.providers)
            )
        (model_input,) = session.get_inputs()

        def predict(clip: np.ndarray) -> np.ndarray:
            if self.standardize:
                clip = (clip - clip.mean()) / np.sqrt(clip.var() + 1e-7)
            return session.run(None, {model_input.name: clip.astype(np.float32)[None]})[
                0
            ][0]

        return predict


@dataclass(frozen=True)
class TransformersEmotionModel:
    """A fine-tuned Transformers speech model, loaded from a ``folder`` mounted on the executors."""

    folder: str
    device: str = "cpu"

    def load(self) -> Callable[[np.ndarray], list[float]]:
        transformers = import_optional_package("transformers")
        feature_extractor = transformers.AutoFeatureExtractor.from_pretrained(
            self.folder
        )
        pretrained = transformers.AutoModelForAudioClassification.from_pretrained(
            self.folder
        )
        model = pretrained.requires_grad_(False).to(self.device)

        def predict(clip: np.ndarray) -> list[float]:
            features = feature_extractor(
                clip, sampling_rate=MODEL_SAMPLE_RATE, return_tensors="pt"
            )
            return model(**features.to(self.device)).logits[0].tolist()

        return predict
