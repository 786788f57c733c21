"""Feature extractors that run on an audio clip while its samples are in memory.

Raw samples are hundreds of times larger than the features derived from them, so operators that
slice clips run the extractor in the same task and output only its columns.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructType

from callsight.functions.signal import peak, position_checksum, rms
from callsight.schemas import build_schema

FeatureFn = Callable[[np.ndarray], tuple]


@dataclass(frozen=True)
class FeatureExtractor:
    """An output schema and a factory for the function that computes the features.

    ``start`` runs once per task and returns a function that maps a non-empty clip to ``columns``.
    """

    columns: StructType
    start: Callable[[], FeatureFn]


def _integer_levels(clip: np.ndarray) -> tuple[int, int, int]:
    samples = clip.astype(np.int64)
    return peak(samples), int(samples @ samples), position_checksum(samples)


def _magnitudes(clip: np.ndarray) -> tuple[float, float, float]:
    magnitudes = np.abs(clip)
    return rms(clip), float(magnitudes.sum()), position_checksum(magnitudes)


# Raw samples, for use cases that the other extractors do not cover.
SAMPLES = FeatureExtractor(
    build_schema(samples=ArrayType(DoubleType())),
    lambda: lambda c: (c.astype(np.float64),),
)

# Loudness metrics used by the quality check.
LOUDNESS = FeatureExtractor(
    build_schema(peak=DoubleType(), rms=DoubleType()),
    lambda: lambda c: (peak(c), rms(c)),
)

# Exact integer metrics for audio that has not been resampled.
INTEGER_LEVELS = FeatureExtractor(
    build_schema(peak=IntegerType(), sum_squares=LongType(), checksum=LongType()),
    lambda: _integer_levels,
)

# RMS level and checksum; ``sum_abs`` allows the checksums of adjacent clips to be combined.
MAGNITUDES = FeatureExtractor(
    build_schema(rms=DoubleType(), sum_abs=DoubleType(), checksum=DoubleType()),
    lambda: _magnitudes,
)
