"""Signal processing kernels for bounded chunks of single-channel audio."""

from collections.abc import Callable
from math import gcd
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Sample rate expected by the acoustic model, in Hz.
MODEL_SAMPLE_RATE = 16000

# Zero crossings on either side of the low-pass kernel's centre.
KERNEL_LOBES = 8


class AudioChunk(NamedTuple):
    """Raw single-channel samples starting at ``first_frame`` in a recording of ``n_frames``."""

    samples: np.ndarray
    sample_rate: int
    first_frame: int
    n_frames: int


# Returns samples ``first`` to ``stop - 1`` of the full recording at the model's sample rate.
Resampler = Callable[[AudioChunk, int, int], np.ndarray]


def resampled_length(n_frames: int, sample_rate: int) -> int:
    """Return a recording's sample count after resampling to the model's sample rate."""
    return -(-n_frames * MODEL_SAMPLE_RATE // sample_rate)


def get_kernel_radius(sample_rate: int) -> int:
    """Return the number of frames a resampler may read on either side of a position."""
    return -(-KERNEL_LOBES * max(sample_rate, MODEL_SAMPLE_RATE) // MODEL_SAMPLE_RATE)


def resample_linear(excerpt: AudioChunk, first: int, stop: int) -> np.ndarray:
    """Resample by linear interpolation, padding past the end with the last frame's value.

    Interpolation positions repeat every second, and one-second blocks fit in the CPU cache.
    """
    rate = excerpt.sample_rate
    if rate == MODEL_SAMPLE_RATE:
        return _get_padded_frames(excerpt, first, stop)
    frame_idx, remainder = np.divmod(
        np.arange(first, first + MODEL_SAMPLE_RATE) * rate, MODEL_SAMPLE_RATE
    )
    offset = frame_idx - frame_idx[0]
    fraction = remainder / MODEL_SAMPLE_RATE
    input_samples = excerpt.samples[frame_idx[0] - excerpt.first_frame :]
    output_blocks = np.empty(
        (-(-(stop - first) // MODEL_SAMPLE_RATE), MODEL_SAMPLE_RATE)
    )
    for index, output_block in enumerate(output_blocks):
        window = input_samples[index * rate : (index + 1) * rate + 2].astype(np.float64)
        left = window.take(offset, mode="clip")
        right = window.take(offset + 1, mode="clip")
        np.add(left, (right - left) * fraction, out=output_block)
    return output_blocks.ravel()[: stop - first]


def resample_bandlimited(excerpt: AudioChunk, first: int, stop: int) -> np.ndarray:
    """Resample with a Lanczos filter that cuts off at the lower of the two Nyquist frequencies.

    Uses polyphase filtering: fractional output positions repeat periodically, so all outputs in
    a phase share the same weights and are computed in one product over evenly spaced windows.
    """
    rate = excerpt.sample_rate
    if rate == MODEL_SAMPLE_RATE:
        return _get_padded_frames(excerpt, first, stop)
    radius = get_kernel_radius(rate)
    cutoff = min(1.0, MODEL_SAMPLE_RATE / rate)
    period = MODEL_SAMPLE_RATE // gcd(rate, MODEL_SAMPLE_RATE)
    stride = rate // gcd(rate, MODEL_SAMPLE_RATE)

    frame_idx, remainder = np.divmod(
        np.arange(first, min(first + period, stop)) * rate, MODEL_SAMPLE_RATE
    )
    distance = cutoff * (
        remainder[:, None] / MODEL_SAMPLE_RATE - np.arange(1 - radius, radius + 1)
    )
    weights = cutoff * np.sinc(distance) * np.sinc(distance / KERNEL_LOBES)
    weights[np.abs(distance) >= KERNEL_LOBES] = 0

    last_frame = (stop - 1) * rate // MODEL_SAMPLE_RATE
    padded = _get_padded_frames(
        excerpt, int(frame_idx[0]) + 1 - radius, last_frame + radius + 1
    )
    windows = sliding_window_view(padded, 2 * radius)
    resampled = np.empty(stop - first)
    for phase, offset in enumerate(frame_idx - frame_idx[0]):
        outputs = resampled[phase::period]
        np.einsum(
            "ij,j->i",
            windows[offset::stride][: len(outputs)],
            weights[phase],
            out=outputs,
        )
    return resampled


def _get_padded_frames(
    excerpt: AudioChunk, start_frame: int, end_frame: int
) -> np.ndarray:
    """Return frames ``[start_frame, end_frame)`` as doubles, zero-padded outside the recording."""
    valid_start = max(start_frame, 0)
    valid_end = min(end_frame, excerpt.n_frames)
    frames = np.zeros(end_frame - start_frame)
    frames[valid_start - start_frame : valid_end - start_frame] = excerpt.samples[
        valid_start - excerpt.first_frame : valid_end - excerpt.first_frame
    ]
    return frames


def peak(samples: np.ndarray) -> float:
    """Return the peak absolute amplitude."""
    return max(abs(samples.max().item()), abs(samples.min().item()))


def rms(samples: np.ndarray) -> float:
    """Return the root mean square of the samples."""
    return float(np.sqrt(samples @ samples / len(samples)))


def position_checksum(values: np.ndarray) -> float:
    """Sum the values weighted by their 1-based positions, to detect shifted samples."""
    return (values @ np.arange(1, len(values) + 1, dtype=values.dtype)).item()


def peak_normalize(samples: np.ndarray) -> np.ndarray:
    """Scale samples to [-1, 1], leaving them unchanged if all are already in range."""
    return samples / max(peak(samples), 1.0)
