"""Synthetic recordings and naive, whole-file reference implementations of the audio logic."""

import io
import math
import struct
import wave

import numpy as np

SAMPLE_RATE = 16000
LABELS = ["angry", "calm", "upset", "fearful", "happy", "sad", "neutral", "surprised"]


def generate_noise(seconds, rate=SAMPLE_RATE, n_channels=1, seed=0):
    """Generate a noisy tone that varies over time, so that different segments score differently."""
    rng = np.random.default_rng(seed)
    n_frames = round(seconds * rate)
    tone = np.sin(np.cumsum(0.02 + 0.25 * np.sin(np.arange(n_frames) / rate) ** 2))
    return (
        9000 * tone[:, None] + rng.integers(-90, 90, (n_frames, n_channels))
    ).astype("<i2")


def wav(frames, rate=SAMPLE_RATE, tag=1, bits=16, before_data=b""):
    """Encode an array of shape (n_frames, n_channels) as WAV bytes."""
    n_channels = frames.shape[1]
    data = frames.tobytes()
    block_align = n_channels * bits // 8
    header = b"fmt " + struct.pack(
        "<IHHIIHH", 16, tag, n_channels, rate, rate * block_align, block_align, bits
    )
    body = (
        b"WAVE" + header + before_data + b"data" + struct.pack("<I", len(data)) + data
    )
    return b"RIFF" + struct.pack("<I", len(body)) + body


def decode(audio_bytes):
    """Decode 16-bit PCM with ``wave`` into (frames, rate), or None if invalid or unsupported."""
    try:
        with wave.open(io.BytesIO(audio_bytes)) as reader:
            n_channels, sample_width, rate, n_frames, *_ = reader.getparams()
            data = reader.readframes(n_frames)
    except (wave.Error, EOFError):
        return None
    if (
        sample_width != 2
        or n_channels > 2
        or not rate
        or len(data) < 2 * n_channels * n_frames
    ):
        return None
    return np.frombuffer(data, "<i2").reshape(-1, n_channels).astype(np.int64), rate


def linear(x, rate):
    position = np.arange(math.ceil(len(x) * SAMPLE_RATE / rate)) * rate / SAMPLE_RATE
    k = np.floor(position).astype(int)
    return x[k] * (1 - (position - k)) + x[np.minimum(k + 1, len(x) - 1)] * (
        position - k
    )


def bandlimited(x, rate):
    if rate == SAMPLE_RATE:
        return x.astype(float)
    position = np.arange(math.ceil(len(x) * SAMPLE_RATE / rate)) * rate / SAMPLE_RATE
    cutoff = min(1, SAMPLE_RATE / rate)
    y = np.zeros(len(position))
    for offset in range(-math.ceil(8 / cutoff), math.ceil(8 / cutoff) + 1):
        k = np.floor(position).astype(int) + offset
        distance = cutoff * (position - k)
        mask = (k >= 0) & (k < len(x)) & (np.abs(distance) < 8)
        y[mask] += (
            x[k[mask]] * cutoff * np.sinc(distance[mask]) * np.sinc(distance[mask] / 8)
        )
    return y


def signals(files):
    """Map each decodable file's name to its channels, resampled to 16 kHz."""
    decoded_by_name = {file["file_name"]: decode(file["audio_bytes"]) for file in files}
    return {
        name: [linear(channel, decoded[1]) for channel in decoded[0].T]
        for name, decoded in decoded_by_name.items()
        if decoded
    }


def cut(segment, audio):
    """Return a segment's channel and samples, or None if it has no audio or is out of bounds."""
    channels = audio.get(segment["audio_filename"])
    times = segment["start_sec"], segment["end_sec"]
    if channels is None or not all(
        time is not None and math.isfinite(time) for time in times
    ):
        return None
    start, stop = (math.trunc(time * SAMPLE_RATE) for time in times)
    if start < 0 or stop > len(channels[0]):
        return None
    channel = 0 if (segment["speaker"] or "").upper() == "LEFT" else len(channels) - 1
    return channel, channels[channel][start:stop] if stop > start else np.empty(0)


def rms(x):
    return math.sqrt(np.mean(np.square(x)))


def checksum(x):
    return float(np.sum(np.abs(x) * np.arange(1, len(x) + 1)))


def reason(x):
    if not 16000 <= len(x) <= 120000:
        return "Too short" if len(x) < 16000 else "Too long"
    return (
        "Valid"
        if rms(x) >= 0.001
        else "Signal too quiet" if x.any() else "Silent segment"
    )


def logits(x, weights):
    x = x / max(np.abs(x).max(), 1)
    level = np.abs(x).mean()
    slope = np.abs(x[1:] - x[:-1]).mean()
    return [
        float(
            w["bias"]
            + w["w_level"] * level
            + w["w_rms"] * rms(x)
            + w["w_slope"] * slope
        )
        for w in sorted(weights, key=lambda w: w["class_index"])
    ]


def softmax(z):
    e = np.exp((np.array(z) - max(z)) / 1.5)
    return e / e.sum()


def emotion(x, weights):
    if reason(x) != "Valid":
        return "neutral", 0.0
    probs = softmax(logits(x, weights))
    return LABELS[probs.argmax()], float(np.float32(round(float(probs.max()), 2)))


def normalize_segment(segment):
    """Return a segment's filename, speaker, text and times as stored in the emotion table."""
    times = [float(np.float32(segment[column])) for column in ("start_sec", "end_sec")]
    return segment["audio_filename"], segment["speaker"], segment["text"], *times


def compute_expected_emotion_rows(segments, audio, weights):
    """Return the rows the audio job should append for these segments if their files are pending."""
    clips = [
        (segment, extracted[1])
        for segment in segments
        if (extracted := cut(segment, audio))
    ]
    usable_files = {
        segment["audio_filename"] for segment, clip in clips if reason(clip) == "Valid"
    }
    return [
        (*normalize_segment(segment), *emotion(clip, weights))
        for segment, clip in clips
        if segment["audio_filename"] in usable_files
    ]
