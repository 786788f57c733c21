"""Decoders for recordings that are not 16-bit PCM.

WAVE encodings used by telephone systems and sound cards are converted here, identically on
every executor. Formats such as MP3 and M4A need a custom ``Decoder`` in ``AudioSettings.decode``.
"""

import numpy as np

from callsight.sources.wav import (
    A_LAW,
    FLOAT,
    MU_LAW,
    PCM,
    UndecodableAudio,
    Wave,
    parse_wave,
)


def decode_any(content: memoryview) -> Wave:
    """Decode mu-law, A-law, and integer or float PCM of common bit depths to 16-bit PCM."""
    wave = parse_wave(content)
    frames = _decode_samples(wave).astype("<i2").tobytes()
    return Wave(PCM, PCM, wave.n_channels, wave.sample_rate, 16, memoryview(frames))


def _decode_samples(wave: Wave) -> np.ndarray:
    """Return the interleaved samples scaled to the 16-bit range."""
    sample_format = (wave.encoding, wave.bits)
    sample_width = wave.bits // 8
    n_bytes = wave.n_frames * wave.n_channels * sample_width if sample_width else 0
    raw = np.frombuffer(wave.data[:n_bytes], np.uint8)
    if sample_format == (MU_LAW, 8):
        return _mu_law_levels()[raw]
    if sample_format == (A_LAW, 8):
        return _a_law_levels()[raw]
    if sample_format == (PCM, 8):
        return (raw.astype(np.int16) - 128) * 256
    if sample_format in ((PCM, 16), (PCM, 24), (PCM, 32)):
        return raw.reshape(-1, sample_width)[:, -2:].ravel().view("<i2")
    if sample_format in ((FLOAT, 32), (FLOAT, 64)):
        samples = np.nan_to_num(raw.view(f"<f{sample_width}")).clip(-1, 1)
        return np.rint(samples * 32768).clip(max=32767)
    raise UndecodableAudio(
        f"no decoder for format tag {wave.encoding} with {wave.bits} bits"
    )


def _mu_law_levels() -> np.ndarray:
    """Build the lookup table from the 256 ITU-T G.711 mu-law codes to linear PCM values."""
    code = 255 - np.arange(256)
    magnitude = ((((code & 15) << 3) + 132) << ((code >> 4) & 7)) - 132
    return np.where(code & 128, -magnitude, magnitude).astype(np.int16)


def _a_law_levels() -> np.ndarray:
    """Build the lookup table from the 256 ITU-T G.711 A-law codes to linear PCM values."""
    code = np.arange(256) ^ 0x55
    exponent = (code >> 4) & 7
    mantissa = ((code & 15) << 4) + 8
    magnitude = np.where(exponent == 0, mantissa, ((mantissa + 256) << exponent) >> 1)
    return np.where(code & 128, magnitude, -magnitude).astype(np.int16)
