"""Tests for WAVE header parsing, codecs and resampling kernels. All audio is synthetic."""

import struct

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from callsight import schemas
from callsight.functions.signal import (
    AudioChunk,
    resample_bandlimited,
    resample_linear,
    resampled_length,
)
from callsight.queries.audio import compressed_audio_decode
from callsight.sources.codecs import decode_any
from callsight.sources.wav import UndecodableAudio, parse_pcm16
from tests import sound
from tests.support import assert_rows, create_df

SAMPLE_RATES = [300, 7919, 8000, 11025, 16000, 44100, 48000]
VALID_WAV = sound.wav(sound.generate_noise(0.01, n_channels=2))


def decoded(samples, dtype, **header):
    content = sound.wav(np.array(samples, dtype)[:, None], **header)
    return np.frombuffer(decode_any(memoryview(content)).data, "<i2").tolist()


@pytest.mark.parametrize(
    ("content", "reason"),
    [
        (b"", "empty file"),
        (b"ID3" + bytes(100), "not a RIFF/WAVE file"),
        (VALID_WAV[:12], "no fmt chunk"),
        (VALID_WAV[:30], "fmt chunk is cut off"),
        (VALID_WAV[:36], "no data chunk"),
        (VALID_WAV[:-1], "data chunk is cut off"),
        (VALID_WAV[:24] + bytes(4) + VALID_WAV[28:], "sample rate is not positive"),
        (sound.wav(sound.generate_noise(0.01, n_channels=3)), "3 channels"),
        (sound.wav(np.zeros((4, 1), "u1"), tag=7, bits=8), "format tag 7 with 8 bits"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_undecodable_files_raise_with_reason(content, reason):
    with pytest.raises(UndecodableAudio, match=reason):
        parse_pcm16(memoryview(content))


def test_unknown_chunks_and_partial_frame_are_skipped():
    content = (
        VALID_WAV[:36]
        + b"odd \1\0\0\0x\0"
        + b"data"
        + struct.pack("<I", 11)
        + bytes(12)
        + b"tail"
    )
    assert parse_pcm16(memoryview(content)).n_frames == 2


@given(st.integers(0, 43), st.binary(max_size=8))
@settings(deadline=None, database=None)
def test_corrupt_header_decodes_or_raises_undecodable_audio(offset, corrupt_bytes):
    content = (
        VALID_WAV[:offset] + corrupt_bytes + VALID_WAV[offset + len(corrupt_bytes) :]
    )
    for decode in (parse_pcm16, decode_any):
        try:
            assert decode(memoryview(content)).n_frames >= 0
        except UndecodableAudio:
            pass


def test_mu_law_and_a_law_decode_to_standard_values():
    mu_law = decoded([0x00, 0x80, 0xFF, 0xFE, 0xEF], "u1", tag=7, bits=8)
    a_law = decoded([0x2A, 0xAA, 0x55, 0xD5, 0xC5], "u1", tag=6, bits=8)
    assert mu_law == [-32124, 32124, 0, 8, 132]
    assert a_law == [-32256, 32256, -8, 8, 264]


def test_other_bit_depths_are_scaled_to_16_bit():
    assert decoded([0, 128, 255], "u1", bits=8) == [-32768, 0, 32512]
    assert decoded([b"\xff\x34\x12", b"\x00\x00\x80"], "V3", bits=24) == [
        0x1234,
        -32768,
    ]
    assert decoded([-(2**31), 3 << 16], "<i4", bits=32) == [-32768, 3]
    assert decoded([-1, 0.5, 2, np.nan], "<f4", tag=3, bits=32) == [
        -32768,
        16384,
        32767,
        0,
    ]


def test_every_file_yields_sample_stats_or_failure_reason(spark, tmp_path):
    files = {
        "mu-law": sound.wav(np.array([[0x00], [0xFE], [0xEF]], "u1"), tag=7, bits=8),
        "mp3": b"ID3 sound",
        "header only": sound.wav(np.zeros((0, 1), "<i2")),
    }
    rows = [
        {"file_name": name, "audio_bytes": content} for name, content in files.items()
    ]
    create_df(spark, schemas.RECORDINGS, rows).write.parquet(
        str(tmp_path / "audio_files.parquet")
    )
    expected_stats = 32124, 32124**2 + 8**2 + 132**2, -32124 + 2 * 8 + 3 * 132
    assert_rows(
        compressed_audio_decode(spark, str(tmp_path)),
        [
            ("mu-law", 0, 0, 3, *expected_stats, None),
            ("mp3", *[None] * 6, "not a RIFF/WAVE file"),
            ("header only", *[None] * 6, "no samples"),
        ],
    )


@given(st.sampled_from(SAMPLE_RATES), st.integers(1, 400), st.data())
@settings(deadline=None, database=None)
def test_resampled_range_matches_full_resample(rate, n_frames, data):
    samples = np.random.default_rng(n_frames).integers(-32768, 32768, n_frames)
    length = resampled_length(n_frames, rate)
    start = data.draw(st.integers(0, length - 1))
    stop = data.draw(st.integers(start + 1, length))
    chunk = AudioChunk(samples.astype("<i2"), rate, 0, n_frames)
    for resample, reference in [
        (resample_linear, sound.linear),
        (resample_bandlimited, sound.bandlimited),
    ]:
        expected = reference(samples, rate)
        np.testing.assert_allclose(
            resample(chunk, start, stop), expected[start:stop], atol=1e-6
        )


def test_only_bandlimited_resampling_prevents_aliasing():
    tone = 10000 * np.sin(2 * np.pi * 13000 * np.arange(48000) / 48000)
    chunk = AudioChunk(tone.astype("<i2"), 48000, 0, 48000)
    assert sound.rms(resample_linear(chunk, 100, 15900)) > 7000
    assert sound.rms(resample_bandlimited(chunk, 100, 15900)) < 70
