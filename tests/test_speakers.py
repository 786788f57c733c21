"""Tests for talk time and the channel check against reference results, using synthetic calls."""

import random

import numpy as np
import pytest

from callsight import schemas
from callsight.operators.groups import HOT_KEY_ROWS_SETTING
from callsight.reports.speakers import channel_check, talk_time
from callsight.session import session_settings
from tests import sound
from tests.support import assert_rows, create_df

INVALID_SEGMENTS = [
    (None, "LEFT", "", 0.0, 9.0),
    ("a", "UNKNOWN", "", 0.0, 9.0),
    ("a", "LEFT", "", -2.0, -1.0),
    ("a", "LEFT", "", 9.0, 1.0),
    ("a", "LEFT", "", 5.0, 5.00001),
    ("a", "LEFT", "", 0.0, None),
    ("a", "LEFT", "", 0.0, np.nan),
    ("a", "LEFT", "", np.nan, 9.0),
    ("a", "LEFT", "", 0.0, 1e30),
]


def compute_expected_talk_time(call, rows):
    """Compute the expected talk time row for a call whose segments are aligned to whole seconds."""
    spans = [
        [row[3:] for row in rows if row[:2] == (call, speaker)]
        for speaker in ("LEFT", "right")
    ]
    provider, patient = ({t for a, b in s for t in range(a, b)} for s in spans)
    provider_ongoing, patient_ongoing = (
        {t for a, b in s for t in range(a + 1, b)} for s in spans
    )
    speech_seconds = provider | patient
    return (
        call,
        *map(float, [len(provider), len(patient), len(provider & patient)]),
        float(max(speech_seconds) + 1 - min(speech_seconds) - len(speech_seconds)),
        len((provider - provider_ongoing) & patient),
        len((patient - patient_ongoing) & provider_ongoing),
    )


@pytest.mark.parametrize("hot_key_rows", ["1000", "3"])
def test_talk_time(spark, hot_key_rows):
    rng = random.Random(3)
    sizes = {"a": 60, "b": 8, "c": 1}
    starts = [
        (call, rng.randrange(150)) for call, size in sizes.items() for _ in range(size)
    ]
    rows = [
        (call, rng.choice(["LEFT", "right"]), None, start, start + rng.randint(1, 6))
        for call, start in starts
    ]
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: hot_key_rows}):
        result_df = talk_time(
            create_df(spark, schemas.SEGMENTS, rows + rows[:20] + INVALID_SEGMENTS)
        )
    assert_rows(result_df, [compute_expected_talk_time(call, rows) for call in sizes])


def test_talk_time_clamps_start_to_zero_and_supports_large_offsets(spark):
    rows = [("a", "LEFT", "", -1.0, 2.0), ("a", "RIGHT", "", 86_395.0, 86_405.0)]
    result_df = talk_time(
        create_df(spark, schemas.SEGMENTS, [*rows, ("late", "LEFT", "", 1e9, 1e9 + 1)])
    )
    assert_rows(
        result_df,
        [("a", 2.0, 10.0, 0.0, 86_393.0, 0, 0), ("late", 1.0, 0.0, 0.0, 0.0, 0, 0)],
    )


def test_channel_check_compares_full_duration_of_short_and_long_segments(spark):
    frames = sound.generate_noise(21, 8000, 2)
    frames[: 8 * 8000, 0] //= 10
    frames[8 * 8000 :, 1] //= 10
    spans = [(0.0, 0.5), (0.0, 20.0), (0.0, 22.0)]
    recordings = [{"file_name": "a", "audio_bytes": sound.wav(frames, 8000)}]
    result_df = channel_check(
        create_df(
            spark, schemas.SEGMENTS, [("a", "LEFT", "", *span) for span in spans]
        ),
        create_df(spark, schemas.RECORDINGS, recordings),
    )
    assert_rows(result_df, [("a", 2, 1, 1, False)])


def test_channel_check_detects_swapped_channels(spark):
    frames = sound.generate_noise(9, 8000, 2)
    frames[: 2 * 8000, 1] //= 10
    frames[2 * 8000 :, 0] //= 10
    frames[6 * 8000 :] = 0
    files = {"a": frames, "swapped": frames[:, ::-1], "mono": frames[:, :1]}
    turns = [
        ("LEFT", 0.0, 2.0),
        ("RIGHT", 2.0, 4.0),
        ("right", 4.0, 5.0),
        ("LEFT", 7.0, 8.0),
    ]
    ignored = [("LEFT", 0.0, 2.0), ("LEFT", 8.0, 10.0), (None, 0.0, 2.0)]
    segments = [
        (name, speaker, "", *span)
        for name in files
        for speaker, *span in turns + ignored
    ]
    recordings = [
        {"file_name": n, "audio_bytes": sound.wav(x, 8000)} for n, x in files.items()
    ]
    result_df = channel_check(
        create_df(spark, schemas.SEGMENTS, segments + INVALID_SEGMENTS),
        create_df(spark, schemas.RECORDINGS, recordings),
    )
    assert_rows(result_df, [("a", 4, 3, 0, False), ("swapped", 4, 0, 3, True)])
