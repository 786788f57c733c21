"""Tests that Python workers free recordings after splitting them. All calls are synthetic."""

import weakref
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from callsight import schemas
from callsight.operators import spans
from callsight.operators.recordings import cut_blocks
from callsight.queries import audio, emotion_jobs, insight_jobs, models, streams
from tests import sound

N_CALLS = 60

# Larger than one batch of blocks, but smaller than one save or delivery (a third of the calls).
MAX_HELD = 12

EXPECTED_ROW_COUNTS = {
    emotion_jobs.audio_emotion_rebuild: N_CALLS,
    streams.stream_audio_emotion: N_CALLS,
    emotion_jobs.audio_emotion_job: N_CALLS,
    audio.segment_quality_gate: N_CALLS,
    emotion_jobs.emotion_table_takeover: N_CALLS,
    audio.audio_run_summary: N_CALLS,
    audio.speaker_channel_check: N_CALLS,
    audio.segment_model_scores: N_CALLS,
    models.emotion_audio_training: N_CALLS,
    insight_jobs.follow_up_job: N_CALLS,
    emotion_jobs.audio_emotion_resume: N_CALLS,
    insight_jobs.follow_up_run_ledger: 13,
    audio.segment_slices: N_CALLS,
}


@pytest.fixture(scope="module")
def calls_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("calls")
    calls = [
        {
            "score_id": i,
            "file_name": f"{i}.wav",
            "audio_filename": f"{i}.wav",
            "modified_at": datetime(2025, 1, 6, 9, i),
            "audio_bytes": sound.wav(sound.generate_noise(1.5, n_channels=2, seed=i)),
            "speaker": "RIGHT",
            "text": "This is awful.",
            "start_sec": 0.0,
            "end_sec": 1.25,
            "reviewed_label": sound.LABELS[i % 2],
        }
        for i in range(N_CALLS)
    ]
    weights = dict.fromkeys(schemas.EMOTION_WEIGHTS.names, 0)
    cue = {"word": "awful", "cue_kind": "sentiment", "cue_value": "negative"}
    tables = {
        "audio_files": (schemas.RECORDINGS, calls),
        "audio_segments": (schemas.SEGMENTS, calls),
        "transcript_segments": (schemas.SEGMENTS, calls),
        "segment_scores": (schemas.SCORES, calls),
        "call_registry": (schemas.REGISTRY, calls),
        "emotion_history": (schemas.EMOTIONS, []),
        "insight_history": (schemas.INSIGHTS_WITHOUT_BILLING, []),
        "emotion_weights": (
            schemas.EMOTION_WEIGHTS,
            [weights, weights | {"class_index": 1}],
        ),
        "cue_words": (schemas.CUE_WORDS, [cue]),
    }
    for name, (schema, rows) in tables.items():
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def cut_watched_blocks(recordings, decode, overlap):
    """Run ``cut_blocks``, failing any task that retains over ``MAX_HELD`` decoded recordings."""
    frame_refs = []

    def decode_with_leak_check(content):
        wave = decode(content)
        frames = np.array(wave.data)
        frame_refs.append(weakref.ref(frames))
        if sum(ref() is not None for ref in frame_refs) > MAX_HELD:
            raise RuntimeError("recordings pile up in the worker")
        return wave._replace(data=memoryview(frames))

    return cut_blocks(recordings, decode_with_leak_check, overlap)


@pytest.mark.parametrize("query", EXPECTED_ROW_COUNTS, ids=lambda query: query.__name__)
def test_recordings_are_released_after_splitting(spark, calls_dir, monkeypatch, query):
    monkeypatch.setattr(spans, "cut_blocks", cut_watched_blocks)
    assert len(query(spark, calls_dir).collect()) == EXPECTED_ROW_COUNTS[query]
