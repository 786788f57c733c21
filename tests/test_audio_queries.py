"""Tests comparing the audio queries with a NumPy reference computed on whole files."""

import math
from collections import Counter, defaultdict
from operator import itemgetter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from callsight import schemas
from callsight.queries import audio, emotion_jobs, insight_jobs, streams
from callsight.queries.audio_sql import EMOTION_DEDUPLICATE
from callsight.queries.insight_jobs_sql import (
    CONSISTENT_METADATA,
    CALL_INSIGHT_INCREMENTAL,
)
from callsight.queries.reports_sql import CALL_OVERVIEW
from tests import sound
from tests.support import (
    assert_rows,
    assert_same_table,
    create_duckdb_connection,
    read_table_rows,
)

VALIDATION_STATUSES = [
    "Valid",
    "Too short",
    "Too long",
    "Silent segment",
    "Signal too quiet",
]
STATUSES = ["no audio", "undecodable", "no valid segment", "written"]

segment_key = itemgetter("audio_filename", "speaker", "start_sec", "end_sec")


@pytest.fixture(scope="module", params=["sample_dir", "rough_dir"])
def data(request):
    folder = request.getfixturevalue(request.param)
    files = read_table_rows(folder, "audio_files")
    segments = read_table_rows(folder, "audio_segments")
    history = read_table_rows(folder, "emotion_history")
    weights = read_table_rows(folder, "emotion_weights")
    signals = sound.signals(files)
    processed_files = {row["audio_filename"] for row in history} - {None}
    pending = [
        segment
        for segment in segments
        if segment["audio_filename"] not in processed_files
    ]
    slices = [
        (segment_key(segment), *audio_slice)
        for segment in segments
        if (audio_slice := sound.cut(segment, signals))
    ]
    return SimpleNamespace(
        folder=folder,
        files=files,
        segments=segments,
        history=history,
        weights=weights,
        signals=signals,
        done=processed_files,
        pending=pending,
        slices=slices,
        appended=sound.compute_expected_emotion_rows(pending, signals, weights),
    )


def channels(data):
    for file in data.files:
        if decoded := sound.decode(file["audio_bytes"]):
            for channel, samples in enumerate(decoded[0].T):
                yield file["file_name"], channel, samples, decoded[1]


def seconds(samples, rate):
    return enumerate(
        samples[start : start + rate] for start in range(0, len(samples), rate)
    )


def group_by_file(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row["audio_filename"]].append(row)
    return groups


def as_dicts(emotion_rows):
    return [dict(zip(schemas.EMOTIONS.names, row)) for row in emotion_rows]


def test_channel_seconds(spark, data):
    expected = [
        (
            name,
            channel,
            i,
            len(x),
            np.abs(x).max(),
            np.sum(x * x),
            x @ (np.arange(len(x)) + 1),
        )
        for name, channel, samples, rate in channels(data)
        for i, x in seconds(samples, rate)
    ]
    assert_rows(audio.audio_channel_seconds(spark, data.folder), expected)


@pytest.mark.parametrize(
    ("query", "resample", "floor"),
    [
        (audio.audio_resample_linear, sound.linear, 0),
        (audio.audio_resample_bandlimited, sound.bandlimited, 1e-6),
    ],
)
def test_resampling(spark, data, query, resample, floor):
    def compute_metrics(y):
        return (
            (sound.rms(y), sound.checksum(y)) if sound.rms(y) >= floor else (0.0, 0.0)
        )

    expected = [
        (name, channel, i, len(y), *compute_metrics(y))
        for name, channel, samples, rate in channels(data)
        for i, y in seconds(resample(samples, rate), sound.SAMPLE_RATE)
    ]
    assert_rows(query(spark, data.folder), expected)


def test_extra_codecs_add_files_without_changing_pcm_results(spark, large_dir):
    pcm_rows = set(audio.audio_channel_seconds(spark, large_dir).collect())
    all_rows = set(audio.compressed_audio_decode(spark, large_dir).collect())
    files = read_table_rows(large_dir, "audio_files")
    mu_law_files = {
        file["file_name"] for file in files if file["audio_bytes"][20:22] == b"\7\0"
    }
    rejected_files = (
        {file["file_name"] for file in files}
        - {row.file_name for row in pcm_rows}
        - mu_law_files
    )
    unchanged_rows = {(*row, None) for row in pcm_rows}
    assert unchanged_rows < all_rows
    assert {
        row.file_name for row in all_rows - unchanged_rows if row.reason is None
    } == mu_law_files
    assert sorted(
        row.file_name for row in all_rows if row.reason is not None
    ) == sorted(rejected_files)


def test_slices(spark, data):
    expected = [
        (*key, channel, len(x), sound.checksum(x)) for key, channel, x in data.slices
    ]
    assert_rows(audio.segment_slices(spark, data.folder), expected)


def test_quality_gate(spark, data):
    def compute_expected_rms(x):
        return sound.rms(x) if 16000 <= len(x) <= 120000 else None

    expected = [
        (
            *key,
            len(x),
            compute_expected_rms(x),
            sound.reason(x),
            sound.reason(x / 32768),
        )
        for key, _, x in data.slices
    ]
    assert_rows(audio.segment_quality_gate(spark, data.folder), expected)


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (audio.speaker_channel_check, "audio_files"),
        (audio.branch_channel_check, "branch_audio_files"),
    ],
)
def test_channel_check(spark, data, query, table):
    signals = sound.signals(read_table_rows(data.folder, table))
    rms_diff_signs = defaultdict(dict)
    for segment in data.segments:
        name, speaker, start, end = segment_key(segment)
        channel, speaker_clip = sound.cut(segment, signals) or (None, [])
        is_left_or_right = (speaker or "").upper() in ("LEFT", "RIGHT")
        if is_left_or_right and len(speaker_clip) and len(signals[name]) == 2:
            start_idx = math.trunc(start * sound.SAMPLE_RATE)
            end_idx = math.trunc(end * sound.SAMPLE_RATE)
            other_clip = signals[name][1 - channel][start_idx:end_idx]
            rms_diff_signs[name][channel, start_idx, end_idx] = np.sign(
                sound.rms(speaker_clip) - sound.rms(other_clip)
            )
    counts = {name: Counter(signs.values()) for name, signs in rms_diff_signs.items()}
    expected = [
        (name, n.total(), n[1], n[-1], n[-1] > n[1]) for name, n in counts.items()
    ]
    assert_rows(query(spark, data.folder), expected)


def test_model_scores(spark, data):
    expected = [
        (*key, float(np.abs(x).max()), sound.logits(x, data.weights))
        for key, _, x in data.slices
        if sound.reason(x) == "Valid"
    ]
    assert_rows(audio.segment_model_scores(spark, data.folder), expected)


def test_long_segments(spark, data):
    expected = []
    for key, _, x in data.slices:
        n, n_chunks = len(x), math.ceil(len(x) / 120000)
        if n_chunks > 1:
            chunks = [
                x[j * n // n_chunks : (j + 1) * n // n_chunks] for j in range(n_chunks)
            ]
            valid_chunks = [chunk for chunk in chunks if sound.reason(chunk) == "Valid"]
            probs = [
                sound.softmax(sound.logits(chunk, data.weights))
                for chunk in valid_chunks
            ]
            mean_probs = np.mean(probs or [np.zeros(8)], axis=0)
            label = sound.LABELS[mean_probs.argmax()] if probs else "neutral"
            expected.append(
                (*key, n_chunks, len(probs), label, float(mean_probs.max()))
            )
    assert expected
    assert_rows(audio.long_segment_emotions(spark, data.folder), expected)


def compute_expected_run_summary(data):
    existing_files = {file["file_name"] for file in data.files}
    expected = []
    for name, segments in group_by_file(data.pending).items():
        n = len(segments)
        if name not in data.signals:
            expected.append(
                (
                    name,
                    "undecodable" if name in existing_files else "no audio",
                    n,
                    *[0] * 7,
                )
            )
            continue
        clips = [
            audio_slice[1]
            for segment in segments
            if (audio_slice := sound.cut(segment, data.signals))
        ]
        counts = Counter(map(sound.reason, clips))
        status, n_written = (
            ("written", len(clips)) if counts["Valid"] else ("no valid segment", 0)
        )
        expected.append(
            (
                name,
                status,
                n,
                *[counts[v] for v in VALIDATION_STATUSES],
                n - len(clips),
                n_written,
            )
        )
    return expected


def test_run_summary(spark, data):
    assert_rows(
        audio.audio_run_summary(spark, data.folder), compute_expected_run_summary(data)
    )


@pytest.mark.parametrize(
    "query", [emotion_jobs.audio_emotion_job, streams.stream_audio_emotion]
)
def test_pending_files_are_appended(spark, data, query):
    assert data.appended
    assert_rows(query(spark, data.folder), data.appended)


def test_rebuild(spark, data):
    expected = sound.compute_expected_emotion_rows(
        data.segments, data.signals, data.weights
    )
    assert_rows(emotion_jobs.audio_emotion_rebuild(spark, data.folder), expected)


def test_resume(spark, data):
    expected = [
        (
            name,
            len(rows),
            sum(0 < (row["confidence"] or 0) <= 1 for row in rows),
            sum(
                row["emotion_label"] in ("angry", "upset", "fearful", "sad")
                for row in rows
            ),
            name not in data.done,
        )
        for name, rows in group_by_file(data.history + as_dicts(data.appended)).items()
        if name is not None
    ]
    assert_rows(emotion_jobs.audio_emotion_resume(spark, data.folder), expected)


def test_redo_failed_files(spark, data):
    segments_by_file = group_by_file(data.segments)
    expected = []
    for name, old_rows in group_by_file(data.history).items():
        results = {(row["emotion_label"], row["confidence"]) for row in old_rows}
        if name is not None and results == {("neutral", 0)}:
            new_rows = as_dicts(
                sound.compute_expected_emotion_rows(
                    segments_by_file[name], data.signals, data.weights
                )
            )
            confidences = [row["confidence"] for row in new_rows or old_rows]
            expected.append(
                (
                    name,
                    len(old_rows),
                    bool(new_rows),
                    len(confidences),
                    np.mean(confidences),
                )
            )
    assert_rows(emotion_jobs.emotion_redo_failed_files(spark, data.folder), expected)


def test_late_segments(spark, data):
    existing_keys = set(map(segment_key, data.history))
    expected = []
    for segment in data.segments:
        times = segment["start_sec"], segment["end_sec"]
        if None in times or not all(map(math.isfinite, times)):
            continue
        name, speaker, text, start, end = sound.normalize_segment(segment)
        if name in data.done and (name, speaker, start, end) not in existing_keys:
            audio_slice = sound.cut(segment, data.signals)
            prediction = (
                sound.emotion(audio_slice[1], data.weights)
                if audio_slice
                else (None, None)
            )
            expected.append(
                (name, speaker, text, start, end, *prediction, bool(audio_slice))
            )
    assert_rows(emotion_jobs.emotion_late_segments(spark, data.folder), expected)


def test_table_takeover_appends_and_deduplicates(spark, data):
    conn = create_duckdb_connection(data.folder)
    schema = conn.table("emotion_history").limit(0).to_arrow_table().schema
    actual = emotion_jobs.emotion_table_takeover(spark, data.folder).toArrow()
    run_timestamp = max(filter(None, actual["processing_timestamp"].to_pylist()))
    appended = as_dicts([(*row, run_timestamp) for row in data.appended])
    conn.register(
        "emotion_history", pa.Table.from_pylist(data.history + appended, schema)
    )
    assert_same_table(actual, conn.sql(EMOTION_DEDUPLICATE).to_arrow_table())


def compute_expected_worklist(data):
    conn = create_duckdb_connection(data.folder)
    schema = conn.table("emotion_history").limit(0).to_arrow_table().schema
    insights = conn.sql(
        f"FROM insight_history UNION ALL BY NAME ({CALL_INSIGHT_INCREMENTAL})"
    )
    conn.register("insight_history", insights.to_arrow_table())
    emotions = data.history + as_dicts(data.appended)
    conn.register("emotion_history", pa.Table.from_pylist(emotions, schema))
    worklist = conn.sql(
        f"FROM ({CALL_OVERVIEW}) LEFT JOIN ({CONSISTENT_METADATA}) USING (file_name) WHERE priority > 0"
    )
    return worklist.to_arrow_table()


def test_follow_up_job(spark, data):
    actual_df = insight_jobs.follow_up_job(spark, data.folder)
    assert_same_table(actual_df.toArrow(), compute_expected_worklist(data))


def test_ledger_counts_each_item_once_across_three_runs(spark, data):
    file_summaries = compute_expected_run_summary(data)
    status_counts = Counter(status for _, status, *_ in file_summaries)
    n_segments = np.sum([counts for _, _, _, *counts in file_summaries], axis=0)
    outcomes = [*VALIDATION_STATUSES, "Out of bounds", "appended"]
    expected = [
        *[("file", status, status_counts[status]) for status in STATUSES],
        *[
            ("segment", outcome, n)
            for outcome, n in zip(outcomes, n_segments, strict=True)
        ],
        (
            "call",
            "appended",
            len(
                create_duckdb_connection(data.folder).sql(CALL_INSIGHT_INCREMENTAL).df()
            ),
        ),
        ("call", "listed", len(compute_expected_worklist(data))),
    ]
    assert_rows(insight_jobs.follow_up_run_ledger(spark, data.folder), expected)
